"""Operators on rating triplets: validation, collapsing, grouping and shape.

A rating table is any DataFrame with a user id, an item id and a numeric
rating. Inside the library the canonical form is ``(user, item, rating
double)``; ids keep their own type (int, long or string) and the two sides
may differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nnfactor.functions.numbers import checked_int, checked_rating


def triplets(df: DataFrame, user_col: str = "user", item_col: str = "item", rating_col: str = "rating") -> DataFrame:
    """Select ``(user, item, rating double)`` without checks.

    An empty ``rating_col`` gives every row the rating 1.0, for implicit
    feedback where each row is one observation.
    """
    rating: Column = F.lit(1.0) if rating_col == "" else F.col(rating_col).cast("double")
    return df.select(F.col(user_col).alias("user"), F.col(item_col).alias("item"), rating.alias("rating"))


def check_columns(
    schema: T.StructType,
    user_col: str,
    item_col: str,
    rating_col: str,
    prediction_col: str | None = "prediction",
) -> None:
    """Schema checks of the estimator input; raises ``ValueError`` naming the column."""
    fields = {f.name: f for f in schema.fields}
    for role, name in (("user", user_col), ("item", item_col), ("rating", rating_col)):
        if role == "rating" and name == "":
            continue
        if name not in fields:
            raise ValueError(f"{role} column '{name}' does not exist; columns are {list(fields)}")
        if not isinstance(fields[name].dataType, T.NumericType):
            raise ValueError(f"{role} column '{name}' must be numeric, not {fields[name].dataType.simpleString()}")
    if prediction_col and prediction_col in fields:
        raise ValueError(f"prediction column '{prediction_col}' already exists in the input")


def validate_ratings(
    df: DataFrame,
    user_col: str = "user",
    item_col: str = "item",
    rating_col: str = "rating",
    prediction_col: str | None = "prediction",
    check_empty: bool = True,
) -> DataFrame:
    """Check the estimator input and cast it to ``(user int, item int, rating double)``.

    Schema problems and empty input fail at once. Bad values (a null, NaN,
    fractional or out-of-range id; a null, NaN or infinite rating) fail the
    job that first reads them, with a message naming the column and value.
    Whole ids of any numeric type are accepted (3.0 becomes 3); negative and
    zero ratings are accepted.
    """
    check_columns(df.schema, user_col, item_col, rating_col, prediction_col)
    if check_empty and df.isEmpty():
        raise ValueError("the ratings input has no rows")
    types = {f.name: f.dataType for f in df.schema.fields}
    rating = F.lit(1.0) if rating_col == "" else checked_rating(F.col(rating_col), rating_col)
    return df.select(
        checked_int(F.col(user_col), user_col, types[user_col]).alias("user"),
        checked_int(F.col(item_col), item_col, types[item_col]).alias("item"),
        rating.alias("rating"),
    )


def collapse_pairs(ratings: DataFrame) -> DataFrame:
    """One cell per ``(user, item)``: summed rating and number of rows.

    Map-side partial aggregation collapses repeated pairs before the shuffle,
    so a pair repeated millions of times costs one row per input partition.
    """
    return ratings.groupBy("user", "item").agg(
        F.sum("rating").alias("rating"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def latest_ratings(rows: DataFrame) -> DataFrame:
    """The current rating of every pair: ``(user_id, movie_id, rating, rated_at)`` of its latest row.

    Rows without a time count as earliest; of equally late rows the highest
    rating wins. Reducing each time to one rating first leaves no ties and
    only fixed-width buffers, so both steps are hash aggregates that combine
    repeated rows before the shuffle.
    """
    by_time = rows.groupBy("user_id", "movie_id", "rated_at").agg(F.max("rating").alias("rating"))
    return by_time.groupBy("user_id", "movie_id").agg(
        F.coalesce(F.max_by("rating", "rated_at"), F.max("rating")).alias("rating"), F.max("rated_at").alias("rated_at")
    )


def prepare_cells(ratings: DataFrame, partitions: int | None = None) -> DataFrame:
    """The training matrix: summed cells plus what evaluation on input rows needs.

    ``rating`` is the summed rating of the cell, ``n_rows`` the number of input
    rows and ``sumsq`` their sum of squared ratings, so the error over input
    rows can be computed from the cells without keeping the raw rows.
    ``partitions`` sets the partition count of the result, which every
    half-step scans once.
    """
    cells = ratings.groupBy("user", "item").agg(
        F.sum("rating").alias("rating"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("rating") * F.col("rating")).alias("sumsq"),
    )
    if partitions:
        # a hash repartition of the collapsed cells: the aggregation above
        # keeps its own parallelism, and a hot user's cells spread over all
        # partitions because their items differ
        cells = cells.repartition(int(partitions), "user", "item")
    return cells


def single_cells(ratings: DataFrame) -> DataFrame:
    """Every rating row as a cell of its own, in the form of :func:`prepare_cells`.

    Errors over input rows need no grouping by pair, which would shuffle the
    whole table for a single evaluation.
    """
    return ratings.select("user", "item", "rating", F.lit(1).alias("n_rows"), (F.col("rating") * F.col("rating")).alias("sumsq"))


def group_entries(ratings: DataFrame, key: str, other: str) -> DataFrame:
    """Nested view of the matrix: one row per ``key`` with all its ``(other, rating)`` entries.

    Repeated rows stay separate entries. Entries are ordered by ``other``
    then rating. Partial ``collect_list`` buffers are built map-side, so a
    hot key is gathered from many tasks rather than re-read row by row.
    """
    entry = F.struct(F.col(other).alias(other), F.col("rating").alias("rating"))
    return ratings.groupBy(key).agg(
        F.array_sort(F.collect_list(entry)).alias("entries"),
        F.count(F.lit(1)).alias("n"),
    )


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct items, exact.

    Catalyst plans the two distinct counts as an expand followed by a
    partial aggregation per side, so only distinct ids cross the shuffle and
    a hot id costs one row per task.
    """
    return ratings.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user").alias("users"),
        F.count_distinct("item").alias("items"),
    )


def approx_matrix_shape(ratings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact row count, HyperLogLog++ estimates of distinct users and items.

    One pass with no shuffle beyond the fixed-size sketches. The estimates
    are capped at the row count, which bounds them from above exactly.
    """
    agg = ratings.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.approx_count_distinct("user", relative_sd).alias("_u"),
        F.approx_count_distinct("item", relative_sd).alias("_i"),
    )
    return agg.select(
        "ratings",
        F.least(F.col("_u"), F.col("ratings")).cast("double").alias("users"),
        F.least(F.col("_i"), F.col("ratings")).cast("double").alias("items"),
    )


def rating_norm(ratings: DataFrame) -> DataFrame:
    """``sqrt(sum(rating^2))`` over every row, repeated rows counted separately."""
    return ratings.agg(F.sqrt(F.coalesce(F.sum(F.col("rating") * F.col("rating")), F.lit(0.0))).alias("norm"))
