"""Rating matrices built from the project's source tables.

Each builder returns triplets ``(user, item, rating double)`` (plus a key
where the source has one). Training sums repeated pairs itself, so builders
keep separate observations separate unless the matrix is defined as counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder: ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def explicit_ratings(ratings: DataFrame) -> DataFrame:
    """``(user, item, rating)`` from a ratings dump ``(user_id, movie_id, rating, ...)``."""
    return ratings.select(
        F.col("user_id").alias("user"), F.col("movie_id").alias("item"), F.col("rating").cast("double").alias("rating")
    )


def first_deliveries(events: DataFrame) -> DataFrame:
    """Each distinct event once: ``(event_id, user, item, event_time)``.

    Of a redelivered event (same ``event_id``) the payload of the earliest
    delivery is kept. ``min_by`` keeps fixed-width buffers, so this is a hash
    aggregate with map-side partials.
    """
    columns = {"user": "customer_id", "item": "product_id", "event_time": "event_time"}
    return events.groupBy("event_id").agg(*[F.expr(f"min_by({c}, arrived_at) AS {name}") for name, c in columns.items()])


def implicit_ratings(events: DataFrame) -> DataFrame:
    """One row per distinct event: ``(event_id, user, item, rating 1.0)``; quantity and channel do not matter."""
    return first_deliveries(events).selectExpr("event_id", "user", "item", "1.0D AS rating")


def purchase_matrix(events: DataFrame) -> DataFrame:
    """Customers × products: number of distinct events per pair, as a double."""
    return (
        implicit_ratings(events)
        .groupBy("user", "item")
        .agg(F.count(F.lit(1)).cast("double").alias("rating"))
    )


def doc_term_matrix(doc_terms: DataFrame) -> DataFrame:
    """Documents × terms: summed counts per ``(doc_id, term)`` over all chunks.

    Identical rows count once; null terms are dropped. Terms are compared
    exactly as stored (case, spaces and Unicode form matter). Pairs summing
    to zero are kept.
    """
    rows = doc_terms.select("doc_id", "chunk", "term", "count").where(F.col("term").isNotNull()).distinct()
    return rows.groupBy("doc_id", "term").agg(F.sum("count").cast("double").alias("rating")).select(
        F.col("doc_id").alias("user"), F.col("term").alias("item"), "rating"
    )


def customer_part_matrix(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers × parts: total quantity bought per pair (orders joined to their lines)."""
    lines = lineitem.select("l_orderkey", "l_partkey", "l_quantity")
    owners = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    return (
        lines.join(owners, "l_orderkey")
        .groupBy("o_custkey", "l_partkey")
        .agg(F.sum("l_quantity").cast("double").alias("rating"))
        .select(F.col("o_custkey").alias("user"), F.col("l_partkey").alias("item"), "rating")
    )


def dataset_ratings(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Training triplets of a named dataset of the data folder."""
    if dataset == "ratings":
        return explicit_ratings(read_table(spark, folder, "ratings"))
    if dataset == "purchase_events":
        return implicit_ratings(read_table(spark, folder, "purchase_events")).select("user", "item", "rating")
    if dataset == "doc_terms":
        return doc_term_matrix(read_table(spark, folder, "doc_terms"))
    raise ValueError(f"unknown dataset '{dataset}'")


def saved_model(saved_factors: DataFrame, model_id: str) -> tuple[DataFrame, DataFrame]:
    """User and item factor tables ``(id, features)`` of one saved model.

    ``(model_id, side, id)`` identifies a row.
    """
    rows = saved_factors.where(F.col("model_id") == model_id)

    def side(name: str) -> DataFrame:
        return rows.where(F.col("side") == name).select("id", F.col("features").cast("array<double>").alias("features"))

    return side("user"), side("item")


def saved_rank(saved_factors: DataFrame, model_id: str) -> int:
    """The rank of a saved model (a filtered one-row lookup)."""
    row = saved_factors.where(F.col("model_id") == model_id).select("rank").first()
    if row is None:
        raise ValueError(f"no saved model '{model_id}'")
    return int(row["rank"])
