"""Operators on factor tables.

A factor table has one row per id: ``(id, features array<double>)`` with
``features`` of length ``rank``. A model has two, user factors ``W`` and item
factors ``H``, and predicts ``R[u][i] ≈ dot(W[u], H[i])``.

The summaries a HALS half-step needs from the fixed side are tiny: the
``rank × rank`` Gram matrix and, per updated id, a ``rank``-vector cross
product. Only the Gram matrix and column sums reach the driver; every table
stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nnfactor.functions.arrays import column_sums, divide, gram_sums, literal_vector, scale, sql_vector, unpack_gram
from nnfactor.functions.random import random_features
from nnfactor.operators.kernels import FactorSums, make_sums_kernel, make_sweep_kernel

# Bytes one factor row takes in a broadcast hash relation, beyond its values.
_ROW_OVERHEAD = 64


def factor_bytes(n_rows: int, rank: int, id_bytes: int | None = None) -> int:
    """Estimated in-memory size of a factor table, for broadcast decisions.

    ``id_bytes`` is what all ids take together; 8 bytes each by default.
    """
    return int(n_rows) * (8 * int(rank) + _ROW_OVERHEAD) + (8 * int(n_rows) if id_bytes is None else int(id_bytes))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's automatic broadcast threshold in bytes (-1 when disabled)."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


# Largest factor table training broadcasts when the session's automatic
# threshold is lower: a broadcast of this size costs far less than shuffling
# every cell by the fixed side's id in each half-step.
FACTOR_BROADCAST_BYTES = 256 << 20


def factor_broadcast_limit(spark: SparkSession) -> int:
    """Broadcast limit for factor tables: the session threshold, raised to 256 MiB; -1 stays off."""
    session = broadcast_limit(spark)
    return session if session < 0 else max(session, FACTOR_BROADCAST_BYTES)


def fits_broadcast(n_bytes: int | None, limit: int | None) -> bool:
    """Whether a table of this size may be broadcast; never one of unknown size or with a negative limit."""
    return n_bytes is not None and limit is not None and 0 <= n_bytes <= limit


def maybe_broadcast(df: DataFrame, n_bytes: int | None, limit: int | None) -> DataFrame:
    """Hint a broadcast only when the size is known and fits the limit.

    Otherwise the join stays a shuffle join, which adaptive execution can
    still split for skewed keys.
    """
    return F.broadcast(df) if fits_broadcast(n_bytes, limit) else df


def zeros(rank: int):
    return literal_vector([0.0] * rank)


def init_factors(ids: DataFrame, side: str, rank: int, *seeds: int) -> DataFrame:
    """Random non-negative start for the given distinct ids: ``max(0, z)`` per entry, ``rank`` entries for each seed.

    Each entry is a hash of ``(seed, side, id, j)`` turned into a normal
    draw, so the result does not depend on partitioning or task retries.
    """
    return ids.select(F.col("id"), F.concat(*[random_features(seed, side, F.col("id"), rank) for seed in seeds]).alias("features"))


def start_from(ids: DataFrame, saved: DataFrame, rank: int) -> DataFrame:
    """Factor rows for exactly the given ids, taken from ``saved``; missing ids get zeros.

    Saved rows of ids not in ``ids`` are ignored; repeated saved rows of one
    id (whole-row copies) count once.
    """
    one = saved.select("id", "features").distinct()
    return ids.join(one, "id", "left").select("id", F.coalesce(F.col("features"), zeros(rank)).alias("features"))


def attach_factors(ratings: DataFrame, factors: DataFrame, key: str) -> DataFrame:
    """Give each rating row the factor vector of its ``key`` id (inner match)."""
    f = factors.select(F.col("id").alias(key), F.col("features"))
    return ratings.join(f, key, "inner")


def gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """``FᵀF`` over all rows of a factor table, as a NumPy array on the driver."""
    row = factors.agg(*gram_sums(F.col("features"), rank)).first()
    return np.array(unpack_gram(row, rank))


def gram_table(factors: DataFrame, rank: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Gram matrices as rows ``(*group_cols, i, j, value)``, both triangles, computed in one pass."""
    agg = factors.groupBy(*group_cols).agg(*gram_sums(F.col("features"), rank))
    cells = [
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"g_{min(i, j)}_{max(i, j)}").alias("value"))
        for i in range(rank)
        for j in range(rank)
    ]
    return agg.select(*group_cols, F.inline(F.array(*cells)))


def array_sums(df: DataFrame, group_cols: Sequence[str], array_col: str, out_col: str) -> DataFrame:
    """Element-wise sums of an array column per group, for arrays of any length.

    Arrays are exploded with their positions and summed per ``(group, pos)``
    with map-side partial aggregation; each group then gathers only its
    ``rank`` sums, so no group is ever collected whole.
    """
    exploded = df.select(*group_cols, F.posexplode(array_col).alias("pos", "v"))
    sums = exploded.groupBy(*group_cols, "pos").agg(F.sum("v").alias("s"))
    return sums.groupBy(*group_cols).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "s"))), lambda e: e["s"]).alias(out_col)
    )


def strongest_ids(factors: DataFrame, k: int) -> DataFrame:
    """Per component, the ``k`` ids with the largest share of its sum: ``component, position, id, share``.

    Ties go to the smaller id. Zero entries are left out, so a component can
    have fewer rows. Each task ranks its own entries first and passes on only
    ``k`` for each component.
    """
    entries = factors.select("id", F.posexplode("features").alias("component", "value")).where("value > 0")
    best = entries.withColumn("position", F.row_number().over(Window.partitionBy("component").orderBy(F.desc("value"), "id"))).where(F.col("position") <= k)
    sums = entries.groupBy("component").agg(F.sum("value").alias("total"))
    return best.join(F.broadcast(sums), "component").select("component", "position", "id", (F.col("value") / F.col("total")).alias("share"))


def cross_product(
    cells: DataFrame,
    factors: DataFrame,
    by: str,
    other: str,
    rank: int,
    factor_bytes: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """``C[id][j] = Σ rating · F[other id][j]`` per ``by`` id, as ``(id, c array<double>)``.

    This is ``Rᵀ·W`` (by item, other user) or ``R·H`` (by user, other item).
    The fixed side is broadcast when its checked size allows; the
    aggregation combines map-side first, so an id holding a third of all
    cells sends one partial row per task through the shuffle.
    """
    f = factors.selectExpr(f"id AS {other}", "features AS _f")
    f = maybe_broadcast(f, factor_bytes, limit)
    joined = cells.select(by, other, "rating").join(f, other, "inner")
    sums = "array(" + ", ".join(f"sum(rating * _f[{j}])" for j in range(rank)) + ") AS c"
    return joined.groupBy(by).agg(F.expr(sums)).withColumnRenamed(by, "id")


def sweep_input(
    cells: DataFrame,
    x: DataFrame,
    fixed: DataFrame,
    by: str,
    other: str,
    rank: int,
    fixed_bytes: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Rows ``(id, x, c)``: each updated row with its cross product, from one aggregation.

    The rows of ``x`` travel through the same shuffle as the partial cross
    products, so the updated side needs no separate join: one exchange
    keyed by id carries both, and map-side combining keeps a hot id to one
    partial row per task.
    """
    parts = ["part"] if "part" in fixed.columns else []
    f = fixed.selectExpr(f"id AS {other}", "features AS _f", *parts)
    f = maybe_broadcast(f, fixed_bytes, limit)
    ks = range(rank)
    # every value column is a plain double, so the aggregation stays a hash
    # aggregate with map-side partials (an array-valued buffer would force a
    # sort-based aggregate)
    contributions = cells.select(by, other, "rating", *parts).join(f, [other, *parts], "inner").selectExpr(
        f"{by} AS id", *[f"rating * _f[{j}] AS c{j}" for j in ks], *[f"CAST(NULL AS double) AS x{j}" for j in ks]
    )
    rows = x.selectExpr("id", *[f"CAST(NULL AS double) AS c{j}" for j in ks], *[f"features[{j}] AS x{j}" for j in ks])
    # each id has one row in x, so the sum of its x values is that row itself;
    # all sums go into one struct expression, built with a single call
    sums = ", ".join([f"'c{j}', sum(c{j})" for j in ks] + [f"'x{j}', sum(x{j})" for j in ks] + ["'rows', count(x0)"])
    agg = contributions.unionByName(rows).groupBy("id").agg(F.expr(f"named_struct({sums}) AS s"))
    # ids that appear only in the cells (no row in x) are not updated
    return agg.where("s.rows > 0").selectExpr(
        "id",
        "array(" + ", ".join(f"s.x{j}" for j in ks) + ") AS x",
        "array(" + ", ".join(f"coalesce(s.c{j}, 0D)" for j in ks) + ") AS c",
    )


def summed_schema(factors: DataFrame) -> T.StructType:
    """Factor rows with the partial sums of :mod:`nnfactor.operators.kernels` among them."""
    numbers = T.ArrayType(T.DoubleType(), True)
    return T.StructType([T.StructField("id", factors.schema["id"].dataType), T.StructField("features", numbers), T.StructField("sums", numbers)])


def half_step(
    cells: DataFrame,
    x: DataFrame,
    fixed: DataFrame,
    b: np.ndarray,
    by: str,
    other: str,
    sweeps: int,
    fixed_bytes: int | None = None,
    limit: int | None = None,
    x_scale: np.ndarray | None = None,
    fixed_scale: np.ndarray | None = None,
) -> DataFrame:
    """One HALS half-step: ``sweeps`` clamped coordinate sweeps on every row of ``x``.

    ``x`` is the updated side ``(id, features)``, ``fixed`` the other side
    and ``b`` its Gram matrix. The cross products come from
    :func:`sweep_input`; a row of ``x`` with no ratings sweeps against
    zeros. The sweeps run in a vectorized Arrow kernel, which also adds the
    new rows up: the result is ``(id, features, sums)``, with ``sums`` for
    :func:`total_sums`.

    Where a side's true factors are its rows times a vector, ``x_scale`` and
    ``fixed_scale`` name it. They stay out of the query, whose generated code
    thus serves every half-step. ``b`` is that of the true factors.
    """
    rank = int(np.asarray(b).shape[0])
    joined = sweep_input(cells, x, fixed, by, other, rank, fixed_bytes, limit)
    return joined.mapInArrow(make_sweep_kernel(b, sweeps, x_scale, fixed_scale), summed_schema(x))


def with_sums(factors: DataFrame, rank: int) -> DataFrame:
    """Factor rows in the form of :func:`half_step`'s result, unchanged."""
    return factors.select("id", "features").mapInArrow(make_sums_kernel(rank), summed_schema(factors))


def total_sums(table: DataFrame, rank: int) -> FactorSums:
    """All partial sums of a table, added up on the executors by their place in ``sums``.

    The driver gets one number for each place, however many tasks wrote the
    table.
    """
    totals = table.selectExpr("posexplode(sums) AS (place, v)").groupBy("place").agg(F.sum("v")).collect()
    return FactorSums.of([v for _, v in sorted(totals)], rank)


def component_sums(factors: DataFrame, rank: int) -> np.ndarray:
    """Column sums of a factor table on the driver."""
    row = factors.agg(*column_sums(F.col("features"), rank)).first()
    return np.array([0.0 if row[f"s_{j}"] is None else float(row[f"s_{j}"]) for j in range(rank)])


def safe_scale(sums: Sequence[float]) -> list[float]:
    """Column sums used as divisors: a zero sum counts as 1."""
    return [1.0 if float(s) == 0.0 else float(s) for s in sums]


def normalize(user_factors: DataFrame, item_factors: DataFrame, rank: int) -> tuple[DataFrame, DataFrame]:
    """Scale every user component to sum to 1 and the item side by the inverse.

    ``dot(W[u], H[i])`` is unchanged. A component that sums to zero is left
    as it is. Only the ``rank`` column sums go to the driver.
    """
    s = safe_scale(component_sums(user_factors, rank))
    w = user_factors.select("id", divide(F.col("features"), s).alias("features"))
    h = item_factors.select("id", scale(F.col("features"), s).alias("features"))
    return w, h
