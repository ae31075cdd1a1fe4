"""Array expressions over factor vectors.

Factor vectors are ``array<double>`` columns of one fixed length (the rank).
Everything here builds Catalyst expressions, so the work stays in the JVM and
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long double arrays; null if either is null."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def sql_double(v: float) -> str:
    """A double literal in Spark SQL text, exact to the last bit."""
    return f"{float(v)!r}D"


def sql_vector(values: Sequence[float]) -> str:
    """A constant ``array<double>`` in Spark SQL text."""
    return "array(" + ", ".join(sql_double(v) for v in values) + ")"


def scale_sql(column: str, factors: Sequence[float]) -> str:
    """SQL text multiplying component ``j`` of ``column`` by ``factors[j]``."""
    if all(float(f) == 1.0 for f in factors):
        return column
    return f"zip_with({column}, {sql_vector(factors)}, (x, s) -> x * s)"


def literal_vector(values: Sequence[float]) -> Column:
    """A constant ``array<double>`` column."""
    return F.array(*[F.lit(float(v)) for v in values])


def scale(features: Column, factors: Sequence[float]) -> Column:
    """Multiply component ``j`` of every vector by ``factors[j]``."""
    if all(f == 1.0 for f in factors):
        return features
    return F.zip_with(features, literal_vector(factors), lambda x, s: x * s)


def divide(features: Column, divisors: Sequence[float]) -> Column:
    """Divide component ``j`` of every vector by ``divisors[j]``."""
    if all(d == 1.0 for d in divisors):
        return features
    return F.zip_with(features, literal_vector(divisors), lambda x, d: x / d)


def gram_sums(features: Column, rank: int) -> list[Column]:
    """Aggregates ``sum(f[i] * f[j])`` for ``i <= j`` in row-major order."""
    return [
        F.sum(features.getItem(i) * features.getItem(j)).alias(f"g_{i}_{j}")
        for i in range(rank)
        for j in range(i, rank)
    ]


def column_sums(features: Column, rank: int) -> list[Column]:
    """Aggregates ``sum(f[j])`` for every component."""
    return [F.sum(features.getItem(j)).alias(f"s_{j}") for j in range(rank)]


def unpack_gram(row, rank: int) -> list[list[float]]:
    """Turn one row of :func:`gram_sums` results into a full symmetric matrix."""
    g = [[0.0] * rank for _ in range(rank)]
    for i in range(rank):
        for j in range(i, rank):
            v = row[f"g_{i}_{j}"]
            v = 0.0 if v is None else float(v)
            g[i][j] = v
            g[j][i] = v
    return g
