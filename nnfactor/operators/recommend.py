"""Ranked lists from factor tables, and factors for users a model doesn't know.

The best items of a user are those with the largest dot products. Users are
dealt into parts, and all items stream past each part. A user's ``k`` best
items so far stay beside the user, so no task holds all items, only finished
lists leave it, and no table of scores exists anywhere. Items too short to
enter a user's list are passed over without computing their scores.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nnfactor.operators.factors import cross_product, gram_matrix, zeros
from nnfactor.operators.kernels import make_ranking_kernel

# The most users of a part, users that are worth a part of their own, and items compared at a time.
USERS, FEW_USERS, ITEMS = 32_768, 1000, 1024


def top_items(user_factors: DataFrame, item_factors: DataFrame, seen: DataFrame, k: int, digits: int = 12) -> DataFrame:
    """The ``k`` items with the highest scores for every user, as ``user, position, item, score``.

    ``seen`` holds pairs ``(user, item)`` to leave out; repeated and unknown
    ones do no harm. Scores are ranked as rounded to ``digits`` and ties go to
    the smaller item. A user with fewer items left gets fewer rows. Ids are
    whole numbers and occur once in each table.
    """
    n_users, cores = user_factors.count(), seen.sparkSession.sparkContext.defaultParallelism
    parts = max(1, math.ceil(n_users / USERS), min(2 * cores, math.ceil(n_users / FEW_USERS)))
    lists = seen.groupBy(F.col("user").alias("id")).agg(F.collect_set(F.col("item").cast("long")).alias("seen"))
    users = user_factors.join(lists, "id", "left").select(
        F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("is_item"), F.col("id").cast("long").alias("id"), "features", "seen"
    )
    items = item_factors.select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("is_item"), F.col("id").cast("long").alias("id"), "features", F.lit(None).alias("seen")
    )
    met = users.unionByName(items).repartitionById(parts, F.col("part")).sortWithinPartitions("part", "is_item")
    return met.mapInArrow(make_ranking_kernel(k, digits, ITEMS), "user long, position int, item long, score double")


def similar_items(item_factors: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the most alike factors for every item, by cosine: ``item, position, other, similarity``.

    Items whose factors are all zero are like none and are left out.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    unit = item_factors.withColumn("length", length).where("length > 0").select("id", F.transform("features", lambda x: x / F.col("length")).alias("features"))
    itself = unit.select(F.col("id").alias("user"), F.col("id").alias("item"))
    found = top_items(unit, unit, itself, k)
    return found.select(F.col("user").alias("item"), "position", F.col("item").alias("other"), "score").withColumnRenamed("score", "similarity")


def nonnegative_solutions(c: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``c``, the ``x >= 0`` with the smallest ``x·B·x / 2 - c·x``, solved exactly.

    Components are exchanged between those at zero and the free ones until
    the free ones are positive and no other wants to grow (block principal
    pivoting). Rows with the same free components share one solve. A row that
    stops improving exchanges one component at a time, which always ends.
    """
    n, rank = c.shape
    x, pull, free = np.zeros((n, rank)), c.copy(), np.zeros((n, rank), bool)
    near_zero = 1e-12 * np.maximum(1.0, np.abs(c).max(axis=1, initial=0.0))[:, None]
    fewest, chances = np.full(n, rank + 1), np.full(n, 3)
    while True:
        wrong = np.where(free, x < 0, pull > near_zero)
        count = wrong.sum(axis=1)
        rows = np.flatnonzero(count)
        if not len(rows):
            return x
        better = count[rows] < fewest[rows]
        fewest[rows[better]], chances[rows[better]] = count[rows[better]], 3
        chances[rows[~better]] -= 1
        single = rows[chances[rows] < 0]
        last = rank - 1 - np.argmax(wrong[single][:, ::-1], axis=1)
        wrong[single] = False
        wrong[single, last] = True
        free ^= wrong
        patterns, of = np.unique(free[rows], axis=0, return_inverse=True)
        for number, pattern in enumerate(patterns):
            these = rows[of.ravel() == number]
            x[these] = 0.0
            if pattern.any():
                x[np.ix_(these, pattern)] = np.linalg.lstsq(b[np.ix_(pattern, pattern)], c[np.ix_(these, pattern)].T, rcond=None)[0].T
        pull[rows] = c[rows] - x[rows] @ b


def fold_in_users(ratings: DataFrame, item_factors: DataFrame, rank: int) -> DataFrame:
    """Factors ``(id, features)`` for every user of ``ratings``, with the item factors held fixed.

    They are the non-negative ones that come closest to the user's summed
    ratings over all items of the model, unrated ones counting as zeros.
    Ratings of items outside the model have no effect; a user with no others
    gets zeros. No user's factors depend on another's ratings.
    """
    b = gram_matrix(item_factors, rank)
    users = ratings.select(F.col("user").alias("id")).distinct()
    sums = users.join(cross_product(ratings, item_factors, by="user", other="item", rank=rank), "id", "left")

    @F.pandas_udf("array<double>")
    def solve(c: pd.Series) -> pd.Series:
        return pd.Series(list(nonnegative_solutions(np.stack(c.to_numpy()), b))) if len(c) else pd.Series([], dtype=object)

    return sums.select("id", solve(F.coalesce("c", zeros(rank))).alias("features"))
