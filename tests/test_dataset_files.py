"""Merging rating files, exporting triplets and finding the dense core, on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from nnfactor.operators.cores import core_cells
from nnfactor.operators.ratings import latest_ratings
from nnfactor.plans import matrix_jobs
from nnfactor.storage import Scratch


def peeled(pairs: set, k: int) -> set:
    while True:
        users, items = [u for u, _ in pairs], [i for _, i in pairs]
        stay = {(u, i) for u, i in pairs if users.count(u) >= k and items.count(i) >= k}
        if stay == pairs:
            return stay
        pairs = stay


@pytest.mark.parametrize("k", [2, 3, 9])
def test_core_equals_peeling_by_hand(spark, k):
    draw = random.Random(k)
    pairs = {(draw.randint(0, 14), draw.randint(0, 14)) for _ in range(60)} | {(100 + i // 2, 200 + (i + 1) // 2) for i in range(9)}
    cells = spark.createDataFrame(sorted(pairs), "user long, item long").withColumn("rating", F.lit(1.0))
    got = core_cells(cells, k, Scratch(spark, "test"))
    want = peeled(pairs, k)
    assert {(r["user"], r["item"]) for r in got.collect()} == want and got.count() == len(want)
    assert core_cells(got, k, Scratch(spark, "test")).count() == len(want)


def test_core_of_the_ratings_keeps_its_condition(spark):
    core = matrix_jobs.core_ratings(spark, data_dir("sf0.001"))
    for side in ("user", "item"):
        assert core.groupBy(side).count().where("count < 10").isEmpty()


def test_the_latest_rating_wins(spark):
    day = [None, datetime(2015, 1, 1), datetime(2016, 1, 1)]
    rows = [(1, 1, 5.0, day[0]), (1, 1, 2.0, day[1]), (1, 1, 3.0, day[2]), (1, 1, 4.0, day[2]), (1, 2, 1.0, None), (1, 2, 2.0, None)]
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp_ntz")
    got = latest_ratings(table.unionByName(table))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 4.0, day[2]), (1, 2, 2.0, None)]
    assert sorted(map(tuple, latest_ratings(got.unionByName(table)).collect())) == sorted(map(tuple, got.collect()))
