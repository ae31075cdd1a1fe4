"""Raw ratings lines, checked casts and trial logs on small made-up inputs."""

from __future__ import annotations

import os

import pytest

from nnfactor.operators.ratings import validate_ratings

# Made-up CSV lines covering each layout and each failure.
LINES = [
    ("a.csv", 1, "userId,movieId,rating,timestamp"),
    ("a.csv", 2, "1,31,2.5,1260759144"),
    ("a.csv", 3, "1.9,-2.9,3"),
    ("a.csv", 4, "16777217,5,1"),
    ("a.csv", 5, " 7 , 8 , 4.5e0 \r"),
    ("a.csv", 6, "   "),
    ("a.csv", 7, "userId,movieId,rating"),
    ("b.csv", 1, "userId,movieId,rating"),
    ("b.csv", 2, "7,,1"),
    ("b.csv", 3, "x,1,1"),
    ("b.csv", 4, "8,9"),
    ("b.csv", 5, "3e9,1,1"),
    ("b.csv", 6, "1,2,NaN"),
    ("b.csv", 7, "1,2,-Infinity"),
    ("b.csv", 8, "2147483647.9,1,1"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "source string, line_no bigint, line string")


def test_estimator_input_checks(spark):
    ok = spark.createDataFrame([(3.0, 1, 2.0), (4.0, 2, -1.0)], "u double, i int, r double")
    assert sorted(tuple(r) for r in validate_ratings(ok, "u", "i", "r").collect()) == [(3, 1, 2.0), (4, 2, -1.0)]
    for value, problem in ((1.5, "fractional"), (3e9, "32-bit"), (float("nan"), "NaN"), (None, "null")):
        bad = spark.createDataFrame([(value, 1, 1.0)], "u double, i int, r double")
        with pytest.raises(Exception, match=f"column 'u': .*{problem}"):
            validate_ratings(bad, "u", "i", "r").collect()
    with pytest.raises(Exception, match="column 'r': null rating"):
        validate_ratings(spark.createDataFrame([(1, 1, None)], "u int, i int, r double"), "u", "i", "r").collect()
    with pytest.raises(ValueError, match="must be numeric"):
        validate_ratings(spark.createDataFrame([("x", 1, 1.0)], "u string, i int, r double"), "u", "i", "r")
    with pytest.raises(ValueError, match="no rows"):
        validate_ratings(ok.where("false"), "u", "i", "r")
    with pytest.raises(ValueError, match="already exists"):
        validate_ratings(ok.withColumnRenamed("r", "prediction"), "u", "i", "prediction")
    implicit = validate_ratings(ok, "u", "i", "")
    assert {r["rating"] for r in implicit.collect()} == {1.0}
