"""Shared Spark session and data folders for the tests.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``. The session's checkpoint folder is a fresh temporary folder,
as on a cluster it would be the shared folder the cluster names.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="nnfactor-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("nnfactor-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny(spark):
    """The 2 × 4 test matrix with cell (1, 1) missing; its norm is exactly 4."""
    rows = [(0, 0, 2.0), (0, 1, 2.0), (0, 2, 2.0), (0, 3, 1.0), (1, 0, 1.0), (1, 2, 1.0), (1, 3, 1.0)]
    return spark.createDataFrame(rows, "user long, item long, rating double")


def factors(spark, rows):
    return spark.createDataFrame(rows, "id long, features array<double>")


def as_dict(df):
    return {r["id"]: list(r["features"]) for r in df.collect()}
