"""Each job with reference SQL against DuckDB running that SQL on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from conftest import data_dir

from nnfactor.plans import matrix_jobs, model_jobs, training_jobs
from nnfactor.plans.reference_sql import REFERENCE_SQL

TABLES = ["lineitem", "orders", "ratings", "rating_lines", "purchase_events", "doc_terms", "saved_factors", "score_requests", "sweep_plans", "trial_log"]
JOBS = {
    name: getattr(matrix_jobs, name, None) or getattr(model_jobs, name, None) or getattr(training_jobs, name)
    for name in REFERENCE_SQL
}


def normal(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list | tuple):
        return tuple(normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(normal(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normal(x) for x in v.asDict().values())
    return v


def key(row):
    return tuple(str(x) for x in row)


@pytest.fixture(scope="module")
def con():
    folder = data_dir("sf0.01")
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return c


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, con, name):
    got_df = JOBS[name](spark, data_dir("sf0.01"))
    got = sorted((tuple(normal(v) for v in r) for r in got_df.collect()), key=key)
    rel = con.sql(REFERENCE_SQL[name])
    want = sorted((tuple(normal(v) for v in r) for r in rel.fetchall()), key=key)
    assert got_df.columns == list(rel.columns)
    assert len(got) == len(want)
    mismatches = [(a, b) for a, b in zip(got, want) if a != b]
    assert not mismatches[:3]
