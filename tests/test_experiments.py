"""Experiment jobs: which fits run, with which seeds and counts, and what is logged."""

from __future__ import annotations

import pytest

RATINGS = [(u, i, float((u * i) % 5 + 1)) for u in range(6) for i in range(5)]


@pytest.fixture()
def folder(spark, tmp_path):
    rows = [(u, i, r, None) for u, i, r in RATINGS]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp").write.parquet(f"{tmp_path}/ratings.parquet")
    plans = [(1, "ratings", "HALS", 2, 2, 1, 4, 2, 2, 3, 50, "a.log"), (2, "ratings", "ALS", 2, 2, 1, 2, 1, 1, None, 60, "b.log")]
    schema = "plan_id int, dataset string, algorithm string, rank int, partitions int, min_iter int, max_iter int, step_by int, mc int, inner_iters int, seed long, log_name string"
    spark.createDataFrame(plans, schema).coalesce(1).write.parquet(f"{tmp_path}/sweep_plans.parquet")
    return str(tmp_path)


def test_both_errors_equal_the_dense_ones(spark):
    import numpy as np
    from nnfactor.operators.metrics import both_errors
    from nnfactor.operators.ratings import prepare_cells

    w, h = np.array([[1.0, 0.5], [0.0, 2.0]]), np.array([[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]])
    rows = [(0, 0, 1.0), (0, 0, 2.0), (0, 1, 1.0), (1, 2, 4.0)]
    tables = [spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(m)], "id long, features array<double>") for m in (w, h)]
    got = both_errors(prepare_cells(spark.createDataFrame(rows, "user long, item long, rating double")), *tables, rank=2)
    dense, p = np.zeros((2, 3)), w @ h.T
    for u, i, r in rows:
        dense[u, i] += r
    want = np.sqrt(sum((r - p[u, i]) ** 2 for u, i, r in rows) / sum(r * r for *_, r in rows)), np.linalg.norm(dense - p) / np.linalg.norm(dense)
    assert got == pytest.approx(want)
