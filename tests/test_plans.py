"""Scale guards on physical plans: what the hot jobs shuffle, sort, broadcast and read."""

from __future__ import annotations

import re

import numpy as np
import pytest
from conftest import data_dir

from nnfactor.operators import factors as FX
from nnfactor.operators import layouts
from nnfactor.operators.ratings import prepare_cells
from nnfactor.plans import matrix_jobs, model_jobs
from nnfactor.plans.training import HalsTrainer, train_hals


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark):
    ratings, w, h, rank = model_jobs.rated_model(spark, data_dir("sf0.001"), "hals-r10-snap")
    return prepare_cells(ratings).cache(), w.cache(), h.cache(), rank


def test_half_step_is_hash_aggregated_and_broadcasts_the_fixed_side(model):
    cells, w, h, rank = model
    b = FX.gram_matrix(w, rank)
    plan = executed(FX.half_step(cells, h, w, b, by="item", other="user", sweeps=2, fixed_bytes=FX.factor_bytes(w.count(), rank), limit=10 << 20))
    assert "BroadcastHashJoin" in plan and "MapInArrow" in plan
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_half_step_without_room_to_broadcast_shuffles_instead(spark, model):
    cells, w, h, rank = model
    b = FX.gram_matrix(w, rank)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = FX.half_step(cells, h, w, b, by="item", other="user", sweeps=2, fixed_bytes=1 << 40, limit=10 << 20)
        plan = executed(out)
        # the join of the cells to the fixed side, keyed by user
        assert not re.search(r"BroadcastHashJoin \[user#", plan)
        assert re.search(r"(SortMergeJoin|ShuffledHashJoin) \[user#", plan)
        small = FX.half_step(cells, h, w, b, by="item", other="user", sweeps=2, fixed_bytes=FX.factor_bytes(w.count(), rank), limit=10 << 20)
        a = {r["id"]: r["features"] for r in out.collect()}
        c = {r["id"]: r["features"] for r in small.collect()}
        assert a.keys() == c.keys() and all(np.allclose(a[k], c[k]) for k in a)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_without_broadcasts_no_half_step_moves_the_cells(spark, monkeypatch):
    # made-up ratings: user 0 rated everything and holds a third of all cells, movie 3 is rated by everyone
    rng = np.random.default_rng(12)
    rows = [(u, i, float(rng.integers(1, 6))) for u in range(40) for i in range(200) if u == 0 or i == 3 or rng.random() < 0.04]
    cells = prepare_cells(spark.createDataFrame(rows, "user long, item long, rating double")).cache()
    plans, stored = [], HalsTrainer._store

    def store(self, df, side, round_no):
        plans.append(executed(df))
        return stored(self, df, side, round_no)

    usual = train_hals(spark, cells, rank=3, max_iter=2, inner_iters=3, seed=5)
    monkeypatch.setattr(HalsTrainer, "_store", store)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    kept = layouts.CellLayouts(cells)
    try:
        moved = train_hals(spark, kept, rank=3, max_iter=2, inner_iters=3, seed=5, limit=-1)
        assert [r["id"] for r in kept._kept["user"][1].collect()] == [0]
        for plan in plans[2:]:
            # Below the join, the cached cells are read where they lie; only the factor rows are shuffled.
            lines = plan.split("== Initial Plan ==")[0].splitlines()
            scan = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line)
            join = max(i for i, line in enumerate(lines[:scan]) if "Join" in line and "Broadcast" not in line)
            assert not any("Shuffle" in line or "Exchange" in line for line in lines[join:scan]), plan
        for a, b in ((usual.user_factors, moved.user_factors), (usual.item_factors, moved.item_factors)):
            x, y = ({r["id"]: r["features"] for r in df.collect()} for df in (a, b))
            assert x.keys() == y.keys() and all(np.allclose(x[k], y[k], rtol=1e-9, atol=1e-12) for k in x)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        kept.release()


def test_sums_count_the_bytes_of_string_ids(spark):
    rows = [(f"{'long' * 50}{i}", [1.0, 2.0]) for i in range(20)]
    table = FX.with_sums(spark.createDataFrame(rows, "id string, features array<double>").repartition(3), 2)
    sums = FX.total_sums(table, 2)
    assert sums.n == 20 and 20 * 200 < sums.id_bytes < 20 * 300
    assert sums.gram.tolist() == [[20.0, 40.0], [40.0, 80.0]] and sums.colsum.tolist() == [20.0, 40.0]
    assert FX.total_sums(table.where("false"), 2).n == 0


def test_scans_read_only_the_columns_they_need(spark):
    plan = executed(matrix_jobs.matrix_shape(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan or "struct<user_id:bigint,movie_id:bigint>" in plan
    assert "rated_at" not in plan


@pytest.mark.parametrize("name", ["score_pairs", "relative_error", "full_matrix_error", "factor_gram", "component_sums", "attach_factors"])
def test_model_jobs_have_no_pairwise_joins_or_sorted_aggregates(spark, name):
    plan = executed(getattr(model_jobs, name)(spark, data_dir("sf0.001")))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate"):
        assert op not in plan, op


def test_row_errors_need_no_grouping_by_pair_and_gradients_read_the_ratings_twice(spark):
    for job in (model_jobs.relative_error, model_jobs.residual_norm):
        assert "keys=[user" not in executed(job(spark, data_dir("sf0.001")))
    gradient = model_jobs.projected_gradient_norm(spark, data_dir("sf0.001"))
    assert len([f for f in gradient._jdf.queryExecution().sparkPlan().toString().splitlines() if "FileScan" in f and "ratings.parquet" in f]) <= 2


def test_lineage_stays_flat_over_many_rounds(spark, model):
    cells, _, _, _ = model
    res = train_hals(spark, cells, rank=2, max_iter=6, inner_iters=1, seed=3)
    plan = res.user_factors._jdf.queryExecution().optimizedPlan().toString()
    # the result reads one written table: no trace of the rounds behind it
    assert plan.count("Relation") == 1 and "Aggregate" not in plan and "Join" not in plan


def test_hot_user_with_a_third_of_the_rows(spark):
    # made-up ratings where user 0 holds a third of all rows, many of them repeats
    rng = np.random.default_rng(11)
    rows = [(int(u), int(i), float(rng.integers(1, 6))) for u in range(1, 61) for i in range(30) if rng.random() < 0.3]
    rows += [(0, int(i % 25), 3.0) for i in range(len(rows) // 2)]
    ratings = spark.createDataFrame(rows, "user long, item long, rating double")
    cells = prepare_cells(ratings).cache()
    res = train_hals(spark, cells, rank=3, max_iter=2, inner_iters=2, seed=2)
    import dense_hals as D

    users = sorted({r[0] for r in rows})
    items = sorted({r[1] for r in rows})
    ui, ii = {u: k for k, u in enumerate(users)}, {m: k for k, m in enumerate(items)}
    r = np.zeros((len(users), len(items)))
    for u, m, v in rows:
        r[ui[u], ii[m]] += v
    start = train_hals(spark, cells, rank=3, max_iter=0, inner_iters=1, seed=2)
    w0 = np.array([dict((x["id"], x["features"]) for x in start.user_factors.collect())[u] for u in users])
    h0 = np.array([dict((x["id"], x["features"]) for x in start.item_factors.collect())[m] for m in items])
    w, h = D.hals(r, w0, h0, rounds=2, sweeps=2)
    got = dict((x["id"], x["features"]) for x in res.user_factors.collect())
    assert np.allclose(np.array([got[u] for u in users]), w, rtol=1e-9, atol=1e-12)
