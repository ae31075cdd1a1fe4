"""Ranked lists, folded-in users and the purchase test against brute force."""

from __future__ import annotations

import itertools

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir, factors

from nnfactor.operators import recommend as R
from nnfactor.operators.kernels import make_ranking_kernel
from nnfactor.plans import recommend_jobs
from nnfactor.plans.estimator import HALSModel


def ranked(w, h, seen, k):
    out = []
    for u, x in w.items():
        left = sorted((-round(float(np.dot(x, y)), 12), i) for i, y in h.items() if (u, i) not in seen)
        out += [(u, n + 1, i) for n, (_, i) in enumerate(left[:k])]
    return sorted(out)


def test_top_items_equal_brute_force_across_blocks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(R, "USERS", 4)
    monkeypatch.setattr(R, "ITEMS", 5)
    rng = np.random.default_rng(3)
    w = {int(i): rng.integers(0, 3, 3).astype(float).tolist() for i in rng.permutation(30)}
    h = {int(i) * 7: rng.integers(0, 2, 3).astype(float).tolist() for i in rng.permutation(23)}
    seen = [(u, i) for u in w for i in h if u == 5 or (u == 6 and i > 14) or rng.random() < 0.2] * 2 + [(99, 0), (0, 99)]
    table = spark.createDataFrame(seen, "user long, item long")
    for k in (1, 4, 40):
        got = R.top_items(factors(spark, list(w.items())), factors(spark, list(h.items())), table, k).collect()
        assert sorted((r["user"], r["position"], r["item"]) for r in got) == ranked(w, h, set(seen), k)
        assert all(r["score"] == pytest.approx(np.dot(w[r["user"]], h[r["item"]])) for r in got)
    none = factors(spark, [(1, [1.0])]).where("false")
    assert R.top_items(none, none, table, 3).count() == 0


def test_only_finished_lists_leave_the_tasks(spark):
    rows = factors(spark, [(i, [float(i), 1.0]) for i in range(20)])
    found = R.top_items(rows, rows, spark.createDataFrame([(1, 1)], "user long, item long"), 3)
    plan = found._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "Window" not in plan


def test_items_pass_by_without_being_held():
    rng = np.random.default_rng(5)
    held, before = [], pa.total_allocated_bytes()

    def rows(ids, x, is_item):
        n = len(ids)
        features = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1]), pa.int32()), pa.array(x.ravel()))
        columns = [pa.array(np.zeros(n, np.int32)), pa.array([is_item] * n), pa.array(ids), features, pa.nulls(n, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, names=["part", "is_item", "id", "features", "seen"])

    def batches():
        yield rows(np.arange(50), rng.random((50, 10)), False)
        for k in range(40):
            yield rows(np.arange(5000) + 5000 * k, rng.random((5000, 10)), True)
            held.append(pa.total_allocated_bytes() - before)

    assert sum(batch.num_rows for batch in make_ranking_kernel(4, 12, 1024)(batches())) == 200
    assert max(held) < 4 * held[0]


def test_top_k_per_user_on_the_tables(spark):
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    saved = con.execute(f"SELECT side, id, features FROM '{folder}/saved_factors.parquet' WHERE model_id = 'hals-r10-final'").fetchall()
    w, h = ({i: f for s, i, f in saved if s == side} for side in ("user", "item"))
    seen = set(con.execute(f"SELECT user_id, movie_id FROM '{folder}/ratings.parquet'").fetchall())
    got = recommend_jobs.top_k_per_user(spark, folder).collect()
    assert sorted((r["user"], r["position"], r["item"]) for r in got) == ranked(w, h, seen, 10)


def test_similar_movies_are_mutual_and_never_themselves(spark):
    rows = [(1, [1.0, 0.0]), (2, [5.0, 0.0]), (3, [1.0, 1.0]), (4, [0.0, 0.0]), (5, [0.0, 2.0])]
    got = [tuple(r) for r in R.similar_items(factors(spark, rows), 2).collect()]
    half = pytest.approx(0.5**0.5)
    assert sorted(got) == [(1, 1, 2, 1.0), (1, 2, 3, half), (2, 1, 1, 1.0), (2, 2, 3, half), (3, 1, 1, half), (3, 2, 2, half), (5, 1, 3, half), (5, 2, 1, 0.0)]


def test_nonnegative_solutions_beat_every_choice_of_free_components():
    rng = np.random.default_rng(4)
    h = rng.random((40, 5))
    b, c = h.T @ h, np.vstack([rng.normal(0, 10, (60, 5)), np.zeros((1, 5)), -np.ones((1, 5))])
    got = R.nonnegative_solutions(c, b)
    assert (got >= 0).all()
    for x, goal in zip(got, c, strict=True):
        best = 0.0
        for free in itertools.chain.from_iterable(itertools.combinations(range(5), n) for n in range(1, 6)):
            at = np.ix_(free, free)
            y = np.zeros(5)
            y[list(free)] = np.linalg.solve(b[at], goal[list(free)])
            if (y >= 0).all():
                best = min(best, y @ b @ y / 2 - goal @ y)
        assert x @ b @ x / 2 - goal @ x == pytest.approx(best, rel=1e-9, abs=1e-9)


def test_new_users_join_the_saved_model(spark, tmp_path):
    folder, path = data_dir("sf0.001"), str(tmp_path / "model")
    got = {r["user"]: np.array(r["features"]) for r in recommend_jobs.fold_in_new_users(spark, folder, path).collect()}
    con = duckdb.connect()
    saved = con.execute(f"SELECT side, id, features FROM '{folder}/saved_factors.parquet' WHERE model_id = 'hals-r10-snap'").fetchall()
    w, h = ({i: f for s, i, f in saved if s == side} for side in ("user", "item"))
    rows = con.execute(f"SELECT user_id, movie_id, sum(rating) FROM '{folder}/ratings.parquet' GROUP BY ALL").fetchall()
    assert set(got) == {u for u, _, _ in rows} - set(w)
    b, at = np.array(list(h.values())), {i: n for n, i in enumerate(h)}
    for user, x in got.items():
        r = np.zeros(len(h))
        for u, m, v in rows:
            if u == user and m in at:
                r[at[m]] += v
        pull = b.T @ (r - b @ x)  # no component can grow or shrink to a better fit
        assert (x >= 0).all() and (pull <= 1e-8).all() and np.allclose(pull[x > 0], 0, atol=1e-8)
    users = {r["id"]: r["features"] for r in HALSModel.load(path).userFactors.collect()}
    assert len(users) == len(w) + len(got) and all(users[i] == f for i, f in w.items())


def test_backtest_counts_first_purchases_only(spark, tmp_path):
    # made-up purchases of three customers; product 9 is new after the split
    old, new = "2017-05-01", "2018-02-01"
    events = [(1, 1, 1, old), (2, 1, 2, old), (3, 2, 1, old), (4, 3, 3, old), (4, 3, 3, old), (5, 2, 2, new), (6, 2, 1, new), (7, 2, 9, new), (8, 4, 1, new), (9, 3, 1, new)]
    rows = ", ".join(f"({e}, {c}, {p}, TIMESTAMP '{t}', TIMESTAMP '{t}')" for e, c, p, t in events)
    spark.sql(f"SELECT * FROM VALUES {rows} AS t(event_id, customer_id, product_id, event_time, arrived_at)").write.parquet(str(tmp_path / "purchase_events.parquet"))
    rows = recommend_jobs.backtest_purchases(spark, str(tmp_path), ranks=(1, 2)).collect()
    assert [tuple(r)[:4] for r in rows] == [(1, 2, 3, 2), (2, 2, 3, 2)]
    assert all(r["hals_hits"] == 2 for r in rows)  # with three products, lists hold all that is left
