"""The distributed training against the dense NumPy statement, on the small data folder."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from conftest import data_dir

import dense_hals as D
from nnfactor.plans import model_jobs, training_jobs


@pytest.fixture(scope="module")
def dense():
    """Dense R over rated ids and the saved starts, from DuckDB."""
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    cells = con.execute(f"SELECT user_id, movie_id, sum(rating) FROM '{folder}/ratings.parquet' GROUP BY 1, 2").fetchall()
    users = sorted({c[0] for c in cells})
    items = sorted({c[1] for c in cells})
    ui, ii = {u: k for k, u in enumerate(users)}, {m: k for k, m in enumerate(items)}
    r = np.zeros((len(users), len(items)))
    for u, m, v in cells:
        r[ui[u], ii[m]] = v

    def model(model_id, rank):
        rows = con.execute(
            f"SELECT DISTINCT side, id, features FROM '{folder}/saved_factors.parquet' WHERE model_id = '{model_id}'"
        ).fetchall()
        w, h = np.zeros((len(users), rank)), np.zeros((len(items), rank))
        for side, i, f in rows:
            if side == "user" and i in ui:
                w[ui[i]] = f
            if side == "item" and i in ii:
                h[ii[i]] = f
        return w, h

    return {"r": r, "users": users, "items": items, "model": model, "folder": folder}


def matrix(df, ids, key="id"):
    rows = {r[key]: r["features"] for r in df.collect()}
    return np.array([rows[i] for i in ids])


def test_train_from_start_matches_dense(spark, dense):
    out = training_jobs.hals_train_from_start(spark, dense["folder"])
    w0, h0 = dense["model"]("hals-r4-init", 4)
    w, h = D.hals(dense["r"], w0, h0, rounds=5, sweeps=10)
    got_w = matrix(out.where("side = 'user'"), dense["users"])
    got_h = matrix(out.where("side = 'item'"), dense["items"])
    assert np.allclose(got_w, w, rtol=1e-9, atol=1e-12)
    assert np.allclose(got_h, h, rtol=1e-9, atol=1e-9)
    # every user component sums to one, or is all zero
    sums = got_w.sum(axis=0)
    assert np.all((np.abs(sums - 1) < 1e-9) | (sums == 0))


def test_item_and_user_half_steps_match_dense(spark, dense):
    w0, h0 = dense["model"]("hals-r10-snap", 10)
    r = dense["r"]
    h = D.half_step(h0, w0.T @ w0, r.T @ w0, 10)
    w = D.half_step(w0, h0.T @ h0, r @ h0, 10)
    got_h = matrix(training_jobs.hals_half_step(spark, dense["folder"]), dense["items"], "item")
    got_w = matrix(training_jobs.hals_user_half_step(spark, dense["folder"]), dense["users"], "user")
    assert np.allclose(got_h, h, rtol=1e-9, atol=1e-9)
    assert np.allclose(got_w, w, rtol=1e-9, atol=1e-9)


def test_projected_gradient_matches_dense(spark, dense):
    w, h = dense["model"]("hals-r10-snap", 10)
    r = dense["r"]
    got = {row["side"]: row["value"] for row in model_jobs.projected_gradient_norm(spark, dense["folder"]).collect()}
    assert got["item"] == pytest.approx(D.projected_gradient(h, w.T @ w, r.T @ w), rel=1e-9)
    assert got["user"] == pytest.approx(D.projected_gradient(w, h.T @ h, r @ h), rel=1e-9)


def test_error_per_round_matches_dense_and_full_error_never_rises(spark, dense):
    folder = dense["folder"]
    con = duckdb.connect()
    rows = con.execute(f"SELECT user_id, movie_id, rating FROM '{folder}/ratings.parquet'").fetchall()
    ui = {u: k for k, u in enumerate(dense["users"])}
    ii = {m: k for k, m in enumerate(dense["items"])}
    norm = np.sqrt(sum(v * v for _, _, v in rows))
    expected = {}

    def trace(k, w, h):
        p = w @ h.T
        resid = np.sqrt(sum((v - p[ui[u], ii[m]]) ** 2 for u, m, v in rows))
        expected[k] = (resid / norm, np.linalg.norm(dense["r"] - p))

    w0, h0 = dense["model"]("hals-r4-init", 4)
    D.hals(dense["r"], w0, h0, rounds=8, sweeps=5, trace=trace)
    got = {r["round"]: (r["relative_error"], r["full_error"]) for r in training_jobs.error_per_round(spark, folder).collect()}
    assert sorted(got) == list(range(9))
    for k in range(9):
        assert got[k][0] == pytest.approx(expected[k][0], rel=1e-7)
        assert got[k][1] == pytest.approx(expected[k][1], rel=1e-7)
    fulls = [got[k][1] for k in range(9)]
    assert all(b <= a * (1 + 1e-9) for a, b in zip(fulls, fulls[1:]))


def test_until_converged_stops_at_the_first_round_below_the_ratio(spark, dense):
    w0, h0 = dense["model"]("hals-r4-init", 4)
    r = dense["r"]

    def p(w, h):
        return np.hypot(D.projected_gradient(w, h.T @ h, r @ h), D.projected_gradient(h, w.T @ w, r.T @ w))

    p0, stop = p(w0, h0), None
    w, h = w0, h0
    for k in range(1, 51):
        w, h = D.hals(r, w, h, rounds=1, sweeps=10)
        if p(w, h) <= 1e-3 * p0:
            stop = k
            break
    out = training_jobs.hals_until_converged(spark, dense["folder"])
    rounds = {row["rounds"] for row in out.collect()}
    assert rounds == {stop or 50}
    assert np.allclose(matrix(out.where("side = 'user'"), dense["users"]), w, rtol=1e-7, atol=1e-9)
