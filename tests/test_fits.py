"""Fits from random starts and saved snapshots against the dense NumPy statement; sweep and ALS properties."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from conftest import data_dir

import dense_hals as D
from nnfactor.operators import factors as FX
from nnfactor.operators.ratings import prepare_cells
from nnfactor.plans import matrix_jobs, model_jobs, training_jobs
from nnfactor.plans.training import train_hals
from nnfactor.sources import matrices as M


def dense(rows):
    """Dense R (repeated pairs summed) with its row and column ids, from (user, item, rating) tuples."""
    users = sorted({r[0] for r in rows})
    items = sorted({r[1] for r in rows})
    ui, ii = {u: k for k, u in enumerate(users)}, {m: k for k, m in enumerate(items)}
    r = np.zeros((len(users), len(items)))
    for u, m, v in rows:
        r[ui[u], ii[m]] += v
    return r, users, items


def side(df, name, ids, id_col="id"):
    got = {r[id_col]: r["features"] for r in df.where(f"side = '{name}'").collect()}
    return np.array([got[i] for i in ids])


def start_of(spark, cells, rank, seed):
    s = train_hals(spark, cells, rank=rank, max_iter=0, inner_iters=1, seed=seed)
    return {r["id"]: r["features"] for r in s.user_factors.collect()}, {r["id"]: r["features"] for r in s.item_factors.collect()}


def check_random_fit(spark, triplets, out, rank, rounds, sweeps, seed, sides=("user", "item"), id_cols=("id", "id")):
    rows = [tuple(r) for r in triplets.collect()]
    r, users, items = dense(rows)
    w0, h0 = start_of(spark, prepare_cells(triplets).cache(), rank, seed)
    w, h = D.hals(r, np.array([w0[u] for u in users]), np.array([h0[m] for m in items]), rounds, sweeps)
    assert np.allclose(side(out, sides[0], users, id_cols[0]), w, rtol=1e-8, atol=1e-12)
    assert np.allclose(side(out, sides[1], items, id_cols[1]), h, rtol=1e-8, atol=1e-9)


def test_hals_fit_matches_dense(spark):
    folder = data_dir("sf0.001")
    triplets = M.explicit_ratings(M.read_table(spark, folder, "ratings"))
    check_random_fit(spark, triplets, training_jobs.hals_fit(spark, folder), 10, 10, 10, 0)


def test_hals_fit_implicit_matches_dense(spark):
    folder = data_dir("sf0.001")
    triplets = M.implicit_ratings(M.read_table(spark, folder, "purchase_events")).select("user", "item", "rating")
    check_random_fit(spark, triplets, training_jobs.hals_fit_implicit(spark, folder), 10, 10, 10, 0)


def test_hals_fit_doc_terms_matches_dense_with_string_ids(spark):
    folder = data_dir("sf0.001")
    triplets = M.doc_term_matrix(M.read_table(spark, folder, "doc_terms"))
    out = training_jobs.hals_fit_doc_terms(spark, folder)
    assert out.where("side = 'term'").select("term").distinct().count() == triplets.select("item").distinct().count()
    check_random_fit(spark, triplets, out, 10, 10, 10, 0, sides=("doc", "term"), id_cols=("doc_id", "term"))


def test_hals_resume_matches_dense(spark):
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    rows = con.execute(f"SELECT user_id, movie_id, rating FROM '{folder}/ratings.parquet'").fetchall()
    r, users, items = dense(rows)
    saved = con.execute(f"SELECT DISTINCT side, id, features FROM '{folder}/saved_factors.parquet' WHERE model_id = 'hals-r10-snap'").fetchall()
    wmap = {i: f for s, i, f in saved if s == "user"}
    hmap = {i: f for s, i, f in saved if s == "item"}
    w0 = np.array([wmap.get(u, [0.0] * 10) for u in users])
    h0 = np.array([hmap.get(m, [0.0] * 10) for m in items])
    w, h = D.hals(r, w0, h0, rounds=6, sweeps=10)
    out = training_jobs.hals_resume(spark, folder)
    assert np.allclose(side(out, "user", users), w, rtol=1e-8, atol=1e-12)
    assert np.allclose(side(out, "item", items), h, rtol=1e-8, atol=1e-9)


def test_resuming_goes_on_only_from_a_stopped_run_of_the_same_ratings(spark, tmp_path, monkeypatch):
    # a made-up model of two users and two movies, four rounds old
    rows = [(side, i, [float(i + j % 3) for j in range(10)]) for side in ("user", "item") for i in (1, 2)]
    saved = spark.createDataFrame(rows, "side string, id long, features array<double>")
    saved.selectExpr("'hals-r10-snap' AS model_id", "side", "id", "10 AS rank", "4 AS rounds_done", "features").write.parquet(str(tmp_path / "saved_factors.parquet"))
    trained = []

    def counted(*args, **options):
        result = train_hals(*args, **options, on_round=lambda r, w, h: trained.append(r))
        return result

    monkeypatch.setattr(training_jobs, "train_hals", counted)
    for ratings in ([(1, 1, 3.0), (2, 2, 1.0)], [(1, 1, 3.0), (2, 2, 5.0)]):
        spark.createDataFrame(ratings, "user_id long, movie_id long, rating double").write.mode("overwrite").parquet(str(tmp_path / "ratings.parquet"))
        for _ in range(2):  # the second call follows a finished run and trains anew
            training_jobs.hals_resume(spark, str(tmp_path), target_rounds=5, sweeps=1)
            assert trained == [4, 5]
            trained.clear()
    monkeypatch.setattr(training_jobs, "write_text_whole", lambda *args: None)  # as if stopped before the end
    training_jobs.hals_resume(spark, str(tmp_path), target_rounds=5, sweeps=2)
    trained.clear()
    training_jobs.hals_resume(spark, str(tmp_path), target_rounds=5, sweeps=2)
    assert trained == [5]


def test_approx_shape_is_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = matrix_jobs.matrix_shape(spark, folder).first()
    approx = matrix_jobs.approx_matrix_shape(spark, folder).first()
    assert approx["ratings"] == exact["ratings"]
    for k in ("users", "items"):
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k]
        assert 0 < approx[k] <= approx["ratings"]


def test_als_fit_covers_every_rated_id_with_non_negative_factors(spark):
    folder = data_dir("sf0.001")
    out = training_jobs.als_fit(spark, folder).collect()
    shape = matrix_jobs.matrix_shape(spark, folder).first()
    assert sum(r["side"] == "user" for r in out) == shape["users"]
    assert sum(r["side"] == "item" for r in out) == shape["items"]
    assert all(len(r["features"]) == 10 and min(r["features"]) >= 0 for r in out)
    cells = prepare_cells(M.explicit_ratings(M.read_table(spark, folder, "ratings")))
    assert model_jobs.relative_error(spark, folder).first()["rating_norm"] == pytest.approx(
        cells.agg({"sumsq": "sum"}).first()[0] ** 0.5
    )


def test_strongest_ids_rank_by_share_with_ties_to_the_smaller_id(spark):
    rows = [("b", [1.0, 0.0, 0.0]), ("a", [1.0, 3.0, 0.0]), ("", [2.0, 0.0, 0.0]), ("B", [0.0, 1.0, 0.0])]
    found = FX.strongest_ids(spark.createDataFrame(rows, "id string, features array<double>"), 2)
    assert sorted(map(tuple, found.collect())) == [(0, 1, "", 0.5), (0, 2, "a", 0.25), (1, 1, "a", 0.75), (1, 2, "B", 0.25)]


def test_topic_terms_have_falling_shares_of_distinct_terms(spark):
    rows = sorted(map(tuple, training_jobs.topic_terms(spark, data_dir("sf0.001")).collect()))
    assert rows
    for topic in {r[0] for r in rows}:
        _, positions, terms, shares = zip(*[r for r in rows if r[0] == topic], strict=True)
        assert list(positions) == list(range(1, len(terms) + 1)) and len(set(terms)) == len(terms) <= 10
        assert list(shares) == sorted(shares, reverse=True) and 0 < sum(shares) <= 1 + 1e-9
