"""Exact values of every HALS step on the 2 × 4 test matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import as_dict, factors

from nnfactor.operators import factors as FX
from nnfactor.operators import metrics as MX
from nnfactor.operators.kernels import sweep
from nnfactor.operators.ratings import prepare_cells
from nnfactor.plans.training import train_hals

W0 = [(0, [1.0, 1.0]), (1, [1.0, 0.0])]
H0 = [(i, [1.0, 1.0]) for i in range(4)]


def close(a, b, tol=1e-9):
    return np.allclose(np.asarray(a, dtype=float), np.asarray(b, dtype=float), atol=tol, rtol=0)


def test_start_error_gram_and_cross_product(spark, tiny):
    cells = prepare_cells(tiny)
    w, h = factors(spark, W0), factors(spark, H0)
    assert MX.relative_error(cells, w, h) == pytest.approx(0.25)
    assert close(FX.gram_matrix(w, 2), [[2, 1], [1, 1]])
    c = {r["id"]: list(r["c"]) for r in FX.cross_product(tiny, w, by="item", other="user", rank=2).collect()}
    assert close([c[i] for i in range(4)], [[3, 2], [2, 2], [3, 2], [2, 1]])


def test_item_half_step_is_sequential(spark, tiny):
    cells = prepare_cells(tiny)
    w, h = factors(spark, W0), factors(spark, H0)
    out = as_dict(FX.half_step(cells, h, w, FX.gram_matrix(w, 2), by="item", other="user", sweeps=1))
    # item 1 shows the in-place update: a simultaneous one would give [0.5, 1]
    assert close([out[i] for i in range(4)], [[1, 1], [0.5, 1.5], [1, 1], [0.5, 0.5]])


def test_projected_gradient_before_and_after(spark, tiny):
    cells = prepare_cells(tiny)
    w, h = factors(spark, W0), factors(spark, H0)
    before = MX.projected_gradient_norm(cells, h, w, by="item", other="user", rank=2).first()["value"]
    assert before == pytest.approx(math.sqrt(3))
    h1 = FX.half_step(cells, h, w, FX.gram_matrix(w, 2), by="item", other="user", sweeps=1)
    after = MX.projected_gradient_norm(cells, h1, w, by="item", other="user", rank=2).first()["value"]
    assert after == pytest.approx(math.sqrt(0.5))


def test_normalize_preserves_predictions(spark):
    w = factors(spark, [(0, [3.0, 4.0]), (1, [3.0, 0.0])])
    h = factors(spark, [(0, [1 / 3, 1 / 4]), (1, [1 / 6, 3 / 8]), (2, [1 / 3, 1 / 4]), (3, [1 / 6, 1 / 8])])
    wn, hn = FX.normalize(w, h, 2)
    wd, hd = as_dict(wn), as_dict(hn)
    assert close(np.sum([wd[0], wd[1]], axis=0), [1, 1])
    for u in range(2):
        for i in range(4):
            assert np.dot(wd[u], hd[i]) == pytest.approx(np.dot(as_dict(w)[u], as_dict(h)[i]))


def test_one_round(spark, tiny):
    cells = prepare_cells(tiny).cache()
    res = train_hals(spark, cells, rank=2, max_iter=1, inner_iters=1, start=(factors(spark, W0), factors(spark, H0)))
    w, h = as_dict(res.user_factors), as_dict(res.item_factors)
    assert close([w[0], w[1]], [[0.5, 1], [0.5, 0]])
    assert close([h[i] for i in range(4)], [[2, 1], [1, 1.5], [2, 1], [1, 0.5]])
    err = MX.relative_error_table(cells, res.user_factors, res.item_factors).first()
    assert err["residual_norm"] == pytest.approx(0.5)
    assert err["relative_error"] == pytest.approx(0.125)
    assert err["rating_norm"] == pytest.approx(4.0)


def test_rank_one_converges_to_leading_singular_pair(spark, tiny):
    cells = prepare_cells(tiny).cache()
    start = (factors(spark, [(0, [1.0]), (1, [1.0])]), factors(spark, [(i, [1.0]) for i in range(4)]))
    res = train_hals(spark, cells, rank=1, max_iter=50, inner_iters=1, start=start)
    w, h = as_dict(res.user_factors), as_dict(res.item_factors)
    assert close([w[0][0], w[1][0]], [0.707107, 0.292893], 1e-6)
    assert close([h[i][0] for i in range(4)], [2.914214, 2.414214, 2.914214, 1.707107], 1e-6)
    assert MX.relative_error(cells, res.user_factors, res.item_factors) == pytest.approx(0.163732, abs=1e-6)
    full = MX.full_error_table(cells, res.user_factors, res.item_factors, 1).first()
    assert full["relative_full_error"] == pytest.approx(0.240953, abs=1e-6)


def test_rank_two_reconstructs_and_predicts_zero_for_the_missing_cell(spark, tiny):
    cells = prepare_cells(tiny).cache()
    res = train_hals(spark, cells, rank=2, max_iter=10, inner_iters=10, start=(factors(spark, W0), factors(spark, H0)))
    w, h = as_dict(res.user_factors), as_dict(res.item_factors)
    assert np.dot(w[1], h[1]) == pytest.approx(0.0, abs=1e-6)
    assert MX.relative_error(cells, res.user_factors, res.item_factors) == pytest.approx(0.0, abs=1e-6)


def test_clamp():
    x = np.array([[1.0, 3.0]])
    out = sweep(x, np.array([[2.0, 2.0]]), np.array([[2.0, 1.0], [1.0, 1.0]]), 1)
    assert close(out, [[0, 2]])


def test_zero_diagonal_leaves_component_alone():
    x = np.array([[0.5, 0.7]])
    out = sweep(x.copy(), np.array([[1.0, 1.0]]), np.array([[0.0, 0.0], [0.0, 1.0]]), 3)
    assert out[0, 0] == 0.5 and np.isfinite(out).all()


def test_duplicate_pairs_add_up_in_training_but_not_in_the_norm(spark):
    rows = spark.createDataFrame([(0, 0, 1.0), (0, 0, 2.0)], "user long, item long, rating double")
    cells = prepare_cells(rows).cache()
    assert cells.first()["rating"] == 3.0
    start = (factors(spark, [(0, [1.0])]), factors(spark, [(0, [1.0])]))
    res = train_hals(spark, cells, rank=1, max_iter=3, inner_iters=1, start=start)
    assert np.dot(as_dict(res.user_factors)[0], as_dict(res.item_factors)[0]) == pytest.approx(3.0)
    err = MX.relative_error_table(cells, res.user_factors, res.item_factors).first()
    assert err["rating_norm"] == pytest.approx(math.sqrt(5))
    # both rows are scored against the summed prediction 3: residuals 2 and 1
    assert err["residual_norm"] == pytest.approx(math.sqrt(5))


def test_negative_ratings_keep_factors_non_negative(spark):
    rows = spark.createDataFrame([(0, 0, -2.0), (0, 1, 3.0), (1, 0, 1.0)], "user long, item long, rating double")
    cells = prepare_cells(rows).cache()
    res = train_hals(spark, cells, rank=2, max_iter=3, inner_iters=2, seed=4)
    for f in list(as_dict(res.user_factors).values()) + list(as_dict(res.item_factors).values()):
        assert min(f) >= 0 and all(np.isfinite(f))


def test_all_zero_initial_component_gives_no_nan(spark, tiny):
    cells = prepare_cells(tiny).cache()
    start = (factors(spark, [(0, [1.0, 0.0]), (1, [1.0, 0.0])]), factors(spark, [(i, [1.0, 0.0]) for i in range(4)]))
    res = train_hals(spark, cells, rank=2, max_iter=2, inner_iters=2, start=start)
    for f in list(as_dict(res.user_factors).values()) + list(as_dict(res.item_factors).values()):
        assert all(np.isfinite(f))


def test_single_user_keeps_predictions_through_normalization(spark):
    rows = spark.createDataFrame([(7, 0, 2.0), (7, 1, 4.0)], "user long, item long, rating double")
    cells = prepare_cells(rows).cache()
    res = train_hals(spark, cells, rank=1, max_iter=5, inner_iters=3, seed=1)
    w, h = as_dict(res.user_factors), as_dict(res.item_factors)
    assert w[7][0] == pytest.approx(1.0)
    assert [w[7][0] * h[i][0] for i in range(2)] == pytest.approx([2.0, 4.0])


def test_all_zero_ratings_give_null_relative_error(spark):
    rows = spark.createDataFrame([(0, 0, 0.0), (1, 1, 0.0)], "user long, item long, rating double")
    cells = prepare_cells(rows).cache()
    res = train_hals(spark, cells, rank=1, max_iter=1, inner_iters=1, seed=0)
    assert MX.relative_error(cells, res.user_factors, res.item_factors) is None


def test_missing_factor_row_fails_the_residual(spark, tiny):
    cells = prepare_cells(tiny)
    w = factors(spark, [(0, [1.0, 1.0])])
    with pytest.raises(Exception, match="without a factor row"):
        MX.relative_error(cells, w, factors(spark, H0))
