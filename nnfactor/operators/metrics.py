"""Scoring and error measures of a factorization.

The reported quality figure is the relative error over the input rows,
``‖r − dot(W[u], H[i])‖ / ‖r‖`` with repeated rows counted separately. The
training objective is different: it runs over the whole users × items
matrix with missing cells as zeros. It is computed without ever forming the
dense product, from the cells and the two ``rank × rank`` Gram matrices:

    Σ_all (R − P)² = Σ_cells (R − P)² + Σ_all P² − Σ_cells P²
    Σ_all P²       = sum(WᵀW ∘ HᵀH)
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nnfactor.functions.arrays import dot, literal_vector
from nnfactor.operators.factors import cross_product, fits_broadcast, gram_matrix, maybe_broadcast


def predict(
    pairs: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user_col: str = "user",
    item_col: str = "item",
    prediction_col: str = "prediction",
    user_bytes: int | None = None,
    item_bytes: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Append ``dot(W[user], H[item])``; NaN when an id is null or has no factor row.

    With their sizes in bytes, factor tables up to ``limit`` are broadcast. They are joined
    last, so that no pair is shuffled with a factor row if one side fits.
    """
    w = maybe_broadcast(user_factors.select(F.col("id").alias("_wid"), F.col("features").alias("_w")), user_bytes, limit)
    h = maybe_broadcast(item_factors.select(F.col("id").alias("_hid"), F.col("features").alias("_h")), item_bytes, limit)
    joins = [(w, pairs[user_col] == w["_wid"]), (h, pairs[item_col] == h["_hid"])]
    if fits_broadcast(user_bytes, limit):
        joins.reverse()
    out = pairs
    for factors, same_id in joins:
        out = out.join(factors, same_id, "left")
    score = F.when(F.col("_w").isNull() | F.col("_h").isNull(), F.lit(float("nan"))).otherwise(dot(F.col("_w"), F.col("_h")))
    return out.select(*[pairs[c] for c in pairs.columns], score.alias(prediction_col))


def _cell_terms(cells: DataFrame, user_factors: DataFrame, item_factors: DataFrame, user_bytes=None, item_bytes=None, limit=None):
    """Cells joined to both factor tables, with the prediction ``_p`` (null when a row is missing)."""
    w = maybe_broadcast(user_factors.selectExpr("id AS user", "features AS _w"), user_bytes, limit)
    h = maybe_broadcast(item_factors.selectExpr("id AS item", "features AS _h"), item_bytes, limit)
    j = cells.join(w, "user", "left").join(h, "item", "left")
    return j.selectExpr("rating", "n_rows", "sumsq", "aggregate(zip_with(_w, _h, (a, b) -> a * b), 0D, (s, v) -> s + v) AS _p")


# Σ over a cell's input rows of (r − p)², as the spread of the rows around
# their mean plus the squared miss of the mean; exact when a cell holds one row.
_ROW_RESIDUAL_SQ = (
    "CASE WHEN n_rows = 1 THEN (rating - _p) * (rating - _p) "
    "ELSE greatest(0D, sumsq - rating * rating / n_rows) + n_rows * (rating / n_rows - _p) * (rating / n_rows - _p) END"
)

_ERROR_SUMS = (
    "named_struct("
    "'norm_sq', coalesce(sum(sumsq), 0D), "
    f"'row_residual_sq', coalesce(sum({_ROW_RESIDUAL_SQ}), 0D), "
    "'cell_residual_sq', coalesce(sum((rating - _p) * (rating - _p)), 0D), "
    "'cell_pred_sq', coalesce(sum(_p * _p), 0D), "
    "'cell_norm_sq', coalesce(sum(rating * rating), 0D), "
    "'missing', sum(CASE WHEN _p IS NULL THEN 1 ELSE 0 END)) AS s"
)

_SUM_NAMES = ("norm_sq", "row_residual_sq", "cell_residual_sq", "cell_pred_sq", "cell_norm_sq")


def error_sums(cells: DataFrame, user_factors: DataFrame, item_factors: DataFrame, fail_on_missing: bool = True, **sizes) -> DataFrame:
    """One row of sums over prepared cells: rating norm², input-row residual², cell residual², cell prediction².

    ``cells`` carries ``(user, item, rating, n_rows, sumsq)`` as built by
    ``prepare_cells``. With ``fail_on_missing`` the result raises when a rated
    id has no factor row. ``sizes`` may give ``user_bytes``, ``item_bytes``
    and ``limit``, which allow broadcasts.
    """
    agg = _cell_terms(cells, user_factors, item_factors, **sizes).agg(F.expr(_ERROR_SUMS))
    if fail_on_missing:
        # every output depends on the check, so no projection can prune it away
        fail = "raise_error(concat('rated ids without a factor row in ', CAST(s.missing AS string), ' cells'))"
        return agg.selectExpr(*[f"CASE WHEN s.missing > 0 THEN {fail} ELSE s.{c} END AS {c}" for c in _SUM_NAMES], "s.missing AS missing")
    return agg.selectExpr(*[f"s.{c} AS {c}" for c in _SUM_NAMES], "s.missing AS missing")


def relative_error_table(cells: DataFrame, user_factors: DataFrame, item_factors: DataFrame, **sizes) -> DataFrame:
    """``(rating_norm, residual_norm, relative_error)`` over input rows; null error when the norm is 0."""
    s = error_sums(cells, user_factors, item_factors, **sizes)
    return s.selectExpr(
        "sqrt(norm_sq) AS rating_norm",
        "sqrt(row_residual_sq) AS residual_norm",
        "CASE WHEN norm_sq > 0 THEN sqrt(row_residual_sq) / sqrt(norm_sq) END AS relative_error",
    )


def relative_error(cells: DataFrame, user_factors: DataFrame, item_factors: DataFrame, **sizes) -> float | None:
    """The relative error over input rows as a number on the driver."""
    row = relative_error_table(cells, user_factors, item_factors, **sizes).first()
    return None if row["relative_error"] is None else float(row["relative_error"])


def both_errors(cells: DataFrame, user_factors: DataFrame, item_factors: DataFrame, rank: int, **sizes) -> tuple[float | None, float | None]:
    """The relative error over input rows and that over the whole matrix, missing cells as zeros, from one pass.

    The factor tables have rows for the ids in ``cells`` alone. Both are null
    for a matrix of zeros.
    """
    all_pred_sq = float(np.sum(gram_matrix(user_factors, rank) * gram_matrix(item_factors, rank)))
    return both_errors_of(error_sums(cells, user_factors, item_factors, **sizes).first().asDict() | {"all_pred_sq": all_pred_sq})


def row_error(s) -> float | None:
    """The relative error over input rows from one row of :func:`error_sums`; null when the norm is 0."""
    return math.sqrt(s["row_residual_sq"] / s["norm_sq"]) if s["norm_sq"] > 0 else None


def both_errors_of(s) -> tuple[float | None, float | None]:
    """The two errors of :func:`both_errors` from one row of :func:`error_sums` with ``all_pred_sq``, the sum of all squared predictions."""
    # Predictions of missing cells; never negative but for rounding.
    elsewhere_sq = max(0.0, s["all_pred_sq"] - s["cell_pred_sq"])
    return row_error(s), math.sqrt((s["cell_residual_sq"] + elsewhere_sq) / s["cell_norm_sq"]) if s["cell_norm_sq"] > 0 else None


def full_error_table(cells: DataFrame, user_factors: DataFrame, item_factors: DataFrame, rank: int, rated_only: bool = True) -> DataFrame:
    """Whole-matrix error ``‖R − W·Hᵀ‖`` with missing cells as zeros, and ``‖R‖`` of the summed matrix.

    With ``rated_only`` the factor tables are first restricted to ids that
    occur in ``cells``. The Gram matrices go through the driver (``rank²``
    numbers each); everything else is one aggregation over the cells.
    """
    w, h = user_factors, item_factors
    if rated_only:
        w = w.join(cells.select(F.col("user").alias("id")).distinct(), "id", "left_semi")
        h = h.join(cells.select(F.col("item").alias("id")).distinct(), "id", "left_semi")
    all_pred_sq = float(np.sum(gram_matrix(w, rank) * gram_matrix(h, rank)))
    s = error_sums(cells, w, h, fail_on_missing=False)
    full_sq = F.col("cell_residual_sq") + F.lit(all_pred_sq) - F.col("cell_pred_sq")
    return s.select(
        F.sqrt(F.greatest(F.lit(0.0), full_sq)).alias("full_error"),
        F.sqrt("cell_norm_sq").alias("r_norm"),
    ).select(
        "full_error",
        "r_norm",
        F.when(F.col("r_norm") > 0, F.col("full_error") / F.col("r_norm")).alias("relative_full_error"),
    )


def gradient_rows(x: DataFrame, c: DataFrame, b: np.ndarray) -> DataFrame:
    """Per row, the masked squared projected gradient ``Σ_j G[j]²·[G[j] < 0 or X[j] > 0]``.

    ``G = X·B − C`` with ``B`` a constant ``rank × rank`` matrix; the product
    is written out as array expressions, so it runs inside generated code.
    """
    rank = b.shape[0]
    rows = [literal_vector(b[j]) for j in range(rank)]
    j = x.select("id", F.col("features").alias("_x")).join(c, "id", "left")
    cvec = F.coalesce(F.col("c"), literal_vector([0.0] * rank))
    g = F.array(*[dot(F.col("_x"), rows[k]) - cvec.getItem(k) for k in range(rank)])
    masked = F.aggregate(
        F.zip_with(g, F.col("_x"), lambda gv, xv: F.when((gv < 0) | (xv > 0), gv * gv).otherwise(F.lit(0.0))),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    return j.select("id", masked.alias("g2"))


def projected_gradient_norm(
    cells: DataFrame,
    x: DataFrame,
    fixed: DataFrame,
    by: str,
    other: str,
    rank: int,
) -> DataFrame:
    """``sqrt(Σ G²)`` over entries with ``G < 0`` or ``X > 0``, ``G = X·(FᵀF) − C``; zero at a stationary point."""
    b = gram_matrix(fixed, rank)
    c = cross_product(cells, fixed, by=by, other=other, rank=rank)
    return gradient_rows(x, c, b).agg(F.sqrt(F.coalesce(F.sum("g2"), F.lit(0.0))).alias("value"))
