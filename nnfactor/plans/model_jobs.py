"""Jobs over saved factor models: summaries, rescaling, scoring and errors.

The ``saved_factors`` table holds several models, one row per model, side and
id. These jobs take the model they need by name and compute over the whole
ratings table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nnfactor.operators import factors as FX
from nnfactor.operators import metrics as MX
from nnfactor.operators.ratings import prepare_cells, single_cells
from nnfactor.plans.estimator import HALSModel, model_factors
from nnfactor.sources import matrices as M
from nnfactor.storage import Scratch

FINAL = "hals-r10-final"
SNAPSHOT = "hals-r10-snap"


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return M.explicit_ratings(M.read_table(spark, folder, "ratings"))


def _model(spark: SparkSession, folder: str, model_id: str) -> tuple[DataFrame, DataFrame, int]:
    saved = M.read_table(spark, folder, "saved_factors")
    w, h = M.saved_model(saved, model_id)
    return w, h, M.saved_rank(saved, model_id)


def _sides(w: DataFrame, h: DataFrame) -> DataFrame:
    return w.select(F.lit("user").alias("side"), "id", "features").unionByName(
        h.select(F.lit("item").alias("side"), "id", "features")
    )


def rated_model(spark: SparkSession, folder: str, model_id: str) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """All ratings and a saved model restricted to exactly the rated ids (zeros where a row is missing).

    Cross products add up the ratings of a pair themselves, so the rows stay
    ungrouped. Both sides are written out once, as several jobs read them.
    """
    ratings = _ratings(spark, folder)
    w, h, rank = _model(spark, folder, model_id)
    users = ratings.select(F.col("user").alias("id")).distinct()
    items = ratings.select(F.col("item").alias("id")).distinct()
    rated = Scratch(spark, "rated")
    return ratings, rated.materialize(FX.start_from(users, w, rank), "user"), rated.materialize(FX.start_from(items, h, rank), "item"), rank


def attach_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating row with its movie's factor vector from the snapshot model (inner match)."""
    ratings = M.read_table(spark, folder, "ratings").select("user_id", "movie_id", F.col("rating").cast("double"))
    _, h, _ = _model(spark, folder, SNAPSHOT)
    return FX.attach_factors(ratings, h, "movie_id").select("user_id", "movie_id", "rating", "features")


def factor_gram(spark: SparkSession, folder: str) -> DataFrame:
    """The ``rank × rank`` Gram matrix of each side of the final model, as ``(side, i, j, value)``."""
    w, h, rank = _model(spark, folder, FINAL)
    return FX.gram_table(_sides(w, h), rank, ["side"])


def factor_cross_product(spark: SparkSession, folder: str) -> DataFrame:
    """``Rᵀ·W`` per rated movie and ``R·H`` per rated user for the final model."""
    ratings = _ratings(spark, folder)
    w, h, rank = _model(spark, folder, FINAL)
    items = FX.cross_product(ratings, w, by="item", other="user", rank=rank)
    users = FX.cross_product(ratings, h, by="user", other="item", rank=rank)
    return items.select(F.lit("item").alias("side"), "id", "c").unionByName(users.select(F.lit("user").alias("side"), "id", "c"))


def component_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and side, the sum of each component over all its rows."""
    saved = M.read_table(spark, folder, "saved_factors").select("model_id", "side", "id", "features")
    return FX.array_sums(saved, ["model_id", "side"], "features", "sums")


def normalize_factors(spark: SparkSession, folder: str) -> DataFrame:
    """The final model rescaled so each user component sums to one; predictions unchanged."""
    w, h, rank = _model(spark, folder, FINAL)
    wn, hn = FX.normalize(w, h, rank)
    return _sides(wn, hn)


def init_factors(spark: SparkSession, folder: str, rank: int = 10, seed: int = 0) -> DataFrame:
    """Random non-negative starting factors for every rated user and movie."""
    ratings = _ratings(spark, folder)
    users = ratings.select(F.col("user").alias("id")).distinct()
    items = ratings.select(F.col("item").alias("id")).distinct()
    return _sides(FX.init_factors(users, "user", rank, seed), FX.init_factors(items, "item", rank, seed))


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each request scored with its named model; NaN for an unknown model, a null id or a missing row."""
    requests = M.read_table(spark, folder, "score_requests")
    saved = M.read_table(spark, folder, "saved_factors").select("model_id", "side", "id", "features")
    w = saved.where("side = 'user'").select("model_id", F.col("id").alias("user_id"), F.col("features").alias("_w"))
    h = saved.where("side = 'item'").select("model_id", F.col("id").alias("movie_id"), F.col("features").alias("_h"))
    scored = requests.select("request_id", "model_id", "user_id", "movie_id").join(w, ["model_id", "user_id"], "left").join(
        h, ["model_id", "movie_id"], "left"
    )
    score = F.when(F.col("_w").isNull() | F.col("_h").isNull(), F.lit(float("nan"))).otherwise(
        F.expr("aggregate(zip_with(_w, _h, (a, b) -> a * b), 0D, (s, v) -> s + v)")
    )
    return scored.select("request_id", score.alias("prediction"))


def transform_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating row with the final model's prediction appended."""
    ratings = M.read_table(spark, folder, "ratings").select(
        "user_id", "movie_id", F.col("rating").cast("double"), F.col("rated_at").cast("timestamp")
    )
    w, h, rank = _model(spark, folder, FINAL)
    user_bytes, item_bytes = (FX.factor_bytes(side.count(), rank) for side in (w, h))
    return MX.predict(ratings, w, h, "user_id", "movie_id", user_bytes=user_bytes, item_bytes=item_bytes, limit=FX.factor_broadcast_limit(spark))


def residual_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Norm of rating minus prediction over input rows for the final model; fails on a missing factor row."""
    w, h, _ = _model(spark, folder, FINAL)
    return MX.relative_error_table(single_cells(_ratings(spark, folder)), w, h).select(F.col("residual_norm").alias("residual"))


def relative_error(spark: SparkSession, folder: str) -> DataFrame:
    """Rating norm, residual norm and their ratio over input rows, for the final model."""
    w, h, _ = _model(spark, folder, FINAL)
    return MX.relative_error_table(single_cells(_ratings(spark, folder)), w, h)


def full_matrix_error(spark: SparkSession, folder: str) -> DataFrame:
    """The training objective for the final model: error over every rated user × rated movie pair."""
    ratings = _ratings(spark, folder)
    w, h, rank = _model(spark, folder, FINAL)
    # Written once, as three jobs read them.
    scratch = Scratch(spark, "full-error")
    w = scratch.materialize(w.join(ratings.select(F.col("user").alias("id")).distinct(), "id", "left_semi"), "users")
    h = scratch.materialize(h.join(ratings.select(F.col("item").alias("id")).distinct(), "id", "left_semi"), "items")
    return MX.full_error_table(prepare_cells(ratings), w, h, rank, rated_only=False)


def projected_gradient_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Projected gradient norm of each side of the snapshot model on the rated ids."""
    cells, w, h, rank = rated_model(spark, folder, SNAPSHOT)
    items = MX.projected_gradient_norm(cells, h, w, by="item", other="user", rank=rank)
    users = MX.projected_gradient_norm(cells, w, h, by="user", other="item", rank=rank)
    return items.select(F.lit("item").alias("side"), "value").unionByName(users.select(F.lit("user").alias("side"), "value"))


def save_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the final model as a fitted model to a new folder, load it back and return its factors."""
    w, h, rank = _model(spark, folder, FINAL)
    model = HALSModel(w, h, rank)
    path = Scratch(spark, "model").path("hals-model")
    model.write().save(path)
    return model_factors(HALSModel.load(path))
