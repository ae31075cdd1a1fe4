"""Training jobs: half-steps, fixed-length runs, resumed runs, convergence traces and fits.

Runs from a saved start use exactly the rated ids: a rated id without a
saved row starts at zeros and saved rows of unrated ids are ignored.
"""

from __future__ import annotations

import hashlib
import json
import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nnfactor.operators import factors as FX
from nnfactor.operators import metrics as MX
from nnfactor.operators.layouts import CellLayouts
from nnfactor.operators.ratings import prepare_cells
from nnfactor.plans.als import als_factors, fit_als
from nnfactor.plans.estimator import HALS, model_factors
from nnfactor.plans.model_jobs import SNAPSHOT, rated_model
from nnfactor.plans.training import SideState, model_errors, run_identity, train_hals
from nnfactor.sources import matrices as M
from nnfactor.storage import Scratch, checkpoint_root, list_names, path_exists, write_text_whole

START = "hals-r4-init"


def _sides(w: DataFrame, h: DataFrame) -> DataFrame:
    return w.select(F.lit("user").alias("side"), "id", "features").unionByName(
        h.select(F.lit("item").alias("side"), "id", "features")
    )


def hals_half_step(spark: SparkSession, folder: str, sweeps: int = 10) -> DataFrame:
    """One item half-step from the snapshot model: every rated movie's factors with the user factors fixed."""
    cells, w, h, rank = rated_model(spark, folder, SNAPSHOT)
    b = FX.gram_matrix(w, rank)
    out = FX.half_step(cells, h, w, b, by="item", other="user", sweeps=sweeps)
    return out.select(F.col("id").alias("item"), "features")


def hals_user_half_step(spark: SparkSession, folder: str, sweeps: int = 10) -> DataFrame:
    """One user half-step from the snapshot model: every rated user's factors with the movie factors fixed."""
    cells, w, h, rank = rated_model(spark, folder, SNAPSHOT)
    b = FX.gram_matrix(h, rank)
    out = FX.half_step(cells, w, h, b, by="user", other="item", sweeps=sweeps)
    return out.select(F.col("id").alias("user"), "features")


def _saved_start(spark: SparkSession, folder: str, model_id: str):
    saved = M.read_table(spark, folder, "saved_factors")
    w, h = M.saved_model(saved, model_id)
    row = saved.where(F.col("model_id") == model_id).select("rank", "rounds_done").first()
    return (w, h), int(row["rank"]), int(row["rounds_done"])


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_cells(M.explicit_ratings(M.read_table(spark, folder, "ratings"))).persist(StorageLevel.MEMORY_AND_DISK)


def hals_train_from_start(spark: SparkSession, folder: str, rounds: int = 5, sweeps: int = 10) -> DataFrame:
    """Five rounds from the saved rank-4 start, in double precision: fully determined factors."""
    start, rank, _ = _saved_start(spark, folder, START)
    cells = _cells(spark, folder)
    result = train_hals(spark, cells, rank=rank, max_iter=rounds, inner_iters=sweeps, start=start)
    cells.unpersist()
    return _sides(result.user_factors, result.item_factors)


def _stopped_run(spark: SparkSession, identity: dict) -> str:
    """The snapshot folder of this very run where it was stopped, else a new one."""
    root = f"{checkpoint_root(spark)}/nnfactor-resume/{hashlib.sha256(json.dumps(identity, sort_keys=True).encode()).hexdigest()[:24]}"
    begun = len(list_names(spark, root))
    if begun and not path_exists(spark, f"{root}/run-{begun}/_finished"):
        return f"{root}/run-{begun}"
    return f"{root}/run-{begun + 1}"


def hals_resume(spark: SparkSession, folder: str, target_rounds: int = 10, sweeps: int = 10, snapshot_dir: str | None = None) -> DataFrame:
    """Finish a stopped run from the saved snapshot model, saving every round so it can resume again.

    The snapshot has ``rounds_done`` rounds behind it; the remaining rounds
    up to ``target_rounds`` run with a snapshot folder, so a stop at any
    point resumes from the last completely saved round. Without
    ``snapshot_dir`` the folder is found by the ratings, the start and the
    parameters: other ratings begin another run, and so does a call after a
    finished one.
    """
    start, rank, done = _saved_start(spark, folder, SNAPSHOT)
    cells = _cells(spark, folder)
    identity = run_identity(cells, rank, sweeps, 0, start, done) | {"target": target_rounds}
    snapshots = snapshot_dir or _stopped_run(spark, identity)
    result = train_hals(
        spark, cells, rank=rank, max_iter=target_rounds, inner_iters=sweeps, start=start, start_round=done, snapshot_dir=snapshots
    )
    if not snapshot_dir:
        write_text_whole(spark, f"{snapshots}/_finished", "")
    cells.unpersist()
    return _sides(result.user_factors, result.item_factors)


ROUND_SCHEMA = T.StructType(
    [
        T.StructField("round", T.IntegerType(), False),
        T.StructField("relative_error", T.DoubleType(), True),
        T.StructField("full_error", T.DoubleType(), True),
    ]
)


def error_per_round(spark: SparkSession, folder: str, rounds: int = 8, sweeps: int = 5) -> DataFrame:
    """Input-row and whole-matrix error after every round of a run from the saved rank-4 start."""
    start, rank, _ = _saved_start(spark, folder, START)
    cells = _cells(spark, folder)
    layouts = CellLayouts(cells)
    trace: list[tuple] = []

    def record(r: int, w: SideState, h: SideState) -> None:
        s = model_errors(layouts, w, h)[0]
        trace.append((int(r), MX.row_error(s), math.sqrt(max(0.0, s["cell_residual_sq"] + s["all_pred_sq"] - s["cell_pred_sq"]))))

    result = train_hals(spark, layouts, rank=rank, max_iter=rounds, inner_iters=sweeps, start=start, on_round=record)
    result.release()
    layouts.release()
    cells.unpersist()
    return spark.createDataFrame(sorted(trace), ROUND_SCHEMA)


def hals_until_converged(
    spark: SparkSession, folder: str, ratio: float = 1e-3, max_rounds: int = 50, sweeps: int = 10
) -> DataFrame:
    """Train from the saved rank-4 start until the projected gradient norm falls to ``ratio`` of its start value."""
    start, rank, _ = _saved_start(spark, folder, START)
    cells = _cells(spark, folder)
    result = train_hals(spark, cells, rank=rank, max_iter=max_rounds, inner_iters=sweeps, start=start, stop_ratio=ratio)
    cells.unpersist()
    return _sides(result.user_factors, result.item_factors).withColumn("rounds", F.lit(result.rounds).cast("int"))


def hals_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The estimator with default parameters on the ratings: both learned factor tables."""
    ratings = M.read_table(spark, folder, "ratings")
    model = HALS(userCol="user_id", itemCol="movie_id", ratingCol="rating").fit(ratings)
    return model_factors(model).select("side", F.col("id").cast("bigint").alias("id"), "features")


def hals_fit_as_stage(spark: SparkSession, folder: str) -> DataFrame:
    """A saved and reloaded fit-then-score workflow applied to the training rows."""
    ratings = M.read_table(spark, folder, "ratings")
    workflow = Pipeline(
        stages=[
            SQLTransformer(statement="SELECT user_id, movie_id, CAST(rating AS double) AS rating FROM __THIS__"),
            HALS(userCol="user_id", itemCol="movie_id", ratingCol="rating", rank=10, maxIter=10, maxInternIter=10, seed=0),
        ]
    )
    fitted = workflow.fit(ratings)
    path = Scratch(spark, "workflow").path("hals-workflow")
    fitted.write().save(path)
    return PipelineModel.load(path).transform(ratings).select("user_id", "movie_id", "rating", "prediction")


def hals_fit_doc_terms(spark: SparkSession, folder: str, rank: int = 10, rounds: int = 10, sweeps: int = 10, seed: int = 0) -> DataFrame:
    """Documents × terms factorized with exact term strings as item ids."""
    matrix = M.doc_term_matrix(M.read_table(spark, folder, "doc_terms"))
    cells = prepare_cells(matrix).persist(StorageLevel.MEMORY_AND_DISK)
    result = train_hals(spark, cells, rank=rank, max_iter=rounds, inner_iters=sweeps, seed=seed)
    cells.unpersist()
    docs = result.user_factors.select(F.lit("doc").alias("side"), F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("term"), "features")
    terms = result.item_factors.select(F.lit("term").alias("side"), F.lit(None).cast("bigint").alias("doc_id"), F.col("id").alias("term"), "features")
    return docs.unionByName(terms)


def topic_terms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` strongest terms of every topic of the documents, with their shares of the topic."""
    terms = hals_fit_doc_terms(spark, folder).where("side = 'term'").select(F.col("term").alias("id"), "features")
    return FX.strongest_ids(terms, k).select(F.col("component").alias("topic"), "position", F.col("id").alias("term"), "share")


def hals_fit_implicit(spark: SparkSession, folder: str, rank: int = 10, rounds: int = 10, sweeps: int = 10, seed: int = 0) -> DataFrame:
    """Purchase events as implicit feedback (each distinct event a rating of 1) factorized with HALS."""
    events = M.implicit_ratings(M.read_table(spark, folder, "purchase_events")).select("user", "item", "rating")
    cells = prepare_cells(events).persist(StorageLevel.MEMORY_AND_DISK)
    result = train_hals(spark, cells, rank=rank, max_iter=rounds, inner_iters=sweeps, seed=seed)
    cells.unpersist()
    return _sides(result.user_factors, result.item_factors)


def als_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Non-negative ALS on the ratings (rank 10, 10 iterations, 10 blocks per side, seed 0)."""
    ratings = M.explicit_ratings(M.read_table(spark, folder, "ratings"))
    model = fit_als(ratings, rank=10, max_iter=10, reg_param=0.1, partitions=10, seed=0)
    w, h = als_factors(model)
    return _sides(w, h)
