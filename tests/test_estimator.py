"""The estimator as a pipeline stage: fit, score, save, load, resume."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import as_dict

from nnfactor.operators.ratings import prepare_cells
from nnfactor.plans.estimator import HALS, HALSModel
from nnfactor.plans.training import train_hals


@pytest.fixture(scope="module")
def ratings(spark):
    rng = np.random.default_rng(7)
    rows = [(int(u), int(i), float(rng.integers(1, 6))) for u in range(12) for i in range(9) if rng.random() < 0.6]
    rows += rows[:5]  # repeated rows add up in training
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double")


def test_fit_transform_save_load(spark, ratings, tmp_path):
    est = HALS(rank=3, maxIter=3, maxInternIter=2, userCol="user_id", itemCol="movie_id", seed=5)
    model = est.fit(ratings)
    w = as_dict(model.userFactors)
    sums = np.sum(list(w.values()), axis=0)
    assert np.all((np.abs(sums - 1) < 1e-9) | (sums == 0))
    scored = model.transform(ratings)
    assert scored.columns == ratings.columns + ["prediction"]
    preds = [r["prediction"] for r in scored.collect()]
    assert all(p >= 0 and np.isfinite(p) for p in preds)
    model.write().save(str(tmp_path / "m"))
    again = HALSModel.load(str(tmp_path / "m"))
    assert again.getRank() == 3 and again.getUserCol() == "user_id"
    assert sorted(r["prediction"] for r in again.transform(ratings).collect()) == pytest.approx(sorted(preds))
    with pytest.raises(Exception):
        model.write().save(str(tmp_path / "m"))
    model.write().overwrite().save(str(tmp_path / "m"))
    unseen = spark.createDataFrame([(999, 0, 1.0)], ratings.schema)
    assert np.isnan(model.transform(unseen).first()["prediction"])


def test_pipeline_persistence(spark, ratings, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import SQLTransformer

    pipe = Pipeline(stages=[SQLTransformer(statement="SELECT user_id, movie_id, rating FROM __THIS__"), HALS(rank=2, maxIter=2, userCol="user_id", itemCol="movie_id")])
    fitted = pipe.fit(ratings)
    fitted.write().save(str(tmp_path / "p"))
    loaded = PipelineModel.load(str(tmp_path / "p"))
    a = sorted(r["prediction"] for r in fitted.transform(ratings).collect())
    b = sorted(r["prediction"] for r in loaded.transform(ratings).collect())
    assert a == pytest.approx(b)


def test_same_seed_same_factors_whatever_the_partitioning(spark, ratings):
    a = HALS(rank=2, maxIter=0, userCol="user_id", itemCol="movie_id", seed=3).fit(ratings)
    b = HALS(rank=2, maxIter=0, userCol="user_id", itemCol="movie_id", seed=3).fit(ratings.repartition(5))
    assert as_dict(a.userFactors) == as_dict(b.userFactors)


def test_parameter_checks():
    with pytest.raises(ValueError):
        HALS().setIntermediateStorageLevel("NONE")
    with pytest.warns(UserWarning):
        HALS().setRegParam(0.5)


def test_stop_and_resume_equals_an_uninterrupted_run(spark, ratings, tmp_path):
    cells = prepare_cells(ratings.selectExpr("user_id AS user", "movie_id AS item", "rating")).cache()
    whole = train_hals(spark, cells, rank=3, max_iter=4, inner_iters=2, seed=9)
    snaps = str(tmp_path / "snaps")
    train_hals(spark, cells, rank=3, max_iter=2, inner_iters=2, seed=9, snapshot_dir=snaps)
    resumed = train_hals(spark, cells, rank=3, max_iter=4, inner_iters=2, seed=9, snapshot_dir=snaps)
    assert resumed.rounds == 4
    for a, b in ((whole.user_factors, resumed.user_factors), (whole.item_factors, resumed.item_factors)):
        da, db = as_dict(a), as_dict(b)
        assert da.keys() == db.keys()
        for k in da:
            assert da[k] == pytest.approx(db[k], rel=1e-12, abs=1e-15)


def test_snapshots_of_other_runs_are_refused(spark, tiny, tmp_path):
    from nnfactor.operators.ratings import prepare_cells
    from nnfactor.plans.training import train_hals

    cells, snaps = prepare_cells(tiny), str(tmp_path / "snaps")
    train_hals(spark, cells, rank=2, max_iter=2, inner_iters=2, seed=1, snapshot_dir=snaps)
    with pytest.raises(ValueError, match="seed differ"):
        train_hals(spark, cells, rank=2, max_iter=3, inner_iters=2, seed=2, snapshot_dir=snaps)
    with pytest.raises(ValueError, match="more than 1"):
        train_hals(spark, cells, rank=2, max_iter=1, inner_iters=2, seed=1, snapshot_dir=snaps)


def test_saving_spares_an_existing_folder(spark, tiny, tmp_path):
    from nnfactor.plans.estimator import HALS, HALSModel

    model = HALS(rank=2, maxIter=1, maxInternIter=1, userCol="user", itemCol="item", ratingCol="rating").fit(tiny)
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes").write_text("mine")
    with pytest.raises(Exception, match="exists"):
        model.write().save(str(tmp_path / "mine"))
    assert (tmp_path / "mine" / "notes").read_text() == "mine"
    model.write().save(str(tmp_path / "new"))
    model.release()
    assert HALSModel.load(str(tmp_path / "new")).userFactors.count() == 2


def test_scoring_shuffles_no_row_where_the_factors_fit_a_broadcast(spark, ratings):
    model = HALS(rank=2, maxIter=1, userCol="user_id", itemCol="movie_id").fit(ratings)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    try:
        plan = model.transform(ratings)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
