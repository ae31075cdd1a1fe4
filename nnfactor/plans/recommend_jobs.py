"""Jobs that put factor models to use: ranked lists, look-alikes, new users and a test on later purchases."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nnfactor.operators import recommend as R
from nnfactor.operators.layouts import CellLayouts
from nnfactor.plans.estimator import HALSModel
from nnfactor.plans.model_jobs import FINAL, SNAPSHOT
from nnfactor.plans.training import train_hals
from nnfactor.sources import matrices as M
from nnfactor.storage import Scratch


def top_k_per_user(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten movies with the best predicted score that each user of the final model has not rated."""
    w, h = M.saved_model(M.read_table(spark, folder, "saved_factors"), FINAL)
    rated = M.explicit_ratings(M.read_table(spark, folder, "ratings"))
    return R.top_items(w, h, rated, k)


def similar_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten movies whose factors in the final model point most nearly the same way, for every movie."""
    _, h = M.saved_model(M.read_table(spark, folder, "saved_factors"), FINAL)
    return R.similar_items(h, k)


def fold_in_new_users(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Factors for the users that the snapshot model lacks, which are also saved with it under ``path``.

    The saved model has the new users' rows besides its own unchanged ones.
    Without ``path`` it goes to a new folder of the checkpoint folder.
    """
    saved = M.read_table(spark, folder, "saved_factors")
    w, h = M.saved_model(saved, SNAPSHOT)
    rank = M.saved_rank(saved, SNAPSHOT)
    ratings = M.explicit_ratings(M.read_table(spark, folder, "ratings"))
    new = R.fold_in_users(ratings.join(w.select(F.col("id").alias("user")), "user", "left_anti"), h, rank)
    scratch = Scratch(spark, "fold-in")
    new = scratch.materialize(new, "users")
    HALSModel(w.unionByName(new), h, rank).write().save(path or scratch.path("model"))
    return new.select(F.col("id").alias("user"), "features")


def backtest_purchases(spark: SparkSession, folder: str, since: str = "2018-01-01", ranks: tuple[int, ...] = (5, 10, 20), k: int = 10) -> DataFrame:
    """How many later first purchases are among ten recommendations, by HALS at each rank and by best-sellers.

    Models and best-seller lists know only the events before ``since`` (UTC).
    Customers count who bought before it and buy something for the first time
    after it. No list has products that its customer already bought.
    """
    events = M.first_deliveries(M.read_table(spark, folder, "purchase_events"))
    pairs = events.groupBy("user", "item").agg(
        F.sum((F.col("event_time") < F.to_timestamp(F.lit(f"{since} 00:00:00+00:00"))).cast("double")).alias("rating")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    bought = pairs.where("rating > 0")
    known = bought.select("user").distinct()
    scratch = Scratch(spark, "backtest")
    new = scratch.materialize(pairs.where("rating = 0").select("user", "item").join(known, "user", "left_semi"), "new")
    tested = new.select(F.col("user").alias("id")).distinct()
    totals = new.agg(F.count_distinct("user").alias("customers"), F.count("*").alias("new_pairs")).first()

    def hits(user_factors: DataFrame, item_factors: DataFrame) -> int:
        lists = R.top_items(user_factors.join(tested, "id", "left_semi"), item_factors, bought, k)
        return lists.join(new, ["user", "item"]).count()

    buyers = bought.groupBy(F.col("item").alias("id")).agg(F.array(F.count("*").cast("double")).alias("features"))
    popular = hits(tested.withColumn("features", F.array(F.lit(1.0))), buyers)
    rows, layouts = [], CellLayouts(bought)
    for rank in ranks:
        result = train_hals(spark, layouts, rank=rank, max_iter=10, inner_iters=10, seed=0)
        rows.append((rank, totals["customers"], totals["new_pairs"], popular, hits(result.user_factors, result.item_factors)))
        result.release()
    layouts.release()
    pairs.unpersist()
    scratch.close()
    return spark.createDataFrame(rows, "rank int, customers long, new_pairs long, popular_hits long, hals_hits long")
