"""Jobs over the input tables: matrix views, sizes, conversions and logs.

Every job takes the Spark session and the folder holding the Parquet tables
(``ratings``, ``rating_lines``, ``purchase_events``, ``doc_terms``,
``trial_log``, ``sweep_plans``) and returns a DataFrame over the whole
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nnfactor.operators import ratings as R
from nnfactor.operators.cores import core_cells
from nnfactor.sources import matrices as M
from nnfactor.sources import rating_text as RT
from nnfactor.sources import trial_log as TL
from nnfactor.sources.triplet_files import export_triplets
from nnfactor.storage import Scratch


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return M.explicit_ratings(M.read_table(spark, folder, "ratings"))


def ratings_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Column view: per movie, every ``(user, rating)`` entry in user then rating order."""
    return R.group_entries(_ratings(spark, folder), "item", "user").select("item", "entries", "n")


def ratings_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Row view: per user, every ``(item, rating)`` entry in item then rating order."""
    return R.group_entries(_ratings(spark, folder), "user", "item").select("user", "entries", "n")


def matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows, distinct users and distinct movies."""
    return R.matrix_shape(_ratings(spark, folder))


def approx_matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows; distinct users and movies estimated with HyperLogLog++ (1% standard error)."""
    return R.approx_matrix_shape(_ratings(spark, folder))


def collapse_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The training matrix: one cell per pair, ratings summed, with the number of rows summed."""
    return R.collapse_pairs(_ratings(spark, folder))


def rating_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Frobenius norm of the ratings over input rows."""
    return R.rating_norm(_ratings(spark, folder))


def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The estimator's checks and casts applied to the ratings table."""
    return R.validate_ratings(M.read_table(spark, folder, "ratings"), "user_id", "movie_id", "rating", "prediction")


def implicit_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One rating of 1.0 per distinct purchase event."""
    return M.implicit_ratings(M.read_table(spark, folder, "purchase_events"))


def purchase_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Customers × products: distinct events per pair."""
    return M.purchase_matrix(M.read_table(spark, folder, "purchase_events"))


def doc_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents × terms: summed counts with exact term strings as ids."""
    return M.doc_term_matrix(M.read_table(spark, folder, "doc_terms"))


def read_ratings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The raw ratings lines read as CSV with a header: three nullable doubles per data line."""
    return RT.parse_rating_lines(M.read_table(spark, folder, "rating_lines"), header=True)


def rating_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw ratings line that conversion would reject, with the first reason."""
    return RT.rating_line_errors(M.read_table(spark, folder, "rating_lines"), header=True)


def convert_ratings(spark: SparkSession, folder: str, files: int = 4) -> DataFrame:
    """Convert the raw ratings lines to a prepared table of ``files`` Parquet files.

    The target is a new folder under the checkpoint root. The job validates
    every data line first and raises :class:`BadRatingLines` without
    writing if any is bad.
    """
    target = Scratch(spark, "converted").path("ratings")
    return RT.convert_lines(spark, M.read_table(spark, folder, "rating_lines"), target, files, header=True)


def parse_trial_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed result rows of the appended trial logs."""
    return TL.parse_trial_lines(M.read_table(spark, folder, "trial_log"))


def trial_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan and iteration count: trials run, median time, median and best error."""
    results = TL.parse_trial_lines(M.read_table(spark, folder, "trial_log"))
    return TL.trial_summary(results, M.read_table(spark, folder, "sweep_plans"))


def customer_part_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Customers × parts from orders and their lines: total quantity per pair."""
    return M.customer_part_matrix(M.read_table(spark, folder, "lineitem"), M.read_table(spark, folder, "orders"))


def rating_lines_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line with its typed triplet or its rejection reason."""
    return RT.typed_rating_lines(M.read_table(spark, folder, "rating_lines"), header=True)


def core_ratings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The summed ratings of users and movies that have at least ``k`` of each other."""
    return core_cells(R.collapse_pairs(_ratings(spark, folder)).drop("n_rows"), k, Scratch(spark, "core")).select("user", "item", "rating")


def merge_rating_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One current rating per user and movie from the ratings and all new files without a bad line.

    ``{target}/ratings`` gets the merged table and ``{target}/set_aside`` the
    names of the other files. Without ``target`` that is a new folder of the
    checkpoint folder.
    """
    target = target or Scratch(spark, "merged").path("merge")
    rows, bad = RT.split_files(RT.typed_rating_lines(M.read_table(spark, folder, "rating_lines"), header=True, with_time=True))
    bad.write.parquet(f"{target}/set_aside")
    new = rows.selectExpr("CAST(user AS bigint) AS user_id", "CAST(item AS bigint) AS movie_id", "rating", "rated_at")
    known = M.read_table(spark, folder, "ratings").select("user_id", "movie_id", "rating", "rated_at")
    R.latest_ratings(known.unionByName(new)).write.parquet(f"{target}/ratings")
    return spark.read.parquet(f"{target}/ratings")


def export_doc_triplets(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The documents × terms matrix as a triplet file that sweeps can read, with both dictionaries.

    Without ``target`` the files go to a new folder of the checkpoint folder.
    """
    scratch = Scratch(spark, "triplets")
    matrix = M.doc_term_matrix(M.read_table(spark, folder, "doc_terms"))
    return export_triplets(matrix, target or scratch.path("export"), scratch, "doc_id", "term")
