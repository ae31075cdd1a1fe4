"""The headline question: how well does a HALS model explain the ratings?"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from nnfactor.operators.metrics import relative_error_table
from nnfactor.operators.ratings import prepare_cells
from nnfactor.plans.training import train_hals
from nnfactor.sources import matrices as M


def fit_quality(spark: SparkSession, folder: str, rank: int = 10, rounds: int = 10, sweeps: int = 10, seed: int = 0) -> DataFrame:
    """Fit HALS on the ratings and report rating norm, residual norm and relative error over input rows."""
    cells = prepare_cells(M.explicit_ratings(M.read_table(spark, folder, "ratings"))).persist(StorageLevel.MEMORY_AND_DISK)
    result = train_hals(spark, cells, rank=rank, max_iter=rounds, inner_iters=sweeps, seed=seed)
    return relative_error_table(cells, result.user_factors, result.item_factors)
