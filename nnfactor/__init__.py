"""Non-negative matrix factorization of large sparse tables on Spark.

The estimator (:class:`HALS`) and its model work as ``pyspark.ml`` stages;
:func:`train_hals` is the training loop underneath; the jobs in
``nnfactor.plans`` take a folder of Parquet tables.
"""

from nnfactor.plans.estimator import HALS, HALSModel
from nnfactor.plans.training import train_hals

__all__ = ["HALS", "HALSModel", "train_hals"]
