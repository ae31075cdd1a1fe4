"""The HALS estimator and its model, usable as ``pyspark.ml`` pipeline stages.

``HALS().fit(df)`` validates the input (whole 32-bit ids, finite ratings,
non-empty), trains on Spark and returns a :class:`HALSModel` whose factor
tables are DataFrames. ``model.transform(df)`` appends the predicted score.
Both save and load with the standard ``pyspark.ml`` persistence, the model
with its two factor tables as Parquet, so a fitted ``Pipeline`` saves and
loads like any other.
"""

from __future__ import annotations

import warnings

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasPredictionCol, HasRegParam, HasSeed, HasTol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nnfactor.operators.factors import factor_broadcast_limit, factor_bytes
from nnfactor.operators.metrics import predict
from nnfactor.operators.ratings import prepare_cells, validate_ratings
from nnfactor.plans.training import TrainResult, train_hals
from nnfactor.storage import path_exists


class _HALSParams(HasMaxIter, HasRegParam, HasTol, HasSeed, HasPredictionCol):
    rank = Param(Params._dummy(), "rank", "rank of the factorization (>= 1)", typeConverter=TypeConverters.toInt)
    maxInternIter = Param(Params._dummy(), "maxInternIter", "coordinate sweeps per half-step (>= 1)", typeConverter=TypeConverters.toInt)
    partitions = Param(
        Params._dummy(),
        "partitions",
        "partitions of the cached matrix; 0 keeps the partitioning Spark chooses (>= 0)",
        typeConverter=TypeConverters.toInt,
    )
    userCol = Param(Params._dummy(), "userCol", "column of user ids", typeConverter=TypeConverters.toString)
    itemCol = Param(Params._dummy(), "itemCol", "column of item ids", typeConverter=TypeConverters.toString)
    ratingCol = Param(Params._dummy(), "ratingCol", "column of ratings; empty for implicit data (all 1.0)", typeConverter=TypeConverters.toString)
    intermediateStorageLevel = Param(Params._dummy(), "intermediateStorageLevel", "storage level of the cached matrix", typeConverter=TypeConverters.toString)
    finalStorageLevel = Param(Params._dummy(), "finalStorageLevel", "storage level of the returned factors", typeConverter=TypeConverters.toString)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(
            rank=10,
            maxIter=10,
            maxInternIter=10,
            partitions=0,
            regParam=0.1,
            tol=0.1,
            seed=0,
            userCol="user",
            itemCol="item",
            ratingCol="rating",
            predictionCol="prediction",
            intermediateStorageLevel="MEMORY_AND_DISK",
            finalStorageLevel="MEMORY_AND_DISK",
        )

    def getRank(self) -> int:
        return self.getOrDefault(self.rank)

    def getMaxInternIter(self) -> int:
        return self.getOrDefault(self.maxInternIter)

    def getPartitions(self) -> int:
        return self.getOrDefault(self.partitions)

    def getUserCol(self) -> str:
        return self.getOrDefault(self.userCol)

    def getItemCol(self) -> str:
        return self.getOrDefault(self.itemCol)

    def getRatingCol(self) -> str:
        return self.getOrDefault(self.ratingCol)

    def getIntermediateStorageLevel(self) -> str:
        return self.getOrDefault(self.intermediateStorageLevel)

    def getFinalStorageLevel(self) -> str:
        return self.getOrDefault(self.finalStorageLevel)


def _storage_level(name: str) -> StorageLevel:
    level = getattr(StorageLevel, name, None)
    if not isinstance(level, StorageLevel):
        raise ValueError(f"unknown storage level '{name}'")
    return level


class HALS(Estimator, _HALSParams, MLWritable, MLReadable):
    """Non-negative matrix factorization by hierarchical alternating least squares.

    Missing cells count as zeros and repeated pairs add up. Each round
    updates the item factors, rescales every item component to sum to one,
    updates the user factors and rescales every user component to sum to
    one. ``regParam`` and ``tol`` are accepted for compatibility and have no
    effect; convergence is watched with the projected gradient norm.
    """

    @keyword_only
    def __init__(
        self,
        *,
        rank=10,
        maxIter=10,
        maxInternIter=10,
        partitions=0,
        regParam=0.1,
        tol=0.1,
        seed=0,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        predictionCol="prediction",
        intermediateStorageLevel="MEMORY_AND_DISK",
        finalStorageLevel="MEMORY_AND_DISK",
    ):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    @keyword_only
    def setParams(self, **kwargs):
        return self._set(**self._input_kwargs)

    def setRank(self, value):
        return self._set(rank=value)

    def setMaxIter(self, value):
        return self._set(maxIter=value)

    def setMaxInternIter(self, value):
        return self._set(maxInternIter=value)

    def setPartitions(self, value):
        return self._set(partitions=value)

    def setRegParam(self, value):
        warnings.warn("regParam has no effect on HALS", stacklevel=2)
        return self._set(regParam=value)

    def setTol(self, value):
        warnings.warn("tol has no effect on HALS; use the projected gradient norm to watch convergence", stacklevel=2)
        return self._set(tol=value)

    def setSeed(self, value):
        return self._set(seed=value)

    def setUserCol(self, value):
        return self._set(userCol=value)

    def setItemCol(self, value):
        return self._set(itemCol=value)

    def setRatingCol(self, value):
        return self._set(ratingCol=value)

    def setPredictionCol(self, value):
        return self._set(predictionCol=value)

    def setIntermediateStorageLevel(self, value):
        if value == "NONE":
            raise ValueError("the cached matrix needs a storage level other than NONE")
        _storage_level(value)
        return self._set(intermediateStorageLevel=value)

    def setFinalStorageLevel(self, value):
        _storage_level(value)
        return self._set(finalStorageLevel=value)

    def _check_params(self) -> None:
        for name, low in (("rank", 1), ("maxIter", 0), ("maxInternIter", 1), ("partitions", 0)):
            v = self.getOrDefault(getattr(self, name))
            if v < low:
                raise ValueError(f"{name} must be at least {low}, got {v}")
        if self.getIntermediateStorageLevel() == "NONE":
            raise ValueError("the cached matrix needs a storage level other than NONE")

    def _fit(self, dataset: DataFrame) -> HALSModel:
        self._check_params()
        spark = dataset.sparkSession
        typed = validate_ratings(dataset, self.getUserCol(), self.getItemCol(), self.getRatingCol(), self.getPredictionCol())
        cells = prepare_cells(typed, self.getPartitions() or None).persist(_storage_level(self.getIntermediateStorageLevel()))
        try:
            result = train_hals(
                spark,
                cells,
                rank=self.getRank(),
                max_iter=self.getMaxIter(),
                inner_iters=self.getMaxInternIter(),
                seed=self.getSeed(),
            )
        finally:
            cells.unpersist()
        user, item = result.user_factors, result.item_factors
        final = self.getFinalStorageLevel()
        if final != "NONE":
            user, item = user.persist(_storage_level(final)), item.persist(_storage_level(final))
        model = HALSModel(user, item, self.getRank())
        model._training = result
        return self._copyValues(model)

    @classmethod
    def read(cls):
        return DefaultParamsReader(cls)

    def write(self):
        return DefaultParamsWriter(self)


class HALSModel(Model, _HALSParams, MLWritable, MLReadable):
    """A fitted factorization: user factors ``W``, item factors ``H`` and the scoring transform."""

    def __init__(self, userFactors: DataFrame | None = None, itemFactors: DataFrame | None = None, rank: int | None = None):
        super().__init__()
        self._user = userFactors
        self._item = itemFactors
        self._training: TrainResult | None = None
        if rank is not None:
            self._set(rank=rank)

    @property
    def userFactors(self) -> DataFrame:
        """``(id, features array<double>)`` per user; ``orderBy("id")`` it when order matters."""
        return self._user

    @property
    def itemFactors(self) -> DataFrame:
        """``(id, features array<double>)`` per item."""
        return self._item

    def release(self) -> None:
        """Delete the factor tables that training left in the checkpoint folder; save the model first to keep it."""
        self._user.unpersist()
        self._item.unpersist()
        if self._training is not None:
            self._training.release()

    def setPredictionCol(self, value):
        return self._set(predictionCol=value)

    def setUserCol(self, value):
        return self._set(userCol=value)

    def setItemCol(self, value):
        return self._set(itemCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Append ``dot(W[user], H[item])``; NaN for a null id or one the model has not seen."""
        user_bytes, item_bytes = (factor_bytes(side.count(), self.getRank()) for side in (self._user, self._item))
        limit = factor_broadcast_limit(dataset.sparkSession)
        return predict(dataset, self._user, self._item, self.getUserCol(), self.getItemCol(), self.getPredictionCol(), user_bytes, item_bytes, limit)

    def copy(self, extra=None):
        that = HALSModel(self._user, self._item)
        that._training = self._training
        return self._copyValues(that, extra)

    def write(self):
        return HALSModelWriter(self)

    @classmethod
    def read(cls):
        return HALSModelReader(cls)


class HALSModelWriter(MLWriter):
    """Writes the parameters as standard metadata and both factor tables as Parquet."""

    def __init__(self, instance: HALSModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        # An overwrite has removed the folder by now.
        if path_exists(self.sparkSession, path):
            raise FileExistsError(f"{path} already exists; use overwrite() to replace it")
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession.sparkContext)
        self.instance.userFactors.write.parquet(f"{path}/userFactors")
        self.instance.itemFactors.write.parquet(f"{path}/itemFactors")


class HALSModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> HALSModel:
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark.sparkContext)
        model = HALSModel(spark.read.parquet(f"{path}/userFactors"), spark.read.parquet(f"{path}/itemFactors"))
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def model_factors(model: HALSModel) -> DataFrame:
    """Both factor tables of a model as ``(side, id, features)`` rows."""
    return model.userFactors.select(F.lit("user").alias("side"), "id", "features").unionByName(
        model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    )
