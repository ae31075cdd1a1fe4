"""The training matrix, cached in the form a half-step needs.

Training usually runs over tiles, see :mod:`nnfactor.operators.tiles`. Where
executors have no room for whole tiles, a half-step joins every cell to a
factor row of the fixed side. Where those rows fit a broadcast, the cells may lie anywhere. Where they don't, the cells
are cached a second time, spread over the partitions by the fixed side's id,
so that only factor rows travel in each half-step and no cell ever does.

An id with more than a partition's share of all cells is hot. Its cells are
dealt over several partitions by the id on the other side, and its factor row
is sent to each of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nnfactor.operators.factors import factor_broadcast_limit, fits_broadcast
from nnfactor.operators.metrics import error_sums
from nnfactor.operators.tiles import Tiles


class CellLayouts:
    """The cells ``(user, item, rating, ...)`` and, once needed, their copies by user and by item.

    ``cells`` should be persisted by the caller, who also releases them. Runs
    in several threads may share one object.
    """

    def __init__(self, cells: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK, partitions: int | None = None):
        self.cells = cells
        self.level = level
        self.partitions = partitions
        self._tiles: Tiles | None = None
        self._kept: dict[str, tuple[DataFrame, DataFrame | None]] = {}
        self._lock = Lock()

    def tiles(self) -> Tiles:
        """The cells in tiles, cut once."""
        with self._lock:
            if self._tiles is None:
                self._tiles = Tiles(self.cells, self.partitions, self.level)
            return self._tiles

    def fill(self) -> None:
        """Read the cells now, and cut them where training takes tiles."""
        self.cells.count()
        if factor_broadcast_limit(self.cells.sparkSession) >= 0:
            self.tiles().fill()

    def error_sums(self, user_factors: DataFrame, item_factors: DataFrame, rank: int) -> Mapping[str, float]:
        """The row of :func:`nnfactor.operators.metrics.error_sums` for factor tables of all rated ids."""
        if factor_broadcast_limit(self.cells.sparkSession) >= 0:
            return self.tiles().error_sums(user_factors, item_factors, rank)
        return error_sums(self.cells, user_factors, item_factors).first().asDict()

    def _by(self, side: str) -> tuple[DataFrame, DataFrame | None]:
        """The cells spread by the id of ``side``, and its hot ids with their numbers of parts."""
        with self._lock:
            return self._spread(side)

    def _spread(self, side: str) -> tuple[DataFrame, DataFrame | None]:
        if side not in self._kept:
            spark = self.cells.sparkSession
            cells = self.cells.select("user", "item", "rating")
            # The count that Spark deals the factor rows out to, so that both sides of the join meet.
            partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            share = cells.count() / partitions
            # Fewer ids than partitions can hold more than a partition's share.
            hot = cells.groupBy(F.col(side).alias("id")).agg(F.ceil(F.count("*") / F.lit(share)).cast("int").alias("parts")).where("parts > 1")
            rows = hot.collect()
            keys = [side]
            if rows:
                hot = spark.createDataFrame(rows, hot.schema)
                other = "item" if side == "user" else "user"
                part = F.coalesce(F.pmod(F.xxhash64(other), F.col("parts")), F.lit(0)).cast("int")
                cells = cells.join(F.broadcast(hot.withColumnRenamed("id", side)), side, "left").select("user", "item", "rating", part.alias("part"))
                keys = [side, "part"]
            self._kept[side] = cells.repartition(partitions, *keys).persist(self.level), hot if rows else None
        return self._kept[side]

    def for_half_step(self, fixed: DataFrame, by: str, other: str, fixed_bytes: int, updated_bytes: int, limit: int) -> tuple[DataFrame, DataFrame]:
        """The cells and the fixed side's rows to hand to a half-step, given the sizes of both factor tables.

        Cells that are already spread by the updated id are taken for a
        broadcast too, as they leave one partial sum for each id.
        """
        if fits_broadcast(fixed_bytes, limit):
            return (self.cells if fits_broadcast(updated_bytes, limit) else self._by(by)[0]), fixed
        cells, hot = self._by(other)
        if hot is None:
            return cells, fixed
        parts = fixed.join(F.broadcast(hot), "id", "left")
        return cells, parts.select("id", "features", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))

    def release(self) -> None:
        for cells, _ in self._kept.values():
            cells.unpersist()
        self._kept.clear()
        if self._tiles is not None:
            self._tiles.release()
            self._tiles = None
