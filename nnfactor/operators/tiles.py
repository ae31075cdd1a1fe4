"""The training matrix in tiles, and half-steps over whole tiles.

Users and items are dealt into blocks by a hash of their ids. A tile holds
the cells of one user block and one item block as packed arrays in one row,
so NumPy adds up its cross products in a few calls instead of Spark joining
and grouping cell by cell.

The tiles of a user block are cached in one partition and never move. In each
half-step the user blocks come to their tiles. The item blocks either come to
every user block, or get from each tile what it adds to their cross products.
Nothing of this passes through the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nnfactor.operators import kernels as K

# Cells that are worth a user block of their own, cells from which every core gets one, the most cells of a user block,
# and those of a tile. Each block takes all item factors, so blocks must not multiply as fast as the items do.
_LEAST, _SHARE, _MOST, _TILE = 100_000, 1_000_000, 64_000_000, 1_000_000
# Cells from which a half-step takes so long that fits should use idle cores rather than share their jobs.
_LONG = 10_000_000


def user_blocks(n_cells: int, partitions: int | None, cores: int) -> int:
    """How many user blocks to make: ``partitions`` at least, one for each core where that pays, and more only for the largest matrices."""
    wanted = max(partitions or cores, min(cores, math.ceil(n_cells / _SHARE)), math.ceil(n_cells / _MOST))
    return max(1, min(wanted, math.ceil(n_cells / _LEAST)))


class Tiles:
    """The cells ``(user, item, rating, ...)`` as cached tiles, and the steps of training over them."""

    def __init__(self, cells: DataFrame, partitions: int | None = None, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
        spark = cells.sparkSession
        self.n_cells = n = cells.count()
        cores = spark.sparkContext.defaultParallelism
        self.n_rows = user_blocks(n, partitions, cores)
        self.n_cols = max(1, math.ceil(n / self.n_rows / _TILE))
        # Numbers of user blocks that Spark deals to different partitions.
        numbers = spark.range(64 * self.n_rows).selectExpr("CAST(id AS int) AS k").groupBy(F.expr(f"pmod(hash(k), {self.n_rows})")).agg(F.min("k").alias("k"))
        self.numbers = sorted(r["k"] for r in numbers.collect())
        self.id_types = {side: cells.schema[side].dataType for side in ("user", "item")}
        counted = {"n_rows": F.lit(1.0), "sumsq": F.col("rating") * F.col("rating")}
        extra = [F.col(c) if c in cells.columns else value.alias(c) for c, value in counted.items()]
        keyed = cells.select(self._number("user", "user").alias("row"), self._number("item", "item").alias("col"), "user", "item", "rating", *extra)
        arrays = ", ".join(f"{side}s array<{kind.simpleString()}>, {side}s_at binary" for side, kind in self.id_types.items())
        tiles = keyed.groupBy("row", "col").applyInArrow(K.make_tile, f"row int, col int, {arrays}, rating binary, n_rows binary, sumsq binary")
        self.tiles = tiles.repartition(self.n_rows, "row").sortWithinPartitions("row", "col").persist(level)
        # The first tile of each user block.
        self.first = sorted(tuple(r) for r in self.tiles.select("row", "col").groupBy("row").agg(F.min("col")).collect())
        # Not coalesced, however small: starting factors are drawn where the ids are.
        self.ids = {
            side: self.tiles.select(F.explode(f"{side}s").alias("id")).distinct().repartition(max(self.n_rows, partitions or 0, cores), "id").persist(level)
            for side in ("user", "item")
        }

    def _number(self, side: str, column: str) -> Column:
        """The number of an id's block."""
        if side == "item":
            return F.pmod(F.xxhash64(column), F.lit(self.n_cols)).cast("int")
        return F.element_at(F.array(*map(F.lit, self.numbers)), F.pmod(F.xxhash64(column), F.lit(len(self.numbers))).cast("int") + 1)

    def _schema(self, side: str) -> str:
        return f"block int, ids array<{self.id_types[side].simpleString()}>, x binary, sums array<double>"

    def pack(self, factors: DataFrame, side: str, rank: int) -> DataFrame:
        """Factor rows ``(id, features)`` as blocks ``(block, ids, x, sums)``."""
        rows = factors.select(self._number(side, "id").alias("block"), F.col("id").cast(self.id_types[side]).alias("id"), "features")
        n = self.n_rows if side == "user" else self.n_cols
        return rows.repartition(n, "block").sortWithinPartitions("block").mapInArrow(K.make_pack_kernel(rank), self._schema(side))

    def unpack(self, blocks: DataFrame, side: str, scale: np.ndarray) -> DataFrame:
        """Blocks as factor rows ``(id, features)``, times ``scale``."""
        schema = T.StructType([T.StructField("id", self.id_types[side]), T.StructField("features", T.ArrayType(T.DoubleType()))])
        return blocks.select("ids", "x").mapInArrow(K.make_unpack_kernel(len(scale), scale), schema)

    def _with_users(self, users: DataFrame, *columns: str) -> DataFrame:
        """Every tile, and the user block beside the first of its tiles."""
        blocks = users.select(F.col("block").alias("row"), "ids", "x").hint("merge")
        tiles = ["row", "col", "users", "items", "users_at", "items_at", "rating", *columns]
        is_first = F.struct("row", "col").isin([F.struct(F.lit(row), F.lit(col)) for row, col in self.first]) if self.first else F.lit(False)
        return self.tiles.select(*tiles).join(blocks, "row").select(*tiles, *[F.when(is_first, F.col(c)).alias(c) for c in ("ids", "x")])

    def _with_both(self, users: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
        """Every tile with both its blocks. Only the user block's number decides where they meet."""
        copies = items.select(F.explode(F.array(*map(F.lit, self.numbers))).alias("row"), F.col("block").alias("y_block"), F.col("ids").alias("y_ids"), F.col("x").alias("y"))
        tiles = self._with_users(users, *columns)
        return tiles.join(copies.hint("merge"), (tiles["row"] == copies["row"]) & (tiles["col"] - copies["y_block"] == 0)).drop(copies["row"])

    def half_step(
        self, side: str, x: DataFrame, fixed: DataFrame, b: np.ndarray, sweeps: int, x_scale: np.ndarray, fixed_scale: np.ndarray, models: int = 1
    ) -> DataFrame:
        """The blocks of ``side`` after ``sweeps`` sweeps, with the other side fixed, whose Gram matrix is ``b``.

        The rows may hold several models, one's components after the other's.
        """
        if side == "user":
            return self._with_both(x, fixed).mapInArrow(K.make_user_kernel(b, sweeps, x_scale, fixed_scale, models), self._schema(side))
        products = self._with_users(fixed).mapInArrow(K.make_item_products_kernel(len(b), fixed_scale), self._schema(side))
        parts = x.select("block", "ids", "x", F.lit(0).alias("part")).unionByName(products.select("block", "ids", "x", F.lit(1).alias("part")))
        met = parts.repartition(self.n_cols, "block").sortWithinPartitions("block", "part")
        return met.mapInArrow(K.make_item_kernel(b, sweeps, x_scale, models), self._schema(side))

    def error_sums(self, user_factors: DataFrame, item_factors: DataFrame, rank: int) -> dict[str, float]:
        """The sums of :func:`nnfactor.operators.metrics.error_sums` for factor rows; fails if a rated id has none."""
        same = np.ones(rank)
        return self.block_error_sums(self.pack(user_factors, "user", rank), self.pack(item_factors, "item", rank), same, same)[0]

    def block_error_sums(self, users: DataFrame, items: DataFrame, user_scale: np.ndarray, item_scale: np.ndarray, models: int = 1) -> list[dict[str, float]]:
        """The same sums for factor blocks times their scales, one dictionary for each of their models."""
        joined = self._with_both(users, items, "n_rows", "sumsq")
        sums = joined.mapInArrow(K.make_error_kernel(user_scale, item_scale, models), "model int, " + ", ".join(f"{c} double" for c in K.ERROR_SUMS))
        rows = {r["model"]: r for r in sums.groupBy("model").agg(*[F.sum(c).alias(c) for c in K.ERROR_SUMS]).collect()}
        found = [{c: rows[m][c] if m in rows else 0.0 for c in K.ERROR_SUMS} for m in range(models)]
        if found[0]["missing"]:
            raise ValueError(f"rated ids without a factor row in {int(found[0]['missing'])} cells")
        return found

    def runs_at_once(self, runs: int, most: int) -> int:
        """How many of ``runs`` fits should share their jobs: all, unless the work is long and would leave cores idle."""
        side_by_side = 1 if self.n_cells < _LONG else max(1, self.tiles.sparkSession.sparkContext.defaultParallelism // self.n_rows)
        return min(math.ceil(runs / side_by_side), most)

    def fill(self) -> None:
        """Cut and cache the tiles now instead of at their first use."""
        for ids in self.ids.values():
            ids.count()

    def release(self) -> None:
        for ids in self.ids.values():
            ids.unpersist()
        self.tiles.unpersist()
