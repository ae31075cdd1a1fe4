"""Export a matrix with ids of any type as whole-number triplets, with dictionaries to translate back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nnfactor.storage import Scratch, path_exists

_ROW_BITS = 33  # monotonically_increasing_id counts a partition's rows in its lower bits


def number_ids(ids: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Distinct values of the single column of ``ids`` with ``number`` 0, 1, 2, ... in rising order.

    Strings rise by code point. The values are sorted over all partitions and
    written with their place; only one count for each partition is then
    summed up in order.
    """
    (column,) = ids.columns
    placed = ids.distinct().orderBy(column).select(
        column, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1).alias("place")
    )
    placed = scratch.materialize(placed, name)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return placed.join(parts, "part").select((F.col("first") + F.col("place")).cast("int").alias("number"), column)


def export_triplets(matrix: DataFrame, target: str, scratch: Scratch, user_name: str = "user_id", item_name: str = "item_id") -> DataFrame:
    """Write ``(user, item, rating)`` with ids of any type as text lines of whole numbers; fails if ``target`` exists.

    ``{target}/triplets`` holds the lines ``user,item,rating`` without a
    header, ``{target}/users`` and ``{target}/items`` the dictionaries. Returns
    the numbered cells with the original ids under the given names.
    """
    if path_exists(matrix.sparkSession, target):
        raise FileExistsError(f"target {target} already exists")
    cells = scratch.materialize(matrix.select(F.col("user").alias(user_name), F.col("item").alias(item_name), "rating"), "cells")
    for column, folder in ((user_name, "users"), (item_name, "items")):
        number_ids(cells.select(column), scratch, folder).write.parquet(f"{target}/{folder}")
    spark = matrix.sparkSession
    users, items = (spark.read.parquet(f"{target}/{folder}").withColumnRenamed("number", side) for folder, side in (("users", "user"), ("items", "item")))
    numbered = scratch.materialize(cells.join(users, user_name).join(items, item_name).select("user", "item", "rating", user_name, item_name), "numbered")
    numbered.select(F.concat_ws(",", "user", "item", "rating")).write.text(f"{target}/triplets")
    return numbered
