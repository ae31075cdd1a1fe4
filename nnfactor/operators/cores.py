"""The densest part of a matrix: users and items that have enough cells among each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nnfactor.storage import Scratch

SIDES = {"user": "item", "item": "user"}


def core_cells(cells: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """The largest set of cells in which every user and every item has at least ``k``.

    ``cells`` has one row per ``(user, item)``. The set is unique and may be
    empty. Ids with too few cells fall round by round, each taking one from
    the count of every id that it shares a cell with. A round writes only the
    counts of the ids still in; the cells stay as they are until the end and
    are only joined to the ids that just fell. There are as many rounds as
    removals follow from each other.
    """
    cells = scratch.materialize(cells, "cells")
    counts = [cells.groupBy(F.col(side).alias("id")).agg(F.count("*").alias("n")).select(F.lit(side).alias("side"), "id", "n") for side in SIDES]
    left = scratch.materialize(counts[0].unionByName(counts[1]), "counts-0")
    done = 0
    while not (fallen := left.where(F.col("n") < k)).isEmpty():
        lost = [
            cells.join(fallen.where(F.col("side") == other).select(F.col("id").alias(other)), other, "left_semi")
            .groupBy(F.col(side).alias("id")).agg(F.count("*").alias("lost")).select(F.lit(side).alias("side"), "id", "lost")
            for side, other in SIDES.items()
        ]
        stay = left.where(F.col("n") >= k).join(lost[0].unionByName(lost[1]), ["side", "id"], "left")
        left = scratch.materialize(stay.select("side", "id", (F.col("n") - F.coalesce("lost", F.lit(0))).alias("n")), f"counts-{done + 1}")
        scratch.remove(scratch.path(f"counts-{done}"))
        done += 1
    for side in SIDES:
        cells = cells.join(left.where(F.col("side") == side).select(F.col("id").alias(side)), side, "left_semi")
    return cells
