"""Bounded training samples for classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def balanced_sample(rows: DataFrame, label: str, text: str, per_class: int, seed: int = 5) -> DataFrame:
    """About ``per_class`` distinct texts of every value of ``label`` (all, if it has fewer), by seeded hash.

    Only one count per label value reaches the driver. Rows without label or
    text are left out.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    share = F.pmod(F.xxhash64(F.lit(seed), F.col(text)), F.lit(1 << 40)) / float(1 << 40)
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.approx_count_distinct(text).alias("n")).collect()}
    keep = reduce(lambda a, b: a | b, [(F.col(label) == k) & (share < per_class / max(n, 1)) for k, n in counts.items()], F.lit(False))
    return rows.where(keep).select(label, text).dropDuplicates([text])
