"""Reproducible random starting factors.

``rand`` and ``randn`` depend on how rows fall into partitions, so a retried
or re-partitioned job would draw different numbers. Here every entry is a
pure function of ``(seed, side, id, component)``: an MD5 digest gives two
uniform numbers and the Box-Muller transform turns them into one standard
normal draw. The same seed therefore gives the same factors on any cluster
layout, and a lost task recomputes exactly what it lost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def _uniform(hex_digits: Column) -> Column:
    """Map 8 hex digits to the open interval (0, 1)."""
    return (F.conv(hex_digits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(_TWO_32)


def hashed_normal(seed: int, side: str, id_col: Column, j: Column) -> Column:
    """A standard normal draw keyed by seed, side, id and component index."""
    return _normal(_digest(seed, side, id_col, j))


def _digest(seed: int, side: str, id_col: Column, j: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(int(seed))), F.lit(side), id_col.cast("string"), j.cast("string")))


def _normal(h: Column) -> Column:
    u1 = _uniform(F.substring(h, 1, 8))
    u2 = _uniform(F.substring(h, 9, 8))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def random_features(seed: int, side: str, id_col: Column, rank: int) -> Column:
    """``rank`` entries of ``max(0, z)``, z standard normal: about half are zero."""
    if rank < 1:
        raise ValueError(f"rank must be at least 1, got {rank}")
    # Digests in a step of their own, as both numbers of a draw come from one.
    digests = F.transform(F.sequence(F.lit(0), F.lit(rank - 1)), lambda j: _digest(seed, side, id_col, j))
    return F.transform(digests, lambda h: F.greatest(F.lit(0.0), _normal(h)))
