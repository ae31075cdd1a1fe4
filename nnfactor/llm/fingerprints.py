"""Document fingerprints from modular prefix hashes.

For a text ``c`` and a base ``B``, the prefix array ``S[i]`` adds up
``c[j] * B**j`` modulo a prime for ``j < i``. Two differences of it, scaled to
one power, tell whether any two spans are equal without reading them again.
The same array gives the hash of every window of the text at once. A
fingerprint keeps the smallest window hashes, so that texts that share
windows share entries wherever the windows stand, and the likeness of two
fingerprints estimates the share of common windows. The hash of the whole text
stands first and tells texts apart that differ in a word only. Binary search over the
prefix arrays finds how far two texts agree from given places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRIME = np.uint64(2**31 - 1)
BASES = (np.uint64(1_103_515_245), np.uint64(69_069_069))
WINDOW = 32
ENTRIES = 64
_SHIFT = np.uint64(31)


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the Mersenne prime, for ``x`` below 2**62."""
    x = (x & PRIME) + (x >> _SHIFT)
    return np.where(x >= PRIME, x - PRIME, x)


class _Powers:
    """Powers of a base modulo the prime, extended by doubling."""

    def __init__(self, base: np.uint64):
        self.values = np.array([1, base], np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            last = _reduced(self.values[-1:] * self.values[1:2])
            self.values = np.concatenate([self.values, _reduced(self.values * last)])
        return self.values[:n]


_POWERS = tuple(_Powers(b) for b in BASES)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class PrefixHash:
    """Prefix arrays of one text for span equality and common extensions."""

    def __init__(self, text: str, bases: int = 2):
        points = code_points(text) + np.uint64(1)
        self.length = len(points)
        self.prefix = []
        for powers in _POWERS[:bases]:
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(_reduced(points * powers.upto(self.length)), out=sums[1:])
            self.prefix.append(sums)

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` characters, equal for equal spans of any text."""
        span = self.prefix[0][width:] - self.prefix[0][:-width]
        # Every difference carries B**start; multiplying by B**(-start) removes it.
        return _reduced(_reduced(span) * _INVERSE.upto(len(span)))

    def same(self, start: int, other: PrefixHash, other_start: int, length: int) -> bool:
        """Whether two spans of ``length`` characters are equal (up to a chance of about 2**-62)."""
        for powers, mine, theirs in zip(_POWERS, self.prefix, other.prefix, strict=False):
            a = int(mine[start + length] - mine[start]) * int(powers.upto(other_start + 1)[other_start])
            b = int(theirs[other_start + length] - theirs[other_start]) * int(powers.upto(start + 1)[start])
            if (a - b) % int(PRIME):
                return False
        return True

    def common_extension(self, start: int, other: PrefixHash, other_start: int) -> int:
        """How many characters agree from ``start`` here and ``other_start`` there on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


_INVERSE = _Powers(np.uint64(pow(int(BASES[0]), -1, int(PRIME))))


def entries(prefix: PrefixHash) -> np.ndarray:
    """The smallest distinct window hashes of a text, ascending; a short text is one window."""
    if not prefix.length:
        return np.zeros(0, np.uint64)
    hashes = prefix.windows(min(WINDOW, prefix.length))
    hashes = _reduced((hashes ^ (hashes >> np.uint64(15))) * np.uint64(1_812_433_253))
    few = hashes[hashes < int(PRIME) * 4 * ENTRIES // len(hashes)] if len(hashes) > 8 * ENTRIES else hashes
    smallest = np.unique(few)[:ENTRIES]
    return smallest if len(smallest) == ENTRIES else np.unique(hashes)[:ENTRIES]


def as_text(prefix: PrefixHash, values: np.ndarray) -> str:
    """The hash of the whole text, then its entries, in hexadecimal digits; nothing for an empty text."""
    whole = [int(sums[-1]) % int(PRIME) for sums in prefix.prefix] if prefix.length else []
    return np.concatenate([np.array(whole, np.int64), values.astype(np.int64)]).astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common windows, from two fingerprints; 1 for two empty ones."""
    union = np.union1d(a, b)[:ENTRIES]
    if not len(union):
        return 1.0
    return float(np.isin(np.intersect1d(a, b), union).sum() / len(union))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order; each is compared with the next. Borrowed rows only end a partition."""
    held: tuple | None = None
    for batch in batches:
        out = []
        for group, doc_id, text, borrowed in zip(batch["bucket"], batch["doc_id"], batch["text"], batch["borrowed"], strict=True):
            prefix = PrefixHash(text)
            now = (group, doc_id, text, prefix, entries(prefix))
            if held is not None and held[0] == group:
                out.append(_row(held, now))
            held = None if borrowed else now
        if out:
            yield pd.DataFrame(out, columns=_COLUMNS)


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "shared_start"]
SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, shared_start long"


def _row(this: tuple, after: tuple) -> tuple:
    _, doc_id, text, prefix, own = this
    cut = len(text) // 3
    edited = text[: len(text) - cut] + after[2][:cut]
    edited_prefix = PrefixHash(edited)
    changed = entries(edited_prefix)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    shared = prefix.common_extension(0, edited_prefix, 0)
    return doc_id, len(text), digest, as_text(prefix, own), as_text(edited_prefix, changed), likeness(own, changed), likeness(own, after[4]), shared


def fingerprint_edits(documents: DataFrame, partitions: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and its edited text: the last third replaced by the start of the next document.

    The next document is the one with the next smaller id; the last is
    followed by the first. Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next, shared_start``;
    the last column is how many characters text and edited text share from
    their start. Equal texts have equal fingerprints.

    Null texts count as empty; an empty text has an empty fingerprint. Null
    ids come last, and rows of one id are ordered by their text's hash. A
    single document is its own next. Texts move once: ids are cut into
    ranges, four for each partition, and each range also gets the first
    document of the next one.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = 4 * partitions
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    least = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    # Range 0 holds the largest ids.
    ranged = docs.withColumn("bucket", F.lit(len(bounds)) - F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda x: x < least)))
    firsts = [
        (r["bucket"], r["first"]["id"], r["first"]["h"])
        for r in ranged.groupBy("bucket").agg(F.max(F.struct(least.alias("id"), F.xxhash64("text").alias("h"))).alias("first")).orderBy("bucket").collect()
    ]
    if not firsts:
        return docs.sparkSession.createDataFrame([], SCHEMA)
    before = {bucket: firsts[i - 1][0] for i, (bucket, _, _) in enumerate(firsts)}
    is_first = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(i).alias("id"), F.lit(h).alias("h"), F.lit(before[b]).alias("to")) for b, i, h in firsts])
    lent = F.filter(is_first, lambda f: (f.b == F.col("bucket")) & (f.id == least) & (f.h == F.xxhash64("text")))
    copies = F.concat(
        F.array(F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("borrowed"))),
        F.transform(lent, lambda f: F.struct(f.to.alias("bucket"), F.lit(True).alias("borrowed"))),
    )
    spread = ranged.select("doc_id", "text", F.inline(copies))
    return (
        spread.repartition(partitions, "bucket")
        .sortWithinPartitions("bucket", "borrowed", F.desc_nulls_last("doc_id"), F.desc(F.xxhash64("text")))
        .mapInPandas(_compare, SCHEMA)
    )
