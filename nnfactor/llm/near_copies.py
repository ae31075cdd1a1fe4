"""Join documents whose word n-gram sets have a Jaccard similarity above a threshold.

Documents are hashed into MinHash signatures, cut into bands of rows. Two
documents that agree on a whole band meet in a bucket and are compared on
their full n-gram sets. The numbers of bands and rows follow from the wanted
recall at the threshold.

Documents with equal n-gram sets are one class from the start: one member
stands for all of them. Classes that meet in a bucket are compared inside
tasks, in blocks of bounded size. A pair counts in the first band in which it
meets. A task returns, for every class, how many documents it is linked to,
and one edge to the smallest class it is connected with. So neither copies
nor the pairs of a large group are ever written out, but no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nnfactor.llm.components import connected_components
from nnfactor.storage import Scratch

MIX = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 50_000
BLOCK_GRAMS = 250_000
BLOCK_ROWS = 400
COLUMNS = 2048


def choose_bands(threshold: float, recall: float, hashes: int = 160) -> tuple[int, int]:
    """Bands and rows: the most selective choice of at most ``hashes`` that finds ``recall`` of pairs at ``threshold``."""
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def gram_set(text: str | None, hashes: dict[bytes, int], n: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word ``n``-grams, letters in lower case.

    A text of fewer words is one gram of all its words; one without words has none.
    """
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    single = np.array(list(map(hashes.__getitem__, words)), np.uint64)
    n = min(n, len(single))
    if not n:
        return single
    count = len(single) - n + 1
    grams = np.full(count, n, np.uint64)
    for i in range(n):
        grams = (grams ^ (grams >> np.uint64(29))) * MIX + single[i : i + count]
    return np.unique((grams ^ (grams >> np.uint64(32))) * MIX)


def band_hashes(sets: list[np.ndarray], bands: int, rows: int, seed: int = 11) -> np.ndarray:
    """One 64-bit hash for each set and band. Every set must have a member."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 32, (bands, rows), dtype=np.uint32) | np.uint32(1)
    salts = rng.integers(0, 1 << 63, rows).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), bands), np.uint64)
    for band in range(bands):
        for factor, salt in zip(factors[band], salts, strict=True):
            out[:, band] = (out[:, band] ^ (out[:, band] >> np.uint64(31))) * MIX + np.minimum.reduceat(values * factor, starts).astype(np.uint64) * salt
    return out


def _in_parts(batch: pd.DataFrame, characters: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Cut a batch so that long texts don't add up to large arrays."""
    part = batch["text"].str.len().fillna(0).cumsum() // characters
    for _, rows in batch.groupby(part, sort=False):
        yield rows


def _signatures(bands: int, rows: int, n: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            for part in _in_parts(batch):
                sets = [gram_set(t, hashes, n) for t in part["text"]]
                kept = [i for i, s in enumerate(sets) if len(s)]
                keys: list[int | None] = [None] * len(sets)
                found: list[np.ndarray | None] = [None] * len(sets)
                if kept:
                    for i, row in zip(kept, band_hashes([sets[i] for i in kept], bands, rows).view(np.int64), strict=True):
                        keys[i] = int.from_bytes(blake2b(sets[i].tobytes(), digest_size=8).digest(), "little", signed=True)
                        found[i] = row
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "text_hash": part["text_hash"].to_numpy(),
                        "class_key": pd.array(keys, dtype="Int64"),
                        "grams": [len(s) for s in sets],
                        "bands": found,
                    }
                )

    return sign


def _sets(bands: int, rows: int, n: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            for part in _in_parts(batch):
                sets = [gram_set(t, hashes, n) for t in part["text"]]
                yield part[["class_key", "copies"]].assign(grams=[s.tobytes() for s in sets], bands=list(band_hashes(sets, bands, rows).view(np.int64)))

    return build


def common_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many members each set of ``a`` shares with each set of ``b``."""
    out = np.zeros((len(a), len(b)), np.int64)
    values = np.concatenate([*a, *b])
    owner = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in [*a, *b]])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    ids = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(values))))
    left = owner < len(a)
    both = (np.bincount(ids[left], minlength=len(starts)) > 0) & (np.bincount(ids[~left], minlength=len(starts)) > 0)
    column = np.cumsum(both) - 1
    used = both[ids]
    owner, ids = owner[used], column[ids[used]]
    for first in range(0, int(both.sum()), COLUMNS):
        here = (ids >= first) & (ids < first + COLUMNS)
        marks = np.zeros((len(a) + len(b), min(COLUMNS, int(both.sum()) - first)), np.float32)
        marks[owner[here], ids[here] - first] = 1
        out += (marks[: len(a)] @ marks[len(a) :].T).astype(np.int64)
    return out


def _compare(threshold: float):
    def links(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """Links of one block pair: ``side`` 0 meets 1; where both blocks are one, ``side`` is 2."""
        band = int(group["band"].iloc[0])
        keys, copies = group["class_key"].to_numpy(), group["copies"].to_numpy()
        sets = [np.frombuffer(g, np.uint64) for g in group["grams"]]
        bands = np.stack(group["bands"].to_numpy())
        sizes = np.array(list(map(len, sets)))
        side = group["side"].to_numpy()
        own = (side == 2).any()
        a, b = (np.arange(len(sets)),) * 2 if own else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
        if not len(a) or not len(b):
            return _EMPTY
        shared = common_counts([sets[i] for i in a], [sets[i] for i in b])
        alike = shared >= threshold * (sizes[a][:, None] + sizes[b][None, :] - shared) - 1e-9
        x, y = np.nonzero(alike)
        x, y = a[x], b[y]
        new = x < y if own else np.ones(len(x), bool)
        x, y = x[new], y[new]
        for earlier in range(band):
            new = bands[x, earlier] != bands[y, earlier]
            x, y = x[new], y[new]
        if not len(x):
            return _EMPTY
        linked = np.bincount(x, copies[y], len(sets)) + np.bincount(y, copies[x], len(sets))
        root = keys.copy()
        while True:
            before = root.copy()
            np.minimum.at(root, x, root[y])
            np.minimum.at(root, y, root[x])
            if (before == root).all():
                break
        found = linked > 0
        return pd.DataFrame({"class_key": keys[found], "root": root[found], "links": linked[found].astype(np.int64)})

    return links


_EMPTY = pd.DataFrame({"class_key": np.zeros(0, np.int64), "root": np.zeros(0, np.int64), "links": np.zeros(0, np.int64)})


def near_copies(
    documents: DataFrame,
    scratch: Scratch,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, text_hash, group_key, class_id, copy_of, n_links``.

    ``n_links`` is the number of other documents with a similarity of at
    least ``threshold``. Linked documents, directly or through others, share
    ``class_id``, the smallest ``doc_id`` among them; ``copy_of`` is the
    smallest one with an equal n-gram set. ``group_key`` is the same for linked
    documents and null for texts without words. Each link is found with a
    chance of at least ``recall``.

    Texts without words (null, empty, white space) have no n-grams: they are
    classes of their own without links. Rows with a null id are counted and
    linked like others. Repeated rows are copies of each other. Other columns
    are ignored. An empty table gives an empty result.
    """
    bands, rows = choose_bands(threshold, recall)
    text = F.col(text_col)
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.xxhash64(text), F.lit(0)).alias("text_hash"), text.alias("text"))
    signed = scratch.materialize(docs.mapInPandas(_signatures(bands, rows, n), "doc_id long, text_hash long, class_key long, grams int, bands array<long>"), "signatures")
    with_words = signed.where("class_key IS NOT NULL")
    classes = with_words.groupBy("class_key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("copy_of"), F.min(F.struct("doc_id", "text_hash")).alias("member"))

    # Members of a class have the same bands.
    spread = with_words.select("class_key", "grams", F.posexplode("bands").alias("band", "hash")).distinct()
    buckets = (
        spread.groupBy("band", "hash")
        .agg(F.count("*").alias("members"), F.sum("grams").alias("grams"), F.min("class_key").alias("least"), F.sum(F.col("class_key") % F.lit((1 << 31) - 1)).alias("who"))
        .where("members > 1")
        # Buckets with the same members are compared once, in their first band.
        .groupBy("members", "grams", "least", "who")
        .agg(F.min(F.struct("band", "hash")).alias("bucket"))
        .select("bucket.band", "bucket.hash", F.ceil(F.greatest(F.col("members") / BLOCK_ROWS, F.col("grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    )
    places = scratch.materialize(spread.drop("grams").join(buckets, ["band", "hash"]), "places")

    compared = places.select("class_key").distinct().join(classes, "class_key").select("class_key", "copies", F.col("member.doc_id").alias("id"), F.col("member.text_hash").alias("text_hash"))
    texts = docs.join(compared, docs["doc_id"].eqNullSafe(compared["id"]) & (docs["text_hash"] == compared["text_hash"])).select("class_key", "copies", "text")
    sets = texts.mapInPandas(_sets(bands, rows, n), "class_key long, copies long, grams binary, bands array<long>").dropDuplicates(["class_key"])
    block = F.pmod(F.xxhash64("class_key"), F.col("blocks")).cast("int")
    pairs = (
        places.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "class_key", "band", "hash",
            F.least("block", "other").alias("first"),
            F.greatest("block", "other").alias("second"),
            F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int")).alias("side"),
        )
        .join(sets, "class_key")
    )
    found = pairs.groupBy("band", "hash", "first", "second").applyInPandas(_compare(threshold), "class_key long, root long, links long")
    found = scratch.materialize(found, "links")

    links = found.groupBy("class_key").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("class_key").alias("a"), F.col("root").alias("b")), scratch)
    grouped = (
        classes.join(links, "class_key", "left")
        .join(groups.withColumnRenamed("node", "class_key"), "class_key", "left")
        .select("class_key", "copies", "copy_of", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "class_key").alias("group_key"))
    )
    ids = grouped.groupBy("group_key").agg(F.min("copy_of").alias("class_id"))
    return signed.join(grouped.join(ids, "group_key"), "class_key", "left").select(
        "doc_id",
        "text_hash",
        "group_key",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
    )


def keep_one(documents: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` without near copies, and one row of each linked group: the smallest id.

    ``found`` is the result of :func:`near_copies` for the same documents.
    Texts without words all stay.
    """
    mine = documents.withColumns({"_id": F.col(id_col).cast("long"), "_hash": F.coalesce(F.xxhash64(F.col(text_col)), F.lit(0))})
    best = found.where("group_key IS NOT NULL").groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("best"))
    kept = best.select(F.col("best.doc_id").alias("_kept_id"), F.col("best.text_hash").alias("_kept_hash"), F.lit(True).alias("_once"))
    wordless = found.where("group_key IS NULL").select(F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash"), F.lit(False).alias("_once")).distinct()
    kept = kept.union(wordless)
    joined = mine.join(kept, F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_hash")))
    turn = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_id"))
    return joined.withColumn("_turn", turn).where("_turn = 1 OR NOT _once").select(documents.columns)
