"""Remove every passage of a fixed number of bytes, or of words, that occurs more than once.

A passage may start at any byte of any text, so a suffix array of the corpus
would tell all repeats, but no machine holds it. Two steps keep the sorting
small and exact.

*Anchors.* Of the short grams in a passage, the one with the smallest hash is
its anchor. Equal passages have equal anchors in the same place, so only
passages with a common anchor are ever compared. Neighbouring passages mostly
share their anchor; such a run is one row. A run that occurs twice as a whole
is repeated, and an anchor seen once rules its run out. What is left are runs
whose anchors match but whose surroundings differ, at the edges of copies.

*Merged Burrows-Wheeler transforms.* These runs are gathered in bins by
anchor. A passage is a string of a few wide letters, each the hash of a block
of bytes. Every shard of a bin has its strings' rotations sorted once, giving
its transform. The shards are then merged by interleave refinement: each
round reads the next letter of every shard's transform in the present merged
order and deals the places out by letter, which sorts them by one letter
more, without comparing suffixes again. The blocks that stay together after
as many rounds as a passage has letters are the repeated intervals.

Passages of a number of words have no fixed length in bytes. For them, a text
is rewritten with a code of four bytes for each word, where they do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from nnfactor.storage import Scratch

GRAM = 100
LETTERS = 2
BIN_BYTES = 1 << 20
SHARD_STRINGS = 200_000
PIECE = 1 << 18
CROWDED = 10_000
CODE = 4
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_RISING = _powers(int(_BASE), PIECE + 4096)
_FALLING = _powers(pow(int(_BASE), -1, 1 << 64), PIECE + 4096)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_LETTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _BASE
    return x ^ (x >> np.uint64(29))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums of a polynomial hash, modulo 2**64."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) ^ np.uint64(0xA5A5)) * _RISING[: len(data)], out=out[1:])
    return out


def block_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes at every place."""
    return _mixed((sums[width:] - sums[:-width]) * _FALLING[: len(sums) - width])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    least, reach = values, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - reach : width - reach + n])


def anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with one anchor: ``(anchor hash, start, count, hash of the whole run)``."""
    sums = prefix_sums(data)
    grams = block_hashes(sums, GRAM)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchors = (sliding_minimum(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    ends = np.append(starts[1:], len(anchors))
    at = anchors[starts]
    whole = _mixed((sums[ends - 1 + length] - sums[starts]) * _FALLING[starts])
    # Equal runs also have their anchor in the same place and are equally long.
    whole = _mixed(whole + ((at - starts) * 65536 + ends - starts).astype(np.uint64))
    return grams[at], starts, ends - starts, whole


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run without ASCII white space starts and ends."""
    edges = np.diff(np.concatenate([[True], _SPACE[data], [True]]).astype(np.int8))
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def word_codes(text: bytes) -> bytes:
    """A hash of ``CODE`` bytes for each word, without the ASCII punctuation around it.

    A passage thus also matches where a sentence or a quotation ends with it.
    Words of punctuation alone count as they are.
    """
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return b""
    letters = np.append(np.flatnonzero(_LETTER[data]), len(data))
    low, high = np.searchsorted(letters, starts), np.searchsorted(letters, ends)
    first, last = np.where(high > low, letters[low], starts), np.where(high > low, letters[high - 1] + 1, ends)
    place = np.arange(starts[0], len(data)) - np.repeat(first, np.diff(np.append(starts, len(data))))
    values = (data[starts[0] :].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) ^ np.uint64(0xA5A5)) * _RISING[place % len(_RISING)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    return (_mixed(sums[last - starts[0]] - sums[first - starts[0]]) >> np.uint64(32)).astype(np.uint32).tobytes()


@F.pandas_udf(BinaryType())
def _coded(texts: pd.Series) -> pd.Series:
    return texts.map(word_codes)


def _runs(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row_key, text in zip(batch["row_key"], batch["data"], strict=True):
                data = np.frombuffer(text, np.uint8)
                for first in range(0, len(data) - length + 1, PIECE):
                    anchor, start, count, whole = anchor_runs(data[first : first + PIECE + length - 1], length)
                    out.append((np.full(len(start), row_key), anchor.view(np.int64), start + first, count, whole.view(np.int64)))
            if out:
                yield pd.DataFrame(dict(zip(("row_key", "anchor", "start", "count", "run"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return find


def letter_strings(data: bytes, count: int, length: int) -> np.ndarray:
    """The first ``count`` passages of ``data`` as strings of ``LETTERS`` wide letters."""
    width = length // LETTERS
    sums = prefix_sums(np.frombuffer(data, np.uint8))
    blocks = block_hashes(sums, width)
    columns = [blocks[i * width : i * width + count] for i in range(LETTERS - 1)]
    last = length - (LETTERS - 1) * width
    columns.append(block_hashes(sums, last)[(LETTERS - 1) * width :][:count])
    return np.stack(columns, axis=1)


def shard_transform(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted rotations of strings (letters from 1 up, 0 ends a string) and the letter before each.

    Returns the numbers of the rotations in order, ``string * (letters + 1) +
    first letter``, and their transform.
    """
    n, m = strings.shape
    closed = np.concatenate([strings, np.zeros((n, 1), strings.dtype)], axis=1)
    rotated = [np.roll(closed, -k, axis=1).ravel() for k in range(m + 1)]
    # Column k of all rotations: letter (first + k) of each.
    order = np.lexsort(rotated[::-1])
    return order, np.roll(closed, 1, axis=1).ravel()[order]


def merged_blocks(shards: list[np.ndarray]) -> list[np.ndarray]:
    """For the strings of every shard, the number of their block of equal strings over all shards."""
    rounds = shards[0].shape[1]
    orders, transforms = zip(*map(shard_transform, shards), strict=True)
    sizes = np.array(list(map(len, orders)))
    firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    transform = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(shards), dtype=np.uint16), sizes)
    block = np.zeros(len(shard), np.int64)

    def places(shard: np.ndarray) -> np.ndarray:
        """Where each merged place reads: every shard is read in its own order."""
        out = np.empty(len(shard), np.int64)
        out[np.argsort(shard, kind="stable")] = np.arange(len(shard))
        return out

    for _ in range(rounds):
        letters = transform[places(shard)]
        dealt = np.argsort(letters, kind="stable")
        letters, shard, block = letters[dealt], shard[dealt], block[dealt]
        new = (letters[1:] != letters[:-1]) | (block[1:] != block[:-1])
        block = np.concatenate([[0], np.cumsum(new)])
    at = places(shard)
    found = np.empty(len(shard), np.int64)
    found[at] = block
    out = []
    for first, order in zip(firsts, orders, strict=True):
        of_rotation = np.empty(len(order), np.int64)
        of_rotation[order] = found[first : first + len(order)]
        out.append(of_rotation[:: rounds + 1])
    return out


def repeated_strings(strings: np.ndarray) -> np.ndarray:
    """Which of the strings occur more than once, by merging the transforms of their shards."""
    letters = np.unique(strings, return_inverse=True)[1].reshape(strings.shape) + 1
    shards = [letters[i : i + SHARD_STRINGS] for i in range(0, len(letters), SHARD_STRINGS)]
    blocks = np.concatenate(merged_blocks(shards))
    return np.bincount(blocks)[blocks] > 1


def _resolve(length: int):
    def resolve(group: pd.DataFrame) -> pd.DataFrame:
        """Ranges of repeated passages in the runs of one bin."""
        strings = [letter_strings(d, c, length) for d, c in zip(group["data"], group["count"], strict=True)]
        repeated = repeated_strings(np.concatenate(strings))
        out, first = [], 0
        for row_key, start, count in zip(group["row_key"], group["start"], group["count"], strict=True):
            flags = np.diff(np.concatenate([[0], repeated[first : first + count].astype(np.int8), [0]]))
            out += [(row_key, start + a, start + b) for a, b in zip(np.flatnonzero(flags == 1), np.flatnonzero(flags == -1), strict=True)]
            first += count
        return pd.DataFrame(out, columns=["row_key", "start", "stop"])

    return resolve


def _slices(length: int):
    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [
                (row_key, r["anchor"], r["start"], r["count"], r["crowded"], text[r["start"] : r["start"] + r["count"] - 1 + length])
                for row_key, text, runs in zip(batch["row_key"], batch["data"], batch["runs"], strict=True)
                for r in runs
            ]
            yield pd.DataFrame(out, columns=["row_key", "anchor", "start", "count", "crowded", "data"])

    return take


def run_cells(data: bytes, anchor: int, count: int, length: int) -> tuple[np.ndarray, ...]:
    """A run cut where the anchor's place in the passage is a multiple of a fixed width.

    Gives the cells in the form of :func:`anchor_runs`. Their anchors are the
    bytes that all passages of a cell have in common, nearly whole passages.
    Equal passages have their anchor in the same place, so they are in equal
    cells of their runs.
    """
    width = math.isqrt(length - GRAM) + 1
    sums = prefix_sums(np.frombuffer(data, np.uint8))
    at = int(np.argmax(block_hashes(sums, GRAM).view(np.int64) == anchor))
    cells = (at - np.arange(count)) // width
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    ends, cells = np.append(starts[1:], count), cells[starts]
    first = at - cells * width
    shared = _mixed((sums[first + length - width + 1] - sums[first]) * _FALLING[first])
    whole = _mixed((sums[ends - 1 + length] - sums[starts]) * _FALLING[starts])
    return _mixed(shared + cells.astype(np.uint64)), starts, ends - starts, _mixed(whole + ((at - starts) * 65536 + ends - starts).astype(np.uint64))


def _cells(length: int):
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row_key, run_start, data, anchor, count in zip(*(batch[c] for c in ("row_key", "start", "data", "anchor", "count")), strict=True):
                shared, start, size, whole = run_cells(data, anchor, count, length)
                yield pd.DataFrame({"row_key": row_key, "anchor": shared.view(np.int64), "start": start + run_start, "count": size, "run": whole.view(np.int64)})

    return split


def _passages(length: int):
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [block_hashes(prefix_sums(np.frombuffer(d, np.uint8)), length).view(np.int64) for d in batch["data"]]
            sizes = list(map(len, hashes))
            if sizes:
                start = np.concatenate([np.arange(s, s + n) for s, n in zip(batch["start"], sizes, strict=True)])
                yield pd.DataFrame({"row_key": np.repeat(batch["row_key"].to_numpy(), sizes), "start": start, "passage": np.concatenate(hashes)})

    return split


def compare_runs(runs: DataFrame, scratch: Scratch, name: str) -> tuple[DataFrame, DataFrame]:
    """Runs that occur again as a whole, and one of each kind that may share some passages with another kind.

    An anchor seen once rules its run out; if all its runs are equal, they
    are repeated as a whole and there is nothing else to compare.
    """
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("seen"), F.min("run").alias("low"), F.max("run").alias("high")).where("seen > 1")
    matched = runs.join(anchors.select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "anchor")
    matched = scratch.materialize(matched, f"matched-{name}")
    counted = matched.where("mixed").groupBy("run").agg(F.count("*").alias("times"), F.min("row_key").alias("owner"))
    mixed = matched.where("mixed").join(counted, "run")
    whole = matched.where("NOT mixed").select("row_key", "start", "count").union(mixed.where("times > 1").select("row_key", "start", "count"))
    apart = mixed.where("row_key = owner").groupBy("run", "row_key").agg(F.min(F.struct("start", "count", "anchor")).alias("one")).select("row_key", "one.*")
    return whole, scratch.materialize(apart, f"apart-{name}")


def repeated_passages(texts: DataFrame, scratch: Scratch, length: int) -> DataFrame:
    """Ranges of places, ``row_key, start, stop``, where strings of ``length`` bytes start that occur again.

    ``texts`` has ``row_key`` and ``data``.
    """

    def cut_out(runs: DataFrame) -> DataFrame:
        wanted = runs.groupBy("row_key").agg(F.collect_list(F.struct("start", "count", "anchor", "crowded")).alias("runs"))
        return texts.join(wanted, "row_key").mapInPandas(_slices(length), "row_key long, anchor long, start int, count int, crowded boolean, data binary")

    columns = "row_key long, anchor long, start int, count int, run long"
    whole, apart = compare_runs(scratch.materialize(texts.mapInPandas(_runs(length), columns), "runs"), scratch, "runs")
    bins = int((apart.agg(F.sum(F.col("count") + length)).first()[0] or 0) // BIN_BYTES) + 1
    crowded = apart.groupBy("anchor").agg((F.count("*") > CROWDED).alias("crowded")).where("crowded")
    slices = scratch.materialize(cut_out(apart.join(crowded, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))), "slices")
    found = slices.where("NOT crowded").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(bins))).applyInPandas(_resolve(length), "row_key long, start int, stop int")

    # An anchor with very many kinds of runs would overfill its bin. They are cut into cells, most of which
    # are repeated as a whole or not at all; only where a repeat ends are passages counted one by one.
    cells = scratch.materialize(slices.where("crowded").mapInPandas(_cells(length), columns), "cells")
    whole_cells, edges = compare_runs(cells, scratch, "cells")
    passages = cut_out(edges.withColumn("crowded", F.lit(True))).mapInPandas(_passages(length), "row_key long, start int, passage long")
    passages = scratch.materialize(passages, "passages")
    common = passages.groupBy("passage").agg(F.count("*").alias("times")).where("times > 1").select("passage")
    single = passages.join(common, "passage").select("row_key", "start", (F.col("start") + 1).alias("stop"))

    return whole.union(whole_cells).select("row_key", "start", (F.col("start") + F.col("count")).alias("stop")).union(found).union(single).distinct()


def remove_repeats(documents: DataFrame, scratch: Scratch, length: int = 400, id_col: str = "doc_id", text_col: str = "text", words: int = 0, cut_words: bool = True) -> DataFrame:
    """Drop every byte covered by a string of ``length`` bytes that also starts anywhere else.

    With ``words``, passages of so many words that occur again go as well,
    however short; white space and the punctuation around words may differ.
    Without ``cut_words`` they are only counted.

    Texts are taken as UTF-8 and matches never cross them; a second start in
    the same text counts. All matches are judged on the input. Returns
    ``documents`` with ``n_bytes``, ``kept`` (the remaining bytes, which may
    end within a character), ``n_removed``, ``n_spans`` (removed runs) and
    ``n_in_words`` (bytes in repeated passages of ``words`` words).

    Null and empty texts have nothing to remove. Repeated rows each lose
    their long passages. Columns with the names of results are replaced.
    ``length`` must be above 100, and ``words`` above 25.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    docs = documents.drop("n_bytes", "kept", "n_removed", "n_spans", "n_in_words").withColumns({"_data": data, "_key": F.xxhash64(F.col(id_col), data)})
    texts = docs.select(F.col("_key").alias("row_key"), F.col("_data").alias("data")).where(F.octet_length("data") >= length)
    ranges = repeated_passages(texts, scratch, length).withColumn("in_words", F.lit(False))
    if words:
        coded = docs.where(F.octet_length("_data") >= 2 * words - 1).select(F.col("_key").alias("row_key"), _coded("_data").alias("data"))
        passages = Scratch(scratch.spark, "words", scratch.root)
        coded = passages.materialize(coded, "coded")  # read three times
        found = scratch.materialize(repeated_passages(coded, passages, CODE * words), "in-words")
        passages.close()
        ranges = ranges.union(found.withColumn("in_words", F.lit(True)))
    by_row = ranges.groupBy("row_key").agg(F.collect_list(F.struct("start", "stop", "in_words")).alias("_ranges")).withColumnRenamed("row_key", "_key")

    results = ["kept", "n_removed", "n_spans", "n_in_words"]

    @F.pandas_udf("kept binary, n_removed long, n_spans long, n_in_words long")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without(t, r, length, words, cut_words) for t, r in zip(texts, ranges, strict=True)], columns=results)

    cut = cut.asNondeterministic()  # else a filter on its results cuts every text a second time
    return (
        docs.join(by_row, "_key", "left")
        .withColumn("_cut", cut("_data", "_ranges"))
        .withColumns({"n_bytes": F.octet_length("_data").cast("long")} | {name: F.col(f"_cut.{name}") for name in results})
        .drop("_key", "_data", "_ranges", "_cut")
    )


def without(text: bytes, ranges: list[dict] | None, length: int, words: int = 0, cut_words: bool = True) -> tuple[bytes, int, int, int]:
    """``text`` without the passages that start in ``ranges``, the bytes removed, the removed runs and the bytes in passages of words."""
    if ranges is None or not len(ranges):
        return text, 0, 0, 0
    edges, word_edges = np.zeros((2, len(text) + 1), np.int64)
    starts, ends = word_bounds(np.frombuffer(text, np.uint8)) if words else ([], [])
    for r in ranges:
        if not r["in_words"]:
            edges[r["start"]] += 1
            edges[r["stop"] - 1 + length] -= 1
            continue
        # Only matches from the first byte of a code are of whole words.
        first, stop = -(-r["start"] // CODE), -(-r["stop"] // CODE)
        if first < stop:
            word_edges[starts[first]] += 1
            word_edges[ends[stop - 2 + words]] -= 1
    in_words = np.cumsum(word_edges[:-1]) > 0
    gone = np.cumsum(edges[:-1]) > 0
    if cut_words:
        gone |= in_words
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), spans, int(in_words.sum())


@F.pandas_udf(StringType())
def readable(kept: pd.Series) -> pd.Series:
    """Remaining bytes as text, without characters that a removal has cut in two."""
    return kept.map(lambda b: None if b is None else b.decode("utf-8", "ignore"))
