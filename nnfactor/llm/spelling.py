"""Group the spelling variants in a corpus: words that differ by a single edit.

Two words are one inserted, deleted or replaced character apart if the length
of their common prefix plus that of their common suffix reaches the longer
length minus one. A block of words is a padded matrix of code points, and
comparing two blocks gives all these lengths at once.

Not every block is compared with every other. Of a prefix and a suffix that
cover all but one character, one covers half of them. So a word meets those
that share its first or its last half, and words up to one character longer or
shorter. A half that very many words share is cut into tiles, whose pairs are
spread over the tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nnfactor.storage import Scratch

#: Runs of letters of ASCII and Latin-1, as text is seen after A-Z became a-z.
LETTERS = "[a-zÀ-ÿ]+"
FLUSH_WORDS = 200_000
TILE = 1024
BIN_ROWS = 20_000
COMPARED = 1 << 23


def ascii_lower(text: str) -> str:
    """``text`` with A-Z in lower case and every other character as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(documents: DataFrame, text_col: str = "text", pattern: str = LETTERS) -> DataFrame:
    """How often each word occurs in all texts: ``word, n``. Null texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find, seen = re.compile(pattern).findall, Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(find(ascii_lower(text)))
                if len(seen) >= FLUSH_WORDS:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen = Counter()
        yield pd.DataFrame({"word": pd.Series(list(seen), dtype=object), "n": pd.Series(list(seen.values()), dtype="int64")})

    texts = documents.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def code_points(words: list[str], backwards: bool = False) -> np.ndarray:
    """Words as rows of code points, padded with zeros, in the smallest type that holds them."""
    rows = [np.frombuffer(w.encode("utf-32-le", "surrogatepass"), np.uint32) for w in words]
    lengths = np.array(list(map(len, rows)))
    out = np.zeros((len(rows), lengths.max(initial=0)), np.uint32)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate([r[::-1] for r in rows] if backwards else rows)
    return out.astype(np.min_scalar_type(out.max(initial=0)))


def common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row of ``a`` and of ``b``, how many places they share from the first on."""
    same = a[:, None, :] == b[None, :, :]
    return np.where(same.all(axis=2), a.shape[1], same.argmin(axis=2))


def single_edits(words: list[str], longer: int, half: int, by_suffix: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words one edit apart, both ways round, where one of each pair has ``longer`` characters.

    Pairs that also share their first half are left to the call without
    ``by_suffix``.
    """
    front, back = code_points(words), code_points(words, backwards=True)
    step = max(1, COMPARED // max(1, len(words) * longer))
    for first in range(0, len(words), step):
        prefix = common_lengths(front[first : first + step], front)
        near = prefix + common_lengths(back[first : first + step], back) >= longer - 1
        near &= (prefix < half) if by_suffix else (prefix >= half)
        row, column = np.nonzero(near)
        row += first
        yield row[row != column], column[row != column]


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Near pairs within one bin of words that share a half with some others of it."""
    rows = rows.sort_values(["longer", "by_suffix", "key", "low", "high"], kind="stable", ignore_index=True)
    starts = np.flatnonzero(rows[["longer", "by_suffix", "key", "low", "high"]].ne(rows[["longer", "by_suffix", "key", "low", "high"]].shift()).any(axis=1))
    ends = np.append(starts[1:], len(rows))
    words, n, tile = rows["word"].to_numpy(), rows["n"].to_numpy(), rows["tile"].to_numpy()
    longer, by_suffix, across = rows["longer"].to_numpy(), rows["by_suffix"].to_numpy(), (rows["low"] != rows["high"]).to_numpy()
    out, at = [np.zeros((2, 0), np.int64)], 0
    while at < len(starts):
        # Small groups of one kind are compared together; pairs across them are near or not, like any other.
        start, last = starts[at], at + 1
        while last < len(starts) and ends[last] - start <= 256 and (longer[starts[last]], by_suffix[starts[last]]) == (longer[start], by_suffix[start]) and not across[start] and not across[starts[last]]:
            last += 1
        stop = ends[last - 1]
        group = np.repeat(np.arange(last - at), ends[at:last] - starts[at:last])
        for row, column in single_edits(list(words[start:stop]), int(longer[start]), int(longer[start]) // 2, bool(by_suffix[start])):
            fits = (group[row] == group[column]) & ((tile[start:stop][row] != tile[start:stop][column]) | ~across[start])
            out.append(np.stack([row[fits], column[fits]]) + start)
        at = last
    row, column = np.concatenate(out, axis=1)
    return pd.DataFrame({"word": words[row], "near": words[column], "near_n": n[column]})


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """All pairs of distinct words one edit apart, both ways round: ``word, near, near_n``.

    ``words`` has each word once, with its count ``n``; words have at least
    two characters.
    """
    length = F.length("word")
    kinds = F.explode(F.array(*[F.struct((length + more).alias("longer"), F.lit(suffix).alias("by_suffix")) for more in (0, 1) for suffix in (False, True)]))
    rows = words.select("word", "n", kinds.alias("kind")).select("word", "n", "kind.*")
    # Half of the longer length, without the edited character, rounded up.
    half = F.expr("longer DIV 2").cast("int")
    rows = rows.withColumn("key", F.when(F.col("by_suffix"), F.expr("right(word, CAST(longer DIV 2 AS INT))")).otherwise(F.substring("word", F.lit(1), half)))
    keys = ["longer", "by_suffix", "key"]
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1").withColumn("tiles", F.expr(f"CAST(size DIV {TILE} + 1 AS INT)"))
    met = rows.join(sizes, keys).withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    met = met.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)"))).withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    met = scratch.materialize(met.select("word", "n", *keys, "tile", "low", "high"), "halves")
    bins = met.count() // BIN_ROWS + 1
    # Comparing takes far longer than reading, so bins are dealt out by number and not joined again by size.
    dealt = met.withColumn("bin", F.pmod(F.xxhash64(*keys, "low", "high"), F.lit(bins))).repartition(bins // 2 + 1, "bin")
    return dealt.groupBy("bin").applyInPandas(_compare, "word string, near string, near_n long")


def follow_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word, root``: where following each word's ``form`` ends. No chain may come back to itself."""
    now = scratch.materialize(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots-0")
    turn = 0
    while True:
        # Every turn doubles the number of steps taken.
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        turn += 1
        after = scratch.materialize(after, f"roots-{turn}")
        scratch.remove(scratch.path(f"roots-{turn - 1}"))
        if not after.where("moved").limit(1).count():
            return after.select("word", "root")
        now = after.select("word", "root")


def group_variants(words: DataFrame, scratch: Scratch, least_n: int = 3, least_length: int = 5, ratio: float = 2.0) -> DataFrame:
    """Each word's usual form among the words one edit away: ``word, n, n_near, form, form_n, root``.

    ``words`` has ``word, n``; repeated words add up. Words count from
    ``least_length`` characters (2 at least) and ``least_n`` occurrences on.
    The form is the near word with the most occurrences, ties to the smaller
    in code-point order, if it has at least ``ratio`` times the word's own;
    else null. ``root`` is where following the forms ends, or the word
    itself. Null and empty words are left out. ``ratio`` must be above 1.
    """
    if least_length < 2 or ratio <= 1:
        raise ValueError("words need two characters at least, and forms a ratio above 1")
    known = words.groupBy("word").agg(F.sum("n").alias("n")).where((F.col("n") >= least_n) & (F.length("word") >= least_length))
    known = scratch.materialize(known, "words")
    best = near_words(known, scratch).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    near = known.join(best, "word", "left")
    usual = -F.col("best.rank") >= ratio * F.col("n")
    found = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"))
    found = scratch.materialize(found, "forms")
    return found.join(follow_forms(found, scratch), "word", "left").withColumn("root", F.coalesce("root", "word"))
