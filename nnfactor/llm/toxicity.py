"""Toxicity from subword-bag embeddings under a linear softmax.

Every word gives its character n-grams, hashed into rows of an embedding
table. The mean of a text's n-gram vectors goes through a linear softmax, and
table and softmax are trained together by gradient descent in NumPy. A
misspelt or newly joined word was never seen whole, but it shares n-grams
with known ones and so lands near them. A word repeated ``c`` times weighs
``1 + log(c)``, and each mean takes in some neutral vectors, so that neither a
repeated harmless word nor a text of a few words stands out by chance.

As everything behind the mean is linear, a trained model comes down to one
number for every n-gram: a text's log-odds are the mean of those numbers plus
a constant. Scoring a corpus therefore needs no matrix at all.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nnfactor.llm.samples import balanced_sample

BUCKETS = 1 << 15
SIZES = (3, 4, 5)
CACHED_WORDS = 75_000
NEUTRAL = 500
SCALE = 100.0  # shares are small; this keeps the mean vectors near one in size


def subwords(word: bytes) -> list[int]:
    """Buckets of the n-grams of ``<word>`` without surrounding punctuation."""
    marked = b"<" + word.strip(b".,;:!?\"'()[]") + b">"
    return [zlib.crc32(marked[i : i + n]) % BUCKETS for n in SIZES for i in range(len(marked) - n + 1)]


class _Memo(dict):
    """Results for words already seen, dropped as a whole when there are too many."""

    def __init__(self, make: Callable[[bytes], object], most: int = CACHED_WORDS):
        self.make = make
        self.most = most

    def __missing__(self, word: bytes) -> object:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.make(word)
        return value


def words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text as its scaled n-gram shares: at most one entry for each bucket, however long the text.

    Buckets and shares take two bytes each, as the driver holds the whole sample.
    """
    memo = _Memo(subwords, 20_000)
    for batch in batches:
        out = []
        for label, text in zip(batch["label"], batch["text"], strict=True):
            counts = Counter(words(text))
            grams = [memo[w] for w in counts]
            weights = np.repeat(1 + np.log(np.array(list(counts.values()), float)), [len(g) for g in grams])
            sums = np.bincount(np.array([g for of_word in grams for g in of_word], np.int64), weights, minlength=1)
            at = np.flatnonzero(sums)
            out.append((int(label), at.astype(np.uint16).tobytes(), (SCALE * sums[at] / (weights.sum() + NEUTRAL)).astype(np.float16).tobytes()))
        yield pd.DataFrame(out, columns=["label", "at", "share"])


@dataclass
class ToxicityModel:
    """One number for each n-gram bucket, and a constant."""

    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[str | None], float]:
        """A function from a text to its probability of being toxic."""

        def of_word(word: bytes) -> tuple[float, int]:
            grams = subwords(word)
            return float(self.weights[grams].sum()) if grams else 0.0, len(grams)

        memo = _Memo(of_word)

        def score(text: str | None) -> float:
            total, n = 0.0, float(NEUTRAL)
            for word, count in Counter(words(text)).items():
                value, grams = memo[word]
                weight = 1.0 + math.log(count)
                total += weight * value
                n += weight * grams
            return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, total / n + self.bias))))

        return score


def train_embeddings(
    labels: np.ndarray, at: list[np.ndarray], share: list[np.ndarray], dim: int = 8, epochs: int = 12, rate: float = 0.02, decay: float = 0.01, batch: int = 64, seed: int = 3
) -> ToxicityModel:
    """Train embedding table and softmax together on bags of scaled n-gram shares (Adam, mini-batches)."""
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    top = rng.normal(0, 0.5, (dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (table, top, bias)]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            bags = np.zeros((len(rows), BUCKETS), np.float32)
            for i, r in enumerate(rows):
                bags[i, at[r]] = share[r]
            mean = bags @ table
            logits = mean @ top + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            step += 1
            for p, g, (m, v) in zip((table, top, bias), (bags.T @ (error @ top.T), mean.T @ error, error.sum(axis=0)), state, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p *= 1 - rate * decay
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel((table @ (top[:, 1] - top[:, 0])) * np.float32(SCALE), float(bias[1] - bias[0]))


def fit_toxicity(examples: DataFrame, per_class: int = 3000) -> ToxicityModel:
    """Train on ``(label 0/1, text)`` rows, on about ``per_class`` distinct texts of each label (all, if fewer).

    Other labels and null texts are left out. Without examples of both labels
    every text scores one half.
    """
    sample = balanced_sample(examples.where("label IN (0, 1)"), "label", "text", per_class)
    bags = sample.mapInPandas(_bags, "label int, at binary, share binary").toArrow().combine_chunks()
    order = pc.sort_indices(bags, [("label", "ascending"), ("share", "ascending"), ("at", "ascending")]).to_pylist()
    labels = bags["label"].to_numpy()[order].astype(np.int64)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0)
    at, share = ([np.frombuffer(column[i].as_buffer(), kind) for i in order] for column, kind in ((bags["at"], np.uint16), (bags["share"], np.float16)))
    return train_embeddings(labels, at, share)


def labelled_texts(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> DataFrame:
    """``(label, text)`` of about ``per_class`` labelled documents of each label.

    ``labels`` has ``doc_id`` and ``label``. It is sampled before the join, so
    what is broadcast is bounded by ``per_class`` and the texts stay in place.
    """
    sample = balanced_sample(labels, "label", "doc_id", per_class)
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that each text is toxic; null and empty texts get the model's constant."""

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for batch in texts:
            yield pd.Series([score(t) for t in batch], dtype="float64")

    return documents.withColumn(score_col, probability(F.col(text_col)))
