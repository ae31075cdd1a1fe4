"""Language identification with blended-spectrum string kernels.

Two texts are alike as far as they contain the same byte n-grams: the kernel
is the number of n-grams of one to three bytes present in both, divided by
the root of both counts. Ridge regression in that kernel, one language
against the rest, would need every pair of training texts. The Nyström method
takes some texts as landmarks, describes each text by its kernel values with
them, and solves a small system instead.

N-gram presence is a vector, so kernel values with all landmarks are one
matrix product. Multiplied out with the solution, the landmarks leave one
column of weights for every language, and batches of texts are scored by one
product of presence matrix and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nnfactor.llm.samples import balanced_sample

WIDTH = 1 << 14
UNKNOWN = "und"
ROWS = 256


def presence(texts: list[str | None]) -> np.ndarray:
    """One row per text, 1 where one of its n-grams of one to three bytes falls, scaled to length one."""
    out = np.zeros((len(texts), WIDTH), np.float32)
    for row, text in zip(out, texts, strict=True):
        b = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
        row[b] = 1
        two = b[:-1] * np.uint32(256) + b[1:] + np.uint32(256)
        row[(two * np.uint32(2654435761)) >> np.uint32(18)] = 1
        three = (two[:-1] * np.uint32(256) + b[2:]) + np.uint32(1 << 24)
        row[(three * np.uint32(2246822519)) >> np.uint32(18)] = 1
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """N-gram weights, one column for each language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of every text and its regression value, held between 0 and 1."""
        names, scores = [], np.zeros(len(texts))
        for start in range(0, len(texts), ROWS):
            part = texts[start : start + ROWS]
            values = presence(part) @ self.weights if self.languages else np.zeros((len(part), 1))
            best = values.argmax(axis=1)
            for i, text in enumerate(part):
                known = bool(self.languages) and text is not None and any(map(str.isalpha, text))
                names.append(self.languages[best[i]] if known else UNKNOWN)
                scores[start + i] = min(1.0, max(0.0, float(values[i, best[i]]))) if known else 0.0
        return names, scores


def train_kernel_ridge(languages: list[str], texts: list[str], landmarks: int = 256, ridge: float = 0.01, seed: int = 7) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression through Nyström landmarks drawn from ``texts``."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((WIDTH, 1), np.float32))
    x = presence(texts)
    y = (np.array(languages)[:, None] == np.array(names)[None, :]).astype(float)
    marks = x[np.random.default_rng(seed).permutation(len(x))[:landmarks]]
    among = (marks @ marks.T).astype(float)
    values, vectors = np.linalg.eigh(among)
    keep = values > 1e-6 * values.max(initial=1)
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = (x @ marks.T).astype(float) @ root
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ y)
    return LanguageModel(names, (marks.T @ (root @ solved).astype(np.float32)).astype(np.float32))


def fit_languages(examples: DataFrame, total: int = 1200) -> LanguageModel:
    """Train on ``(label, text)`` rows, on about ``total`` distinct texts shared evenly by the labels.

    Rows without label or text are left out. Without examples every text is
    of unknown language.
    """
    kinds = max(1, examples.where("label IS NOT NULL").agg(F.count_distinct("label")).first()[0])
    sample = balanced_sample(examples, "label", "text", max(1, total // kinds)).toPandas().sort_values(["label", "text"], ignore_index=True)
    return train_kernel_ridge(sample["label"].tolist(), sample["text"].tolist())


def identify_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``; a null text or one without letters is ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            names, scores = model.predict(batch.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return documents.withColumn("_language", predicted(F.col(text_col))).withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
