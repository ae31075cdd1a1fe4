"""Score documents by subword lattice likelihood.

A word can be cut into the pieces of a subword vocabulary in many ways. A
unigram model over pieces gives every cut a probability, and the word's own
is their sum, found by a forward recursion in log space. That reaches any
word, seen or not. Pieces come from an existing tokenizer file; their scores
are learnt from the training texts.

Words seen in training also have counts. The model takes the lattice as the
prior of the word distribution: ``P(w) = (c(w) + V * lattice(w)) / (N + V)``
with ``N`` training tokens and ``V`` distinct ones. Probabilities of words
and one end mark per document multiply to that of the text.

Vocabularies grow with the corpus, so no task holds all of it. Texts are read
once, in chunks of bounded size. A chunk numbers its own words and writes its
documents as word numbers. The distinct words of all chunks are counted and
scored once each, and every chunk gets back the figures of its words.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nnfactor.llm.tokens import encoder
from nnfactor.storage import Scratch

CHUNK_WORDS = 300_000
CHUNK_TOKENS = 4_000_000
LONG_WORD = 64  # bytes; longer words are scored one by one
BLOCK = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_words(text: str) -> list[bytes]:
    """The runs without ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


class Lattice:
    """Unigram scores of pieces, and the chance that a word ends after a piece."""

    def __init__(self, pieces: dict[bytes, float], end: float):
        by_length: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for piece, score in pieces.items():
            code = 0
            for byte in piece:
                code = (code * int(_STEP) + byte + 1) % (1 << 64)
            by_length[len(piece)].append((code, score))
        self.tables = {n: (np.array([c for c, _ in sorted(x)], np.uint64), np.array([s for _, s in sorted(x)])) for n, x in by_length.items()}
        self.longest = max(by_length, default=0)
        self.end = end

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability, summed over all its segmentations."""
        out = np.full(len(words), -np.inf)
        places = defaultdict(list)
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                out[i] = self._forward_long(word) + self.end
            else:
                places[len(word)].append(i)
        for length, members in places.items():
            step = max(1, 500_000 // (length + 1))
            for start in range(0, len(members), step):
                rows = members[start : start + step]
                letters = np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(len(rows), length).T.astype(np.uint64) + np.uint64(1)
                out[rows] = self._forward(letters) + self.end
        return out

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        length, n = letters.shape
        reach = np.full((length + 1, n), -np.inf)
        reach[0] = 0.0
        for i in range(length):
            code = np.zeros(n, np.uint64)
            for size in range(1, min(self.longest, length - i) + 1):
                code = code * _STEP + letters[i + size - 1]
                if size not in self.tables:
                    continue
                codes, scores = self.tables[size]
                at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
                hit = np.flatnonzero(codes[at] == code)
                reach[i + size, hit] = np.logaddexp(reach[i + size, hit], reach[i, hit] + scores[at[hit]])
        return reach[length]

    def _arcs(self, letters: np.ndarray, starts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pieces found at the first ``starts`` places: start, length and score, by rising start."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        code = np.zeros(starts, np.uint64)
        for size in range(1, min(self.longest, len(letters)) + 1):
            code = code[: len(letters) - size + 1]
            code = code * _STEP + letters[size - 1 : size - 1 + len(code)]
            if size in self.tables:
                codes, scores = self.tables[size]
                at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
                hit = np.flatnonzero(codes[at] == code)
                found.append((hit, np.full(len(hit), size), scores[at[hit]]))
        start, size, score = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(start, kind="stable")
        return start[order], size[order], score[order]

    def _forward_long(self, word: bytes) -> float:
        """The same recursion along one word: its pieces are looked up for all places at once."""
        letters = np.frombuffer(word, np.uint8).astype(np.uint64) + np.uint64(1)
        reach = array("d", [-math.inf]) * (len(word) + 1)
        reach[0] = 0.0
        exp, log1p = math.exp, math.log1p
        for first in range(0, len(word), BLOCK):
            starts = min(BLOCK, len(word) - first)
            start, size, score = self._arcs(letters[first : first + starts + self.longest], starts)
            for i, j, s in zip((start + first).tolist(), (start + first + size).tolist(), score.tolist(), strict=True):
                new, old = reach[i] + s, reach[j]
                if new > old:
                    reach[j] = new + log1p(exp(old - new))
                elif new > -math.inf:
                    reach[j] = old + log1p(exp(new - old))
        return reach[len(word)]


_CHUNKS = "chunk long, doc_id long, held_out boolean, tokens binary, place int, word binary, seen long"


def _number_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents as ascending word numbers of their chunk, and the words of each chunk with training counts."""
    from pyspark import TaskContext

    chunk = TaskContext.get().partitionId() << 32
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    seen, total = np.zeros(0, np.int64), 0

    def vocabulary() -> pd.DataFrame:
        counts = np.pad(seen, (0, len(numbers) - len(seen)))
        return pd.DataFrame({"chunk": chunk, "doc_id": pd.NA, "held_out": None, "tokens": None, "place": np.arange(len(numbers)), "word": list(numbers), "seen": counts}).astype({"doc_id": "Int64"})

    for batch in batches:
        out, learnt = [], []

        def documents() -> pd.DataFrame:
            frame = pd.DataFrame(out, columns=["chunk", "doc_id", "held_out", "tokens"]).assign(place=pd.NA, word=None, seen=pd.NA)
            return frame.astype({"doc_id": "Int64", "place": "Int32", "seen": "Int64"})

        def count(learnt: list[np.ndarray], seen: np.ndarray) -> np.ndarray:
            new = np.bincount(np.concatenate([np.zeros(0, np.int64), *learnt]), minlength=len(numbers))
            return new + np.pad(seen, (0, len(new) - len(seen)))

        for doc_id, held_out, text in zip(batch["doc_id"], batch["held_out"], batch["text"], strict=True):
            tokens = np.sort(np.array(list(map(numbers.__getitem__, text_words(text))), np.int64))
            if not held_out:
                learnt.append(tokens)
            out.append((chunk, None if pd.isna(doc_id) else int(doc_id), bool(held_out), np.diff(tokens, prepend=0).astype(np.uint32).tobytes()))
            total += len(tokens)
            if len(numbers) >= CHUNK_WORDS or total >= CHUNK_TOKENS:
                seen = count(learnt, seen)
                yield documents()
                yield vocabulary()
                numbers.clear()
                out, learnt, seen, total, chunk = [], [], np.zeros(0, np.int64), 0, chunk + 1
        seen = count(learnt, seen)
        if out:
            yield documents()
    if numbers:
        yield vocabulary()


def _piece_counts(definition: str):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = encoder(definition)
        counts = np.zeros(encoding.n_vocab, np.int64)
        for batch in batches:
            words = encoding.encode_ordinary_batch([w.decode("utf-8", "replace") for w in batch["word"]], num_threads=1)
            counts += np.bincount([piece for word in words for piece in word], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"piece": used, "n": counts[used]})

    return count


def learn_pieces(words: DataFrame, definition: str) -> Lattice:
    """Scores of a tokenizer's pieces from how often they occur in the distinct words with ``seen > 0``.

    The lattice stands in for words that the counts don't know, and those are
    like rare words. So each word is learnt from once, however frequent.
    Only one count for each piece of the vocabulary reaches the driver. Every
    piece counts a tenth more than seen, so every byte string has a
    probability.
    """
    encoding = encoder(definition)
    counted = words.where("seen > 0").mapInPandas(_piece_counts(definition), "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(counted["piece"], counted["n"], strict=True))
    n_words = words.where("seen > 0").count() + 0.1
    pieces = {}
    for token in encoding.token_byte_values():
        if not token[:1].isspace():
            pieces[token] = counts.get(encoding.encode_single_token(token), 0) + 0.1
    total = math.log(sum(pieces.values()) + n_words)
    return Lattice({p: math.log(n) - total for p, n in pieces.items()}, math.log(n_words) - total)


def score_documents(documents: DataFrame, held_out: Column, tokenizer: str, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, learnt from the rows where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score, lattice_score``. Tokens are the words and one end mark. ``n_known`` counts those
    seen in training, ``train_tokens`` all training tokens. ``base_score`` is
    that of single words with a tenth added to each count; ``score`` is that
    of counts with the lattice as prior; ``lattice_score`` sums the
    segmentations alone.

    Null texts count as empty and have the end mark alone. Repeated rows are
    learnt from and scored each. Without training rows the counts are 0 and
    only the lattice, with equal scores, tells words apart. Other columns are
    ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chunks = scratch.materialize(rows.mapInPandas(_number_words, _CHUNKS), "chunks")
    local = chunks.where("word IS NOT NULL").select("chunk", "place", "word", "seen")
    texts = chunks.where("word IS NULL").select("chunk", "doc_id", "held_out", "tokens")
    words = scratch.materialize(local.groupBy("word").agg(F.sum("seen").alias("seen")), "words")
    ends = texts.where("NOT held_out").count()
    sums = words.agg(F.coalesce(F.sum("seen"), F.lit(0)).alias("n"), F.count_if(F.col("seen") > 0).alias("v")).first()
    n, v = sums["n"] + ends, sums["v"] + (ends > 0)
    lattice = learn_pieces(words, definition)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spelt = lattice.log_probability(batch["word"].tolist())
            with np.errstate(divide="ignore"):
                counted = np.log(batch["seen"].to_numpy(float))
            # In logs, as very long words are too improbable for a double.
            mixed = np.logaddexp(counted, spelt + math.log(max(v, 1))) - math.log(n + max(v, 1))
            yield pd.DataFrame({"word": batch["word"], "seen": batch["seen"], "score": mixed / math.log(10), "spelt": spelt / math.log(10)})

    weighed = words.mapInPandas(weigh, "word binary, seen long, score double, spelt double")
    figures = local.select("chunk", "place", "word").join(weighed, "word").select(F.col("chunk").alias("of_chunk"), "place", "seen", "score", "spelt")
    smoothed = n + 0.1 * (v + 1)
    end_score = math.log10((ends + 0.1) / (n + max(v, 1)))
    # The lattice knows no end of a text, so each token is first told to be a word or the end by their counts.
    word_share, end_share = (math.log10((count + 0.1) / (n + 0.2)) for count in (n - ends, ends))

    def score(texts: pd.DataFrame, figures: pd.DataFrame) -> pd.DataFrame:
        seen, of_word, spelt = np.zeros(len(figures), np.int64), np.zeros(len(figures)), np.zeros(len(figures))
        seen[figures["place"]] = figures["seen"]
        of_word[figures["place"]] = figures["score"]
        spelt[figures["place"]] = figures["spelt"] + word_share
        base = np.log10((seen + 0.1) / smoothed)
        out = []
        for tokens in texts["tokens"]:
            at = np.cumsum(np.frombuffer(tokens, np.uint32), dtype=np.int64)
            out.append((len(at) + 1, int((seen[at] > 0).sum()) + (ends > 0), base[at].sum() + math.log10((ends + 0.1) / smoothed), of_word[at].sum() + end_score, spelt[at].sum() + end_share))
        scored = pd.DataFrame(out, columns=["n_tokens", "n_known", "base_score", "score", "lattice_score"])
        return pd.concat([texts[["doc_id", "held_out"]].reset_index(drop=True), scored], axis=1).assign(train_tokens=n)[_RESULT]

    return texts.groupBy("chunk").cogroup(figures.groupBy("of_chunk")).applyInPandas(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, lattice_score double")


_RESULT = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "lattice_score"]
