"""Token ids of whole texts, by a tokenizer file with byte-level BPE."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE tokenizers of this format split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter by which the file writes each byte: itself, or the next one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def encoder(definition: str) -> tiktoken.Encoding:
    """An encoder that gives the ids of a tokenizer file with this content.

    In such a file ids rise in the order of merging, so the vocabulary alone
    states the merges. Special tokens in a text keep their own ids.
    """
    spec = json.loads(definition)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ids, followed by ``end_id``, in pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` holds unsigned
    little-endian 32-bit integers. A document that fits is one piece. Of a
    longer one only the first piece may be shorter than ``capacity``. Null
    texts count as empty, which leaves the end id alone. The file at
    ``tokenizer`` is read here and sent along, so executors need no copy.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def ids_of(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its regular expressions give up on runs of about a million white-space characters
            return np.array(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = encoder(definition)
        for batch in batches:
            out, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(ids_of(text, encoding).astype("<u4"), np.uint32(end_id)).astype("<u4")
                start = 0
                for piece, stop in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    out.append((None if pd.isna(doc_id) else int(doc_id), piece, start, stop - start, ids[start:stop].tobytes()))
                    start = stop
                held += len(ids)
                if held > 1_000_000:  # ids take more room than their text; pass them on in parts
                    yield frame(out)
                    out, held = [], 0
            yield frame(out)

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")
