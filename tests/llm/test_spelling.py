"""Spelling variants against a comparison of all pairs. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from nnfactor.llm import spelling
from nnfactor.storage import Scratch


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)) :] == b[at + 1 :]


@pytest.mark.parametrize("tile", [1024, 3])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    monkeypatch.setattr(spelling, "BIN_ROWS", 100)
    draw = random.Random(tile)
    counts = Counter("".join(draw.choices("abé", k=draw.randint(2, 6))) for _ in range(2500))
    counts |= {"z" * 5000: 9, "z" * 4999 + "y": 3, "z" * 2000 + "y" + "z" * 3000: 4, "𝒳yzzy": 8, "𝒳yzz": 3}
    rows = [(w, n) for w, n in counts.items()] + [(w, 1) for w in list(counts)[:50]] + [(None, 5), ("", 5)]
    scratch = Scratch(spark, "test")
    table = spark.createDataFrame(rows, "word string, n long").repartition(4)
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(table, scratch, least_length=3).collect()}
    scratch.close()
    total = Counter()
    for w, n in rows:
        total[w] += n
    known = {w: n for w, n in total.items() if w and len(w) >= 3 and n >= 3}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    form = {w: min(near[w], key=lambda v: (-known[v], v)) for w in known if near[w]}
    form = {w: f for w, f in form.items() if known[f] >= 2 * known[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    assert got == {w: (n, len(near[w]), form.get(w), known.get(form.get(w)), root(w)) for w, n in known.items()}
    assert any(form.get(form[w]) for w in form)


def test_words_are_counted_over_whole_texts(spark):
    texts = [("Straße straße É é-É A×B",), (None,), ("",), ("x " * 100_000 + "End",), ("日本 end",)]
    got = dict(map(tuple, spelling.count_words(spark.createDataFrame(texts, "text string")).collect()))
    assert got == {"straße": 2, "É": 2, "é": 1, "a×b": 1, "x": 100_000, "end": 2}
    none = spark.createDataFrame([], "text string")
    scratch = Scratch(spark, "test")
    assert spelling.group_variants(spelling.count_words(none), scratch).count() == 0
    scratch.close()
