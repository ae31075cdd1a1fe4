"""Every operator against a plain restatement, on rows that include nulls, repeats and odd texts."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nnfactor.llm import fingerprints, language_id, language_model, mixing, near_copies, packing, repeated_text, tokens, toxicity, url_rules, vector_search
from nnfactor.storage import Scratch

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(["ta", "ri", "on", "es", "mu", "é"], k=draw.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: a long one, edited and exact copies, shared passages, repeated and empty rows."""
    long = prose(1, 900)
    edited = [*long[:450], "changed", *long[451:]]
    far = [w if i % 7 else "other" for i, w in enumerate(long)]
    rows: list[tuple[int | None, str | None]] = [(1, " ".join(long)), (2, " ".join(edited)), (3, " ".join(far)), (4, " ".join(long))]
    rows += [(i, " ".join(prose(i, 30 * i))) for i in range(5, 12)]
    rows += [(12, " ".join(prose(5, 20) + long[100:260] + prose(6, 20))), (13, "a" * 2500), (14, None), (15, ""), (16, " \n\t"), (17, "one two"), (18, "One  two")]
    return [*rows, (19, "ties ties"), (19, "ties ties"), (None, "no id here at all, just words"), (None, None)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    langs, sources = ["xx", "yy", None], ["b", "a", None]
    return spark.createDataFrame([(i, t, langs[n % 3], sources[n % 3], 0, 1.0, "k") for n, (i, t) in enumerate(texts)], DOCUMENTS).repartition(3)


@pytest.fixture()
def scratch(spark):
    made = Scratch(spark, "test")
    yield made
    made.close()


def test_nearest_vectors_equal_brute_force(spark, scratch):
    rng = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 0.2, (300, 24)))]
    vectors += [(300, vectors[0][1]), (20, vectors[3][1]), (301, None), (302, [None] * 24), (303, [math.nan] * 24), (304, [math.inf] * 24), (305, [1e30] * 24), (306, []), (400, [1.0, 2.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = vector_search.top_scores(table, F.col("vec_id") % 20 == 0, scratch, k=5).collect()
    whole = [(n, i, [min(math.floor(x * 1024), 2**63 - 1) for x in v]) for n, (i, v) in enumerate(vectors) if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for n, i, q in whole:
        if i % 20 == 0:
            near = sorted((-max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(q, v, strict=True)))), j) for m, j, v in whole if m != n and len(v) == len(q))
            want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(near[:5])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_packing_is_whole_and_tight(spark, documents, texts):
    from tokenizers import Tokenizer

    pieces = tokens.token_pieces(documents, TOKENIZER, 128)
    packed = packing.pack_pieces(pieces, 128, 1).collect()
    reference = Tokenizer.from_file(TOKENIZER)
    want = sorted([*reference.encode(t or "", add_special_tokens=False).ids, 0] for _, t in texts)
    by_row: dict = {}
    for r in sorted(packed, key=lambda r: r["piece"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 128 and (r["piece"] == 0 or r["length"] == 128)
        if r["doc_id"] not in (None, 19):
            assert r["start"] == len(by_row.get(r["doc_id"], []))
            by_row.setdefault(r["doc_id"], []).extend(ids)
    assert sorted(by_row.values()) == sorted(w for w, (i, _) in zip([[*reference.encode(t or "", add_special_tokens=False).ids, 0] for _, t in texts], texts, strict=True) if i not in (None, 19))
    assert sum(r["length"] for r in packed) == sum(map(len, want))
    fills: dict = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fills.get(r["sequence_id"], 0)
        fills[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(fills.values()) <= 128 and len(fills) <= math.ceil(sum(fills.values()) / 128) + 1


def test_very_long_white_space_is_tokenized(spark):
    from tokenizers import Tokenizer

    text = "a" + " " * 1_200_000 + "b"
    pieces = tokens.token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), TOKENIZER, 2048).collect()
    got = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in sorted(pieces, key=lambda r: r["piece"])]).tolist()
    assert got == [*Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids, 0]


def test_stages_keep_columns_of_any_name(spark):
    names = ["target", "whole", "repeats", "kept", "best", "row", "bucket", "n_removed"]
    docs = spark.createDataFrame([(i, " ".join(prose(i, 30)), "xx", "a", 5, *["mine"] * len(names)) for i in range(4)], "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    for stage in (corpus_pipeline.cut_repeats, corpus_pipeline.mix):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns and out.count() == 4
        assert all(r[n] == "mine" for r in out.collect() for n in names)
    judged = url_rules.judge_urls(docs.withColumn("url", F.lit("http://a.b/c")), spark.createDataFrame([("block", "b", "/")], "action string, host string, path string"))
    assert {(r["best"], r["verdict"]) for r in judged.collect()} == {("mine", "block")}


def test_local_search_empties_a_bin():
    lengths = [6, 3, 5, 4, 7, 5]  # two bins of ten can't be had by first choice alone
    bins = packing.local_search([[0, 1], [2, 3], [4], [5]], lengths, 10)
    assert sorted(itertools.chain(*bins)) == list(range(6)) and len(bins) == 3


def test_local_search_leaves_no_exchange_between_any_two_bins():
    draw = random.Random(7)
    for n, longest in ((60, 60), (90, 25), (40, 100)):
        lengths = [draw.randint(1, longest) for _ in range(n)]
        start = [[i] for i in range(n)]
        bins = packing.local_search(start, lengths, 100)
        assert sorted(itertools.chain(*bins)) == list(range(n)) and start == [[i] for i in range(n)]
        fills = [sum(lengths[i] for i in b) for b in bins]
        assert max(fills) <= 100
        for (poor, p), (rich, r) in itertools.permutations(zip(bins, fills, strict=True), 2):
            if p <= r < 100:
                gives = {lengths[i] for i in poor} | {lengths[i] + lengths[j] for i, j in itertools.combinations(poor, 2)}
                assert not any(0 < give - back <= 100 - r for give in gives for back in (0, *(lengths[i] for i in rich)))


def test_local_search_saves_bins_that_best_fit_needs():
    draw = random.Random(1)
    lengths = [draw.randint(300, 1100) for _ in range(3000)]
    first = packing.best_fit(lengths, 2048)
    assert -(-sum(lengths) // 2048) <= len(packing.local_search(first, lengths, 2048)) < len(first)


def test_near_copies_equal_brute_force(documents, texts, scratch):
    found = near_copies.near_copies(documents, scratch).collect()
    assert len(found) == len(texts)

    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for _, t in texts]
    links = [sum(1 for m, b in enumerate(sets) if m != n and a and len(a & b) >= 0.8 * len(a | b)) for n, a in enumerate(sets)]
    assert sorted((str(r["doc_id"]), r["n_links"]) for r in found) == sorted((str(i), n) for (i, _), n in zip(texts, links, strict=True))
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert classes[1] == classes[2] == classes[4] == 1 and classes[17] == classes[18] == 17 and classes[3] == 3


def test_one_of_each_group_stays(documents, scratch):
    kept = near_copies.keep_one(documents, near_copies.near_copies(documents, scratch))
    assert kept.columns == documents.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, [1, 3, *range(5, 18), 19, None, None]))


def test_lattice_sums_over_all_segmentations():
    pieces = {b"a": 0.2, b"b": 0.1, b"ab": 0.3, b"ba": 0.15}
    lattice = language_model.Lattice({p: math.log(v) for p, v in pieces.items()}, math.log(0.25))

    def total(word: bytes) -> float:
        return 1.0 if not word else sum(v * total(word[len(p) :]) for p, v in pieces.items() if word.startswith(p))

    words = [b"a", b"ab", b"abab", b"bbaab", b"ababababa"]
    assert np.allclose(np.exp(lattice.log_probability(words)), [0.25 * total(w) for w in words])
    assert lattice.log_probability([b"c"])[0] == -math.inf


def test_long_words_have_the_same_lattice(monkeypatch):
    pieces = {b"a": 0.2, b"b": 0.1, b"ab": 0.3, b"bab": 0.15}
    lattice = language_model.Lattice({p: math.log(v) for p, v in pieces.items()}, math.log(0.25))
    words = [b"a", b"ab", b"abab" * 9, b"bbaab" * 12, b"abc"]
    want = lattice.log_probability(words)
    monkeypatch.setattr(language_model, "LONG_WORD", 0)
    monkeypatch.setattr(language_model, "BLOCK", 7)
    assert np.allclose(lattice.log_probability(words), want)


def test_a_word_of_a_million_bytes_is_scored(spark, scratch):
    rows = [(1, "some words"), (2, "".join(prose(3, 250_000))[:1_000_000]), (3, "a" * 1_000_000)]
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") > 1, TOKENIZER, scratch)
    assert all(math.isfinite(r["score"]) and math.isfinite(r["lattice_score"]) and r["n_tokens"] <= 3 for r in found.collect())


def test_long_pieces_are_in_the_lattice(spark):
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    words = spark.createDataFrame([(b"communication", 3), (b"unseen", 0)], "word binary, seen long")
    lattice = language_model.learn_pieces(words, definition)
    pieces = [t for t in tokens.encoder(definition).token_byte_values() if not t[:1].isspace()]
    assert sum(len(codes) for codes, _ in lattice.tables.values()) == len(pieces)
    # One word, cut into one piece: that piece and the end each have 1.1 of all counts.
    share = 1.1 / (0.1 * len(pieces) + 1 + 1.1)
    assert lattice.log_probability([b"communication"])[0] >= 2 * math.log(share)


def test_likelihoods_and_their_counts(documents, texts, scratch):
    rows = language_model.score_documents(documents, F.col("doc_id") % 5 == 0, TOKENIZER, scratch).collect()
    assert len(rows) == len(texts) and all(math.isfinite(r["score"]) and r["score"] < 0 for r in rows)
    split = [(i, (t or "").encode().lower().split()) for i, t in texts]
    train = [w for i, words in split if i is None or i % 5 for w in [*words, None]]
    counts = {w: train.count(w) for w in set(train)}
    base = {i: sum(math.log10((counts.get(w, 0) + 0.1) / (len(train) + 0.1 * (len(counts) + 1))) for w in [*words, None]) for i, words in split if i is not None}
    for r in rows:
        assert r["train_tokens"] == len(train)
        if r["doc_id"] is not None:
            assert r["base_score"] == pytest.approx(base[r["doc_id"]]) and r["n_tokens"] == len(dict(split)[r["doc_id"]]) + 1


def test_fingerprints_follow_edits(documents, texts):
    import hashlib

    rows = fingerprints.fingerprint_edits(documents, 3).collect()
    assert len(rows) == len(texts)
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"] not in (None, 19)}
    assert by_id[1]["fingerprint"] == by_id[4]["fingerprint"] != by_id[2]["fingerprint"]
    known = {i: t or "" for i, t in texts}
    for i in range(2, 19):
        cut = len(known[i]) // 3
        edited = known[i][: len(known[i]) - cut] + known[i - 1][:cut]
        assert by_id[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= by_id[i]["near_next"] <= 1
    assert by_id[9]["near_edited"] > 0.2 > by_id[9]["near_next"]


def test_prefix_hashes_answer_spans_and_extensions():
    a, b = fingerprints.PrefixHash("the quick brown fox"), fingerprints.PrefixHash("a quick brown dog")
    assert a.same(4, b, 2, 12) and not a.same(4, b, 2, 13)
    assert a.common_extension(4, b, 2) == 12 and a.common_extension(0, b, 0) == 0


def test_unseen_misspellings_are_toxic(spark):
    """Insults here are made up for the test."""
    rows = [(n % 2, " ".join([*prose(n, 40), *(["blorgish", "snurkface"][n // 2 % 2 : n // 2 % 2 + 1] * (n % 2))])) for n in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows, (None, "x"), (1, None)], "label int, text string"))
    score = model.scorer()
    clean, bad = " ".join(prose(999, 40)), " ".join([*prose(998, 40), "blorgishes"])
    assert score(bad) > 0.7 > 0.3 > score(clean)
    odd = toxicity.score_toxicity(spark.createDataFrame([(None,), ("",), (" ",)], "text string"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)
    none = toxicity.fit_toxicity(spark.createDataFrame([], "label int, text string"))
    assert none.scorer()("anything") == 0.5


def test_languages_are_told_apart(spark):
    draw = random.Random(3)
    kinds = {"aa": ["ka", "to", "mi"], "bb": ["schl", "ung", "er"], "cc": ["ção", "lh", "os"]}

    def text(kind):
        return " ".join("".join(draw.choices(kinds[kind], k=3)) for _ in range(30))

    train = [(k, text(k)) for k in kinds for _ in range(30)]
    model = language_id.fit_languages(spark.createDataFrame([*train, (None, "x"), ("aa", None)], "label string, text string"))
    asked = [(k, text(k)) for k in kinds for _ in range(20)] + [("und", None), ("und", ""), ("und", "12 !?"), ("und", "½ ²")]
    got = language_id.identify_languages(spark.createDataFrame(asked, "lang string, text string"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in got)
    nothing = language_id.fit_languages(spark.createDataFrame([], "label string, text string"))
    assert nothing.predict(["words"])[0] == ["und"]


def test_targets_equal_repeated_redistribution(spark):
    draw = random.Random(4)
    sources = [(f"s{n:02}", draw.choice([0, 5, 100, 4000, 90000]), float(n % 3 + 1)) for n in range(12)]
    got = {r["source"]: r["target"] for r in mixing.fill_targets(spark.createDataFrame(sources, "source string, source_size long, weight double")).collect()}
    want, free, left = {}, list(sources), float(sum(s for _, s, _ in sources))
    while free:
        unit = left / sum(w for *_, w in free)
        capped = [x for x in free if 3 * x[1] < x[2] * unit]
        if not capped:
            want |= {name: weight * unit for name, _, weight in free}
            break
        want |= {name: 3.0 * size for name, size, _ in capped}
        left -= sum(3 * size for _, size, _ in capped)
        free = [x for x in free if x not in capped]
    assert got == pytest.approx(want)


def test_mix_nears_its_targets(documents, texts, scratch):
    rows = mixing.mix_sources(documents, scratch).collect()
    assert len(rows) == len(texts)
    assert {r["repeats"] for r in rows} <= {0, 1, 2, 3} and all(r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        mine = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= max(r["size"] for r in mine)
    mixed = mixing.mixed_documents(documents, scratch)
    assert mixed.columns == documents.columns and mixed.count() == sum(r["repeats"] for r in rows)


def test_repeated_strings_go_whole(documents, texts, scratch):
    got = repeated_text.remove_repeats(documents, scratch).select("doc_id", "kept", "n_removed", "n_spans").collect()
    data = [(i, (t or "").encode()) for i, t in texts]
    seen: dict[bytes, int] = {}
    for _, t in data:
        for p in range(len(t) - 399):
            seen[t[p : p + 400]] = seen.get(t[p : p + 400], 0) + 1
    want = []
    for i, t in data:
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - 399):
            if seen[t[p : p + 400]] > 1:
                gone[p : p + 400] = True
        want.append((str(i), bytes(b for b, g in zip(t, gone, strict=False) if not g), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum())))
    assert sorted((str(r["doc_id"]), bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in got) == sorted(want)
    assert sum(w[2] for w in want) > 10_000


def test_passages_of_crowded_anchors_are_found_too(documents, scratch, monkeypatch):
    def removed():
        return sorted((str(r[0]), r[1]) for r in repeated_text.remove_repeats(documents, scratch).select("doc_id", "n_removed").collect())

    usual = removed()
    monkeypatch.setattr(repeated_text, "CROWDED", 0)
    assert removed() == usual


def test_a_passage_in_very_many_texts_is_cut_in_few_steps(spark, scratch, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWDED", 20)
    common = " ".join(prose(40, 160)).encode()[:700].decode("utf-8", "ignore")
    made = [" ".join(prose(i, 20)) + common[i % 7 : len(common) - i % 5] + " ".join(prose(i + 500, 20)) for i in range(100, 160)]
    docs = spark.createDataFrame([(i, t, "xx", "a", len(t), 1.0, "k") for i, t in enumerate(made)], DOCUMENTS)
    got = {r["doc_id"]: r["n_removed"] for r in repeated_text.remove_repeats(docs, scratch).select("doc_id", "n_removed").collect()}
    seen: dict[bytes, int] = {}
    data = [t.encode() for t in made]
    for t in data:
        for p in range(len(t) - 399):
            seen[t[p : p + 400]] = seen.get(t[p : p + 400], 0) + 1
    for i, t in enumerate(data):
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 399):
            if seen[t[p : p + 400]] > 1:
                gone[p : p + 400] = True
        assert got[i] == gone.sum() > 600
    counted = spark.read.parquet(scratch.path("passages")).count()
    assert 0 < counted < len(made) * 301 / 4


def test_shared_passages_of_over_50_words_are_cut(spark):
    shared, short = prose(20, 51), prose(21, 50)
    assert len(" ".join(shared).encode()) < 400
    rows = [prose(i, 80) for i in range(30, 35)]
    made = [
        " ".join([*rows[0], *shared, *rows[1]]),
        " ".join(rows[2]) + '\n"' + "  ".join(shared) + '."',
        " ".join([*rows[3], *short, "one"]),
        " ".join([*short, "two", *rows[4]]),
    ]
    docs = spark.createDataFrame([(i, t, "xx", "a", len(t), 1.0, "k") for i, t in enumerate(made)], DOCUMENTS)
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert got[0].split() == rows[0] + rows[1] and got[1].split() == rows[2]
    assert (got[2], got[3]) == (made[2], made[3])


def test_word_codes_tell_words_apart():
    words = [w.encode() for w in prose(22, 500)]
    codes = np.frombuffer(repeated_text.word_codes(b" " + b"\n".join(words) + b"  -- (end), end. -- "), np.uint32)
    assert len(codes) == len(words) + 4 and len(set(codes)) == len(set(words)) + 2
    assert codes[-4] == codes[-1] and codes[-3] == codes[-2]
    assert repeated_text.word_codes(b" \n") == repeated_text.word_codes(b"") == b""


def test_merged_transforms_find_equal_strings(monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD_STRINGS", 7)
    strings = np.random.default_rng(5).integers(0, 5, (60, 2)).astype(np.uint64)
    want = [(strings == s).all(axis=1).sum() > 1 for s in strings]
    assert repeated_text.repeated_strings(strings).tolist() == want


def test_rules_judge_hosts_and_subdomains(spark):
    rules = spark.createDataFrame([("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "a+b.org", "/x")], "action string, host string, path string")
    want = {
        "http://WWW.Example.net/en/1?q#f": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net?u=http://x/": ("net", "", None, "allow"),
        "http://a+b.org/xyz": ("a+b.org", "/xyz", "a+b.org/x", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in [*want, "http://example.net"]], "url string, rule string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == len(want) + 1
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == want


def test_empty_tables_give_empty_results(documents, scratch):
    none = documents.where("false")
    assert near_copies.near_copies(none, scratch).count() == 0
    assert repeated_text.remove_repeats(none, scratch).count() == 0
    assert mixing.mix_sources(none, scratch).count() == 0
    assert fingerprints.fingerprint_edits(none, 2).count() == 0
    assert packing.pack_pieces(tokens.token_pieces(none, TOKENIZER, 64), 64, 1).count() == 0
    assert language_model.score_documents(none, F.lit(False), TOKENIZER, scratch).count() == 0


def test_short_passages_of_many_words_are_counted_and_only_cut_on_demand(spark, scratch):
    shared = " ".join(f"w{i:02}" for i in range(51))  # made up: 203 bytes
    texts = {1: "a b c, " + shared + ". d", 2: "e f (" + shared.replace(" ", "\n") + ") g", 3: " ".join(prose(3, 60)), 4: shared.rsplit(" ", 1)[0], 5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    counted = {r["doc_id"]: r for r in repeated_text.remove_repeats(docs, scratch, words=51, cut_words=False).collect()}
    assert {i: r["n_in_words"] for i, r in counted.items()} == {1: 204, 2: 205, 3: 0, 4: 0, 5: 0}
    assert all(r["n_removed"] == r["n_spans"] == 0 and r["kept"].decode() == (texts[i] or "") for i, r in counted.items())
    cut = {r["doc_id"]: r for r in repeated_text.remove_repeats(docs, scratch, words=51).collect()}
    assert {i: r["n_removed"] for i, r in cut.items()} == {1: 204, 2: 205, 3: 0, 4: 0, 5: 0} and cut[1]["kept"] == b"a b c,  d"
