"""Archives are read back as written, and damaged ones are told from sound ones. All pages are made up."""

from __future__ import annotations

import random

import pytest
import zstandard

from nnfactor.llm import web_archives as A
from nnfactor.storage import Scratch


def page(seed: int) -> str:
    draw = random.Random(seed)
    return "<html><body>" + " ".join(draw.choices(["<p>", "</p>", "alpha", "beta", "gamma é", "delta"], k=400)) + f"{seed}</body></html>"


@pytest.fixture()
def scratch(spark):
    made = Scratch(spark, "test")
    yield made
    made.close()


def test_pages_come_back_with_one_payload_for_all_copies(spark, scratch):
    rows = [(i, f"http://a/{i}", page(i)) for i in range(60)]
    rows += [(100 + i, "http://copy/", page(3)) for i in range(5)] + [(200, None, None), (201, "x\r\nWARC-Type: metadata", ""), (None, "no id", page(4)), (7, "again", page(7)), (300, "long", "ab" * 700_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS digest", "'x' AS refers_to")
    A.write_archives(pages.repartition(3), scratch.path("pages"))
    got = A.read_archives(spark, scratch.path("pages")).collect()
    assert len(got) == len(rows) and not any(r["problem"] for r in got)
    top = {}
    for i, _, html in rows:
        top[html or ""] = max(top.get(html or "", -1), -1 if i is None else i)
    found = sorted((r["record_id"], r["warc_type"], r["refers_to"], r["payload"] and bytes(r["payload"]).decode(), r["payload_bytes"], r["payload_digest"]) for r in got)
    want = []
    for i, _, html in rows:
        data, kept = (html or "").encode(), i == top[html or ""]
        want.append((f"urn:page:{'' if i is None else i}", "response" if kept else "revisit", None if kept else f"urn:page:{top[html or '']}", (html or "") if kept else None, len(data), A.sha1_label(data)))
    key = lambda r: (r[0], r[1], str(r[2]))
    assert sorted(((*r[:3], r[3] or None, *r[4:]) for r in found), key=key) == sorted(((*r[:3], r[3] or None, *r[4:]) for r in want), key=key)
    assert {r["target_uri"] for r in got if r["record_id"] == "urn:page:201"} == {"x%0D%0AWARC-Type: metadata"}


def test_short_payloads_are_all_kept(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef")], "page_id long, url string, html string")
    A.write_archives(pages, scratch.path("pages"), least_bytes=5)
    got = A.read_archives(spark, scratch.path("pages")).collect()
    assert {r["record_id"][9:]: r["warc_type"] for r in got} == {"1": "response", "2": "response", "3": "revisit", "4": "response"}
    A.write_archives(pages.where("false"), scratch.path("none"))
    assert A.read_archives(spark, scratch.path("none")).count() == 0


def test_dictionaries_may_be_compressed_and_frames_differ_in_kind():
    words = [page(i).encode() for i in range(200)]
    raw = zstandard.train_dictionary(4096, words).as_bytes()
    record = A.record_bytes("response", 1, None, "u", b"\0" * 300_000, "2020-01-01T00:00:00Z")  # blocks of one repeated byte
    for stored in (raw, zstandard.ZstdCompressor().compress(raw)):
        dictionary = zstandard.ZstdCompressionDict(raw)
        data = A.struct.pack("<II", A.DICTIONARY, len(stored)) + stored
        for options in ({}, {"write_checksum": True}, {"write_content_size": False}):
            data += zstandard.ZstdCompressor(dict_data=dictionary, **options).compress(record) + A.BETWEEN_FRAMES.encode()
        got = list(A.parse_archive(data))
        assert [r["problem"] for r in got] == [None] * 3 and all(len(r["payload"]) == 300_000 for r in got)
        cut = list(A.parse_archive(data[:-20]))
        assert len(cut) == 3 and "cut short" in cut[-1]["problem"]


def test_broken_records_say_what_is_wrong():
    whole = A.record_bytes("response", 1, None, "u", b"payload", "2020-01-01T00:00:00Z")
    assert A.parse_record(whole)["problem"] is None
    # deliberately corrupted records
    for old, new, problem in [
        (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
        (b"WARC-Date: 2020-01-01T00:00:00Z\r\n", b"", "warc-date is missing"),
        (b"payload\r\n", b"payloads\r\n", "not as long"),
        (b"payload\r\n", b"pay1oad\r\n", "digest"),
        (b"Length: 7", b"Length: 8", "payload is not as long"),
    ]:
        assert old in whole and problem in A.parse_record(whole.replace(old, new))["problem"]
    assert "no frame begins" in next(A.parse_archive(b"not an archive"))["problem"]
