"""Write pages to Zstandard-compressed WARC archives and read such archives back.

An archive begins with a skippable frame that holds a compression dictionary.
After it comes one compressed frame for each record, so a reader can decode
any record alone. Records hold an HTTP response; where several pages have the
same payload, one holds it and the others, of type ``revisit``, name that one.

Spark writes the archives as text without decoding them, which works in every
file system it knows and commits whole tasks only. Text files need something
between rows. Here it is an empty skippable frame, so the files are regular
archives that other tools read.
"""

from __future__ import annotations

import hashlib
import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY, SKIPPABLE, FRAME = 0x184D2A5D, range(0x184D2A50, 0x184D2A60), 0xFD2FB528
BETWEEN_FRAMES = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORD_URI = "urn:page:"
RECORD = "warc_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary, problem string"


def sha1_label(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(kind: str, page_id: int | None, refers_to: int | None, url: str | None, payload: bytes, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers but not the payload."""
    block = HTTP.format(len(payload)).encode() + (payload if kind == "response" else b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{RECORD_URI}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # A line break in a url would begin another header.
        "WARC-Target-URI": "".join(f"%{ord(c):02X}" if c < " " else c for c in url or ""),
        "WARC-Payload-Digest": f"sha1:{sha1_label(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if kind == "revisit":
        fields |= {"WARC-Refers-To": f"<{RECORD_URI}{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def frames(data: bytes) -> Iterator[tuple[int, int, int]]:
    """``(magic number, start, end)`` of every frame, found from the lengths of its blocks without decoding."""
    at = 0
    while at < len(data):
        if at + 8 > len(data):
            raise ValueError(f"the frame at byte {at} is cut short")
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE:
            end = at + 8 + size
        elif magic == FRAME:
            head = data[at : at + 18]
            end, last = at + zstandard.frame_header_size(head), False
            while not last:
                if end + 3 > len(data):
                    raise ValueError(f"the frame at byte {at} is cut short")
                block = int.from_bytes(data[end : end + 3], "little")
                last, repeated = block & 1, block >> 1 & 3 == 1
                end += 3 + (1 if repeated else block >> 3)
            end += 4 * zstandard.get_frame_parameters(head).has_checksum
        else:
            raise ValueError(f"no frame begins at byte {at}")
        if end > len(data):
            raise ValueError(f"the frame at byte {at} is cut short")
        yield magic, at, end
        at = end


def _headers(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """The fields of one record; ``problem`` tells what is wrong with it, or is null."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    out = {
        "warc_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>") or None, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, "payload_bytes": None, "payload": None, "problem": None,
    }

    def wrong(what: str) -> dict:
        return out | {"problem": what}

    if not found or not version.startswith("WARC/1."):
        return wrong("no WARC header")
    if missing := [n for n in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(n)]:
        return wrong(f"{missing[0]} is missing")
    length = fields["content-length"]
    if not length.isdecimal() or int(length) + 4 != len(rest) or not rest.endswith(b"\r\n\r\n"):
        return wrong("the record is not as long as its header says")
    if not fields.get("content-type", "").startswith("application/http"):
        return out | {"payload_bytes": int(length), "payload": rest[:-4]}
    http, found, payload = rest[:-4].partition(b"\r\n\r\n")
    length = _headers(http)[1].get("content-length", "")
    if not found or not length.isdecimal():
        return wrong("no HTTP header with a length")
    out["payload_bytes"] = int(length)
    if out["warc_type"] == "revisit":
        return wrong("a revisit has a payload") if payload else out
    if len(payload) != int(length):
        return wrong("the payload is not as long as its header says")
    if out["payload_digest"] not in (None, sha1_label(payload)):
        return wrong("the payload does not fit its digest")
    return out | {"payload": payload}


def parse_archive(data: bytes, with_payload: bool = True) -> Iterator[dict]:
    """All records of one archive. A file that is no archive, or is cut short, ends with a row that says so."""
    dictionary = None
    try:
        for magic, start, end in frames(data):
            if magic == DICTIONARY and start == 0:
                content = data[8:end]
                if content[:4] == struct.pack("<I", FRAME):  # the dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            if magic == FRAME:
                record = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj().decompress(data[start:end])
                found = parse_record(record)
                yield found if with_payload else found | {"payload": None}
    except (ValueError, zstandard.ZstdError) as error:
        yield dict.fromkeys(RECORD.replace(",", "").split()[::2]) | {"problem": str(error)}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``, with their file: ``archive`` and the columns of ``RECORD``.

    Headers, lengths and payload digests are checked; a record that fails has
    a ``problem`` instead of an error that stops the job. Every file is read
    by one task and held in its memory, so keep archives below some 100 MB.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame(rows: list[dict]) -> pd.DataFrame:
            return pd.DataFrame(rows).astype({"payload_bytes": "Int64"})

        for batch in batches:
            for archive, data in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for record in parse_archive(data, with_payload):
                    rows.append({"archive": archive} | record)
                    held += 1000 + len(record["payload"] or b"")
                    if held > 16_000_000:
                        yield frame(rows)
                        rows, held = [], 0
                if rows:
                    yield frame(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(parse, f"archive string, {RECORD}")


def train_dictionary(pages: DataFrame, html_col: str = "html", sample: int = 500, size: int = 32_768) -> bytes:
    """A compression dictionary from at most ``sample`` pages; empty if they are too few to learn from.

    The pages are those with the smallest hashes, so reruns agree. Of each
    the first 20,000 characters serve as example.
    """
    hashed = pages.where(F.length(html_col) > 0).select(F.substring(html_col, 1, 20_000).alias("example"), F.xxhash64(html_col).alias("h"))
    # Tasks pass on hashes first, so that no more than the sample itself reaches the driver.
    least = [r["h"] for r in hashed.select("h").distinct().orderBy("h").limit(sample).collect()]
    chosen = hashed.where(F.col("h") <= (least[-1] if least else 0)).groupBy("h").agg(F.min("example").alias("example"))
    texts = [r["example"].encode("utf-8", "surrogatepass") for r in sorted(chosen.collect())]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", at: datetime | None = None) -> None:
    """Write a record for every page to archives in the new folder ``path``, one for each task.

    Of pages with equal html of at least ``least_bytes``, the one with the
    largest id is a response and the others revisit it; smaller ones are all
    responses. Null html counts as empty and a null url as an empty one.
    Repeated rows are records of their own, of one type. Pages without an id
    revisit one that has one; if none has, all are responses. Ids are whole
    numbers. ``at`` is the date of all records, by default now.
    """
    date = (at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    # Few rows leave each task for a payload, however many pages share it.
    shared = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1 AND refers_to IS NOT NULL")
    rows = rows.join(shared.drop("copies"), "digest", "left").drop("digest")
    dictionary = train_dictionary(pages, html_col)

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor, begun = zstandard.ZstdCompressor(dict_data=known, write_checksum=True), not dictionary
        for batch in batches:
            out = []
            for page_id, url, payload, refers_to in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"], strict=True):
                if not begun:
                    out.append(struct.pack("<II", DICTIONARY, len(dictionary)) + dictionary)
                    begun = True
                own, other = (None if pd.isna(i) else int(i) for i in (page_id, refers_to))
                kind = "response" if other is None or own == other else "revisit"
                out.append(compressor.compress(record_bytes(kind, own, other, url, payload, date)))
            yield pd.DataFrame({"frame": out})

    packed = rows.withColumns({c: F.col(c).cast("decimal(20,0)") for c in ("page_id", "refers_to")}).mapInPandas(compress, "frame binary")
    packed.select(F.col("frame").cast("string")).write.option("lineSep", BETWEEN_FRAMES).text(path)
