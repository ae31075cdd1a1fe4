"""Jobs over a folder of Parquet tables: ``documents``, ``embeddings``, ``pages``, ``labels``.

Each takes ``(spark, folder)``, applies one operator to the whole table and
returns a DataFrame with a row for every input row, unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nnfactor.llm import fingerprints, language_id, language_model, mixing, near_copies, packing, repeated_text, tokens, toxicity, url_rules, vector_search, web_archives
from nnfactor.llm.samples import held_out
from nnfactor.storage import Scratch

BATCH_ROWS = 2000
URL_RULES = """VALUES
    ('block', 'net', '/'),
    ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'),
    ('allow', 'org', '/fr/')
    AS rules(action, host, path)"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def send_short_batches(spark: SparkSession) -> None:
    """Let the session hand Python at most 2,000 rows at a time, as each row holds a whole text."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector: ``query_id, rank, vec_id, score``."""
    return vector_search.top_scores(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, Scratch(spark, "search"), k=10)


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_likelihoods(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every text's log10 probability under a model learnt from nine tenths of the documents."""
    return language_model.score_documents(_table(spark, folder, "documents"), held_out("doc_id", 10, 0), tokenizer_file(tokenizers), Scratch(spark, "likelihood"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None, capacity: int = 2048) -> DataFrame:
    """Every document's token pieces and their places in packed sequences.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json``; the environment
    variable ``TOKENIZER_DIR`` names it by default.
    """
    docs = _table(spark, folder, "documents")
    pieces = tokens.token_pieces(docs, tokenizer_file(tokenizers), capacity).select("doc_id", "piece", "start", "length", packing.checksum().alias("ids_crc32"))
    return packing.pack_pieces(pieces, capacity, packing.group_count(docs.count()))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies (five words, similarity 0.8) and its number of links."""
    found = near_copies.near_copies(_table(spark, folder, "documents"), Scratch(spark, "near"))
    return found.select("doc_id", "class_id", "copy_of", "n_links")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 400 bytes, and a digest of what stays.

    ``n_in_words`` counts the bytes in repeated passages of over 50 words. Many of
    these are shorter than 400 bytes; they are reported and not removed.
    """
    send_short_batches(spark)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cut = repeated_text.remove_repeats(docs, Scratch(spark, "repeats"), words=51, cut_words=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_in_words")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited text, and how alike they are."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"), _partitions(spark))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic; a third of the labels is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out("doc_id", 3, 1)).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, labels))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language as learnt from four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.where(~held_out("doc_id", 5, 0)).select(F.col("lang").alias("label"), "text"))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes: ``doc_id, size, source_size, target, taken``."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), Scratch(spark, "mix"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every page as read back from the archives that it was written to, and which page holds its payload.

    Without ``path`` the archives go to a new folder of the checkpoint folder.
    """
    path = path or Scratch(spark, "archives").path("pages")
    web_archives.write_archives(_table(spark, folder, "pages").select("page_id", "url", "html"), path)
    records = web_archives.read_archives(spark, path, with_payload=False)
    sound = F.when(F.col("problem").isNotNull(), F.raise_error(F.concat_ws(": ", "archive", "record_id", "problem"))).otherwise(F.col("record_id"))

    def number(uri):
        return F.nullif(F.substring(uri, len(web_archives.RECORD_URI) + 1, 30), F.lit("")).cast("long")

    return records.select(number(sound).alias("page_id"), "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"), number(F.col("refers_to")).alias("refers_to"))
