"""Prepare a corpus for language-model training, from raw documents to packed sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and
returns the documents it keeps, with the columns of ``documents``; the last
returns token pieces and their places in training sequences. :func:`run`
applies them to ``documents`` in a folder of Parquet tables and writes every
step's result to the session's checkpoint folder before the next one reads it.
The steps shorten the session's Arrow batches, which bounds a task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nnfactor.llm import mixing, near_copies, packing, repeated_text, tokens, toxicity
from nnfactor.llm.jobs import tokenizer_file
from nnfactor.storage import Scratch

TOXIC = 0.7
CAPACITY = 2048
BATCH_ROWS = 2000
PASSAGE_WORDS = 51


def send_short_batches(spark: SparkSession) -> None:
    """Let the session hand Python at most 2,000 rows at a time, as each row holds a whole text."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that score below 0.7, by a model trained on those with labels."""
    send_short_batches(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, labels))
    return toxicity.score_toxicity(docs, model, score_col="_toxicity").where(F.col("_toxicity") < TOXIC).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group linked by a five-word Jaccard similarity of 0.8 or more."""
    send_short_batches(spark)
    return near_copies.keep_one(docs, near_copies.near_copies(docs, Scratch(spark, "near")))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of over 50 words and strings of 400 bytes that occur again anywhere; a document that is cut away whole goes."""
    send_short_batches(spark)
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))  # its columns may have any names
    cut = repeated_text.remove_repeats(rows, Scratch(spark, "repeats"), words=PASSAGE_WORDS).where("n_removed = 0 OR n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(repeated_text.readable("kept"))
    changed = cut.withColumn("text", text).select("row", "text", F.length("text").cast("long").alias("n_chars"))
    return changed.select([c if c in ("text", "n_chars") else F.col("row").getField(c).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the documents of every source as often as its target weight asks, three times at most."""
    return mixing.mixed_documents(docs, Scratch(spark, "mix"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut documents into token pieces and pack them into sequences of 2,048 tokens."""
    send_short_batches(spark)
    pieces = tokens.token_pieces(docs, tokenizer_file(), CAPACITY).drop("ids")
    return packing.pack_pieces(pieces, CAPACITY, packing.group_count(docs.count()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated text", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        docs = scratch.materialize(stage(spark, docs, folder), f"stage-{place}")
        scratch.remove(scratch.path(f"stage-{place - 1}"))
    return docs
