"""Mix sources to target weights with a cap on repetition.

Every source has a weight and a size in words. The mix hands out a total
number of words in proportion to the weights, but no source may be repeated
more than ``max_epochs`` times: a source that would exceed its cap stops
there, and what is left goes to the others in proportion to their weights
until none is above its cap (capped water-filling).

The filling has a closed form. With the sources in ascending order of cap
per unit of weight, the common level is the largest value of
``(total - caps of the sources before) / (weights from here on)``; a source
gets ``min(cap, weight * level)``. So one ordered pass over one row per
source replaces the repeated redistribution.

A target of 2.3 times a source's size takes every document twice and a
seeded sample of documents, holding 0.3 of the words, once more. Documents
fall into hash buckets, and whole buckets are taken in order until the
wanted number of words is nearest, so no source has to be sorted in one
task; one more bucket is then added or removed if that comes nearer. All of
it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nnfactor.storage import Scratch

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 65536


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space) in ``text``; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Weigh ``(source, source_size)`` rows by ``weights`` in turn, sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target``, each source's share of all words under its cap.

    ``sources`` has one row per source with ``source``, ``source_size`` and a
    positive ``weight``. Targets add up to the size of all sources. A source
    without words gets 0.
    """
    cap = F.col("source_size") * float(max_epochs)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sources.withColumn("_level", level)
        .withColumn("target", F.least(cap, F.col("weight") * F.max("_level").over(everything)))
        .drop("_level")
    )


def hash_bucket(id_col: str, text_col: str, seed: int) -> Column:
    """The seeded bucket of a document; rows equal in id and text share one."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(BUCKETS)).cast("int")


def mixing_plan(sized: DataFrame, scratch: Scratch, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_epochs: float = 3.0) -> DataFrame:
    """One row per source: size, target, whole repetitions, and which buckets are taken once more.

    ``sized`` has ``source, size, bucket`` for every document.
    """
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = fill_targets(cyclic_weights(sources, weights), max_epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    )
    plan = plan.withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    wanted = plan.select(F.col("source").alias("s"), "wanted")
    marked = buckets.withColumn("middle", running - F.col("words") / 2).join(wanted, F.col("source").eqNullSafe(F.col("s"))).withColumn("in", F.col("middle") < F.col("wanted"))
    # One bucket more or less brings the sum nearer where a long document stands at the cut.
    gap = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("in"), F.col("words"))).over(Window.partitionBy("source")), F.lit(0))
    after = F.when(F.col("in"), F.col("gap") + F.col("words")).otherwise(F.col("gap") - F.col("words"))
    cuts = (
        marked.withColumn("gap", gap)
        .withColumn("after", F.abs(after))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("in"), F.col("bucket"))).alias("last_bucket"),
            F.min(F.when(F.col("after") < F.abs("gap"), F.struct("after", "bucket"))).getField("bucket").alias("flipped"),
        )
    )
    plan = plan.join(cuts.withColumnRenamed("source", "c"), F.col("source").eqNullSafe(F.col("c")), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", "whole", F.coalesce("last_bucket", F.lit(-1)).alias("last_bucket"), F.coalesce("flipped", F.lit(-1)).alias("flipped")
    )
    return scratch.materialize(plan, "plan")


def with_repeats(documents: DataFrame, plan: DataFrame, bucket: Column, source_col: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats``, how often the mix takes each document."""
    once_more = (bucket <= F.col("last_bucket")) != (bucket == F.col("flipped"))
    return (
        documents.join(plan, documents[source_col].eqNullSafe(F.col("plan_source")))
        .withColumn("repeats", F.col("whole") + once_more.cast("int"))
        .drop("plan_source", "whole", "last_bucket", "flipped")
    )


def mix_sources(
    documents: DataFrame,
    scratch: Scratch,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_epochs: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes every document.

    Returns one row per input row: ``doc_id, source, size, source_size,
    target, repeats, taken``; ``taken`` is ``repeats * size``. The taken words
    of a source differ from its target by at most half of one bucket (one
    document, where the source has fewer than 65,536).

    Null texts have size 0; null sources form one source of their own. Rows
    equal in id and text are taken together. The same rows and seed give the
    same mix whatever the partitioning. Other columns are ignored. An empty
    table gives an empty result.
    """
    columns = {"doc_id": F.col(id_col), "source": F.col(source_col), "size": word_count(F.col(text_col)), "bucket": hash_bucket(id_col, text_col, seed)}
    sized = scratch.materialize(documents.select(*[c.alias(n) for n, c in columns.items()]), "sized")
    mixed = with_repeats(sized, mixing_plan(sized, scratch, weights, max_epochs), F.col("bucket"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "repeats", (F.col("repeats") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame, scratch: Scratch, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as :func:`mix_sources` takes it, with its own columns."""
    bucket = hash_bucket("doc_id", "text", seed)
    sized = scratch.materialize(documents.select("source", word_count(F.col("text")).alias("size"), bucket.alias("bucket")), "sized")
    rows = documents.select("source", bucket.alias("bucket"), F.struct("*").alias("row"))  # its columns may have any names
    repeated = with_repeats(rows, mixing_plan(sized, scratch), F.col("bucket"))
    return repeated.where("repeats > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")
