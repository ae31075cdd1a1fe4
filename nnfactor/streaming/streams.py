"""The streaming jobs and the readers of their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nnfactor.operators.recommend import fold_in_users, top_items
from nnfactor.sources.matrices import explicit_ratings, first_deliveries
from nnfactor.sources.rating_text import typed_rating_lines
from nnfactor.storage import path_exists

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("model_id", T.StringType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("movie_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), False),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("product_id", T.LongType(), False),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
    ]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("movie_id", T.LongType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("rated_at", T.TimestampType(), True),
    ]
)


def _source(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch={batch_id}"


# ---- conversion of arriving CSV line files --------------------------------------------------


def convert_stream(
    spark: SparkSession,
    lines_folder: str,
    output: str,
    checkpoint: str,
    header: bool = True,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Convert arriving line files ``(source, line_no, line)``; a source with any bad data line is rejected whole.

    Each micro-batch holds whole files, and every source's lines sit in one
    file. Accepted rows go to ``{output}/rows/batch=<id>`` and rejected
    source names with their first bad line to ``{output}/rejected/batch=<id>``,
    both overwritten if a batch is replayed after a stop.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = typed_rating_lines(batch, header).persist()
        try:
            bad = typed.where(F.col("reason").isNotNull()).groupBy("source").agg(
                F.expr("min(line_no) AS line_no"), F.expr("min_by(reason, line_no) AS reason")
            )
            good = typed.join(bad.select("source"), "source", "left_anti").select("source", "line_no", "user", "item", "rating")
            good.write.mode("overwrite").parquet(_batch_path(f"{output}/rows", batch_id))
            bad.write.mode("overwrite").parquet(_batch_path(f"{output}/rejected", batch_id))
        finally:
            typed.unpersist()

    stream = _source(spark, lines_folder, LINES_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def converted_rows(spark: SparkSession, output: str) -> DataFrame:
    """Typed rows of every accepted file so far: ``(source, line_no, user, item, rating)``."""
    return spark.read.parquet(f"{output}/rows").select("source", "line_no", "user", "item", "rating")


def rejected_files(spark: SparkSession, output: str) -> DataFrame:
    """Names of rejected files with their first bad line and its reason."""
    return spark.read.parquet(f"{output}/rejected").select("source", "line_no", "reason")


# ---- scoring of arriving requests ----------------------------------------------------------


def score_stream(
    spark: SparkSession,
    requests_folder: str,
    saved_factors: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Score arriving requests against the saved models (a static table); exactly-once Parquet sink.

    The prediction is the dot product of the named model's user and item
    rows, NaN when the model is unknown, an id is null or a row is missing.
    """
    saved = saved_factors.select("model_id", "side", "id", "features").distinct()
    w = saved.where("side = 'user'").select("model_id", F.col("id").alias("user_id"), F.col("features").alias("_w"))
    h = saved.where("side = 'item'").select("model_id", F.col("id").alias("movie_id"), F.col("features").alias("_h"))
    requests = _source(spark, requests_folder, REQUESTS_SCHEMA, files_per_batch)
    scored = requests.join(w, ["model_id", "user_id"], "left").join(h, ["model_id", "movie_id"], "left")
    score = F.when(F.col("_w").isNull() | F.col("_h").isNull(), F.lit(float("nan"))).otherwise(
        F.expr("aggregate(zip_with(_w, _h, (a, b) -> a * b), 0D, (s, v) -> s + v)")
    )
    out = scored.select("request_id", score.alias("prediction"))
    writer = out.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    return _run(writer, available_now)


def scored_requests(spark: SparkSession, output: str) -> DataFrame:
    """Every request scored so far (only files the sink committed)."""
    return spark.read.parquet(output).select("request_id", "prediction")


# ---- purchase matrix upkeep ----------------------------------------------------------------


def purchase_stream(
    spark: SparkSession,
    events_folder: str,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the customers × products count matrix as events arrive.

    Of a redelivered event (same ``event_id``) the first delivery counts,
    however late another comes and whatever it says. Each micro-batch adds
    the events that no earlier one had to ``{output}/batch=<id>``. That table
    is the store of all events seen, which never expires; of it a batch reads
    the ids. Give more files per batch where the store is large.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = first_deliveries(batch).select("event_id", "user", "item")
        if path_exists(spark, output):
            stored = spark.read.schema("event_id long, user long, item long, batch long").parquet(output)
            seen = stored.where(F.col("batch") < batch_id).select(F.col("event_id").alias("seen_id"))
            new = new.join(seen, F.col("event_id").eqNullSafe(F.col("seen_id")), "left_anti")
        new.write.mode("overwrite").parquet(_batch_path(output, batch_id))

    events = _source(spark, events_folder, EVENTS_SCHEMA, files_per_batch)
    return _run(events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now)


def purchase_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current matrix: per pair, distinct events so far as a double."""
    return spark.read.parquet(output).groupBy("user", "item").agg(F.count("*").cast("double").alias("rating"))


# ---- running matrix figures ----------------------------------------------------------------


def stats_stream(
    spark: SparkSession,
    ratings_folder: str,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running size and norm figures of a ratings stream.

    Per micro-batch: its row count and sum of squared ratings go to
    ``{output}/totals/batch=<id>``, and the user and movie ids not seen in
    earlier batches to ``{output}/ids/batch=<id>``, so each id is stored
    once and a replayed batch rewrites exactly its own files.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.col("rating") * F.col("rating")), F.lit(0.0)).alias("sumsq"),
        ).write.mode("overwrite").parquet(_batch_path(f"{output}/totals", batch_id))
        ids = batch.select(F.lit("user").alias("side"), F.col("user_id").alias("id")).unionByName(
            batch.select(F.lit("item").alias("side"), F.col("movie_id").alias("id"))
        ).distinct()
        ids_path = f"{output}/ids"
        if path_exists(spark, ids_path):
            seen = spark.read.schema("side string, id long, batch long").parquet(ids_path).where(F.col("batch") < batch_id).select("side", "id")
            ids = ids.join(seen, ["side", "id"], "left_anti")
        ids.write.mode("overwrite").parquet(_batch_path(ids_path, batch_id))

    stream = _source(spark, ratings_folder, RATINGS_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def matrix_stats(spark: SparkSession, output: str) -> DataFrame:
    """The running figures: rows, distinct users, distinct movies and rating norm."""
    totals = spark.read.parquet(f"{output}/totals").agg(
        F.sum("rows").alias("ratings"), F.sqrt(F.coalesce(F.sum("sumsq"), F.lit(0.0))).alias("rating_norm")
    )
    ids = spark.read.parquet(f"{output}/ids").agg(
        F.count(F.when(F.col("side") == "user", 1)).alias("users"),
        F.count(F.when(F.col("side") == "item", 1)).alias("items"),
    )
    t = totals.first()
    i = ids.first()
    schema = "ratings bigint, users bigint, items bigint, rating_norm double"
    return spark.createDataFrame([(int(t["ratings"] or 0), int(i["users"]), int(i["items"]), float(t["rating_norm"] or 0.0))], schema)


# ---- recommendations for people a model doesn't know ---------------------------------------


def newcomer_stream(
    spark: SparkSession,
    ratings_folder: str,
    user_factors: DataFrame,
    item_factors: DataFrame,
    rank: int,
    output: str,
    checkpoint: str,
    k: int = 10,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Recommend ``k`` items to each user that a saved model lacks, anew whenever ratings of theirs arrive.

    A newcomer's factors come from all of their ratings so far, with the
    model's item factors held fixed. Items are ranked by score to 9 decimals,
    ties go to the smaller id, and items that the newcomer rated are left out.

    Each micro-batch writes its newcomers' ratings, added up per pair, to
    ``{output}/ratings/batch=<id>`` and their renewed lists to
    ``{output}/lists/batch=<id>``. A replayed batch rewrites exactly its own
    files and reads only earlier ones, so no rating is lost or counts twice.
    Ratings without a user or an item are ignored; one without a value only
    keeps its item off the list.
    """
    known = user_factors.select(F.col("id").alias("user"))
    total = F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = explicit_ratings(batch).where("user IS NOT NULL AND item IS NOT NULL").groupBy("user", "item").agg(total)
        arrived.join(known, "user", "left_anti").write.mode("overwrite").parquet(_batch_path(f"{output}/ratings", batch_id))
        stored = spark.read.schema("user long, item long, rating double, batch long").parquet(f"{output}/ratings").where(F.col("batch") <= batch_id)
        changed = stored.where(F.col("batch") == batch_id).select("user").distinct()
        ratings = stored.join(changed, "user", "left_semi").groupBy("user", "item").agg(total).persist()
        users = fold_in_users(ratings, item_factors, rank).persist()
        try:
            lists = top_items(users, item_factors, ratings, k, digits=9)
            # Position 0 marks whose list was renewed, even if nothing is left to recommend.
            renewed = users.selectExpr("id AS user", "0 AS position", "CAST(NULL AS long) AS item", "CAST(NULL AS double) AS score")
            lists.unionByName(renewed).write.mode("overwrite").parquet(_batch_path(f"{output}/lists", batch_id))
        finally:
            users.unpersist()
            ratings.unpersist()

    stream = _source(spark, ratings_folder, RATINGS_SCHEMA, files_per_batch)
    return _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now)


def newcomer_lists(spark: SparkSession, output: str) -> DataFrame:
    """The current list of every newcomer: ``(user, position, item, score)``."""
    lists = spark.read.schema("user long, position int, item long, score double, batch long").parquet(f"{output}/lists")
    latest = lists.where("position = 0").groupBy("user").agg(F.max("batch").alias("batch"))
    return lists.where("position > 0").join(latest, ["user", "batch"]).select("user", "position", "item", "score")
