"""The streaming jobs on small made-up arriving files, stopped and restarted."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from nnfactor.operators.recommend import nonnegative_solutions
from nnfactor.streaming import streams as S


def run(query):
    query.awaitTermination()


def test_convert_stream_rejects_whole_files_and_resumes(spark, tmp_path):
    incoming, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    # made-up CSV files: one clean, one with a bad line, then a second clean one
    good = [("good.csv", 1, "userId,movieId,rating"), ("good.csv", 2, "1,2,3.5"), ("good.csv", 3, "1.9,-2.9,4")]
    bad = [("bad.csv", 1, "userId,movieId,rating"), ("bad.csv", 2, "4,5,1"), ("bad.csv", 3, "x,5,1")]
    later = [("later.csv", 1, "userId,movieId,rating"), ("later.csv", 2, "7,8,2.0")]
    spark.createDataFrame(good + bad, S.LINES_SCHEMA).repartition("source").write.parquet(incoming)
    run(S.convert_stream(spark, incoming, out, ck, files_per_batch=1))
    spark.createDataFrame(later, S.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
    run(S.convert_stream(spark, incoming, out, ck, files_per_batch=1))
    rows = sorted(tuple(r) for r in S.converted_rows(spark, out).collect())
    assert rows == [("good.csv", 2, 1, 2, 3.5), ("good.csv", 3, 1, -2, 4.0), ("later.csv", 2, 7, 8, 2.0)]
    assert [tuple(r) for r in S.rejected_files(spark, out).collect()] == [("bad.csv", 3, "not_numeric")]


def test_score_stream_scores_each_request_once(spark, tmp_path):
    incoming, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    saved = spark.createDataFrame(
        [("m", "user", 1, [1.0, 2.0]), ("m", "item", 5, [3.0, 4.0]), ("m", "item", 5, [3.0, 4.0])],
        "model_id string, side string, id bigint, features array<double>",
    )
    t = dt.datetime(2018, 1, 1)
    first = [(1, "m", 1, 5, t), (2, "m", 1, 6, t)]
    second = [(3, "unknown", 1, 5, t), (4, "m", None, 5, t)]
    spark.createDataFrame(first, S.REQUESTS_SCHEMA).coalesce(1).write.parquet(incoming)
    run(S.score_stream(spark, incoming, saved, out, ck))
    spark.createDataFrame(second, S.REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
    run(S.score_stream(spark, incoming, saved, out, ck))
    got = {r["request_id"]: r["prediction"] for r in S.scored_requests(spark, out).collect()}
    assert got[1] == pytest.approx(11.0)
    assert sorted(got) == [1, 2, 3, 4]
    assert all(got[k] != got[k] for k in (2, 3, 4))


def test_purchase_stream_counts_redeliveries_once(spark, tmp_path):
    incoming, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    day = dt.timedelta(days=1)
    t0 = dt.datetime(2018, 3, 1)
    # made-up events: event 1 redelivered in later files, once years later with another time and product; event 3 arrives 30 days late
    wave1 = [(1, 10, 100, 1, "web", t0, t0), (2, 10, 100, 1, "app", t0, t0 + day)]
    wave2 = [(1, 10, 100, 1, "web", t0, t0 + 20 * day), (3, 11, 100, None, None, t0 + day, t0 + 31 * day), (4, 10, 101, 2, "Web ", t0 + 30 * day, t0 + 31 * day), (1, 10, 999, 1, "web", t0 + 900 * day, t0 + 901 * day)]
    spark.createDataFrame(wave1, S.EVENTS_SCHEMA).coalesce(1).write.parquet(incoming)
    run(S.purchase_stream(spark, incoming, out, ck))
    spark.createDataFrame(wave2, S.EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
    run(S.purchase_stream(spark, incoming, out, ck))
    got = sorted(tuple(r) for r in S.purchase_counts(spark, out).collect())
    assert got == [(10, 100, 2.0), (10, 101, 1.0), (11, 100, 1.0)]


def test_stats_stream_counts_each_row_and_id_once(spark, tmp_path):
    incoming, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    t = dt.datetime(2016, 5, 1)
    wave1 = [(1, 7, 3.0, t), (1, 7, 3.0, t), (2, 8, 4.0, None)]
    wave2 = [(1, 9, 1.0, t), (3, 7, 2.0, t)]
    spark.createDataFrame(wave1, S.RATINGS_SCHEMA).coalesce(1).write.parquet(incoming)
    run(S.stats_stream(spark, incoming, out, ck))
    spark.createDataFrame(wave2, S.RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
    run(S.stats_stream(spark, incoming, out, ck))
    run(S.stats_stream(spark, incoming, out, ck))
    row = S.matrix_stats(spark, out).first()
    assert (row["ratings"], row["users"], row["items"]) == (5, 3, 3)
    assert row["rating_norm"] == pytest.approx((9 + 9 + 16 + 1 + 4) ** 0.5)


def test_newcomer_lists_follow_their_ratings(spark, tmp_path):
    incoming, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    rng = np.random.default_rng(8)
    h = {i: rng.random(2).round(2).tolist() for i in range(1, 7)}
    items = spark.createDataFrame(list(h.items()), "id long, features array<double>")
    users = spark.createDataFrame([(1, [1.0, 1.0])], "id long, features array<double>")
    t = dt.datetime(2016, 5, 1)
    # made-up ratings: user 1 is known, 3 rates nothing the model has, 4 rates everything in the end
    wave1 = [(1, 2, 5.0, t), (2, 1, 3.0, t), (2, 1, 1.0, t), (3, 99, 4.0, t), (4, 1, 2.0, t), (None, 1, 1.0, t), (2, None, 1.0, t)]
    wave2 = [(2, 4, 5.0, t), (2, 1, 1.0, None), (1, 3, 1.0, t), *[(4, i, 1.0, t) for i in range(1, 7)], (5, 6, None, t)]
    for wave in (wave1, wave2):
        spark.createDataFrame(wave, S.RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        run(S.newcomer_stream(spark, incoming, users, items, 2, out, ck, k=3))
    run(S.newcomer_stream(spark, incoming, users, items, 2, out, ck, k=3))
    got = {}
    for r in sorted(S.newcomer_lists(spark, out).collect()):
        got.setdefault(r["user"], []).append((r["position"], r["item"], pytest.approx(r["score"])))

    matrix = np.array(list(h.values()))
    rated = np.array([5.0, 0, 0, 5.0, 0, 0])
    w = nonnegative_solutions((rated @ matrix)[None], matrix.T @ matrix)[0]
    best = sorted(((-float(matrix[i - 1] @ w), i) for i in h if i not in (1, 4)))[:3]
    assert got == {
        2: [(n + 1, i, -s) for n, (s, i) in enumerate(best)],
        3: [(1, 1, 0.0), (2, 2, 0.0), (3, 3, 0.0)],
        5: [(1, 1, 0.0), (2, 2, 0.0), (3, 3, 0.0)],
    }
