"""Exact top-k search by inner product with multi-resolution segment bounds.

A vector is cut into segments. From the mean and the deviation of each
segment follows a lower bound of the distance of two vectors, and so, with
their lengths known, an upper bound of their inner product:
``sum over segments of m * (mean_q * mean_v + dev_q * dev_v)`` for segments
of ``m`` components. Few segments make a cheap, coarse bound; more make a
finer one. A candidate whose bound is below the k-th best score found so far
can't be among the best, so only the survivors of all resolutions get exact
scores. Nothing is lost: the bounds are never too low.

Vectors travel as blocks, one row for some thousand vectors, and every block
of queries meets every block of candidates. A pair of blocks returns at most
``k + 1`` rows for each query, which a window then ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nnfactor.storage import Scratch

BLOCK_BYTES = 4 << 20
RESOLUTIONS = (2, 8, 16)
EXACT = float(2**53)


def quantized(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack rows ``(id, key, vector)`` of one length into blocks of bounded size."""
    for batch in batches:
        lengths = batch["vector"].map(len)
        for dim, part in batch.groupby(lengths, sort=False):
            step = max(1, BLOCK_BYTES // (8 * max(1, dim)))
            for start in range(0, len(part), step):
                rows = part.iloc[start : start + step]
                data = np.array(rows["vector"].tolist(), dtype=np.int64)
                yield pd.DataFrame(
                    {
                        "dim": [int(dim)],
                        "ids": [rows["id"].to_numpy(np.int64).tobytes()],
                        "keys": [rows["key"].to_numpy(np.int64).tobytes()],
                        "data": [data.tobytes()],
                    }
                )


def segment_statistics(data: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of ``segments`` segments per row, each times the root of the segment's length."""
    cuts = np.unique(np.linspace(0, data.shape[1], min(segments, data.shape[1]) + 1).astype(int))
    columns = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part, root = data[:, a:b], (b - a) ** 0.5
        columns += [part.mean(axis=1) * root, part.std(axis=1) * root]
    return np.stack(columns, axis=1) if columns else np.zeros((len(data), 1))


def best_in_block(queries: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query row, the ``k`` highest inner products with ``data``: ``(row, places, scores)``.

    Ties go to the smaller id. Integers too large for exact products in
    double precision are multiplied as Python integers and kept within 64 bits.
    """
    top = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(data.astype(float)).max(initial=0)) * data.shape[1]
    if top >= EXACT:
        exact = np.clip(queries.astype(object) @ data.T.astype(object), -(2**63), 2**63 - 1).astype(np.int64)
        for row, scores in enumerate(exact):
            order = np.lexsort((ids, -scores.astype(object)))[:k] if len(scores) else np.zeros(0, int)
            yield row, order, scores[order]
        return
    q, v = queries.astype(float), data.astype(float)
    bounds = [(segment_statistics(q, s), segment_statistics(v, s)) for s in RESOLUTIONS]
    coarse = bounds[0][0] @ bounds[0][1].T
    slack = 1e-9 * (np.linalg.norm(q, axis=1) * np.linalg.norm(v, axis=1).max(initial=0)) + 1e-6
    for row in range(len(q)):
        alive = np.arange(len(v))
        if len(v) > k:
            likely = np.argpartition(-coarse[row], k - 1)[:k]
            least = (v[likely] @ q[row]).min() - slack[row]
            alive = np.flatnonzero(coarse[row] >= least)
            for of_queries, of_data in bounds[1:]:
                alive = alive[of_data[alive] @ of_queries[row] >= least]
        scores = v[alive] @ q[row]
        if len(alive) > k:
            near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            alive, scores = alive[near], scores[near]
        order = np.lexsort((ids[alive], -scores))[:k]
        yield row, alive[order], scores[order].astype(np.int64)


def top_scores(
    vectors: DataFrame,
    is_query: Column,
    scratch: Scratch,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """The ``k`` best candidates of every query row: ``query_id, rank, vec_id, score``.

    The score is the inner product of the vectors after :func:`quantized`.
    Queries are the rows where ``is_query`` holds; candidates are all rows
    but the query's own. Ties go to the smaller id.

    Rows with a null id, a null vector or a component that is null or not
    finite take no part. Vectors are compared with those of their own length.
    Repeated rows are candidates each; a query row that is repeated is
    answered once. A query without candidates has no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), quantized(F.col(vector_col), scale).alias("vector"), is_query.alias("asked")).where("id IS NOT NULL AND vector IS NOT NULL")
    rows = rows.withColumn("key", F.xxhash64("id", "vector"))
    schema = "dim int, ids binary, keys binary, data binary"
    candidates = scratch.materialize(rows.select("id", "key", "vector").mapInPandas(_blocks, schema), "candidates")
    queries = scratch.materialize(rows.where("asked").select("id", "key", "vector").distinct().mapInPandas(_blocks, schema), "queries")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                if r.dim != r.query_dim:  # not a join key: nearly all vectors have one length
                    continue
                ids, query_ids, query_keys = (np.frombuffer(x, np.int64) for x in (r.ids, r.query_ids, r.query_keys))
                data = np.frombuffer(r.data, np.int64).reshape(len(ids), r.dim)
                asked = np.frombuffer(r.query_data, np.int64).reshape(len(query_ids), r.dim)
                own = (asked.astype(object) ** 2).sum(axis=1) if r.dim else np.zeros(len(asked), object)
                parts = [
                    pd.DataFrame({"query_id": query_ids[i], "key": query_keys[i], "own": min(int(own[i]), 2**63 - 1), "vec_id": ids[places], "score": scores})
                    for i, places, scores in best_in_block(asked, data, ids, k + 1)
                ]
                yield pd.concat(parts, ignore_index=True)

    pairs = candidates.crossJoin(queries.select(F.col("dim").alias("query_dim"), F.col("ids").alias("query_ids"), F.col("keys").alias("query_keys"), F.col("data").alias("query_data"))).drop("keys")
    found = pairs.mapInPandas(compare, "query_id long, key long, own long, vec_id long, score long")
    # The query's own row is one candidate with its id and its squared length; without it, k are left.
    each = Window.partitionBy("query_id", "key")
    ranked = found.withColumn("place", F.row_number().over(each.orderBy(F.desc("score"), "vec_id"))).where(F.col("place") <= k + 1)
    own_place = F.min(F.when((F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own")), F.col("place"))).over(each)
    return (
        ranked.withColumn("own_place", F.coalesce(own_place, F.lit(k + 1)))
        .where("place != own_place")
        .select("query_id", (F.col("place") - (F.col("place") > F.col("own_place")).cast("int")).alias("rank"), "vec_id", "score")
    )
