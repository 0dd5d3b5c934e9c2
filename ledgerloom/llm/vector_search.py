"""Exact nearest vectors by integer inner product, tile by tile.

Vectors are packed into shards and queries into blocks of bounded size. Every block meets every
shard in one matrix product, a partial selection keeps the best of each row, and the lists of a
query are merged in a tree, so that no step gathers more than a few lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import written_table

SHARD_ROWS, QUERY_ROWS, FAN_IN = 8192, 2048, 16


def _packed(vectors: DataFrame, rows: int, scale: float) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one length: ids and floor(scale * x) as arrays in bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(dim):
            ids, values = (np.concatenate(x) for x in zip(*held.pop(dim)))
            order = np.argsort(ids, kind="stable")
            return pa.RecordBatch.from_pydict({"dim": pa.array([dim], pa.int32()), "ids": [ids[order].tobytes()], "vectors": [values[order].tobytes()]})

        for batch in batches:
            lists = batch.column("vector")
            sizes = np.asarray(lists.value_lengths().fill_null(0))
            ids = np.asarray(batch.column("id"))
            flat = np.asarray(lists.flatten().cast(pa.float64()).fill_null(np.nan), np.float64)
            at = np.concatenate(([0], np.cumsum(sizes)))
            for dim in np.unique(sizes[sizes > 0]).tolist():
                rows_of = np.flatnonzero(sizes == dim)
                values = np.floor(flat[at[rows_of][:, None] + np.arange(dim)] * scale)
                good = np.isfinite(values).all(axis=1)
                for k in range(0, int(good.sum()), rows):
                    held.setdefault(dim, []).append((ids[rows_of][good][k:k + rows], values[good][k:k + rows]))
                    if sum(len(i) for i, _ in held[dim]) >= rows:
                        yield block(dim)
        for dim in list(held):
            yield block(dim)

    return vectors.mapInArrow(pack, "dim int, ids binary, vectors binary")


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, shard_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, shard row and score of each query's k best rows; its own id takes no part.

    ``shard_ids`` ascend, so among equal scores the lower row goes first. Whole numbers stay exact:
    the narrowest type that holds every possible score is used.
    """
    top = max(1.0, np.abs(queries).max(initial=0)) * max(1.0, np.abs(shard).max(initial=0)) * shard.shape[1] * (len(shard) + 1)
    if top < 2 ** 62:
        kind = np.float32 if top / (len(shard) + 1) < 2 ** 24 else np.float64
        if top / (len(shard) + 1) < 2 ** 53:
            score = (queries.astype(kind) @ shard.astype(kind).T).astype(np.int64)
        else:
            score = queries.astype(np.int64) @ shard.astype(np.int64).T
        order = score * len(shard) + np.arange(len(shard) - 1, -1, -1)
        order[query_ids[:, None] == shard_ids[None, :]] = np.iinfo(np.int64).min
        if len(shard) > k:
            cols = np.argpartition(order, len(shard) - k, axis=1)[:, -k:]
        else:
            cols = np.broadcast_to(np.arange(len(shard)), order.shape)
        rows = np.repeat(np.arange(len(queries)), cols.shape[1])
        cols = cols.ravel()
        keep = query_ids[rows] != shard_ids[cols]
        return rows[keep], cols[keep], score[rows[keep], cols[keep]]
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object)
    cut = lambda x: max(-2 ** 63 + 1, min(2 ** 63 - 1, x))
    found = []
    for q, scores in enumerate(whole(queries) @ whole(shard).T):
        rest = [(-cut(s), c) for c, s in enumerate(scores) if shard_ids[c] != query_ids[q]]
        found += [(q, c, -below) for below, c in sorted(rest)[:k]]
    return tuple(np.array(x, np.int64) for x in (zip(*found) if found else ((), (), ())))


def nearest(queries: DataFrame, vectors: DataFrame, k: int, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best vectors.

    Components count as floor(scale * x); ties go to the smaller id. Rows with a null id or
    vector, an empty vector, or a null or non-finite component take no part, and only vectors of
    equal length are compared. A row with the query's id is the query itself. Of several queries
    with one id the smallest vector counts; repeated candidates are all ranked. Scores beyond 64
    bits are cut to the nearest 64-bit number.
    """
    named = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter("id is not null and vector is not null")
    asked = named(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = written_table(_packed(asked, QUERY_ROWS, scale), "query-blocks").select(F.col("dim").alias("qdim"), F.col("ids").alias("qids"), F.col("vectors").alias("qvectors"))
    shards = written_table(_packed(named(vectors), SHARD_ROWS, scale).withColumn("shard", F.monotonically_increasing_id()), "vector-shards")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["dim"] != row["qdim"]:
                    continue
                ids, qids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["qids"], np.int64)
                matrix = lambda c: np.frombuffer(row[c], np.float64).reshape(-1, row["dim"])
                q, c, score = best_in_tile(matrix("qvectors"), qids, matrix("vectors"), ids, k)
                yield pa.RecordBatch.from_pydict({"query_id": qids[q], "node": np.full(len(q), row["shard"]), "score": score, "vec_id": ids[c]})

    # A stated set of queries against all vectors, as blocks of up to thousands of rows on each side.
    tiles = shards.crossJoin(blocks)
    lists = (tiles.mapInArrow(search, "query_id long, node long, score long, vec_id long")
                  .select("query_id", F.xxhash64("node").alias("node"), F.array(F.struct((-F.col("score")).alias("below"), "vec_id")).alias("best")))
    merge = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
    width = shards.count()
    while width > FAN_IN:
        width = -(-width // FAN_IN)
        lists = lists.groupBy("query_id", F.pmod("node", F.lit(width)).alias("node")).agg(merge)
    merged = lists.groupBy("query_id").agg(merge)
    return merged.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.below")).alias("score"))
