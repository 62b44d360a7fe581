"""Exact top-k search by inner product, in tiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.common import materialise

#: Vectors in a shard and queries in a block at most, about; a tile multiplies one of each.
SHARD_ROWS = 16_384
BLOCK_ROWS = 2_048
#: Top lists merged at a time.
MERGE_LISTS = 16


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a table; shorter vectors are filled with zeros."""
    ids = table.column("vec_id").to_numpy()
    vectors = table.column("vector").combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(ids), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return ids, out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in floating point where that is exact."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    kind = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _tile(k: int):
    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """Each query's k best vectors of one shard."""
        rows = []
        if len(queries) and len(vectors):
            shard = int(queries.column("shard")[0].as_py())
            query_ids, wanted = _matrix(queries)
            ids, held = _matrix(vectors)
            order = np.argsort(ids)  # so that equal scores stand in order of id
            ids, scores = ids[order], _product(wanted, held[order])
            for query, row in zip(query_ids.tolist(), scores, strict=True):
                own = ids != query
                row, others = row[own], ids[own]
                if len(row) > k:
                    least = np.partition(row, len(row) - k)[len(row) - k]
                    above, ties = np.flatnonzero(row > least), np.flatnonzero(row == least)
                    chosen = np.concatenate((above, ties[:k - len(above)]))
                else:
                    chosen = np.arange(len(row))
                rows.append({"query_id": query, "part": shard,
                             "best": [{"less": -s, "vec_id": i} for s, i in zip(row[chosen].tolist(), others[chosen].tolist(), strict=True)]})
        item = pa.struct([("less", pa.int64()), ("vec_id", pa.int64())])
        return pa.Table.from_pylist(rows, schema=pa.schema([("query_id", pa.int64()), ("part", pa.int64()), ("best", pa.list_(item))]))
    return best


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors of highest inner product, ties to the smaller id.

    Both inputs have ``vec_id`` (long) and ``vector`` (array of long). Vectors are
    dealt into shards and queries into blocks; every block meets every shard in one
    matrix product, which keeps each query's k best, and these lists are merged in
    a tree. A query's own id is no candidate. Rows that repeat an id count once,
    with the smallest vector; null ids and null vectors are left out, and shorter
    vectors are filled with zeros. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; a query without candidates has no rows.
    """
    def once(df: DataFrame) -> DataFrame:
        return df.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))

    held = materialise(once(vectors), "vectors")
    wanted = materialise(once(queries), "queries")
    shards = max(-(-held.count() // SHARD_ROWS), int(held.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocks = max(1, -(-wanted.count() // BLOCK_ROWS))

    def place(of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")

    def each(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    left = wanted.select("vec_id", "vector", place(blocks).alias("block"), each(shards).alias("shard"))
    right = held.select("vec_id", "vector", place(shards).alias("shard"), each(blocks).alias("block"))
    lists = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
             .applyInArrow(_tile(k), "query_id long, part long, best array<struct<less: long, vec_id: long>>"))
    while True:
        shards = -(-shards // MERGE_LISTS)
        lists = (lists.groupBy("query_id", F.floor(F.col("part") / MERGE_LISTS).alias("part"))
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
        if shards == 1:
            break
    return (lists.select("query_id", F.posexplode("best").alias("place", "item"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "item.vec_id", (-F.col("item.less")).alias("score")))
