"""Blocked nearest-neighbour search: every block of queries meets every shard of vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
BLOCK_QUERIES = 4096
HITS = "query_id long, vec_id long, score double"


def usable(vector: str, allow_zero: bool) -> Column:
    """True for vectors without null or non-finite components (and, unless allowed, not all zero)."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN compares as larger
    other = F.lit(True) if allow_zero else F.exists(v, lambda x: x != 0)
    return v.isNotNull() & finite & other


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a float64 matrix."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]],
) -> DataFrame:
    """Run ``search`` on each pair of a shard of ``vectors`` and a block of ``queries``.

    ``vectors`` has ``vec_id``, ``v`` (array of double) and ``shard``;
    ``queries`` has ``vec_id``, ``v``, ``floor`` (a score already reached) and
    ``shards`` (the shards to search).  ``search`` gets vector ids and matrix,
    then query ids, matrix and floors, and yields for a query's row number the
    vector ids and scores found.  Vectors of different lengths never meet.
    """
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(blocks))
    size = F.size("v").alias("size")
    asked = queries.select(size, F.explode("shards").alias("shard"), block.alias("block"), "vec_id", "v", "floor")
    there = vectors.select(
        size, "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"), "vec_id", "v",
        F.lit(None).cast("double").alias("floor"),
    )

    def run(group: pa.Table) -> pa.Table:
        is_query = group.column("floor").is_valid()
        q, x = group.filter(is_query), group.filter(pa.compute.invert(is_query))
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(q) and len(x):
            ids = q.column("vec_id").to_numpy()
            floors = q.column("floor").to_numpy()
            for row, found, scores in search(x.column("vec_id").to_numpy(), matrix(x.column("v")), ids, matrix(q.column("v")), floors):
                out.append((np.full(len(found), ids[row]), found, scores))
        columns = zip(*out, strict=True) if out else ([np.empty(0)],) * 3
        kinds = (pa.int64(), pa.int64(), pa.float64())
        arrays = [pa.array(np.concatenate(c), k, safe=False) for c, k in zip(columns, kinds, strict=True)]
        return pa.Table.from_arrays(arrays, names=["query_id", "vec_id", "score"])

    return there.unionByName(asked).groupBy("size", "shard", "block").applyInArrow(run, HITS)


def best(hits: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest scores, ties to the smaller id, with ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def sharded(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vectors`` dealt evenly to shards of about ``SHARD_ROWS``, and their number."""
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    return vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))), shards
