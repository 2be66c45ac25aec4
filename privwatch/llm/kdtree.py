"""Exact search for the largest inner products with KD-trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privwatch.llm.batches import written_once
from privwatch.llm.vectors import best, search_shards, sharded, usable

LEAF_ROWS = 128


class KdTree:
    """Median splits along the widest dimension; every node keeps its tight bounding box."""

    def __init__(self, x: np.ndarray) -> None:
        self.x = x
        self.rows: list[np.ndarray | None] = []
        self.children: list[tuple[int, int]] = []
        low, high = [], []
        waiting = [(np.arange(len(x)), -1)]
        while waiting:
            rows, parent = waiting.pop()
            node = len(self.rows)
            if parent >= 0:
                self.children[parent] = (*self.children[parent], node)
            part = x[rows]
            low.append(part.min(0))
            high.append(part.max(0))
            leaf = len(rows) <= LEAF_ROWS or not x.shape[1]  # vectors without components can't be split
            self.rows.append(rows if leaf else None)
            self.children.append(())
            if not leaf:
                order = np.argpartition(part[:, (high[-1] - low[-1]).argmax()], len(rows) // 2)
                waiting += [(rows[half], node) for half in np.array_split(order, 2)]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that any point of each node's box can reach."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, k: int, floor: float, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores that may be among the ``k`` best, most promising boxes first.

        Boxes that cannot reach ``floor``, or the kth score found so far, are
        never opened.  ``skip`` lists rows that don't count.
        """
        rows, scores = [np.empty(0, np.int64)], np.empty(0)
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= floor:
            node = heapq.heappop(queue)[1]
            if self.rows[node] is None:
                for child in self.children[node]:
                    if bounds[child] >= floor:
                        heapq.heappush(queue, (-bounds[child], child))
                continue
            inside = self.rows[node]
            found = self.x[inside] @ query
            use = found >= floor
            if len(skip):
                use &= ~np.isin(inside, skip)
            if use.any():
                rows.append(inside[use])
                scores = np.concatenate([scores, found[use]])
                if len(scores) >= k:
                    floor = max(floor, np.partition(scores, -k)[-k])
        return np.concatenate(rows), scores


def exact_top(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of each query with all rows but its own.

    ``vector`` must hold whole numbers, whose products are exact below 2**53.
    Vectors that are null or hold null or non-finite components take no part;
    rows with the query's id count as its own.  Returns ``query_id``,
    ``rank`` (from 1; ties to the smaller id), ``vec_id`` and ``score``.

    Each query first searches the shard it lies in; the kth score reached
    there goes with it to all other shards and closes most of their boxes.
    """
    rows = vectors.where(usable(vector, allow_zero=True))
    rows = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows, shards = sharded(rows.where(F.col("vec_id").isNotNull()))

    def search(ids, x, query_ids, queries, floors) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        tree = KdTree(x)
        by_id = np.argsort(ids, kind="stable")
        first, last = (np.searchsorted(ids, query_ids, side, sorter=by_id) for side in ("left", "right"))
        for i, bounds in enumerate(tree.bounds(queries)):
            found, scores = tree.search(queries[i], bounds, k, floors[i], by_id[first[i] : last[i]])
            top = np.lexsort((ids[found], -scores))[:k]
            yield i, ids[found[top]], scores[top]

    asked = rows.where("asks").withColumn("shards", F.array("shard")).withColumn("floor", F.lit(float("-inf")))
    near = written_once(best(search_shards(rows, asked, search), k), "own-shard")
    reached = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"), lambda s: s != F.col("shard"))
    onward = asked.drop("floor").withColumn("shards", others).join(reached, "vec_id", "left")
    onward = onward.withColumn("floor", F.coalesce("reached", F.lit(float("-inf"))))
    return best(near.drop("rank").unionByName(search_shards(rows, onward, search)), k)
