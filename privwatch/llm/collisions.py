"""Approximate search for the largest inner products by counting collisions.

Every shard keeps its vectors sorted along many random directions.  A window
centred on the query widens on all of them at once; a vector that lies inside
on enough directions is a candidate, and candidates are scored exactly.  Vectors
of very different lengths are searched apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privwatch.llm.vectors import best, search_shards, sharded, usable

DIRECTIONS = 128
QUERIES_AT_ONCE = 512
COLLISIONS = 0.55  # share of the directions on which a candidate lies in the window
VERIFIED = 0.15  # the windows widen until this share of a shard's vectors are candidates,
MORE_PER_RESULT = 15  # and this many more per result asked for
SHORTEST = 0.9  # vectors searched together are at least this long, as a share of the longest of them
FIRST_WIDTH, GROWTH = 0.9, 1.05  # half the window, in standard deviations along the direction


def length_bands(x: np.ndarray) -> list[np.ndarray]:
    """The rows of ``x`` in groups of similar length."""
    length = np.sqrt((x * x).sum(1))
    order = np.argsort(-length, kind="stable")
    falling, bands, start = -length[order], [], 0
    while start < len(x):
        end = int(np.searchsorted(falling, falling[start] * SHORTEST, side="right"))
        bands.append(np.sort(order[start:end]))
        start = end
    return bands


class CollisionIndex:
    """Sorted projections of vectors of similar length."""

    def __init__(self, x: np.ndarray, seed: int = 0) -> None:
        self.x = x
        # One more component makes all vectors equally long, so that the
        # nearest to a query is the one with the largest inner product.
        square = (x * x).sum(1)
        longer = np.c_[x, np.sqrt(square.max() - square)]
        self.directions = np.random.default_rng(seed).standard_normal((longer.shape[1], DIRECTIONS))
        values = (longer @ self.directions).T
        self.order = np.argsort(values, axis=1).astype(np.int32)
        self.values = np.sort(values, axis=1)
        self.step = np.maximum(self.values.std(1), 1e-12) * FIRST_WIDTH

    def candidates(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query the rows to score to find its ``k`` nearest."""
        n = len(self.x)
        wanted = VERIFIED * n + MORE_PER_RESULT * k
        if wanted >= n:
            return [np.arange(n)] * len(queries)
        scale = np.sqrt((self.x * self.x).sum(1).max()) / np.maximum(np.sqrt((queries * queries).sum(1)), 1e-300)
        centre = ((queries * scale[:, None]) @ self.directions[:-1]).T
        counts = np.zeros((len(queries), n), np.int16)
        low = high = self._places(centre)
        waiting, width = np.arange(len(queries)), self.step[:, None]
        out: list[np.ndarray] = [np.empty(0, np.int64)] * len(queries)
        while len(waiting):
            # The wider window adds a piece on either side of the last one.
            left, right = self._places(centre - width), self._places(centre + width)
            for i, a, b, c, d in zip(waiting, left.T.tolist(), low.T.tolist(), high.T.tolist(), right.T.tolist()):
                parts = [o[s:e] for o, s, e in zip(self.order, a, b)] + [o[s:e] for o, s, e in zip(self.order, c, d)]
                counts[i] += np.bincount(np.concatenate(parts), minlength=n).astype(np.int16)
                out[i] = np.flatnonzero(counts[i] >= COLLISIONS * DIRECTIONS)
            more = np.array([len(out[i]) < wanted for i in waiting])
            waiting, centre, low, high, width = waiting[more], centre[:, more], left[:, more], right[:, more], width * GROWTH
        return out

    def _places(self, at: np.ndarray) -> np.ndarray:
        """Where values (a row per direction) stand in the sorted projections."""
        return np.array([np.searchsorted(v, a) for v, a in zip(self.values, at, strict=True)]).reshape(at.shape)


def near_top(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """About the ``k`` largest inner products of each query with all rows but its own.

    Scores are exact, in double precision; some of the nearest may be missed.
    Vectors that are null, zero or hold null or non-finite components take no
    part; rows with the query's id count as its own.  Returns ``query_id``,
    ``rank`` (from 1; ties to the smaller id), ``vec_id`` and ``score``.
    """
    rows = vectors.where(usable(vector, allow_zero=False))
    rows = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows, shards = sharded(rows.where(F.col("vec_id").isNotNull()))

    def search(ids, x, query_ids, queries, floors) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        bands = [(band, CollisionIndex(x[band])) for band in length_bands(x)]
        for i in range(len(queries)):
            if i % QUERIES_AT_ONCE == 0:
                parts = [[band[f] for f in index.candidates(queries[i : i + QUERIES_AT_ONCE], k)] for band, index in bands]
                rows = [np.concatenate(p) for p in zip(*parts, strict=True)]
            found = rows[i % QUERIES_AT_ONCE]
            found = found[ids[found] != query_ids[i]]
            scores = x[found] @ queries[i]
            if len(found) > k:  # keep all that tie with the kth
                top = scores >= np.partition(scores, -k)[-k]
                found, scores = found[top], scores[top]
            top = np.lexsort((ids[found], -scores))[:k]
            yield i, ids[found[top]], scores[top]

    every = F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")
    asked = rows.where("asks").withColumn("shards", every).withColumn("floor", F.lit(float("-inf")))
    return best(search_shards(rows, asked, search), k)
