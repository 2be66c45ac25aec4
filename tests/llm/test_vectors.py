"""Vector searches against brute force."""

import numpy as np
from pyspark.sql import functions as F

from privwatch.llm.collisions import near_top
from privwatch.llm.kdtree import KdTree, exact_top


def brute(ids, x, asked, k):
    out = []
    for i in np.flatnonzero(asked):
        scores = x @ x[i]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]
        out += [(int(ids[i]), r, int(ids[j]), float(scores[j])) for r, j in enumerate(order, 1)]
    return sorted(out)


def test_searches_match_brute_force_with_odd_rows(spark):
    r = np.random.default_rng(2)
    x = np.floor(r.standard_normal((6000, 16)) * 50)
    x[100:400] = x[100]  # many equal vectors
    ids = np.arange(6000)
    odd = [(7000, None), (7001, [float("nan")] * 16), (7002, [None] * 16), (7003, [float("inf")] * 16), (None, [1.0] * 16), (7010, [1.0, 2.0])]
    df = spark.createDataFrame([*zip(ids.tolist(), x.tolist()), *odd], "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 50 == 0
    expected = brute(ids, x, ids % 50 == 0, 5)
    assert sorted(tuple(v) for v in exact_top(df, asks, 5).collect()) == expected
    found = {(v.query_id, v.vec_id) for v in near_top(df, asks, 5).collect()}
    wanted = {(q, v) for q, _, v, _ in expected if not 100 <= v < 400}
    assert len(found & wanted) >= 0.9 * len(wanted)
    assert exact_top(df.limit(0), asks, 5).count() == near_top(df.limit(0), asks, 5).count() == 0


def test_most_of_the_nearest_are_found_among_vectors_of_very_different_lengths(spark):
    r = np.random.default_rng(3)
    x = r.standard_normal((4000, 64))
    x /= np.sqrt((x * x).sum(1))[:, None]
    one_long = np.r_[30.0, np.ones(3999)]
    ids = np.arange(4000)
    for lengths in (one_long, np.exp(0.3 * r.standard_normal(4000)), np.exp(0.6 * r.standard_normal(4000))):
        v = x * lengths[:, None]
        df = spark.createDataFrame([*zip(ids.tolist(), v.tolist())], "vec_id long, embedding array<double>")
        found = {(n.query_id, n.vec_id) for n in near_top(df, F.col("vec_id") % 40 == 0, 20).collect()}
        wanted = {(q, n) for q, _, n, _ in brute(ids, v, ids % 40 == 0, 20)}
        assert len(found & wanted) >= 0.9 * len(wanted)


def test_tree_holds_many_vectors_without_components():
    tree = KdTree(np.empty((300, 0)))
    rows, scores = tree.search(np.empty(0), tree.bounds(np.empty((1, 0)))[0], 5, float("-inf"), np.empty(0, int))
    assert len(rows) == 300 and not scores.any()
