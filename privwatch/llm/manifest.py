"""Merkle manifests: one hash for a whole dataset, and a proof for each of its rows.

Rows are leaves.  Every run of ``WIDTH`` neighbours is hashed to a parent, level by
level, until one node is left.  A row's proof is what stands beside its own
branch, so anyone can recompute the root from the row alone.

Neighbouring leaves are gathered in blocks, which hold the hashes of several levels.
Only the blocks' tops go on to the next block, and a proof is put together where
a row meets its block, so siblings are stored once and proofs are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from privwatch.llm.batches import written_once

WIDTH = 8
SPAN = 3  # levels in a block
BLOCK = WIDTH**SPAN


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value, or ``-`` for null."""

    def part(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)).cast("binary"), 256)


def positions(df: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``at``, the place from 0 within ``group`` by ``order``, and ``size``, the group's rows.

    Rows are spread by ranges of both columns, so a group that holds most rows is
    counted in many tasks; only the counts of the ranges are added up in order.
    """
    spread = df.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id())
    spread = written_once(spread, "ranges")
    counts = spread.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col(group).alias("_of"), F.col("_part").alias("_range"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("size"),
    )
    within = F.row_number().over(Window.partitionBy("_part", group).orderBy(order))
    same = F.col(group).eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_range"))
    placed = spread.withColumn("_row", within).join(counts, same)
    return placed.withColumn("at", F.col("_before") + F.col("_row") - 1).select(*df.columns, "at", "size")


def _parents(nodes: Column) -> Column:
    """The hashes of the runs of ``nodes``."""
    firsts = F.sequence(F.lit(1), F.size(nodes), F.lit(WIDTH))
    return F.transform(firsts, lambda first: F.sha2(F.array_join(F.slice(nodes, first, WIDTH), "").cast("binary"), 256))


def hashed_blocks(leaves: DataFrame) -> tuple[DataFrame, list[tuple[DataFrame, DataFrame]]]:
    """Hash each tree of ``leaves`` (``tree``, ``at``, ``size``, ``hash``) up to its top.

    Returns the tops (``tree``, ``top``) and, from the leaves up, the nodes that
    were gathered with their blocks (``tree``, ``block``, ``level_0`` and so on).
    """
    levels = []
    nodes = leaves
    while True:
        block = F.floor(F.col("at") / BLOCK).alias("block")
        gathered = F.array_sort(F.collect_list(F.struct("at", "hash")))
        blocks = nodes.groupBy("tree", block, "size").agg(gathered["hash"].alias("level_0"))
        for k in range(SPAN):
            below = F.col(f"level_{k}")
            blocks = blocks.withColumn(f"level_{k + 1}", F.when(F.col("size") > WIDTH**k, _parents(below)).otherwise(below))
        blocks = written_once(blocks.withColumn("top", F.col(f"level_{SPAN}")[0]).drop(f"level_{SPAN}"), "hashes")
        levels.append((nodes, blocks))
        nodes = blocks.where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("hash")
        )
        if nodes.isEmpty():
            break
    tops = [blocks.where(F.col("size") <= BLOCK).select("tree", "top") for _, blocks in levels]
    return reduce(DataFrame.union, tops), levels


def with_steps(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``steps``, what to put left and right of a node's branch on every level, and further columns of ``blocks``."""
    steps = []
    for k in range(SPAN):
        here = F.floor(F.col("at") % BLOCK / WIDTH**k).cast("int")
        slot = here % WIDTH
        level = F.col(f"level_{k}")
        left = F.array_join(F.slice(level, here - slot + 1, slot), "").alias("left")
        right = F.array_join(F.slice(level, here + 2, WIDTH - 1 - slot), "").alias("right")
        steps.append(F.slice(F.array(F.struct(left, right)), 1, F.when(F.col("size") > WIDTH**k, 1).otherwise(0)))
    met = nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).join(blocks.drop("size", "top"), ["tree", "block"])
    steps = F.when(F.col("above").isNull(), F.concat(*steps)).otherwise(F.concat(*steps, "above"))
    return met.withColumn("steps", steps).drop("block", "above", *[f"level_{k}" for k in range(SPAN)])


def blocks_with_paths(levels: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """The lowest blocks with ``above``, the steps from their tops on (null: none)."""
    (_, blocks), *higher = levels
    if not higher:
        return blocks.withColumn("above", F.lit(None).cast("array<struct<left: string, right: string>>"))
    above = with_steps(higher[0][0], blocks_with_paths(higher))
    return blocks.join(above.select("tree", F.col("at").alias("block"), F.col("steps").alias("above")), ["tree", "block"], "left")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's hash and its steps lead to."""
    return F.aggregate(steps, leaf, lambda h, s: F.sha2(F.concat(s.left, h, s.right).cast("binary"), 256))


def merkle_manifest(df: DataFrame, group: str, order: str, hash: str = "hash") -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to every row, by its digest in column ``hash``.

    Rows of one ``group`` (null is one too) form a tree in the order of ``order``;
    the groups' subroots, in order, form another that ends in the root.  ``order``
    must be unique within a group.  A group of one row is its own subroot.  An
    empty table gives no rows; existing columns of the new names are replaced.
    """
    df = df.drop("subroot", "root", "steps")
    rows = df.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(hash).alias("hash"))
    groups = positions(rows.select("group").distinct().withColumn("all", F.lit(0)), "all", "group")
    groups = written_once(groups.select(F.col("group").alias("named"), F.col("at").alias("tree"), F.col("size").alias("trees")), "groups")
    rows = rows.join(groups.drop("trees"), F.col("group").eqNullSafe(F.col("named"))).select("row", "order", "hash", "tree")
    rows = written_once(positions(rows, "tree", "order"), "leaves")
    tops, levels = hashed_blocks(rows.select("tree", "at", "size", "hash"))
    subroots = written_once(tops.join(groups, "tree"), "subroots")
    forest = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.col("trees").alias("size"), F.col("top").alias("hash"))
    root, forest_levels = hashed_blocks(forest)
    last = with_steps(forest, blocks_with_paths(forest_levels)).select(F.col("at").alias("tree"), F.col("steps").alias("last"))
    ends = subroots.select("tree", F.col("top").alias("subroot"), root.select("top").scalar().alias("root")).join(last, "tree")
    whole = with_steps(rows, blocks_with_paths(levels).join(ends, "tree"))
    return whole.withColumn("steps", F.concat("steps", "last")).select("row.*", "subroot", "root", "steps")
