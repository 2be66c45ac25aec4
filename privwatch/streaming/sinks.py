"""Idempotent micro-batch sinks over plain file tables.

Structured Streaming replays a micro-batch after a failure, so every sink here
makes a replay harmless:

* :func:`append_new_by_key` appends only rows whose key is not yet in the
  target.  The target is partitioned by a date column and the key check reads
  only the partitions the batch touches.
* :func:`append_and_roll_up` keeps a per-day rollup of such an event table
  exact for rows of any lateness, recomputing only the days a batch touched.
* :func:`merge_by_key` merges change records (or running aggregates that only
  grow) into a current-state table, taking the smallest or greatest value per
  key.  It only ever appends the keys whose state changed, and
  :func:`read_merged` combines them, so a write that stops halfway loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from privwatch.runtime import materialize


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` if nothing was written yet."""
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new_by_key(
    batch: DataFrame,
    target: str,
    key: list[str],
    partition_col: str,
    partition_expr: Column,
    fmt: str = "parquet",
) -> list:
    """Append the rows of ``batch`` whose ``key`` is not yet in ``target``.

    Rows within the batch are deduplicated on the key first and kept in
    memory for the few passes of this batch (a lost block is recomputed from
    the batch's source files).  Copies of a row always fall in the same
    ``partition_col`` value, so only the partitions present in the batch are
    read back; their distinct values (a calendar span) are the only thing the
    driver sees.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(key).withColumn(partition_col, partition_expr).persist()
    try:
        days = [r[0] for r in rows.select(partition_col).distinct().collect()]
        if not days:
            return days
        existing = read_or_empty(spark, target, rows.schema, fmt).where(F.col(partition_col).isin(days))
        fresh = rows.join(existing.select(*key, partition_col), [*key, partition_col], "left_anti")
        # Range-partitioning on (day, key) keeps each day in few files while a
        # day holding most of the batch is still split across tasks.
        fresh = fresh.repartitionByRange(partition_col, *key)
        fresh.write.mode("append").format(fmt).partitionBy(partition_col).save(target)
        return days
    finally:
        rows.unpersist()


def append_and_roll_up(
    batch: DataFrame,
    events: str,
    rollup: str,
    key: list[str],
    day_col: str,
    day_expr: Column,
    roll_up: Callable[[DataFrame], DataFrame],
    fmt: str = "parquet",
) -> None:
    """Keep a per-day rollup exact however late rows arrive.

    New events (by ``key``) are appended to the day-partitioned ``events``
    table, which is the job's state; then every day the batch touched is
    recomputed from it with ``roll_up`` (which must keep ``day_col``) and
    replaces that day's partition of ``rollup``.  A replayed batch appends
    nothing new and recomputes the same days, so the result is unchanged.
    """
    days = append_new_by_key(batch, events, key, day_col, day_expr, fmt)
    if not days:
        return
    spark = batch.sparkSession
    stored = spark.read.format(fmt).load(events).where(F.col(day_col).isin(days))
    fresh = materialize(roll_up(stored))
    (
        fresh.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(day_col)
        .save(rollup)
    )


def _combined(rows: DataFrame, key: list[str], merges: dict[str, str]) -> DataFrame:
    return rows.groupBy(*key).agg(*[F.expr(f"{how}(`{name}`)").alias(name) for name, how in merges.items()])


def merge_by_key(
    updates: DataFrame, target: str, key: list[str], merges: dict[str, str], fmt: str = "parquet"
) -> None:
    """Merge ``updates`` into the current-state table at ``target`` (see :func:`read_merged`).

    ``merges`` maps each value column to ``"min"`` or ``"max"``, so any order and
    any repetition of merges gives the same state.  NULL key values compare
    equal.  Only keys whose state changes are appended, and no stored file is
    ever replaced: if a write stops halfway, the replayed batch appends what is
    missing.  To compact a table, write what :func:`read_merged` returns to a
    new folder and go on there.
    """
    spark = updates.sparkSession
    fresh = _combined(updates, key, merges).persist()
    try:
        keys = fresh.select(*[F.col(k).alias(f"_{k}") for k in key])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
        stored = read_or_empty(spark, target, fresh.schema, fmt).join(keys, same, "left_semi")
        known = _combined(stored, key, merges)
        changed = _combined(known.unionByName(fresh), key, merges).subtract(known)
        changed.write.mode("append").format(fmt).save(target)
    finally:
        fresh.unpersist()


def read_merged(
    spark: SparkSession, target: str, schema: StructType, key: list[str], merges: dict[str, str], fmt: str = "parquet"
) -> DataFrame:
    """The current state kept by :func:`merge_by_key`: one row per key, columns as in ``schema``."""
    return _combined(read_or_empty(spark, target, schema, fmt), key, merges).select(*schema.fieldNames())
