"""Run-time helpers: reliable materialisation for iterative jobs.

The role-graph operators iterate: each step joins the previous frontier with
the edge list.  Each step is materialised with ``DataFrame.checkpoint`` into
the folder the cluster names in ``spark.checkpoint.dir``, which cuts the
lineage (plans stay small however deep the hierarchy) and survives the loss
of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it only when it is unset.

    A cluster must name a shared folder in ``spark.checkpoint.dir``.  Only a
    ``local`` master, where every task runs on this machine, falls back to a
    fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="privwatch-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return the re-read frame."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no rows (reads at most one row)."""
    return df.isEmpty()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder, for outputs
    of a run that the caller did not place anywhere else."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/privwatch-{name}-{uuid.uuid4().hex[:12]}"
