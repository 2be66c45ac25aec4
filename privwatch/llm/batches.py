"""Shared plumbing: per-batch Python work on text columns, and tables written
once to the shared scratch folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from privwatch.runtime import scratch_folder

SLICE_BYTES = 8 << 20  # text handled at once in a task, unless one row holds more


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part's texts take ``size`` bytes at most, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # the process lives on after the task


def with_columns(
    df: DataFrame,
    column: str,
    fields: list[StructField],
    make: Callable[[], Callable[[list[str]], list[pa.Array]]],
) -> DataFrame:
    """``df`` plus ``fields``, computed from the texts of ``column`` (null: empty).

    ``make`` runs once per task and returns the function from texts to one
    Arrow array per field.  Columns of ``df`` named like a new field are
    replaced.
    """
    df = df.drop(*[f.name for f in fields if f.name.lower() != column.lower()])
    schema = StructType([*df.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for part in text_slices(batches, column):
            texts = [t or "" for t in part.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *function(texts)], names=[*part.schema.names, *[f.name for f in fields]]
            )

    return df.mapInArrow(run, schema)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    The folder lies on shared storage, so later reads survive lost executors;
    it is removed when the application ends.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, name)
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
