"""Token sequences as length-delimited binary records with an offset index.

A record is its payload's length (8 bytes), a masked checksum of those bytes,
the payload and its masked checksum; all integers are little-endian.  The
payload is one byte for the width of an id (2 or 4), one that tells whether
the key is set, the key (8 bytes) and the ids.  Beside each ``.rec`` file, an
``.idx`` file lists where its records begin, so that a reader may take them in
any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privwatch.llm.batches import SLICE_BYTES, text_slices
from privwatch.llm.vocab import word_tokenizer

_HEAD, _SUM, _KEY = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<B?q")
_MASK = 0xA282EAD8  # added to each rotated checksum


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder URI, also for Hadoop's ``file:/path`` form."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[5:]
    return fs.FileSystem.from_uri(folder)


def masked(data: bytes) -> bytes:
    """Checksum of ``data``, rotated and shifted so that checksums of checksums stay apart."""
    crc = zlib.crc32(data)
    return _SUM.pack((((crc >> 15) | (crc << 17)) + _MASK) & 0xFFFFFFFF)


def frame(key: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record."""
    data = _KEY.pack(width, key is not None, key or 0) + ids.astype(f"<u{width}").tobytes()
    head = _HEAD.pack(len(data))
    return b"".join((head, masked(head), data, masked(data)))


def unframe(record: bytes | memoryview) -> tuple[int | None, np.ndarray]:
    """Key and ids of a record; ``ValueError`` if a checksum does not match."""
    head, data = record[:8], record[12:-4]
    if masked(head) != record[8:12] or _HEAD.unpack(head)[0] != len(data) or masked(data) != record[-4:]:
        raise ValueError("damaged record")
    width, has_key, key = _KEY.unpack(data[: _KEY.size])
    return key if has_key else None, np.frombuffer(data[_KEY.size :], f"<u{width}").astype(np.uint32)


class RecordFile:
    """One ``.rec`` file; ``file[i]`` reads any record by the offset index."""

    def __init__(self, folder: str, name: str) -> None:
        self.system, path = open_folder(folder)
        self.path = f"{path}/{name}"
        with self.system.open_input_stream(self.path.removesuffix(".rec") + ".idx") as index:
            self.offsets = np.frombuffer(index.read(), "<u8").astype(np.int64)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, i: int) -> tuple[int | None, np.ndarray]:
        return next(self.read(range(i, i + 1)))

    def read(self, rows: range | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
        """Records of a range (default: all) in order, a few megabytes at a time."""
        rows = range(len(self)) if rows is None else rows
        with self.system.open_input_file(self.path) as file:
            at = rows.start
            while at < rows.stop:
                low = int(self.offsets[at])
                end = max(at + 1, int(np.searchsorted(self.offsets, low + SLICE_BYTES, side="right")) - 1)
                end = min(end, rows.stop)
                part = memoryview(file.read_at(int(self.offsets[end]) - low, low))
                for a, b in zip(self.offsets[at:end] - low, self.offsets[at + 1 : end + 1] - low):
                    yield unframe(part[a:b])
                at = end


def _write_file(folder: str, number: int, records: Iterable[bytes]) -> str:
    """Write one pair of files under temporary names, then give them their final ones."""
    system, path = open_folder(folder)
    name, attempt = f"part-{number:06d}", TaskContext.get().taskAttemptId()
    offsets = [0]
    with system.open_output_stream(f"{path}/{name}.rec.{attempt}") as file:
        for record in records:
            file.write(record)
            offsets.append(offsets[-1] + len(record))
    with system.open_output_stream(f"{path}/{name}.idx.{attempt}") as file:
        file.write(np.array(offsets, "<u8").tobytes())
    for kind in ("idx", "rec"):
        system.move(f"{path}/{name}.{kind}.{attempt}", f"{path}/{name}.{kind}")
    return f"{name}.rec"


def write_token_files(
    df: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", column: str = "text"
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and write records in ascending order of ``key``.

    ``folder`` must be new and on storage that all executors share.  Null keys
    come first, null texts count as empty, and rows that share a key are all
    kept.  Returns the files in order (``file``, ``records``, ``tokens``, and
    ``start``: tokens in the files before it); an empty input writes none.
    """
    spark = df.sparkSession
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    # The second column spreads a key that very many rows share.
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(column).alias("text"))
    rows = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_file), np.uint32(end_id).tobytes()
        width = 2 if max(tokenizer.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        sizes: list[int] = []

        def records() -> Iterator[bytes]:
            for part in text_slices(batches, "text"):
                keys = part.column("key").to_pylist()
                for k, ids in zip(keys, tokenizer.encode([t or "" for t in part.column("text").to_pylist()]), strict=True):
                    ids = np.frombuffer(ids + end, "<u4")
                    sizes.append(len(ids))
                    yield frame(k, ids, width)

        number = TaskContext.get().partitionId()
        name = _write_file(folder, number, records())
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [len(sizes)], "tokens": [sum(sizes)]})

    files = [f for f in rows.mapInArrow(run, "file string, records long, tokens long").collect() if f.records]  # one row per file
    files.sort(key=lambda f: f.file)
    starts = np.cumsum([0, *(f.tokens for f in files)]).tolist()
    listed = [(f.file, f.records, f.tokens, start) for f, start in zip(files, starts)]
    return spark.createDataFrame(listed, "file string, records long, tokens long, start long")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Read listed record files back: ``key``, ``start`` (tokens before the record) and
    ``ids`` (little-endian unsigned 32-bit).  A damaged record fails the job."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"key": pa.int64(), "start": pa.int64(), "ids": pa.binary()})
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                rows, size = [], 0
                for key, ids in RecordFile(folder, name).read():
                    rows.append({"key": key, "start": start, "ids": ids.tobytes()})
                    start += len(ids)
                    size += len(ids) * 4
                    if size > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(1, files.count())  # a file each
    return files.select("file", "start").repartition(tasks).mapInArrow(run, "key long, start long, ids binary")
