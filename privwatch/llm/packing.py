"""Packing tokenised documents into few sequences of a fixed length.

Few-document length patterns that fill a sequence exactly are enumerated, and
non-negative least squares fits how often to repeat each so that together they
use up the histogram of lengths.  The rounded counts take most documents; what
they leave is packed by best fit.  Only the histogram (one row per length)
reaches the driver, and the plan's size depends on the sequence length alone.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from privwatch.llm.batches import text_slices, written_once
from privwatch.llm.vocab import word_tokenizer

# Packing follows other work in the same processes, so it keeps its own memory small.
TOKENISED_BYTES, TOKENISED_WORDS = 2 << 20, 500_000
ROWS_PER_NUMBERING = 200_000  # rows of one length that are numbered together


def token_pieces(df: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048, column: str = "text") -> DataFrame:
    """Tokenise each text, append ``end_id``, and cut what exceeds ``length`` tokens.

    Returns one row per piece: the columns of ``df`` but ``column``, then
    ``piece`` (from 0), ``start`` (tokens of the document before the piece),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).  Of a longer
    document, only the first piece is shorter than ``length``.  Null text
    counts as empty and gives the end token alone; columns with the new names
    are replaced.
    """
    new = [
        StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids", BinaryType()),
    ]
    df = df.drop(*[f.name for f in new if f.name != column])
    kept = [f for f in df.schema.fields if f.name != column]

    def run(batches):
        tokenizer, end = word_tokenizer(tokenizer_file, TOKENISED_WORDS), np.uint32(end_id).tobytes()
        for part in text_slices(batches, column, TOKENISED_BYTES):
            at, rows = [], []
            for i, ids in enumerate(tokenizer.encode([t or "" for t in part.column(column).to_pylist()])):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % length or length, n + 1, length)]
                rows += [(k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                at += [i] * (len(cuts) - 1)
            same = part.select([f.name for f in kept]).take(pa.array(at, pa.int64()))
            columns = zip(*rows, strict=True)
            made = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([*same.columns, *made], names=[*same.schema.names, *[f.name for f in new]])

    return df.mapInArrow(run, StructType([*kept, *new]))


def fill_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Every multiset of up to three of ``lengths`` that adds up to ``capacity``.

    One row per pattern, shortest part first, with leading zeros in short ones.
    """
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    there[0] = True
    rows = []
    for a in np.flatnonzero(there[: capacity // 3 + 1]):
        b = np.arange(a, (capacity - a) // 2 + 1)
        c = capacity - a - b
        use = there[b] & there[c] & ((b > 0) | (a == 0))
        rows.append(np.stack([np.full(use.sum(), a), b[use], c[use]], 1))
    return np.concatenate(rows)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern to use up ``histogram``.

    Multiplicative updates keep every repeat count at or above zero while the
    squared difference to the histogram falls.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    target = wanted[patterns].sum(1)
    repeats = np.minimum.reduce(np.where(patterns > 0, wanted[patterns], np.inf), axis=1) / max(1, len(patterns)) ** 0.5
    for _ in range(steps):
        used = np.zeros(len(histogram))
        for part in patterns.T:
            used += np.bincount(part, repeats, len(histogram))
        used[0] = 0
        repeats *= target / np.maximum(used[patterns].sum(1), 1e-12)
    return repeats


def plan_sequences(histogram: np.ndarray) -> list[np.ndarray]:
    """Place every document of a histogram (``histogram[n]`` documents of n tokens).

    Returns columns length, count, sequence, offset: the next ``count``
    documents of that length go to the sequences from ``sequence`` on, one in
    each, at ``offset``.  Patterns of up to three documents suit most
    histograms, those of two flat ones; the plan with fewer sequences counts.
    """
    patterns = fill_patterns(np.flatnonzero(histogram), len(histogram) - 1)
    plans = [_plan_with(histogram, p) for p in (patterns, patterns[patterns[:, 0] == 0])]
    return min(plans, key=lambda plan: (plan[2] + plan[1]).max(initial=0))


def _plan_with(histogram: np.ndarray, patterns: np.ndarray) -> list[np.ndarray]:
    """The plan that repeats ``patterns`` and packs what they leave."""
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    slots: list[tuple[int, int, int, int]] = []
    sequences = 0
    repeats = fit_repeats(patterns, left)
    # Rounding carries the fractions on to the next pattern, so sums stay right.
    rounded = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    for row in np.argsort(-rounded, kind="stable")[: np.count_nonzero(rounded)]:
        parts = [int(n) for n in patterns[row] if n]
        n = min(int(rounded[row]), *(int(left[p]) // parts.count(p) for p in parts))
        if n:
            offset = 0
            for p in parts:
                slots.append((p, n, sequences, offset))
                left[p] -= n
                offset += p
            sequences += n
    # Best fit, longest first, on groups of sequences with equal room.
    rooms: list[int] = []
    groups: dict[int, list[tuple[int, int]]] = {}

    def put(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in groups:
                insort(rooms, room)
            groups.setdefault(room, []).append((first, count))

    for length in np.flatnonzero(left)[::-1].tolist():
        rest = int(left[length])
        while rest:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                first, count = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[k]
            else:
                room, first, count = capacity, sequences, max(1, rest // (capacity // length))
                sequences += count
            n = min(rest, count)
            slots.append((length, n, first, capacity - room))
            put(room - length, first, n)
            put(room, first + n, count - n)
            rest -= n
    return list(np.array(slots, np.int64).reshape(-1, 4).T)


def pack(rows: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each row of ``length`` tokens a ``sequence_id`` and an ``offset`` in it.

    No sequence holds more than ``capacity`` tokens and none has gaps.  Lengths
    must lie between 1 and ``capacity``.  Ids and places differ between runs
    only among rows of equal length.  An empty input gives an empty result.
    """
    spark = rows.sparkSession
    rows = rows.drop("sequence_id", "offset")
    numbered = written_once(rows.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = numbered.groupBy("length").count().collect()  # one row per length, capacity at most
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts:
        if length is None or not 1 <= length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit a sequence of {capacity}")
        histogram[length] = count
    length, count, sequence, offset = plan_sequences(histogram)
    order = np.argsort(length, kind="stable")
    length, count, sequence, offset = (x[order] for x in (length, count, sequence, offset))
    before = np.cumsum(count) - count  # places are in order of length
    first_place = dict(zip(*(x.tolist() for x in (length[::-1], before[::-1])), strict=True))
    plan = spark.sparkContext.broadcast((before, sequence, offset))  # bounded by the number of patterns

    # Number the rows of each length: within shares of bounded size, then the shares.
    shares = max(1, int(histogram.sum()) // ROWS_PER_NUMBERING)
    numbered = numbered.withColumn("_share", F.pmod(F.hash("_row"), F.lit(shares)))
    places = spark.createDataFrame([*first_place.items()] or [(0, 0)], "length long, _first long")
    totals = numbered.groupBy("length", "_share").count().join(places, "length")
    by_length = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("length", "_share", (F.col("_first") + F.coalesce(F.sum("count").over(by_length), F.lit(0))).alias("_base"))
    in_share = Window.partitionBy("length", "_share").orderBy("_row")
    placed = (
        numbered.withColumn("_n", F.row_number().over(in_share) - 1)
        .join(totals, ["length", "_share"])
        .withColumn("_place", F.col("_base") + F.col("_n"))
    )

    @F.pandas_udf("sequence_id long, offset long")
    def locate(place: pd.Series) -> pd.DataFrame:
        before, sequence, offset = plan.value
        k = np.searchsorted(before, place.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[k] + place.to_numpy() - before[k], "offset": offset[k]})

    return placed.withColumn("_at", locate("_place")).select(*rows.columns, "_at.sequence_id", "_at.offset")
