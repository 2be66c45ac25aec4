"""Groups the spellings of a word: rare words one edit away from a much more frequent one.

Words are arranged in a trie by how many letters of each letter group they have.
One edit adds a letter, takes one away, or does both, so the search walks down the
trie with a surplus and a deficit of one letter to spend, depth first, and checks
the words in the leaves it gets to.

An edit leaves the first or the second half of a word as it is.  Words therefore
only have to meet those with an equal half, which spreads the search over the
cluster: each task builds tries for the halves it was given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privwatch.llm.batches import written_once

LETTER_GROUPS = 8  # a letter's group is its code point modulo this
BLOCK = 100_000  # rows searched at once; larger groups are split into blocks that all meet


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of counts per letter group for each word."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    found = np.bincount(owner * LETTER_GROUPS + points % LETTER_GROUPS, minlength=len(words) * LETTER_GROUPS)
    return found.reshape(len(words), LETTER_GROUPS)


def candidates(root: np.ndarray, counts: np.ndarray, asks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (asking, found) under one root whose counts differ by at most one surplus and one deficit.

    ``root`` numbers the trie each row belongs to; rows with ``asks`` search, the others are searched.
    """
    members = np.flatnonzero(~asks)
    members = members[np.lexsort([*counts[members].T[::-1], root[members]])]
    base = int(counts.max(initial=0)) + 3
    node = root[members]
    children = []  # per level, the children of all nodes as parent * base + count, in order
    for level in range(LETTER_GROUPS):
        code = node * base + counts[members, level] + 1
        new = np.r_[True, code[1:] != code[:-1]] if len(code) else np.empty(0, bool)
        children.append(code[new])
        node = np.cumsum(new) - 1
    starts = np.r_[np.flatnonzero(new), len(members)]
    queries = np.flatnonzero(asks)
    stack = [(0, queries, root[queries], 1, 1)]
    while stack:
        level, query, node, surplus, deficit = stack.pop()
        if not len(query):
            continue
        if level == LETTER_GROUPS:
            size = starts[node + 1] - starts[node]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            yield np.repeat(query, size), members[np.repeat(starts[node], size) + within]
            continue
        known = children[level]
        for step in (0, 1, -1):
            if (step == 1 and not surplus) or (step == -1 and not deficit) or not len(known):
                continue
            code = node * base + counts[query, level] + 1 + step
            at = np.minimum(np.searchsorted(known, code), len(known) - 1)
            hit = known[at] == code
            stack.append((level + 1, query[hit], at[hit], surplus - (step == 1), deficit - (step == -1)))


def one_edit(a: str, b: str) -> bool:
    """Whether ``b`` is ``a`` with one letter replaced, or one more letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1 :]


def _search(rows: pa.Table) -> pa.RecordBatch:
    """The near pairs among rows that share a half, each found by its first common half only."""
    words, asks = rows.column("word").to_pylist(), rows.column("asks").to_numpy()
    key, back, n = (rows.column(c).to_numpy() for c in ("key", "back", "n"))
    root = np.cumsum(np.r_[False, key[1:] != key[:-1]])
    pairs = []
    for asking, found in candidates(root, letter_counts(words), asks):
        for i, j in zip(asking.tolist(), found.tolist()):
            a, b = words[i], words[j]
            half = len(b) // 2
            if (len(a) < len(b) or b < a) and not (back[i] and a[:half] == b[:half]) and one_edit(a, b):
                pairs.append((i, j))
    i, j = np.array(pairs, int).reshape(-1, 2).T
    i, j = np.r_[i, j], np.r_[j, i]
    word = rows.column("word").combine_chunks()
    return pa.RecordBatch.from_arrays([word.take(pa.array(i)), word.take(pa.array(j)), pa.array(n[j])], names=["word", "near", "near_n"])


def _search_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search rows sorted by ``key`` in blocks that hold every key whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK:
            rows = pa.Table.from_batches(held)
            key = rows.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield _search(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
    if held:
        yield _search(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of distinct ``words`` (word, n) one edit apart, in both directions."""
    size = F.char_length("word")

    def halves(length: int, asks: bool) -> list:
        """A word's own halves, or those that a word with ``length`` more letters has in common with it."""
        other, half = size + length, F.floor((size + length) / 2).cast("int")
        keep = [F.lit(asks).alias("asks")]
        return [
            F.struct(F.xxhash64(F.lit(False), other, F.substring("word", F.lit(1), half)).alias("key"), F.lit(False).alias("back"), *keep),
            F.struct(F.xxhash64(F.lit(True), other, F.substring("word", size - half + 1, half)).alias("key"), F.lit(True).alias("back"), *keep),
        ]

    every = F.array(*halves(0, False), *halves(0, True), *halves(1, True))
    rows = words.select("word", "n", F.explode(every).alias("h")).select("word", "n", "h.*")
    # A half that very many words share is cut into blocks, and every block of askers meets every block of the others.
    sizes = rows.groupBy("key").agg(F.count("*").alias("rows")).where(F.col("rows") > BLOCK)
    rows = rows.join(sizes, "key", "left").withColumn("blocks", F.ceil(F.coalesce("rows", F.lit(1)) * 2 / BLOCK))
    own = F.pmod(F.xxhash64("word"), F.col("blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.when(F.col("asks"), F.struct(own.alias("x"), F.col("other").alias("y"))).otherwise(F.struct(F.col("other").alias("x"), own.alias("y")))
    rows = rows.withColumn("key", F.when(F.col("blocks") == 1, F.col("key")).otherwise(F.xxhash64("key", pair)))
    rows = rows.select("word", "n", "key", "back", "asks").repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(_search_sorted, "word string, near string, near_n long")


def spelling_variants(
    df: DataFrame, column: str = "word", min_length: int = 7, min_count: int = 2, times_more: int = 10
) -> DataFrame:
    """Group words by spelling; ``column`` holds one occurrence per row.

    Words are the distinct values of at least ``min_length`` letters that occur
    ``min_count`` times.  Returns for each: ``form``, its most frequent near word
    (ties: the smallest) if that is at least ``times_more`` times as frequent, else
    null; ``root``, the end of the chain of forms; ``n`` occurrences, ``n_near`` near
    words, and ``form_n``.  Nulls are left out; an empty table gives no rows.
    """
    words = df.select(F.col(column).alias("word")).where(F.char_length("word") >= min_length)
    words = written_once(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    formed = F.col("form_n") >= times_more * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("form")).alias("form"), F.when(formed, F.col("form_n")).alias("form_n"),
    )
    found = written_once(found, "near-words")
    # Every round doubles the steps that a word has followed; forms are ever more frequent, so chains end.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written_once(roots.join(ahead, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            break
    found = found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
