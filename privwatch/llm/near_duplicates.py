"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

Every text gets a BagMinHash signature: each shingle throws points of a Poisson
process over time and weight, and a component keeps its earliest point below
the shingle's count.  Two signatures agree in a component with the probability
of the texts' weighted similarity.  In every band of
components, the texts that agree are compared exactly with one of them, the
leader, and links join texts to classes.  Further leaders follow in bands whose
texts are not yet of one class, until a round finds no new link.  That settles
most copies with few comparisons.  The texts of bands that still hold several
classes are then joined on their rarest shingles, which finds every similar
pair among them, however many texts share a long passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privwatch.llm.batches import text_slices, written_once
from privwatch.llm.shingles import mix, shingle_bags
from privwatch.llm.vocab import word_tokenizer

BANDS, ROWS = 24, 5
SIMILARITY = 0.8
SIGNED_BYTES = 1 << 20  # text whose signatures are computed at once
SHARED_BANDS = 2  # a text and a leader are compared at once if they meet in so many bands


def signatures(texts: int, text: np.ndarray, shingle: np.ndarray, count: np.ndarray) -> np.ndarray:
    """BagMinHash: one row of ``BANDS * ROWS`` components per text.

    A shingle's weights are cut into the levels (0, 1], (1, 2], (2, 4], ...
    Each level it reaches has a process of its own, whose points carry a time,
    a component and a weight; those above the count don't apply.  All
    processes advance together, one point a round, until a text has no
    component left that a later point could lower.
    """
    size = BANDS * ROWS
    out = np.full((texts, size), np.inf)
    low, width = np.zeros(len(text)), np.ones(len(text))
    parts = [(text, shingle, count, low, width)]
    level = 1
    while (use := count > level).any():
        text, shingle, count = text[use], shingle[use], count[use]
        parts.append((text, mix(shingle + np.uint64(level)), count, np.full(len(text), float(level)), np.full(len(text), float(level))))
        level *= 2
    text, state, count, low, width = (np.concatenate(x) for x in zip(*parts, strict=True))
    time = np.zeros(len(text))
    while len(text):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2**53) / width
        latest = out.max(1)[text]
        on = time < latest
        text, state, count, low, width, time = (x[on] for x in (text, state, count, low, width, time))
        other = mix(state ^ np.uint64(0xD1B54A32D192ED03))
        weight = low + width * ((other >> np.uint64(32)).astype(float) + 0.5) / 2**32
        hit = weight <= count
        np.minimum.at(out, (text[hit], (other[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size), time[hit])
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band of components."""
    parts = signature.view(np.uint64).reshape(len(signature), BANDS, ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def described(texts: DataFrame) -> DataFrame:
    """``row``, ``print`` (equal for equal words) and ``bands`` of each text that has words (``row``, ``text``)."""

    def run(batches):
        word_tokenizer.cache_clear()  # words that an earlier job cached in this process would take up its memory
        for part in text_slices(batches, "text", SIGNED_BYTES):
            text, shingle, count, prints = shingle_bags([t or "" for t in part.column("text").to_pylist()])
            has = np.bincount(text, minlength=len(part)) > 0
            keys = band_keys(signatures(len(part), text, shingle, count))
            columns = [part.column("row"), pa.array(prints, pa.binary()), pa.array(list(keys), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "print", "bands"]).filter(pa.array(has))

    return texts.select("row", "text").mapInArrow(run, "row long, print binary, bands array<long>")


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of rows whose texts' shingle multisets are similar enough."""
    # The many different texts come first; a text with very many partners is on the skewed side.
    both = pairs.join(texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                column = part.column("text_a").to_pylist()
                number = {t: i for i, t in enumerate(dict.fromkeys(column))}
                text, shingle, count, _ = shingle_bags([*number, *part.column("text_b").to_pylist()])
                ends = np.searchsorted(text, np.arange(len(number) + len(part) + 1))
                total = np.r_[0, np.cumsum(count)]
                keep = []
                for i, t in enumerate(column):
                    a, b = (slice(ends[n], ends[n + 1]) for n in (number[t], len(number) + i))
                    _, x, y = np.intersect1d(shingle[a], shingle[b], assume_unique=True, return_indices=True)
                    common = np.minimum(count[a][x], count[b][y]).sum()
                    both = total[a.stop] - total[a.start] + total[b.stop] - total[b.start] - common
                    keep.append(common >= SIMILARITY * both)
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def shingle_rows(texts: DataFrame) -> DataFrame:
    """One row per shingle of each text (``row``, ``text``): ``row``, ``size`` (their number) and ``shingle``.

    A shingle's second, third ... occurrence in a text gets a hash of its own,
    so that what two texts have in common is the number of equal hashes.
    """

    def run(batches):
        for batch in text_slices(batches, "text"):
            text, shingle, count, _ = shingle_bags(batch.column("text").to_pylist())
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            hashes = mix(np.repeat(shingle, count) + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            text = np.repeat(text, count)
            size = np.bincount(text, minlength=len(batch))
            rows = batch.column("row").to_numpy()
            for i in range(0, len(text), 100_000):
                t = text[i : i + 100_000]
                columns = [pa.array(rows[t]), pa.array(size[t]), pa.array(hashes[i : i + 100_000].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "size", "shingle"])

    return texts.select("row", "text").mapInArrow(run, "row long, size long, shingle long")


def rare_shingle_pairs(texts: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``) of texts of different classes that can be similar enough, and few others.

    With the shingles of all texts in one order, rarest first, two similar
    texts share one so early in both that enough others can follow it.
    ``texts`` has ``row``, ``text`` and ``class``.
    """
    shingles = written_once(shingle_rows(texts), "shingles")
    common = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = shingles.join(common, "shingle").groupBy("row", "size").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("x"))
    # Shingles of one text only come first in it and can't be shared.
    alone = F.col("size") - F.size("x")
    early = F.floor(F.col("size") * (1 - SIMILARITY) + 1e-6) + 1 - alone
    ordered = ordered.where(early > 0).select("row", "size", alone.alias("alone"), F.posexplode(F.slice("x", F.lit(1), early.cast("int"))).alias("at", "x"))
    # A text that is not the longer one has so much in common with the other that even fewer of its own will do.
    few = F.col("alone") + F.col("at") <= F.col("size") * (1 - 2 * SIMILARITY / (1 + SIMILARITY)) + 1e-6
    ordered = ordered.select("row", "size", F.col("x.shingle").alias("shingle"), (F.col("size") - F.col("alone") - F.col("at")).alias("left"), few.alias("few"))
    ordered = written_once(ordered.join(texts.select("row", "class"), "row"), "rare-shingles")

    # Texts of a shingle's largest class only meet those of other classes.
    held = ordered.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle")
    held = held.agg(F.max(F.struct("n", "class")).alias("most"), F.count("*").alias("classes")).where("classes > 1")
    ordered = ordered.join(held.select("shingle", F.col("most.class").alias("largest")), "shingle")

    def meet(x: DataFrame, y: DataFrame) -> DataFrame:
        """Pairs of a shorter text of ``x`` and a longer one of ``y``."""
        x, y = x.alias("x"), y.alias("y")
        longer = F.struct("x.size", "x.row") < F.struct("y.size", "y.row")
        needed = (F.col("x.size") + F.col("y.size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
        enough = (F.col("x.class") != F.col("y.class")) & (F.least("x.left", "y.left") >= needed)
        met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & longer & enough)
        return met.select(F.least("x.row", "y.row").alias("a"), F.greatest("x.row", "y.row").alias("b"))

    shorter = ordered.where("few")
    met = meet(shorter.where("class != largest"), ordered).union(meet(shorter.where("class = largest"), ordered.where("class != largest")))
    return met.distinct()


def components(links: DataFrame) -> DataFrame:
    """``row`` and ``class`` (its smallest row) for every row in ``links`` (``a``, ``b``).

    Every row follows its smallest neighbour; paths are halved until all end
    at roots, and links between roots go into the next round.
    """
    labels: DataFrame | None = None
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        up = both.groupBy(F.col("a").alias("row")).agg(F.min("b").alias("up"))
        up = written_once(up.select("row", F.least("row", "up").alias("up")), "parents")
        while True:
            above = up.select(F.col("row").alias("up"), F.col("up").alias("top"))
            further = written_once(up.join(above, "up").select("row", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")), "parents")
            up = further.select("row", "up")
            if further.where("moved").isEmpty():
                break
        if labels is None:
            labels = up.select("row", F.col("up").alias("class"))
        else:
            moved = up.select(F.col("row").alias("class"), "up")
            labels = labels.join(moved, "class", "left").select("row", F.coalesce("up", "class").alias("class"))
        a, b = (up.select(F.col("row").alias(c), F.col("up").alias(f"{c}2")) for c in "ab")
        links = links.join(a, "a").join(b, "b").where("a2 != b2").select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct()
        links = written_once(links, "links")
    return labels if labels is not None else links.select(F.col("a").alias("row"), F.col("b").alias("class"))


def unsettled_rows(members: DataFrame, classes: DataFrame | None) -> DataFrame:
    """``row`` and ``class`` of the texts in bands that hold several classes.

    ``members`` has ``band`` and ``row``; rows without an entry in ``classes`` are alone in theirs.
    """
    members = members.select("band", "row")
    if classes is None:
        members = members.withColumn("class", F.col("row"))
    else:
        members = members.join(classes, "row", "left").withColumn("class", F.coalesce("class", "row"))
    mixed = members.groupBy("band").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x != y").select("band")
    return members.join(mixed, "band").select("row", "class").distinct()


def near_duplicate_classes(df: DataFrame, column: str = "text") -> DataFrame:
    """Add ``class`` and ``is_first`` to every row: rows of one class are near copies.

    A class is a connected set of texts with a weighted Jaccard similarity of
    at least 0.8 over shingles of five words; ``is_first`` marks one row of
    each.  Rows without words are alone in their class.  Existing columns of
    these names are replaced.
    """
    df = df.drop("class", "is_first")
    rows = written_once(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("given")), "numbered-rows")
    texts = rows.select("row", F.col("given")[column].alias("text"))
    signed = written_once(described(texts), "signatures")

    # Equal texts count once, by their first row.
    once = signed.groupBy("print").agg(F.min(F.struct("row", "bands")).alias("x"))
    once = written_once(once.select("print", "x.row", "x.bands"), "distinct-texts")
    members = once.select(F.explode("bands").alias("band"), "row")
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(shared, "band")
    central = members.groupBy("row").agg(F.sum("n").alias("central"))
    members = members.drop("n").join(central, "row").withColumn("class", F.col("row"))
    members = everyone = written_once(members, "bands")

    links: DataFrame | None = None
    classes: DataFrame | None = None
    while True:
        # The text that shares most with others leads a band: near copies of one
        # original may differ too much from each other, but not from it.
        first = F.max(F.struct("central", -F.col("row"), "row", "class")).alias("head")
        heads = members.groupBy("band").agg(first).select("band", F.col("head.row").alias("head"), F.col("head.class").alias("head_class"))
        met = members.join(heads, "band").where("class != head_class")
        pairs = met.groupBy(F.least("head", "row").alias("a"), F.greatest("head", "row").alias("b")).agg(F.count("*").alias("n"))
        found = written_once(similar(pairs.where(F.col("n") >= SHARED_BANDS).drop("n"), texts), "links")
        if found.isEmpty():
            break
        first_round = links is None
        links = found if links is None else links.union(found)
        classes = components(links)
        if first_round:
            # Classes only grow, so nothing outside the bands that are mixed now is compared later.
            left = written_once(unsettled_rows(everyone, classes).select("row"), "unsettled-rows")
            texts = written_once(texts.join(left, "row", "left_semi"), "texts-left")
        # Leaders have met everyone and leave; bands of one class are settled.
        rest = members.join(heads, "band").where("row != head").select("band", "row", "central").join(classes, "row", "left")
        rest = rest.withColumn("class", F.coalesce("class", "row"))
        mixed = rest.groupBy("band").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x != y").select("band")
        members = written_once(rest.join(mixed, "band").select("row", "band", "central", "class"), "bands")

    unsettled = unsettled_rows(everyone, classes)
    unsettled = written_once(texts.join(unsettled, "row"), "unsettled-texts")
    found = written_once(similar(rare_shingle_pairs(unsettled), texts), "links")
    if not found.isEmpty():
        classes = components(found if links is None else links.union(found))

    firsts = once.select("print", "row")
    if classes is not None:
        firsts = firsts.join(classes, "row", "left").withColumn("class", F.coalesce("class", "row"))
    else:
        firsts = firsts.withColumn("class", F.col("row"))
    # The few texts with very many copies make a skewed join, which Spark splits.
    known = signed.drop("bands").join(firsts.drop("row"), "print").select("row", "class")
    # In a single projection, so that columns the caller drops aren't read and moved.
    label = F.coalesce("class", "row")
    return rows.join(known, "row", "left").select("given.*", label.alias("class"), (label == F.col("row")).alias("is_first"))
