"""Small fingerprints that tell how much two texts have in common, in SQL functions only.

One-permutation MinHash: every shingle of five words is hashed once; the top bits
of a hash choose one of ``BINS`` bins, and a bin keeps its smallest hash.  An
empty bin borrows from the first filled one in a fixed random order of its own, so
two texts borrow alike as far as they are alike.  Of each bin only four bits are stored, one hexadecimal digit; :func:`likeness` takes out the matches
that so few bits have by chance.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5  # words in a shingle
BINS, BITS = 256, 4


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` needs it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _bin(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 56)


def _constants() -> tuple[Column, Column]:
    """The greatest hash of each bin, and per bin the others in random order."""
    draw = random.Random(BINS)
    ends = [(b << 56 | 2**56 - 1) - (2**64 if b >= BINS // 2 else 0) for b in range(BINS)]
    orders = [draw.sample([c for c in range(BINS) if c != b], BINS - 1) for b in range(BINS)]
    return F.from_json(F.lit(json.dumps(ends)), "array<long>"), F.from_json(F.lit(json.dumps(orders)), "array<array<int>>")


def shingle_hashes(text: Column) -> Column:
    """A hash of every run of five words, or of all words if they are fewer; words differ by more than case."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    starts = lambda w: F.when(F.size(w) > 0, F.sequence(F.lit(1), F.greatest(F.size(w) - WORDS + 1, F.lit(1))))
    return _bound(words, lambda w: F.transform(starts(w), lambda i: F.xxhash64(F.slice(w, i, WORDS))))


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text: ``BINS`` hexadecimal digits, or an empty string without words or for null."""
    text = F.col(text) if isinstance(text, str) else text
    ends, orders = _constants()

    def least(hashes: Column) -> Column:
        # With each bin's end among the hashes, every bin has a first one; in an empty bin it is the end.
        firsts = _bound(F.sort_array(F.concat(hashes, ends)), lambda h: F.filter(h, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(h, i - 1)))))
        return F.transform(firsts, lambda x: F.when(x.bitwiseAND(2**56 - 1) != 2**56 - 1, x))

    def filled(bins: Column) -> Column:
        def borrow(order: Column) -> Column:
            return F.coalesce(*[F.get(bins, F.get(order, F.lit(t))) for t in range(BINS - 1)])

        # Hashed with its bin, so bins that borrow the same shingle match by chance one by one, not together.
        kept = F.zip_with(bins, orders, lambda x, order: F.coalesce(x, borrow(order)))
        return F.array_join(F.transform(kept, lambda x, b: F.lower(F.hex(F.xxhash64(x, b).bitwiseAND(15)))), "")

    return F.coalesce(_bound(shingle_hashes(text), lambda h: F.when(F.size(h) > 0, _bound(least(h), filled))), F.lit(""))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The estimated share of shingles that the texts of two fingerprints have in common, 0 to 1."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, 1) == F.substring(b, i, 1)))
    chance = 2.0**-BITS
    share = F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(share)
