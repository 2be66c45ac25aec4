"""Multisets of word shingles as flat numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORDS = 5  # words in a shingle


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a fixed bijection whose output looks random)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The shingles of each text: text numbers, shingle hashes and counts, sorted by the first two.

    Words are what white space separates, in lower case.  A text of fewer than
    five words is one shingle, one without words has none.  Last, a 128-bit
    fingerprint of each text's words.
    """
    words = pc.utf8_split_whitespace(pc.utf8_lower(pc.utf8_trim_whitespace(pa.array(texts, pa.string()))))
    coded = words.flatten().dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    flat = hashes[coded.indices.to_numpy()] if len(hashes) else np.empty(0, np.uint64)
    ends = words.offsets.to_numpy().astype(np.int64)
    empty = np.array([not t or t.isspace() for t in texts], bool)
    prints = [xxhash.xxh3_128_digest(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    size = np.where(empty, 0, np.diff(ends))
    if empty.any():  # splitting nothing still gives one empty word
        flat = flat[np.repeat(~empty, np.diff(ends))]
    padded = np.where(size > 0, np.maximum(size, WORDS), 0)
    shift = np.cumsum(padded) - padded - (np.cumsum(size) - size)
    line = np.zeros(padded.sum() + WORDS, np.uint64)
    line[np.arange(len(flat)) + np.repeat(shift, size)] = flat
    rolled = np.zeros(len(line) - WORDS, np.uint64)
    for k in range(WORDS):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + line[k : k + len(rolled)]
    count = np.maximum(padded - WORDS + 1, 0)
    text = np.repeat(np.arange(len(texts)), count)
    within = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    hashes = mix(rolled[np.repeat(np.cumsum(padded) - padded, count) + within])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])]) if len(text) else np.empty(0, int)
    return text[first], hashes[first], np.diff(np.r_[first, len(text)]), prints
