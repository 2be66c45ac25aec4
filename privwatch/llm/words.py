"""Encoding texts word by word: each distinct word is encoded once per process."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 900_000  # about 150 MB in each Python process


class WordCache:
    """Splits texts at every space and joins what ``encode`` makes of the words."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = CACHED_WORDS) -> None:
        self.encode = encode
        self.most = most
        self.known: dict[str, bytes] = {}

    def join(self, texts: list[str], after_first: bool = False) -> list[bytes]:
        """Per text the encoded words back to back, optionally without its first word."""
        if not texts:
            return []
        words = pc.split_pattern(pa.array(texts, pa.string()), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > self.most:  # frequent words are in this part too, and stay
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        new = [w for w in distinct if w not in self.known]
        self.known.update(zip(new, self.encode(new), strict=True))
        joined = pa.array([self.known[w] for w in distinct], pa.binary()).take(coded.indices)
        ends = np.frombuffer(joined.buffers()[1], np.int32)
        cuts = words.offsets.to_numpy()
        data = memoryview(joined.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends[cuts[:-1] + after_first].tolist(), ends[cuts[1:]].tolist(), strict=True)]
