"""Byte-pair merges on flat numpy arrays: all words of a batch advance together."""

from __future__ import annotations

import heapq

import numpy as np

NEVER = np.iinfo(np.int32).max
LONG_WORD = 1000  # symbols; longer words use a priority queue, as rounds would cost quadratic time


class MergeTable:
    """Which two neighbouring symbols may merge, at which rank, into which symbol.

    Lower ranks merge first and equal ranks from left to right.
    """

    def __init__(self, left, right, rank, merged, n_symbols: int) -> None:
        self.n = n_symbols
        keys = np.asarray(left, np.int64) * n_symbols + np.asarray(right, np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rank = np.asarray(rank, np.int32)[order]
        self.merged = np.asarray(merged, np.int32)[order]
        # A merge is order-dependent if its result may merge again at the same
        # or a better rank; such merges happen one at a time in a word.
        own = np.full(n_symbols, -1, np.int64)
        own[self.merged] = self.rank
        self.careful = np.zeros(n_symbols, bool)
        for part in (self.keys // n_symbols, self.keys % n_symbols):
            self.careful[part[self.rank <= own[part]]] = True

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the table, or -1."""
        if not len(self.keys):
            return np.full(len(left), -1)
        keys = left.astype(np.int64) * self.n + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left < self.n) & (right < self.n), at, -1)

    def merge_words(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word as far as possible.

        ``symbols`` holds all words back to back, ``lengths`` (each at least 1)
        their sizes.  Symbols of ``n_symbols`` or more never merge.  Each round
        finds the best rank in every word, merges all its leftmost
        non-overlapping pairs, and closes the gaps; finished words leave.
        Returns the merged symbols and lengths, in the same order.
        """
        word = np.repeat(np.arange(len(lengths)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        if (lengths > LONG_WORD).any():
            starts = np.cumsum(lengths) - lengths
            for w in np.flatnonzero(lengths > LONG_WORD):
                out = self._merge_long(symbols[starts[w] : starts[w] + lengths[w]].tolist())
                done.append((np.full(len(out), w), np.asarray(out, symbols.dtype)))
            short = (lengths <= LONG_WORD)[word]
            symbols, word = symbols[short], word[short]
        symbols = symbols.copy()
        pair = self._pairs(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            rank = np.where(pair >= 0, self.rank[pair], NEVER)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            open_ = best < NEVER
            if not open_.all():
                done.append((word[~open_], symbols[~open_]))
                symbols, word, pair, rank, best = (x[open_] for x in (symbols, word, pair, rank, best))
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == best)
            # Of overlapping pairs (a run of hits), every second one merges.
            run = np.r_[True, np.diff(hit) > 1]
            since = hit - hit[run][np.cumsum(run) - 1]
            leftmost = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
            careful = self.careful[self.merged[pair[hit]]]
            if careful.any():
                group = np.cumsum(leftmost) - 1
                careful = np.bincount(group, careful)[group] > 0
            hit = hit[np.where(careful, leftmost, since % 2 == 0)]
            symbols[hit] = self.merged[pair[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            now = hit - np.arange(len(hit))  # places after the gaps close
            symbols, word, pair = symbols[keep], word[keep], pair[keep]
            for at in (now, now[now > 0] - 1):
                pair[at] = self._pairs(symbols, word, at)
        if not done:
            return symbols, lengths
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def _pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Table row of the pair that starts at each place; -1 across words."""
        after = np.minimum(at + 1, len(symbols) - 1)
        found = self.find(symbols[at], symbols[after])
        return np.where((after > at) & (word[at] == word[after]), found, -1)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long word, by a queue of pairs."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        table = self.find(np.array(symbols[:-1]), np.array(symbols[1:]))
        queue = [(int(self.rank[p]), i, symbols[i], symbols[i + 1], int(self.merged[p])) for i, p in enumerate(table) if p >= 0]
        heapq.heapify(queue)
        while queue:
            _, i, a, b, merged = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and max(symbols[left], symbols[right]) < self.n:
                    p = int(self.find(np.array([symbols[left]]), np.array([symbols[right]]))[0])
                    if p >= 0:
                        heapq.heappush(queue, (int(self.rank[p]), left, symbols[left], symbols[right], int(self.merged[p])))
        return [s for s in symbols if s >= 0]
