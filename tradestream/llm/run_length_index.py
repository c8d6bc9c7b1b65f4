"""A run-length index of a few megabytes of text, for finding long repeats in it.

The index is the Burrows-Wheeler transform of the pieces, kept as runs with the suffix
positions at both ends of each run.  How far a text matches anything else in the index
only has to be measured at those ends: inside a run, moving one byte ahead in the text
shortens the match by one byte.
"""

from __future__ import annotations

import numpy as np

from tradestream.llm.text import BYTE_CODES, prefix_sums, span_hashes

_PACKED = 7  # bytes of text in a first sort key


class RunLengthIndex:
    """Runs, run heads and sampled run ends of the transform of ``pieces``, each with its own end mark."""

    def __init__(self, pieces: list[bytes]):
        self.lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)]).astype(np.int64)
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.ends = np.repeat(self.starts[1:], self.lengths)
        order = self._suffix_order()
        before = np.where(np.isin(order, self.starts[:-1]), -1 - order, self.data[order - 1].astype(np.int64))
        heads = np.flatnonzero(np.append(True, before[1:] != before[:-1])) if len(order) else order
        #: First byte of each run, its length, and the text positions at its two ends.
        self.run_bytes, self.run_lengths = before[heads], np.diff(np.append(heads, len(order)))
        self.run_first, self.run_last = order[heads], order[heads + self.run_lengths - 1]

    def _suffix_order(self) -> np.ndarray:
        """Text positions by the text that follows them in their piece; equal ends by position."""
        n = len(self.data)
        if not n:
            return np.zeros(0, np.int64)
        codes = np.concatenate([self.data.astype(np.uint64) + np.uint64(1), np.zeros(_PACKED, np.uint64)])
        left = self.ends - np.arange(n)
        key = np.zeros(n, np.uint64)
        for i in range(_PACKED):
            key = key << np.uint64(9) | np.where(left > i, codes[i : i + n], np.uint64(0))
        order = np.argsort(key, kind="stable")
        key = key[order]
        fresh = np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
        rank = np.empty(n, np.int64)
        rank[order] = first
        alone = fresh & np.append(fresh[1:], True)
        todo, depth, longest = order[~alone], _PACKED, int(self.lengths.max())
        while len(todo) and depth < longest:
            # Only suffixes that still share a rank are sorted again, by the rank of what follows.
            ahead = np.where(left[todo] > depth, rank[np.minimum(todo + depth, n - 1)] + 1, 0)
            by = np.argsort(rank[todo] * (n + 1) + ahead, kind="stable")
            todo, ahead = todo[by], ahead[by]
            old = rank[todo]
            group = np.append(True, old[1:] != old[:-1])
            fresh = group | np.append(True, ahead[1:] != ahead[:-1])
            at = np.arange(len(todo))
            rank[todo] = old + np.maximum.accumulate(np.where(fresh, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
            todo = todo[~(fresh & np.append(fresh[1:], True))]
            depth *= 2
        return np.argsort(rank, kind="stable")

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the text that positions ``a`` and ``b`` share, inside their pieces."""
        sums = prefix_sums(BYTE_CODES[self.data])
        low, high = np.zeros(len(a), np.int64), np.minimum(self.ends[a] - a, self.ends[b] - b)
        while (low < high).any():
            half = (low + high + 1) // 2
            same = span_hashes(sums, a, a + half) == span_hashes(sums, b, b + half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low

    def matching_statistics(self, least: int = 1) -> np.ndarray:
        """For each text position, the length of the longest match that starts anywhere else.

        Matches of fewer than ``least`` bytes need not be measured and may come out shorter.
        """
        reach = np.arange(len(self.data))
        above, below = self.run_last[:-1], self.run_first[1:]
        far = np.minimum(self.ends[above] - above, self.ends[below] - below) >= least
        above, below = above[far], below[far]
        sums = prefix_sums(BYTE_CODES[self.data])
        far = span_hashes(sums, above, above + least) == span_hashes(sums, below, below + least)
        above, below = above[far], below[far]
        shared = self._common(above, below)
        np.maximum.at(reach, above, above + shared)
        np.maximum.at(reach, below, below + shared)
        return np.maximum.accumulate(reach) - np.arange(len(self.data)) if len(reach) else reach
