"""A full-text index of a sequence of word numbers: counts and finds phrases without scanning.

The index keeps the last column of the sorted rotations in a wavelet matrix, which counts
a word before any row by one table look-up for each bit. A phrase is searched from its
last word backwards. Positions are stored for every ``SAMPLED``-th place of the sequence; other
rows walk back to the nearest one. All phrases of one length are searched together.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 16


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    reach = 1
    while True:
        following = np.zeros_like(rank)
        following[:-reach] = rank[reach:] + 1
        key = rank * (len(words) + 1) + following
        order = np.argsort(key, kind="stable")
        changes = np.diff(key[order]) != 0
        rank[order] = np.r_[0, np.cumsum(changes)]
        reach *= 2
        if changes.all() or reach >= len(words):
            return order


class PhraseIndex:
    """``words`` must be positive numbers; phrases are found anywhere among them."""

    def __init__(self, words: np.ndarray):
        words = np.r_[words, 0].astype(np.int64)
        order = suffix_order(words)
        last = words[order - 1]
        self.before = np.r_[0, np.cumsum(np.bincount(words))]
        self.last = last
        self.bits = max(1, int(words.max()).bit_length())
        self.ones, column = [], last
        for bit in reversed(range(self.bits)):
            set_here = column >> bit & 1
            self.ones.append(np.r_[0, np.cumsum(set_here)].astype(np.int32))
            column = np.r_[column[set_here == 0], column[set_here == 1]]
        self.is_sampled = order % SAMPLED == 0
        self.sample_of = np.cumsum(self.is_sampled) - 1
        self.samples = order[self.is_sampled]

    def _rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each word stands in the last column before the given row."""
        start = np.zeros_like(row)
        for level, bit in enumerate(reversed(range(self.bits))):
            ones = self.ones[level]
            zeros = len(self.last) - ones[-1]
            is_one = word >> bit & 1 == 1
            row = np.where(is_one, zeros + ones[row], row - ones[row])
            start = np.where(is_one, zeros + ones[start], start - ones[start])
        return row - start

    def _step(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[word] + self._rank(word, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``phrases``, the first and one past the last matching row of the index."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        known = phrases.max(1, initial=0) < len(self.before) - 1
        phrases = np.where(known[:, None], phrases, 0)
        for word in phrases.T[::-1]:
            low, high = self._step(word, low), self._step(word, high)
        return low, np.where(known, high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The position in the sequence of each row of the index."""
        rows = rows.copy()
        walked = np.zeros_like(rows)
        open_ = np.flatnonzero(~self.is_sampled[rows])
        while len(open_):
            rows[open_] = self._step(self.last[rows[open_]], rows[open_])
            walked[open_] += 1
            open_ = open_[~self.is_sampled[rows[open_]]]
        return self.samples[self.sample_of[rows]] + walked
