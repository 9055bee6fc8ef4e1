"""An FM-index over a sequence of word numbers: count and locate phrases without scanning it."""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length.

    Number 0 separates runs of words. Each separator sorts by its position, so no comparison goes
    past one, and the work depends on the longest run rather than on repeated text.
    """
    rank = np.where(words == 0, np.arange(len(words)), len(words) + words.astype(np.int64))
    length = 1
    while True:
        ahead = np.zeros(len(words), np.int64)
        ahead[:-length] = rank[length:] + 1
        order = np.lexsort((ahead, rank))
        first, second = rank[order], ahead[order]
        new = np.cumsum(np.concatenate([[0], (first[1:] != first[:-1]) | (second[1:] != second[:-1])]))
        rank = np.empty(len(words), np.int64)
        rank[order] = new
        if new[-1] == len(words) - 1 or 2 * length >= len(words):
            return order
        length *= 2


class WaveletTree:
    """Counts how often a number occurs before a position, one bit of the numbers per level."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]).astype(np.int32)
            self.levels.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def rank(self, value: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, ones, zeros in self.levels:
            right = ((value >> bit) & 1).astype(bool)
            start, position = (np.where(right, zeros + ones[x], x - ones[x]) for x in (start, position))
        return position - start


class FmIndex:
    """Index of ``words`` (1 and up; 0 separates runs and is never part of a phrase)."""

    def __init__(self, words: np.ndarray):
        words = np.concatenate([[0], words, [0]]).astype(np.int64)
        order = suffix_order(words)
        self.last = words[order - 1]  # the word before each suffix; before the first comes the final separator
        self.tree = WaveletTree(self.last, max(1, int(words.max()).bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(words))])
        # A walk back from a suffix ends at a sampled one, at the latest at the start of its run.
        sampled = (order % SAMPLE == 0) | (self.last == 0)
        self.sampled = sampled
        self.samples_before = np.concatenate([[0], np.cumsum(sampled)])
        self.samples = order[sampled] - 1

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``phrases`` (equally long) and the positions in the words where they start."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        live = (phrases < len(self.smaller) - 1).all(axis=1)
        phrases = np.where(live[:, None], phrases, 0)
        for word in phrases.T[::-1]:
            low, high = (self.smaller[word] + self.tree.rank(word, x) for x in (low, high))
        count = np.where(live, np.maximum(high - low, 0), 0)
        which = np.repeat(np.arange(len(phrases)), count)
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return which, self._positions(rows)

    def _positions(self, rows: np.ndarray) -> np.ndarray:
        steps = np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        rows = rows.copy()
        while len(walking):
            word = self.last[rows[walking]]
            rows[walking] = self.smaller[word] + self.tree.rank(word, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.samples[self.samples_before[rows]] + steps
