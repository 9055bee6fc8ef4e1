"""Slots 0 to n - 1 for n distinct 128-bit keys, found again without searching."""

from __future__ import annotations

import numpy as np

from listingmesh.llm.text import spread_bits


class SlotTable:
    """A minimal perfect hash table over keys given as rows of two unsigned 64-bit numbers.

    Keys are thrown into twice as many cells as there are keys. Those alone in their cell get the next
    slots, the others go on to another level with another hash. Every slot keeps its key, so a key that
    isn't in the table is told apart from one that is.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.empty_like(keys)
        self._levels: list[np.ndarray] = []
        used = 0
        while len(keys):
            cells = self._cells(keys, len(self._levels), 2 * len(keys))
            alone = np.bincount(cells, minlength=2 * len(keys))[cells] == 1
            level = np.full(2 * len(keys), -1)
            level[cells[alone]] = np.arange(used, used + alone.sum())
            self.keys[level[cells[alone]]] = keys[alone]
            self._levels.append(level)
            used, keys = used + alone.sum(), keys[~alone]

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = spread_bits(spread_bits(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
        return (mixed % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that aren't in the table."""
        found = np.full(len(keys), -1)
        for number, level in enumerate(self._levels):
            waiting = np.flatnonzero(found < 0)
            slot = level[self._cells(keys[waiting], number, len(level))]
            same = (slot >= 0) & (self.keys[slot] == keys[waiting]).all(axis=1)
            found[waiting[same]] = slot[same]
        return found
