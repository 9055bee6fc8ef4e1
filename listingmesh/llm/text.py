"""Words of a text as numbers, and sets of word shingles, for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

SHINGLE_WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_KEEP = 200_000
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_WINDOW = 1 << 18
_BASE = 0xD6E8FEB86659FD93
_POWERS = np.cumprod(np.full(_WINDOW, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(_WINDOW, pow(_BASE, -1, 2**64), np.uint64))


class WordCodes(dict):
    """Maps a word (bytes) to a 64-bit hash of it, and remembers the words it has seen.

    ``trim`` forgets them once they are many, which bounds the memory of a task.
    """

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def trim(self) -> None:
        if len(self) > _KEEP:
            self.clear()

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def spread_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = spread_bits(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) * _ODD + _MIX)


def joined_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a binary column in a row, and where each text starts, with the end of the last."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data, ends - ends[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in joined texts. White space (ASCII) and the texts' bounds separate words."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    starts, ends = bounds[bounds < len(data)], bounds[bounds > 0] - 1
    first[starts], last[ends] = inside[starts], inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, after lower-casing A-Z.

    It is a polynomial in the word's bytes, taken from running sums over many words at once. Words
    that are too long for that are hashed one by one.
    """
    hashes = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        origin = starts[k]
        stop = max(k + 1, int(np.searchsorted(ends, origin + _WINDOW, "right")))
        length = ends[stop - 1] - origin
        if length > _WINDOW:
            hashes[k] = xxhash.xxh3_64_intdigest(data[origin : ends[k]].tobytes().lower())
        else:
            sums = np.zeros(length + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[data[origin : origin + length]] * _POWERS[:length], out=sums[1:])
            a, b = starts[k:stop] - origin, ends[k:stop] - origin
            hashes[k:stop] = spread_bits((sums[b] - sums[a]) * _INVERSES[a])
        k = stop
    return hashes


def shingle_set(text: bytes | None, codes: WordCodes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words, after lower-casing A-Z.

    White space (ASCII) separates words. A text of fewer words has one run, all of it; a text
    without words, or NULL, has none.
    """
    words = codes.of((text or b"").lower().split())
    if not len(words):
        return words
    length = min(width, len(words))
    runs = len(words) - length + 1
    hashes = np.full(runs, length, np.uint64)
    for k in range(length):
        hashes = hashes * _ODD + words[k : k + runs]
    return np.unique(spread_bits(hashes))


def then_free(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, which gives back the memory of its batches at the end: the process waits for further tasks beside others."""

    def freeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return freeing


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after telling its session to hand rows to Python a few megabytes at a time.

    Documents are long rows: the usual ten thousand of them would fill a worker's memory.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    return docs
