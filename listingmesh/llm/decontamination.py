"""Passages of benchmark items inside training documents, found with one FM-index per shard.

Each task cuts its documents into shards of bounded size and indexes the words of a shard. The
benchmark's phrases are then searched backward in the index, their occurrences located, and the
words they cover merged into spans. Words that no benchmark item uses, and runs of known words
shorter than the shortest phrase, can't be part of an occurrence, so they are left out of the
index. The benchmark is read in blocks of bounded size, each sent to all tasks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingmesh.llm.fm_index import FmIndex
from listingmesh.llm.text import in_small_batches

PHRASE_WORDS = 10
SHARD_WORDS = 1_000_000
"""Documents are indexed together until their indexed words reach this number."""
BLOCK_BYTES = 16_000_000
"""Text of benchmark items that tasks hold at once."""

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ONLY_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_SPANS = "__passages"
_ITEMS = "__items"


class Phrases:
    """The distinct phrases of a block of benchmark items, as word numbers, by their length."""

    def __init__(self, items: list[tuple[str, bytes]]):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple, set] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.translate(_ONLY_WORDS).split()]
            length = min(PHRASE_WORDS, len(words))
            for k in range(len(words) - length + 1 if length else 0):
                owners[tuple(words[k : k + length])].add(item)
        by_length = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        self.tables = [(n, np.array(rows, np.int64), [sorted(owners[r]) for r in rows]) for n, rows in sorted(by_length.items())]
        self.shortest = min(by_length, default=0)


def _known_runs(words: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of known words (above 0) in runs of at least the given length."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], words > 0, [0]])))
    starts, ends = edges[::2], edges[1::2]
    keep = ends - starts >= shortest
    size = (ends - starts)[keep]
    return np.repeat(starts[keep] - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _search(shard: list[tuple[int, np.ndarray, np.ndarray]], phrases: Phrases) -> dict[int, tuple[np.ndarray, set]]:
    """Covered word positions and found items of each document (by number) of a shard."""
    parts, places, owners = [], [], []
    for number, words, kept in shard:
        gap = np.flatnonzero(np.diff(kept) != 1) + 1  # a separator between runs, and one after the document
        parts.append(np.append(np.insert(words[kept], gap, 0), 0))
        places.append(np.append(np.insert(kept, gap, -1), -1))
        owners.append(np.full(len(parts[-1]), number))
    words, place, owner = map(np.concatenate, (parts, places, owners))
    index = FmIndex(words)
    change, found = np.zeros(len(words) + 1, np.int64), defaultdict(set)
    for length, table, items in phrases.tables:
        which, start = index.find(table)
        np.add.at(change, start, 1)
        np.add.at(change, start + length, -1)
        for pair in np.unique(np.stack([owner[start], which]), axis=1).T.tolist():
            found[pair[0]].update(items[pair[1]])
    hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    split = np.flatnonzero(np.diff(owner[hit])) + 1
    return {int(owner[h[0]]): (place[h], found[int(owner[h[0]])]) for h in np.split(hit, split) if len(h)}


def _scan(phrases: Phrases) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the passages (first word, word after the last) and items of a block to each document's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, results, shard, size = batch.column("__text"), {}, [], 0
            for number in range(batch.num_rows):
                found = (texts[number].as_py() or b"").translate(_ONLY_WORDS).split()
                words = np.fromiter(map(phrases.numbers.get, found, repeat(0)), np.int64, len(found))
                kept = _known_runs(words, phrases.shortest)
                if len(kept):
                    shard.append((number, words, kept))
                    size += len(kept)
                if shard and (size >= SHARD_WORDS or number == batch.num_rows - 1):
                    results |= _search(shard, phrases)
                    shard, size = [], 0
            spans, items = batch.column(_SPANS).to_pylist(), batch.column(_ITEMS).to_pylist()
            for number, (hit, names) in results.items():
                spans[number] = _merged(spans[number], hit)
                items[number] = sorted({*items[number], *names})
            columns = {_SPANS: spans, _ITEMS: items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else batch.column(f.name) for f in batch.schema], batch.schema.names
            )

    return run


def _merged(spans: list[dict], hit: np.ndarray) -> list[dict]:
    """Spans of all words that are hit or lie in a span found before."""
    hit = np.unique(np.concatenate([hit, *(np.arange(s["start"], s["end"]) for s in spans)]))
    runs = np.split(hit, np.flatnonzero(np.diff(hit) != 1) + 1)
    return [{"start": int(r[0]), "end": int(r[-1]) + 1} for r in runs]


def _with_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    docs = in_small_batches(docs).withColumns({
        "__text": F.col("text").cast("binary"),
        _SPANS: F.array().cast("array<struct<start: int, end: int>>"),
        _ITEMS: F.array().cast("array<string>"),
    })
    for block in range(blocks):
        phrases = Phrases([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()])
        if phrases.tables:
            docs = docs.mapInArrow(_scan(phrases), docs.schema)
    return docs


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [len((t.as_py() or b"").translate(_ONLY_WORDS).split()) for t in batch.column("__text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), batch.column(_SPANS), batch.column(_ITEMS)],
            ["doc_id", "n_words", "passages", "item_ids"],
        )


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, passages and item_ids.

    Texts are lower-cased (A-Z); words are runs of digits, letters and non-ASCII characters. A
    phrase is 10 consecutive words of a ``benchmark`` item (item_id, text), or all of a shorter
    one. passages lists the merged stretches that phrases cover, as word positions from 0, with
    the end not included; item_ids lists the items (as text) whose phrases occur. NULL and empty
    texts have no words and no passages. Items without an id or words are ignored, and repeated
    items count once. An empty benchmark finds nothing. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = _with_passages(docs.select("doc_id", "text"), benchmark).drop("text")
    return found.mapInArrow(
        _count_words, f"doc_id {id_type}, n_words bigint, passages array<struct<start: int, end: int>>, item_ids array<string>"
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for number, spans in enumerate(batch.column(_SPANS).to_pylist()):
            if spans:
                text = texts[number].encode("utf-8", "surrogatepass")
                places = [m.span() for m in _WORD.finditer(text.translate(_ONLY_WORDS))]
                rest, at = [], 0
                for span in spans:
                    rest.append(text[at : places[span["start"]][0]])
                    at = places[span["end"] - 1][1]
                texts[number] = b"".join([*rest, text[at:]]).decode("utf-8", "replace")
        names = [n for n in batch.schema.names if n not in (_SPANS, _ITEMS, "__text")]
        yield pa.RecordBatch.from_arrays([pa.array(texts, batch.schema.field("text").type) if n == "text" else batch.column(n) for n in names], names)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the benchmark's passages cut out of ``text``; rows and other columns stay as they are."""
    return _with_passages(docs, benchmark).mapInArrow(_cut, docs.schema)
