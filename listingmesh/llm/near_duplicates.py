"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

A document's shingles fall into buckets by hash. For each bucket the sketch keeps the smallest
hash in two bytes: its number of leading zeros and the ten bits after the leading one. Bands of
five such registers propose candidates, an estimate corrected for chance collisions of the
compressed registers discards most of the wrong ones, and the rest are compared exactly.

Documents with equal shingle sets are one node from the start, so copies cost nothing further, and
a large group of near copies is joined without comparing all of its pairs (see ``grouping``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingmesh.llm.grouping import common_members, similar_pairs
from listingmesh.llm.text import WordCodes, in_small_batches, shingle_set, then_free
from listingmesh.operators.components import connected_components
from listingmesh.session import stage_table

REGISTERS = 256
BAND = 5
MANTISSA_BITS = 10
SIMILARITY_PERCENT = 75
BROADCAST_ROWS = 1_000_000
"""Ids of at most this many documents (8 bytes each) are broadcast; more are joined by a shuffle."""
LIKELY = SIMILARITY_PERCENT / 100 - 6 * (SIMILARITY_PERCENT / 100 * (1 - SIMILARITY_PERCENT / 100) / REGISTERS) ** 0.5
"""Estimates from here on, six standard errors below the threshold, are confirmed on whole sets."""

_HASH_BITS = 56
_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a non-empty sorted set of 64-bit hashes.

    The low bits of a hash choose its bucket. A bucket that stays empty takes the minimum of the
    whole set under a hash function of its own, so that small sets fill every register too and
    registers still agree with the probability of the sets' Jaccard similarity.
    """
    least = np.zeros(REGISTERS, np.uint64)
    filled = np.zeros(REGISTERS, bool)
    bucket = (hashes & np.uint64(REGISTERS - 1)).astype(np.int64)
    least[bucket[::-1]] = hashes[::-1] >> np.uint64(8)  # of repeated buckets the last one written, the smallest, stays
    filled[bucket] = True
    for part in np.array_split(np.flatnonzero(~filled), 1 + len(hashes) // 4096):
        if len(part):
            least[part] = (hashes[None, :] * _MULTIPLIERS[part, None]).min(axis=1) >> np.uint64(8)
    zeros = (_HASH_BITS - np.frexp(least.astype(np.float64))[1]).astype(np.uint64)
    mantissa = ((least << zeros) >> np.uint64(_HASH_BITS - 1 - MANTISSA_BITS)) & np.uint64(2**MANTISSA_BITS - 1)
    return ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype("<u2")


@lru_cache(maxsize=4096)
def _chance_of_collision(log_a: int, log_b: int) -> float:
    """How often registers of unrelated sets of 2**log_a and 2**log_b shingles agree."""
    starts = 2.0 ** -np.arange(1, _HASH_BITS + 1)[:, None] * (1 + np.arange(2**MANTISSA_BITS) / 2**MANTISSA_BITS)
    widths = 2.0 ** -np.arange(1, _HASH_BITS + 1)[:, None] / 2**MANTISSA_BITS

    def cell(log_size: int) -> np.ndarray:
        size = max(1.0, 2.0**log_size / REGISTERS)
        return np.exp(size * np.log1p(-starts)) - np.exp(size * np.log1p(-np.minimum(starts + widths, 1 - 1e-16)))

    return float((cell(log_a) * cell(log_b)).sum())


def estimated_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each row's two sketches, without the agreement that chance explains."""
    chance = np.array([
        _chance_of_collision(x, y) for x, y in zip(np.log2(size_a).round().astype(int).tolist(), np.log2(size_b).round().astype(int).tolist())
    ])
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for batch in batches:
        sizes, prints, registers = [], [], []
        for text in batch.column("text"):
            hashes = shingle_set(text.as_py(), codes)
            codes.trim()
            sizes.append(len(hashes))
            prints.append(xxhash.xxh3_128_digest(hashes) if len(hashes) else None)
            registers.append(sketch(hashes).tobytes() if len(hashes) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(registers, pa.binary())],
            ["doc_id", "n_shingles", "fingerprint", "registers"],
        )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            sets = [shingle_set(text.as_py(), codes) for text in batch.column("text").slice(start, 500)]
            codes.trim()
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64))),
                ],
                ["fingerprint", "shingles"],
            )


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose estimate doesn't rule out a link."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.stack([np.frombuffer(x.as_py(), "<u2") for x in batch.column(c)]) for c in ("registers_a", "registers_b"))
            estimate = estimated_jaccard(a, b, *(batch.column(c).to_numpy() for c in ("size_a", "size_b")))
            yield batch.select(["a", "b"]).filter(pa.array(estimate >= LIKELY))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Two documents are linked if the Jaccard similarity of their sets of 5-word shingles is 0.75 or
    more. component_id is the smallest doc_id that links reach, the document's own included, and
    kept marks the document of that id. A text that is NULL or has no words is linked with
    nothing. Rows that share a doc_id are judged by their own texts. A row without a doc_id is
    linked with nothing and kept. Other columns are ignored; an empty table gives an empty result.
    """
    named = in_small_batches(docs).select("doc_id", F.col("text").cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = stage_table(
        named.mapInArrow(then_free(_sketches), f"doc_id {id_type}, n_shingles bigint, fingerprint binary, registers binary"), "sketches"
    )
    known = sketches.where("doc_id is not null and fingerprint is not null")
    sets = stage_table(
        known.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), F.first("registers").alias("registers"), F.first("n_shingles").alias("size"))
        .withColumn("node", F.monotonically_increasing_id()),
        "shingle_sets",
    )
    links = _links(sets, named)
    nodes = connected_components(links, "a", "b").join(sets.select("node", "fingerprint", "first_id"), "node")
    # Staged apart, so that a hot component can be split when joined.
    lowest = stage_table(nodes.groupBy("component").agg(F.min("first_id").alias("component_id")), "components")
    moved = nodes.join(lowest, "component").select("fingerprint", "component_id")
    groups = stage_table(
        sets.join(moved, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")),
        "components",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.select("doc_id", "n_shingles", "fingerprint").join(groups, "fingerprint", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the kept document of each group of near duplicates; all columns are kept.

    Rows that share a doc_id stay together: all of them if one of them is kept.
    """
    gone = stage_table(near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id"), "duplicates")
    return docs.join(F.broadcast(gone) if gone.count() <= BROADCAST_ROWS else gone, "doc_id", "left_anti").select(*docs.columns)


def _links(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that are similar enough: enough of them to connect every component."""
    count = REGISTERS // BAND
    bands = sets.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * (2 * BAND) + 1, F.lit(2 * BAND))),
    )).alias("band"))
    shared = stage_table(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "bands")
    members = stage_table(bands.join(shared, "band"), "bands")
    involved = stage_table(members.select("node").distinct().join(sets, "node"), "candidates")
    ids = involved.select(F.col("first_id").alias("doc_id")).distinct()
    few = involved.count() <= BROADCAST_ROWS
    shingles = stage_table(
        texts.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi").select("text")
        .mapInArrow(then_free(_shingles), "fingerprint binary, shingles array<bigint>")
        .join(involved.select("node", "fingerprint"), "fingerprint").select("node", "shingles"),
        "shingles",
    )
    details = shingles.join(involved.select("node", "registers"), "node")
    return similar_pairs(members, lambda pairs: _confirmed(pairs, involved, shingles), details, _compare)


def _compare(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs of two blocks from different components: first by sketch, then by whole sets."""
    sets_a, sets_b = list(a["shingles"]), list(b["shingles"])
    size_a, size_b = (np.array([len(s) for s in sets]) for sets in (sets_a, sets_b))
    registers_a, registers_b = (np.stack([np.frombuffer(r, "<u2") for r in side["registers"]]) for side in (a, b))
    apart = a["component"].to_numpy()[:, None] != b["component"].to_numpy()[None, :]
    likely = np.zeros(apart.shape, bool)
    for k in range(len(a)):
        others = np.flatnonzero(apart[k])
        if len(others):
            estimate = estimated_jaccard(registers_a[k : k + 1], registers_b[others], np.repeat(size_a[k], len(others)), size_b[others])
            likely[k, others] = estimate >= LIKELY
    rows, columns = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
    if not len(rows):
        return rows, columns
    common = common_members([sets_a[k] for k in rows], [sets_b[k] for k in columns])
    union = size_a[rows][:, None] + size_b[columns][None, :] - common
    i, j = np.nonzero((100 * common >= SIMILARITY_PERCENT * union) & likely[np.ix_(rows, columns)])
    return rows[i], columns[j]


def _confirmed(pairs: DataFrame, sets: DataFrame, shingles: DataFrame) -> DataFrame:
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("registers").alias(f"registers_{name}"), F.col("size").alias(f"size_{name}"))

    likely = stage_table(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(then_free(_likely), "a bigint, b bigint"), "pairs")
    both = likely.join(shingles.select(F.col("node").alias("a"), F.col("shingles").alias("shingles_a")), "a").join(
        shingles.select(F.col("node").alias("b"), F.col("shingles").alias("shingles_b")), "b"
    )
    common = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("bigint")
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return both.where(100 * common >= SIMILARITY_PERCENT * union).select("a", "b")
