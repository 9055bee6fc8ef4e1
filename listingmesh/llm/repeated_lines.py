"""Removing lines that repeat an earlier one, exactly or nearly, by an exact set-similarity join.

A line is the set of its lower-cased words. Words are ordered by rarity, rarest first. Two sets
whose Jaccard similarity reaches the threshold must share words among their first few (the prefix
filter), so only lines that do are candidates. Their sizes must be close (the length filter), and
enough words must be left to share after those (the positional filter). A line's signature has a bit
for each remainder of its words' hashes, set if an odd number of words has it. Two lines differ by at
least as many words as their signatures differ in bits, which rejects most of those that share a
rare word by chance. Those that pass are compared word by word.

A rare word proposes the lines that have it in their prefixes. If the rarest word that two lines
share is a common one, so are the others, and lines of ordinary length must share two of them in a
prefix that is one word longer, which few lines do by chance. Long lines have too many pairs of
words for that and must share one. A word that occurs once in all texts proposes nothing.

Rarity comes from counts of all words, kept by hash in a table of fixed size. Words that share a
place in it are merely ordered less well: the filters are right for any order that all lines share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingmesh.llm.grouping import common_members, similar_to_earlier
from listingmesh.llm.text import WordCodes, in_small_batches, joined_texts, spread_bits, word_hashes, word_spans
from listingmesh.session import stage_table

SIMILARITY = Fraction(3, 4)
BROADCAST_ROWS = 1_000_000
"""At most this many node ids (8 bytes each) are broadcast; more are joined by a shuffle."""

PAIRED_SIZE = 64
"""Lines of up to this many different words are found by pairs of their common words."""

RARE = 64
"""A word that occurs up to this often proposes lines by itself."""

_PLACES = 1 << 22
_SLICES = 64
_ONCE = 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_PLACES, np.int64)
    for batch in batches:
        if batch.num_rows:
            data, bounds = joined_texts(batch.column("text"))
            counts += np.bincount(_place(word_hashes(data, *word_spans(data, bounds))), minlength=_PLACES)
    if counts.any():
        slices = np.split(np.minimum(counts, 2**32 - 1).astype("<u4"), _SLICES)
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array([s.tobytes() for s in slices], pa.binary())], ["slice", "counts"])


def _place(codes: np.ndarray) -> np.ndarray:
    return (codes & np.uint64(_PLACES - 1)).astype(np.int64)


def _rank(counts: np.ndarray) -> np.ndarray:
    """Counts in two bytes and in the same order: exact below 2**15, by their logarithm from there on."""
    return np.where(counts < 2**15, counts, 2**15 + 1024 * (np.log2(np.maximum(counts, 1)) - 15)).astype("<u2")


def _add_counts(slices: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, np.ndarray] = {}
    for frame in slices:
        for number, counts in zip(frame["slice"], frame["counts"]):
            totals[number] = totals.get(number, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
    yield pd.DataFrame({"slice": list(totals), "counts": [_rank(t).tobytes() for t in totals.values()]})


def word_rarity(texts: DataFrame) -> np.ndarray:
    """A rank of words by how often they occur in all of ``texts``, by their hash modulo the table's size.

    Every task counts into a table of its own, and the tables are added slice by slice.
    """
    slices = texts.mapInArrow(_count_words, "slice int, counts binary").repartition(_SLICES, "slice").mapInPandas(_add_counts, "slice int, counts binary")
    counts = np.zeros((_SLICES, _PLACES // _SLICES), np.uint16)
    for row in slices.collect():
        counts[row["slice"]] = np.frombuffer(row["counts"], "<u2")
    return counts.ravel()


def _bands(line: np.ndarray, code: np.ndarray, rank: np.ndarray, position: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """What similar lines have in common: (line, band, position) from each line's words, rarest first.

    A band stands for a word or for two words; its position is that of the last one. ``size`` is
    that of the word's line.
    """
    t = SIMILARITY
    spare = size - -(-t.numerator * size // t.denominator)  # words that the line can have for itself
    other = (rank > _ONCE) & (t.denominator * size >= t.numerator * (size + 1))  # smaller sets are similar to equal ones only
    single = other & (position <= spare) & ((rank <= RARE) | (t.denominator * size > t.numerator * PAIRED_SIZE))
    found = [(line[single], code[single], position[single])]
    paired = other & (position <= spare + 1) & (size <= PAIRED_SIZE) & (rank > RARE)
    line, code, position = line[paired], code[paired], position[paired]
    for step in range(1, int(position.max(initial=0)) + 1):
        k = np.flatnonzero(line[step:] == line[:-step])
        found.append((line[k], spread_bits(code[k] * np.uint64(3) + code[k + step]), position[k + step]))
    line, band, position = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(line, kind="stable")
    return line[order], band[order], position[order]


def _lines(rarity: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every line that has words: its place, text, set of words as a hash, and bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, bounds = joined_texts(batch.column("text"))
            starts, ends = word_spans(data, bounds)
            if not len(starts):
                continue
            code = word_hashes(data, starts, ends)
            breaks = np.flatnonzero(data == ord("\n"))
            owner, number = np.searchsorted(bounds[1:], starts, "right"), np.searchsorted(breaks, starts)
            line, rank = owner + number, rarity.value[_place(code)]
            order = np.lexsort((code, (line << 16) | rank))  # lines stay in place, so owner and number stay right for them
            line, code, rank = line[order], code[order], rank[order]
            fresh = np.append(True, (line[1:] != line[:-1]) | (code[1:] != code[:-1]))
            line, code, rank, owner, number = (x[fresh] for x in (line, code, rank, owner, number))
            start = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
            size = np.diff(np.append(start, len(line)))
            nth = np.repeat(np.arange(len(start)), size)
            with_band, band, position = _bands(nth, code, rank, np.arange(len(line)) - start[nth], size[nth])
            owner, number = owner[start], number[start]
            limits = np.append(np.append(-1, breaks), len(data))
            begin, end = np.maximum(limits[number] + 1, bounds[owner]).tolist(), np.minimum(limits[number + 1], bounds[owner + 1]).tolist()
            place, limits = pa.array(owner), pa.array(np.searchsorted(with_band, np.arange(len(start) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(place), batch.column("row").take(place),
                    pa.array(number - np.searchsorted(breaks, bounds[owner]), pa.int32()),
                    pa.array([data[a:b].tobytes() for a, b in zip(begin, end)], pa.binary()),
                    pa.array([xxhash.xxh3_128_digest(code[a : a + n]) for a, n in zip(start.tolist(), size.tolist())], pa.binary()),
                    pa.array(size, pa.int32()),
                    pa.array(np.bitwise_xor.reduceat(np.uint64(1) << (code >> np.uint64(58)), start).view(np.int64)),
                    pa.ListArray.from_arrays(limits, pa.array(band.view(np.int64))),
                    pa.ListArray.from_arrays(limits, pa.array(position, pa.int32())),
                ],
                ["doc_id", "row", "line", "text", "words", "size", "signature", "band", "position"],
            )

    return run


def _may_be_similar(a: str, b: str) -> Column:
    """Length, positional and signature filter for two lines that share a word of their prefixes.

    At most the words before it and those after it can be common too.
    """
    t = SIMILARITY
    size_a, size_b, at_a, at_b = (F.col(f"{side}_{c}") for c in ("size", "position") for side in (a, b))
    common = F.least(at_a, at_b) + 1 + F.least(size_a - at_a, size_b - at_b) - 1
    different = F.bit_count(F.col(f"{a}_signature").bitwiseXOR(F.col(f"{b}_signature")))
    return (
        (t.denominator * size_a >= t.numerator * size_b) & (t.denominator * size_b >= t.numerator * size_a)
        & ((t.numerator + t.denominator) * common >= t.numerator * (size_a + size_b))
        & ((t.numerator + t.denominator) * different <= (t.denominator - t.numerator) * (size_a + size_b))
    )


def _similar(pairs: DataFrame, lines: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``sets`` (node, id) that reach the threshold by all words of their ``lines`` (id, text)."""
    t = SIMILARITY
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    involved = stage_table(sets.join(nodes, "node").select("id", "node"), "line_words")
    few = involved.count() <= BROADCAST_ROWS
    words = F.array_distinct(F.filter(F.split(F.translate(F.col("text").cast("string"), _UPPER, _UPPER.lower()), r"[ \t\r\x0B\f]+"), lambda w: w != ""))
    involved = stage_table(lines.join(F.broadcast(involved) if few else involved, "id").select("node", words.alias("set")), "line_words")
    full = pairs.join(involved.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a").join(
        involved.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b"
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    return full.where(t.denominator * common >= t.numerator * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _compare(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs of two blocks of lines, the first one earlier."""
    codes = WordCodes()
    sets_a, sets_b = ([np.unique(codes.of(text.lower().split())) for text in side["text"]] for side in (a, b))
    common = common_members(sets_a, sets_b)
    union = np.array([len(s) for s in sets_a])[:, None] + np.array([len(s) for s in sets_b])[None, :] - common
    earlier = a["node"].to_numpy()[:, None] < b["node"].to_numpy()[None, :]
    return np.nonzero(earlier & (SIMILARITY.denominator * common >= SIMILARITY.numerator * union))


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (doc_id, row, text) to remove: doc_id, row and line (from 0).

    ``row`` tells documents with the same doc_id apart. Lines are taken in the order of these
    columns. A line goes if it is similar to an earlier one, whether or not that one goes too.
    """
    texts = in_small_batches(docs).select("doc_id", "row", F.col("text").cast("binary").alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(word_rarity(texts.select("text")))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, row bigint, line int, text binary, words binary, size int, signature bigint, band array<bigint>, position array<int>"
    lines = stage_table(texts.mapInArrow(_lines(rarity), columns).withColumn("id", F.monotonically_increasing_id()), "lines")
    place = F.struct("doc_id", "row", "line")
    sets = stage_table(
        lines.groupBy("words").agg(F.min(F.struct("doc_id", "row", "line", "id")).alias("first"))
        .orderBy("first").select("words", "first", "first.id", F.monotonically_increasing_id().alias("node")),  # so a lower node is an earlier line
        "line_sets",
    )
    numbers = sets.select("id", "node")
    bands = stage_table(lines.select("id", "size", "signature", "band", "position").where("size(band) > 0").join(numbers, "id").drop("id"), "line_bands")
    members = bands.select("node", "size", "signature", F.inline(F.arrays_zip("band", "position")))
    details = lines.select("id", "text")
    repeated = similar_to_earlier(members, lambda pairs: _similar(pairs, details, numbers), details.join(numbers, "id").drop("id"), _compare, _may_be_similar)
    kept = stage_table(sets.join(repeated, "node", "left_anti").select("words", F.col("first").dropFields("id").alias("kept")), "line_sets")
    return lines.select("doc_id", "row", "line", "words").join(kept, "words", "left").where(~place.eqNullSafe(F.col("kept"))).select("doc_id", "row", "line")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the lines whose words repeat those of an earlier line.

    Lines are similar if the Jaccard similarity of their sets of words, after lower-casing A-Z, is
    0.75 or more. A line goes if any earlier one, by doc_id (NULL first) and line, is similar to it.
    Lines without words always stay. Rows that are equal in doc_id and text count as one document and
    are treated alike. A text that loses all lines becomes empty; a NULL text stays NULL. All rows
    and columns are kept. An empty table stays empty.
    """
    key = {"__id": F.col("doc_id"), "__row": F.xxhash64("text")}
    removed = repeated_lines(docs.select("doc_id", F.xxhash64("text").alias("row"), "text").where("text is not null"))
    per_document = stage_table(
        removed.groupBy("doc_id", "row").agg(F.collect_set("line").alias("__lines")), "removed_lines"
    ).withColumnsRenamed({"doc_id": "__id2", "row": "__row2"})
    marked = docs.withColumns(key).join(per_document, F.col("__id").eqNullSafe(F.col("__id2")) & (F.col("__row") == F.col("__row2")), "left")
    rest = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("__lines", k))
    text = F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return marked.withColumn("text", text).select(*docs.columns)
