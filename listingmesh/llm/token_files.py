"""Token ids of a corpus in compact files: byte planes compressed with zstandard.

Documents are written in ascending doc_id order as one stream of ids. The files are Parquet, so
that Spark writes them safely to any storage and a reader can skip what it doesn't need. A row is
a chunk of whole documents. Its ids are cut into blocks of fixed size, each block is transposed
into four planes (all lowest bytes, then all second bytes, and so on), and every plane is
compressed by itself: the high planes of small ids shrink to almost nothing. ``chunks`` holds the
planes and the documents' lengths; ``index`` tells where in the stream each chunk starts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from listingmesh.llm.text import in_small_batches
from listingmesh.session import join_path, read_text_file

BLOCK_IDS = 65_536
CHUNK_IDS = 1_000_000
_KEEP = 500_000
_PLANES = [f"byte_{k}" for k in range(4)]
_ODD_SPACE = re.compile(r"[^\S \n]|\0")
_SPACE_PAIRS = ("  ", " \n", "\n ", "\n\n")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(rest)}


class Encoder(dict):
    """Maps a piece of text to its ids (four little-endian bytes each), and remembers it.

    Byte-level encoding first splits a text before each space that precedes a word, around a
    single line break, and between a word and the stop or comma after it. So those pieces can be
    encoded on their own, and repeated words only once. A text with other white space is encoded
    as a whole.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model, self.letters = self.tokenizer.model, _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        if piece.removeprefix(" ").isalpha():  # not split any further, so the model can be asked directly
            tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
            ids = np.array([t.id for t in tokens], "<u4").tobytes()
        elif piece[-1:] in (".", ",") and piece[-2:-1].isalnum():
            ids = self[piece[:-1]] + self[piece[-1]]
        else:
            ids = self.whole(piece)
        self[piece] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if any(pair in text for pair in _SPACE_PAIRS) or _ODD_SPACE.search(text):
            return self.whole(text)
        if len(self) > _KEEP:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


def to_planes(ids: np.ndarray) -> list[list[bytes]]:
    """The four byte planes of little-endian 32-bit ids, each as one compressed part per block."""
    compress = zstandard.ZstdCompressor(level=3).compress
    blocks = [ids[k : k + BLOCK_IDS].view(np.uint8).reshape(-1, 4).T for k in range(0, len(ids), BLOCK_IDS)]
    return [[compress(block[plane].tobytes()) for block in blocks] for plane in range(4)]


def from_planes(planes: list[list[bytes]]) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    parts = [np.frombuffer(b"".join(map(expand, plane)), np.uint8) for plane in planes]
    return np.ascontiguousarray(np.stack(parts, axis=1)).view("<u4").ravel()


def _encode(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        names, parts, size, chunk, start = [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            values = {
                "part": pa.array([part], pa.int32()), "chunk": pa.array([chunk], pa.int64()), "start": pa.array([start], pa.int64()),
                "doc_ids": pa.array([names], pa.list_(id_type)), "sizes": pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64())),
            } | {name: pa.array([plane], pa.list_(pa.binary())) for name, plane in zip(_PLANES, to_planes(ids))}
            return pa.RecordBatch.from_arrays(list(values.values()), list(values))

        for batch in batches:
            id_type = batch.column("doc_id").type
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                names.append(name)
                parts.append(encoder.ids(text.as_py() or "") + end)
                size += len(parts[-1]) // 4
                if size >= CHUNK_IDS:
                    yield row()
                    names, parts, size, chunk, start = [], [], 0, chunk + 1, start + size
        if parts:
            yield row()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id`` to each, and write the ids below ``path``.

    Documents follow each other by ascending doc_id (first those without one), and rows with the
    same doc_id by a hash of their text. A NULL or empty text is its end id alone. The tokenizer's
    file is read once and sent to the tasks. Other columns are ignored. An empty table gives files
    without chunks. ``path`` must not exist.
    """
    spark = docs.sparkSession
    tokenizer = read_text_file(spark, tokenizer_file)
    if tokenizer is None:
        raise FileNotFoundError(tokenizer_file)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = in_small_batches(docs).select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    schema = f"part int, chunk bigint, start bigint, doc_ids array<{id_type}>, sizes array<bigint>, " + ", ".join(
        f"{plane} array<binary>" for plane in _PLANES
    )
    chunks = join_path(path, "chunks")
    ordered.mapInArrow(_encode(tokenizer, end_id), schema).write.option("compression", "none").parquet(chunks)
    written = spark.read.schema(schema).parquet(chunks).select(
        "part", "chunk", "start", F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n_ids"),
        F.element_at("doc_ids", 1).alias("first_doc_id"), F.element_at("doc_ids", -1).alias("last_doc_id"),
    )
    before, at = [], 0  # one number for each part, of which there are as many as shuffle partitions
    for row in written.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect():
        before.append((row["part"], at))
        at += row["n"]
    offsets = spark.createDataFrame(before, "part int, before bigint")
    written.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("before")).drop("before").write.parquet(
        join_path(path, "index")
    )


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            names, sizes = (batch.column(c)[k].values for c in ("doc_ids", "sizes"))
            ids = from_planes([batch.column(plane)[k].as_py() for plane in _PLANES]).tobytes()
            sizes = sizes.to_numpy()
            ends = np.cumsum(sizes)
            starts = ends - sizes
            texts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
            part = pa.array(np.full(len(sizes), batch.column("part")[k].as_py(), np.int32))
            yield pa.RecordBatch.from_arrays(
                [part, names, pa.array(starts + batch.column("start")[k].as_py()), pa.array(texts, pa.binary())], ["part", "doc_id", "start", "ids"]
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents written below ``path``: doc_id, start and ids.

    start counts the ids of all documents before it; ids holds four little-endian bytes per id.
    """
    chunks = spark.read.parquet(join_path(path, "chunks"))
    # One row for each part, of which there are as many as there were shuffle partitions.
    before = spark.read.parquet(join_path(path, "index")).where("chunk = 0").select("part", F.col("start").alias("before"))
    id_type = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    docs = chunks.mapInArrow(_decode, f"part int, doc_id {id_type}, start bigint, ids binary")
    return docs.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
