"""Bounded samples of labelled documents, from which models are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, 0 to folds - 1: the checksum of its id as text, modulo their number."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[bytes], list[int]]:
    """Whole texts and 0/1 labels of at most ``rows`` labelled documents, chosen by a hash of their ids.

    Labels without an id or value are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id").collect()
    found.sort(key=lambda r: (r["doc_id"], r["text"]))  # the same model whatever order the rows came in
    return [bytes(r["text"]) for r in found], [r["label"] for r in found]
