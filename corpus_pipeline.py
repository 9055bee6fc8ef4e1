"""A corpus made ready for training: filtered, deduplicated, decontaminated, mixed and tokenised.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one before it kept.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from listingmesh.llm.decontamination import without_benchmark_passages
from listingmesh.llm.near_duplicates import one_of_each_group
from listingmesh.llm.queries import token_digests, toxicity_labels
from listingmesh.llm.source_mixing import mix_sources
from listingmesh.llm.toxicity import without_toxic
from listingmesh.session import join_path, stage_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Toxic documents go."""
    return without_toxic(docs, toxicity_labels(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return one_of_each_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages of benchmark items are cut out of the texts."""
    return without_benchmark_passages(docs, spark.read.parquet(join_path(tables_dir, "benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are repeated or left out by chance so that large sources don't dominate, and shuffled."""
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts are written as token ids; returns each document's place, length and checksum in the files."""
    return token_digests(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("source_mixing", mix),
    ("token_files", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again before the next."""
    docs = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
