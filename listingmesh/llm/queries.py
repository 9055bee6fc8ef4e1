"""Each operator applied to its whole table: functions of (spark, tables_dir) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingmesh.llm.decontamination import benchmark_passages
from listingmesh.llm.embedding_duplicates import near_duplicate_vectors
from listingmesh.llm.labelled import fold
from listingmesh.llm.line_quality import line_quality
from listingmesh.llm.near_duplicates import near_duplicates
from listingmesh.llm.quality_rules import judge_documents, repeats_itself, too_short
from listingmesh.llm.repeated_lines import without_repeated_lines
from listingmesh.llm.source_mixing import mix_sources
from listingmesh.llm.token_files import read_tokens, write_tokens
from listingmesh.llm.toxicity import toxicity
from listingmesh.llm.url_templates import judge_urls
from listingmesh.llm.warc import captures, read_warc, write_warc
from listingmesh.llm.whitening import whitened_embeddings
from listingmesh.session import fresh_output_dir, join_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
POSITIVE_SCORE = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document come from which benchmark items."""
    found = benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("bigint"), lambda total, p: total + p["end"] - p["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def token_digests(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Write the token files of ``docs``, read them back, and describe each document's ids."""
    spark = docs.sparkSession
    path = fresh_output_dir(spark, "token_files")
    write_tokens(docs, path, join_path(tokenizer_dir, TOKENIZER), END_ID)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files."""
    return token_digests(_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, repeated so that small sources gain weight against large ones, in random order."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def toxicity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that toxicity is learned from: one fold of four is held out."""
    return _table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)


def _judged(scores: DataFrame, held_out: Column, *more: str) -> DataFrame:
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= POSITIVE_SCORE).cast("int").alias("predicted"), *more
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, and which of its sentences are."""
    scores = toxicity(_table(spark, tables_dir, "documents"), toxicity_labels(spark, tables_dir))
    return _judged(scores, fold("doc_id", 4) == 2, "toxic_sentences")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is, and which of its lines aren't. One fold of five is held out from learning."""
    labels = _table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return _judged(line_quality(_table(spark, tables_dir, "documents"), labels), fold("doc_id", 5) == 0, "bad_lines")


def documents_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the numbers that the first two rules look at."""
    return judge_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (too_short() | repeats_itself()).alias("base_failed"), "kept",
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by what its path's template has in common with ruled ones."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier line of the corpus."""
    return without_repeated_lines(_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near duplicates and its group."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's position along the directions in which the vectors vary most."""
    return whitened_embeddings(_table(spark, tables_dir, "embeddings"))


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all pages hold for each page."""
    path = fresh_output_dir(spark, "warc")
    write_warc(_table(spark, tables_dir, "pages"), path)
    found = captures(read_warc(spark, path))

    def field(name: str) -> Column:
        return F.regexp_extract(F.col("metadata.fields").cast("string"), rf"(?m)^{name}: (-?\d+)\r?$", 1).try_cast("bigint")

    return found.select(
        field("page_id").alias("page_id"), "response.payload_bytes", "response.payload_digest", F.col("type").alias("record_type"),
        field("revisit_of").alias("refers_to"),
    )
