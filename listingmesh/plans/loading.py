"""Validated writes of normalised tables: check or audit first, then publish all tables together.

Nothing is written when a check or audit fails. Loads are full refreshes: each publishes a new
version of every table and swaps the current-version pointer last (see ``sources.publish``).
A load sets listings with over-long text aside in a table of their own, with the reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingmesh.operators.quality import ConstraintViolationError, audit_tables, union_all
from listingmesh.plans import checks as C
from listingmesh.plans import normalise as N
from listingmesh.session import join_path, stage_table
from listingmesh.sources.publish import publish_tables


class CheckFailedError(RuntimeError):
    """Raised when a normalisation check fails; nothing has been written."""

    def __init__(self, message: str, failed: list):
        super().__init__(message)
        self.failed = failed


def _with_staged_properties(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The properties table is both checked and written, so its keys are looked up once for both."""
    return tables | {"properties": stage_table(tables["properties"], "properties")}


def audit_snowflake(tables: dict[str, DataFrame]) -> DataFrame:
    return audit_tables(tables, N.SNOWFLAKE_KEYS, N.SNOWFLAKE_FOREIGN_KEYS, N.SNOWFLAKE_LIMITED_TEXT, N.MAX_TEXT_LENGTH)


def audit_vertical(tables: dict[str, DataFrame]) -> DataFrame:
    return audit_tables(tables, N.VERTICAL_KEYS, N.VERTICAL_FOREIGN_KEYS, N.VERTICAL_LIMITED_TEXT, N.MAX_TEXT_LENGTH)


def _raise_on_violations(audit: DataFrame, what: str) -> None:
    examples = audit.limit(20).collect()
    if examples:
        raise ConstraintViolationError(f"{what}: constraint audit failed, nothing was written: {examples[:5]}", examples)


def write_snowflake(spark: SparkSession, flat: DataFrame, target: str) -> dict[str, DataFrame]:
    """Normalise, run the four checks, and publish the five tables only if every check passes."""
    tables = _with_staged_properties(N.normalise_snowflake(flat))
    failed = [r for r in C.check_snowflake(flat, tables).collect() if not r["passed"]]
    if failed:
        raise CheckFailedError(f"normalisation checks failed, nothing was written: {failed}", failed)
    publish_tables(spark, tables, target, order=N.SNOWFLAKE_TABLES)
    return tables


def write_vertical(spark: SparkSession, flat: DataFrame, target: str) -> dict[str, DataFrame]:
    """Split, verify the rebuild is lossless, and publish the four fragments only if it is."""
    tables = _with_staged_properties(N.normalise_vertical(flat))
    diff = C.vertical_diff(flat, tables).filter(F.col("mismatches") > 0).collect()
    if diff:
        examples = {r["column_name"]: C.differing_examples(flat, tables, r["column_name"]).collect() for r in diff}
        raise CheckFailedError(f"rebuild differs from the input, nothing was written: {examples}", diff)
    publish_tables(spark, tables, target, order=N.VERTICAL_TABLES)
    return tables


REJECTED = "rejected_listings"


def split_rejected(flat: DataFrame, limited: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Listings that can be loaded, and those with too long a text, unchanged but for a ``reason``."""
    too_long = F.concat_ws(", ", *[F.when(F.char_length(c) > N.MAX_TEXT_LENGTH, F.lit(c)) for c in limited])
    reason = F.concat(F.lit(f"over {N.MAX_TEXT_LENGTH} characters: "), too_long)
    return flat.where(too_long == ""), flat.where(too_long != "").withColumn("reason", reason)


def _load(
    spark: SparkSession,
    flat: DataFrame,
    target: str,
    limited: tuple[str, ...],
    normalise: Callable[[DataFrame], dict[str, DataFrame]],
    audit: Callable[[dict[str, DataFrame]], DataFrame],
    typed: Callable[[dict[str, DataFrame]], dict[str, DataFrame]],
    order: tuple[str, ...],
) -> DataFrame:
    """Audit, then publish all tables and the rejected listings together; returns the rows written per table."""
    accepted, rejected = split_rejected(flat, limited)
    tables = _with_staged_properties(normalise(accepted))
    _raise_on_violations(audit(tables), target)
    names = (*order, REJECTED)
    version = publish_tables(spark, typed(tables) | {REJECTED: rejected}, target, order=names)
    return union_all([
        spark.read.parquet(join_path(target, version, name)).agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit(name).alias("table_name"), "rows_loaded")
        for name in names
    ])


def load_snowflake(spark: SparkSession, flat: DataFrame, target: str) -> DataFrame:
    """Full refresh of the five typed source-2 tables after the constraint audit."""
    return _load(
        spark, flat, target, N.SNOWFLAKE_LIMITED_INPUT, N.normalise_snowflake, audit_snowflake, N.typed_snowflake, N.SNOWFLAKE_TABLES
    )


def load_vertical(spark: SparkSession, flat: DataFrame, target: str) -> DataFrame:
    """Full refresh of the four typed source-3 tables after the constraint audit."""
    return _load(
        spark, flat, target, N.VERTICAL_LIMITED_INPUT, N.normalise_vertical, audit_vertical, N.typed_vertical, N.VERTICAL_TABLES
    )
