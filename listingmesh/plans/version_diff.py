"""What a refresh changed in a table: two versions compared row by row, where their checksums differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingmesh.session import join_path, stage_table

KEYS_PER_RANGE = 10_000


def _checksums(version: DataFrame, key: str) -> DataFrame:
    """Number of rows and a checksum of all their values, for each range of keys."""
    row = F.xxhash64(*[part for c in version.columns for part in (F.col(c), F.col(c).isNull())])
    return version.groupBy(F.floor(F.col(key) / KEYS_PER_RANGE).alias("range")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(38,0)")).alias("checksum")
    )


def table_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` that only one version has, or whose rows differ: key, change and changed_columns.

    change is 'added', 'removed' or 'changed'; changed_columns names the columns that differ, in the table's order, and
    is empty for added and removed rows. Values compare exactly, and NULL equals NULL. ``key`` is a whole number and
    unique in each version, and both have the same columns. Key ranges whose rows are equal in number and checksum count
    as unchanged, and their rows aren't joined.
    """
    before, after = (_checksums(version, key) for version in (old, new))
    same = F.col("old.n").eqNullSafe(F.col("new.n")) & F.col("old.checksum").eqNullSafe(F.col("new.checksum"))
    ranges = before.alias("old").join(after.alias("new"), "range", "full").where(~same).select("range")
    ranges = stage_table(ranges, "changed_ranges")

    def touched(version: DataFrame, side: str) -> DataFrame:
        in_range = version.withColumn("range", F.floor(F.col(key) / KEYS_PER_RANGE)).join(ranges, "range", "left_semi").drop("range")
        return in_range.select(F.col(key), F.struct(*[c for c in version.columns if c != key]).alias(side))

    values = [c for c in old.columns if c != key]
    both = touched(old, "old").join(touched(new, "new"), key, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in values]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    found = both.select(key, change.alias("change"), differing.alias("changed_columns")).where("change is not null")
    nothing = F.array().cast("array<string>")
    return found.withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")).otherwise(nothing))


def published_diff(spark: SparkSession, target: str, table: str, old: str, new: str, key: str) -> DataFrame:
    """``table_diff`` of two published versions (see ``sources.publish``) of a table."""
    return table_diff(*[spark.read.parquet(join_path(target, version, table)) for version in (old, new)], key)
