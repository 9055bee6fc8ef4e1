"""Data-quality checks that return DataFrames (one row per check or per violation), never booleans.

Each check is an aggregate that Spark computes in one distributed pass; several checks are
unioned so a caller can act on all of them with a single job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_SCHEMA = "check string, passed boolean, violations bigint"
VIOLATION_COLUMNS = ("table_name", "column_name", "kind", "row_key")


def check_row(name: str, violations: Column) -> list[Column]:
    v = F.coalesce(violations.cast("bigint"), F.lit(0).cast("bigint"))
    return [F.lit(name).alias("check"), (v == 0).alias("passed"), v.alias("violations")]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def count_check(name: str, df: DataFrame, violations: Column) -> DataFrame:
    """One check row from an aggregate expression over ``df``."""
    return df.agg(violations.alias("v")).select(*check_row(name, F.col("v")))


def null_key_count(df: DataFrame, cols: list[str]) -> Column:
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return F.count_if(any_null)


def duplicate_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose value of ``cols`` is held by more than one row (NULL is a value)."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    return df.join(counts.drop("__n"), [df[c].eqNullSafe(counts[c]) for c in cols], "left_semi")


def repeat_count(df: DataFrame, cols: list[str]) -> DataFrame:
    """One-row frame: how many rows repeat a value of ``cols`` (rows minus distinct values)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).agg(
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("v")
    )


def audit_tables(
    tables: dict[str, DataFrame],
    keys: dict[str, str],
    foreign_keys: dict[str, dict[str, tuple[str, str]]],
    limited_text: dict[str, tuple[str, ...]],
    max_length: int = 255,
) -> DataFrame:
    """Every primary-key, foreign-key and length violation, one row per offending row.

    duplicate_key: a key held by several rows (each such row is listed); orphan_key: a non-NULL
    foreign key without a parent (NULL is allowed); too_long: text over ``max_length`` characters.
    """
    parts: list[DataFrame] = []
    for table, key in keys.items():
        df = tables[table]
        dup = duplicate_rows(df.select(key), [key])
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                                F.lit("duplicate_key").alias("kind"), F.col(key).cast("bigint").alias("row_key")))
        for fk, (parent, parent_key) in foreign_keys.get(table, {}).items():
            parents = tables[parent].select(F.col(parent_key).alias("__pk"))
            orphans = df.filter(F.col(fk).isNotNull()).join(parents, F.col(fk) == F.col("__pk"), "left_anti")
            parts.append(orphans.select(F.lit(table).alias("table_name"), F.lit(fk).alias("column_name"),
                                        F.lit("orphan_key").alias("kind"), F.col(key).cast("bigint").alias("row_key")))
        for col in limited_text.get(table, ()):
            long_rows = df.filter(F.char_length(F.col(col)) > max_length)
            parts.append(long_rows.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                          F.lit("too_long").alias("kind"), F.col(key).cast("bigint").alias("row_key")))
    return union_all(parts)


class ConstraintViolationError(RuntimeError):
    """Raised when an audit finds violations; nothing has been written."""

    def __init__(self, message: str, examples: list):
        super().__init__(message)
        self.examples = examples
