"""Reading a source's tables from its relational database in parallel by key range.

The key's bounds come from one small aggregate query pushed to the database; Spark then issues
``num_partitions`` range queries on the key (each executor reads one stride), so no single
connection streams the whole table. Rows outside the bounds still arrive (the first and last
strides are open-ended), so bounds only shape the split, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple[int, int] | None:
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int = 64,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` key ranges (one query each)."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    bounds = key_bounds(spark, url, table, key, props)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    parts = max(1, min(num_partitions, hi - lo + 1))
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=parts, properties=props)


def read_table_set(
    spark: SparkSession, url: str, keys: dict[str, str], num_partitions: int = 64, properties: dict | None = None
) -> dict[str, DataFrame]:
    """Every table of a source, each read in parallel on its key."""
    return {table: read_partitioned(spark, url, table, key, num_partitions, properties) for table, key in keys.items()}
