"""JSON record export: one object per row, every field present (NULL written as null)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, keeping NULL fields as explicit nulls; exact decimals as numbers."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON lines back with an explicit schema, so decimals are parsed exactly."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
