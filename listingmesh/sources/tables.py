"""Parquet table sets: one ``<name>.parquet`` file or folder per table below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingmesh.session import join_path


def table_path(base_dir: str, name: str) -> str:
    return join_path(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a table set; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))
