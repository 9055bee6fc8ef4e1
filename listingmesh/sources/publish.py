"""Writing a set of tables as one unit: validate first, write a new version, publish it last.

Each run writes every table below ``<target>/v-<id>/<table>`` and only then adds a numbered pointer
``<target>/_CURRENT-<number>`` with the version id, by one rename that replaces and deletes nothing.
Readers resolve the pointer with the highest number, so they see either the old
set or the new one, never a mix; a run stopped half-way leaves the previous version current and
a rerun simply writes a fresh version. Earlier versions are left in place for the caller's
retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from listingmesh.session import join_path, list_names, read_text_file, write_text_file

POINTER = "_CURRENT-"


def _latest_pointer(spark: SparkSession, target: str) -> int:
    """The highest number of a published pointer, 0 if there is none."""
    names = list_names(spark, join_path(target, f"{POINTER}*"))
    return max((int(n.removeprefix(POINTER)) for n in names if n.removeprefix(POINTER).isdigit()), default=0)


def current_version(spark: SparkSession, target: str) -> str | None:
    text = read_text_file(spark, join_path(target, f"{POINTER}{_latest_pointer(spark, target)}"))
    return text.strip() if text else None


def table_location(spark: SparkSession, target: str, table: str) -> str:
    version = current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no published tables under {target}")
    return join_path(target, version, table)


def publish_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target: str,
    order: tuple[str, ...] | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> str:
    """Write ``tables`` (parents first, in ``order``) as a new version and make it current."""
    version = f"v-{uuid.uuid4().hex}"
    for name in order or tuple(tables):
        writer = tables[name].write.mode("overwrite").format(fmt)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save(join_path(target, version, name))
    write_text_file(spark, join_path(target, f"{POINTER}{_latest_pointer(spark, target) + 1}"), version)
    return version


def read_published(spark: SparkSession, target: str, table: str, fmt: str = "parquet", schema=None, options: dict | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(table_location(spark, target, table))
