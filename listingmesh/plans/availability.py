"""Union of the sources that can be read in full, with a status per source.

Spark plans lazily, so an error in a source (a missing table, an unreadable file) may surface only
when a job runs. Each source is therefore written on its own to the combined result, inside its own
try, and the result is read from the sources that were written to the end. Skipping is explicit:
the status table says which sources failed and why.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from listingmesh.plans.listings import union_sources
from listingmesh.session import join_path

STATUS_SCHEMA = "source string, status string, n_rows bigint, error string"


def union_available(
    spark: SparkSession, loaders: dict[str, Callable[[], DataFrame]], target: str
) -> tuple[DataFrame | None, DataFrame]:
    """Write each source below ``target``, a new folder; return (union of the complete ones, status per source).

    A source that fails has no rows in the union, even if some were read before it failed. The
    union is None if every source fails. A source that is empty but readable is ok with 0 rows.
    """
    frames, statuses = [], []
    for name, load in loaders.items():
        path = join_path(target, name)
        try:
            rows = load()
            rows.write.parquet(path)
            frame = spark.read.schema(rows.schema).parquet(path)
            n_rows = frame.count()
        except Exception as exc:  # a failing source is reported, never silently dropped
            statuses.append((name, "failed", 0, f"{type(exc).__name__}: {(str(exc).splitlines() or [''])[0][:500]}"))
            continue
        frames.append(frame)
        statuses.append((name, "ok", n_rows, None))
    status = spark.createDataFrame(statuses, STATUS_SCHEMA)
    return (union_sources(frames) if frames else None), status


def with_status(rows: DataFrame, status: DataFrame) -> DataFrame:
    """``rows`` with their source's status and error, and one row without a listing per source that gave none."""
    named = status.select("source", "status", "error")
    silent = status.where("n_rows = 0").select("source", "status", "error")
    return rows.join(named, "source").select(*rows.columns, "status", "error").unionByName(silent, allowMissingColumns=True)
