"""Streams over landed payloads: final results equal the batch jobs, restarts add nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listingmesh.plans import jobs
from listingmesh.session import fresh_output_dir


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def isolated_output(spark):
    """Each test gets its own output root, so stream checkpoints start empty."""
    key = "spark.listingmesh.outputDir"
    before = spark.conf.get(key)
    spark.conf.set(key, fresh_output_dir(spark, "stream-test"))
    yield
    spark.conf.set(key, before)


def test_stream_ingest_equals_batch_and_restart_adds_nothing(spark, sf01, isolated_output):
    first = jobs.stream_ingest_payloads(spark, sf01)
    want = jobs.ingest_remote_payloads(spark, sf01).select(*first.columns)
    _same(first, want)
    again = jobs.stream_ingest_payloads(spark, sf01)
    _same(again, want)


def test_latest_never_takes_an_older_fetch(spark, sf01, isolated_output):
    got = jobs.stream_latest_remote_listings(spark, sf01)
    rows = jobs.ingest_remote_payloads(spark, sf01)
    keyed = rows.withColumns({"name_key": F.lower(F.trim("property_name")), "location_key": F.lower(F.trim("location"))})
    newest = keyed.groupBy("name_key", "location_key").agg(F.max("fetched_at").alias("m"))
    joined = got.join(newest, ["name_key", "location_key"])
    assert joined.filter(F.col("fetched_at") != F.col("m")).count() == 0
