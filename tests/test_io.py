"""Round trips through CSV and JSON, and unions over partially available sources."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from listingmesh.operators.ids import assign_row_ids
from listingmesh.plans import jobs
from listingmesh.plans import normalise as N
from listingmesh.plans.availability import union_available, with_status
from listingmesh.session import fresh_output_dir
from listingmesh.sources import csv as CSV


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_scan_listing_csv_round_trip(spark, odd_dir):
    got = jobs.scan_listing_csv(spark, odd_dir)
    text = ["name", "title", "price", "location", "description", "balcony"]
    want = CSV.null_missing_tokens(assign_row_ids(jobs.s3(spark, odd_dir), "row_ord", "row_pos"), text).select(*got.columns)
    _same(got, want)


def test_missing_tokens_and_quotes(spark):
    # Values made up for the test: quotes, a quoted newline, padding, and missing-value tokens.
    rows = [(1, 'say "hi"', "NA"), (2, "two\nlines", "NaN"), (3, "  padded  ", "₹ 5 L"), (4, "", None)]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    path = fresh_output_dir(spark, "csv-test")
    CSV.write_csv(df.orderBy("k"), path)
    back = CSV.null_missing_tokens(CSV.with_file_position(CSV.read_csv(spark, path)), ["a", "b"])
    got = {r["row_pos"]: (r["a"], r["b"]) for r in back.collect()}
    assert got == {1: ('say "hi"', None), 2: ("two\nlines", None), 3: ("  padded  ", "₹ 5 L"), 4: (None, None)}


def test_landed_files_are_small_and_in_order(spark, sf001, monkeypatch):
    monkeypatch.setattr(CSV, "ROWS_PER_FILE", 20)
    got, n = jobs.scan_listing_csv(spark, sf001), jobs.s3(spark, sf001).count()
    assert len(got.inputFiles()) > 8 and got.agg(F.max("row_pos")).first()[0] == n
    names = assign_row_ids(jobs.s3(spark, sf001), "row_ord", "row_pos").select("row_pos", "name")
    _same(got.select("row_pos", "name"), CSV.null_missing_tokens(names, ["name"]))


def test_tasks_number_few_buckets_in_large_tables(spark):
    rows = spark.range(4000).withColumn("id", 3 * F.col("id"))
    got = assign_row_ids(rows, "id", "n", bounds=list(range(120, 12000, 120)))
    assert got.where("id <> 3 * (n - 1)").isEmpty() and got.count() == 4000
    assert got.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 240


def test_part_files_are_ordered_by_number(spark):
    names = ["part-00002-x.csv", "part-10001-x.csv", "part-100000-x.csv", "part-99999-x.csv"]
    files = spark.createDataFrame([(name,) for name in names], "__file string")
    ranked = files.select("__file", F.dense_rank().over(CSV._by_file()).alias("n")).collect()
    assert [r[0] for r in sorted(ranked, key=lambda r: r.n)] == [names[0], names[1], names[3], names[2]]


def test_export_normalised_csv_round_trip(spark, odd_dir):
    got = jobs.export_normalised_csv(spark, odd_dir)
    want = N.normalise_snowflake(jobs.s2(spark, odd_dir))["properties"].select(*got.columns)
    _same(got, want)
    assert got.filter(F.col("description") == "").count() == want.filter(F.col("description") == "").count()


def test_export_listings_json_round_trip(spark, odd_dir):
    _same(jobs.export_listings_json(spark, odd_dir), jobs.global_listings(spark, odd_dir))


def test_union_available_skips_a_failing_source(spark, sf001, tmp_path):
    loaders = jobs.source_loaders(spark, sf001)
    loaders["source_3"] = lambda: jobs.vertical_global_view(spark, str(tmp_path / "missing"))
    rows, status = union_available(spark, loaders, fresh_output_dir(spark, "available"))
    states = {r["source"]: r["status"] for r in status.collect()}
    assert states == {"source_2": "ok", "source_3": "failed"}
    assert rows.count() == jobs.s2(spark, sf001).count()
    assert {r["source"] for r in rows.select("source").distinct().collect()} == {"source_2"}


def test_union_available_matches_global_listings(spark, sf001):
    want = jobs.global_listings(spark, sf001)
    got = jobs.union_available_sources(spark, sf001)
    _same(got.select(*want.columns), want)
    assert [tuple(r) for r in got.select("status", "error").distinct().collect()] == [("ok", None)]


def test_a_source_without_rows_still_shows_its_status(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2)], "source string, source_key int")

    def missing():
        raise OSError("unreachable")

    loaders = {"a": lambda: rows, "empty": lambda: rows.limit(0), "gone": missing}
    got = with_status(*union_available(spark, loaders, fresh_output_dir(spark, "available")))
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("a", 1, "ok", None), ("a", 2, "ok", None), ("empty", None, "ok", None), ("gone", None, "failed", "OSError: unreachable")
    ]


def test_odd_folder_exists():
    assert os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
