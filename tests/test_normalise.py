"""Normalisation: dimensions, ids, facts and fragments against their reference SQL; checks and loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listingmesh.operators.ids import _bucket_expr, assign_row_ids, range_bounds
from listingmesh.operators.quality import ConstraintViolationError
from listingmesh.plans import jobs
from listingmesh.plans import loading as LD
from listingmesh.plans import normalise as N
from listingmesh.plans.sqlfiles import load_sql
from listingmesh.session import fresh_output_dir
from listingmesh.sources.tables import read_table

from conftest import assert_same

LISTINGS = ["listings_s2", "listings_s3"]


@pytest.mark.parametrize(
    "name",
    [
        "city_dimension", "property_type_dimension", "room_config_dimension", "location_dimension",
        "vertical_location_dimension", "assign_listing_ids", "normalise_snowflake_listings",
        "normalise_vertical_listings",
    ],
)
def test_matches_sql(spark, sf01, name):
    assert_same(getattr(jobs, name)(spark, sf01), load_sql(name), sf01, LISTINGS)


@pytest.mark.parametrize("name", ["location_dimension", "room_config_dimension", "normalise_snowflake_listings"])
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), load_sql(name), odd_dir, LISTINGS)


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(k * 7 + 3,) for k in range(2000)]
    df = spark.createDataFrame(rows, "row_ord bigint")
    a = assign_row_ids(df.repartition(1), "row_ord", "id")
    b = assign_row_ids(df.repartition(13), "row_ord", "id")
    # Force several range buckets on the second frame with explicit boundaries.
    c = assign_row_ids(df.repartition(5), "row_ord", "id", bounds=[500, 4000, 9000])
    want = sorted((r * 7 + 3, r + 1) for r in range(2000))
    for frame in (a, b, c):
        assert sorted(tuple(r) for r in frame.collect()) == want


def test_dense_and_first_row_keys(spark):
    df = spark.createDataFrame([(1, "b"), (2, "b"), (3, "a"), (4, None), (5, "a")], "row_ord bigint, v string")
    dense = {r["v"]: r["k"] for r in N.dense_dimension(df, ["v"], "row_ord", "k").collect()}
    assert dense == {"b": 1, "a": 2, None: 3}
    base = assign_row_ids(df, "row_ord", "rid")
    first = {r["v"]: r["k"] for r in N.first_row_dimension(base, ["v"], "rid", "k").collect()}
    assert first == {"b": 1, "a": 3, None: 4}


def test_shared_location_name_keeps_fact_rows(spark):
    rows = [(1, "Main Road", "X", "4.0"), (2, "Main Road", "Y", None), (3, "Main Road", "X", "4")]
    flat = spark.createDataFrame(rows, "row_ord bigint, location string, city string, bhk string").withColumns(
        {c: F.lit(None).cast(t) for c, t in [
            ("property_name", "string"), ("property_title", "string"), ("price", "decimal(20,4)"),
            ("total_area_sqft", "decimal(20,4)"), ("price_per_sqft", "decimal(20,4)"), ("description", "string"),
            ("total_rooms", "int"), ("balcony", "string"), ("property_type", "string")]}
    )
    tables = N.normalise_snowflake(flat)
    assert tables["locations"].count() == 2
    fact = tables["properties"].collect()
    assert len(fact) == 3
    assert all(r["room_config_id"] is not None for r in fact)
    assert tables["rooms"].count() == 2


def test_checks_pass_on_real_tables(spark, sf01):
    rows = jobs.check_snowflake_normalisation(spark, sf01).collect()
    assert {r["check"] for r in rows} == {"row_count", "keys_present", "keys_unique", "sample_rejoin"}
    assert all(r["passed"] for r in rows)
    assert all(r["mismatches"] == 0 for r in jobs.check_vertical_roundtrip(spark, sf01).collect())


def test_roundtrip_detects_a_lost_row(spark, sf001):
    from listingmesh.plans.checks import vertical_diff

    flat = jobs.s3(spark, sf001)
    tables = N.normalise_vertical(flat)
    tables["features"] = tables["features"].filter("propertyid <> 5")
    diff = {r["column_name"]: r["mismatches"] for r in vertical_diff(flat, tables).collect()}
    assert all(v >= 1 for v in diff.values())


def test_audit_reports_each_violation_kind(spark):
    tables = {
        "cities": spark.createDataFrame([(1, "A"), (1, "B")], "city_id bigint, city string"),
        "locations": spark.createDataFrame([(1, "L", 9), (2, "x" * 256, None)], "location_id bigint, location string, city_id bigint"),
        "property_types": spark.createDataFrame([(1, "Flat")], "property_type_id bigint, property_type string"),
        "rooms": spark.createDataFrame([(1, 2, 2)], "room_config_id bigint, total_rooms int, bhk int"),
        "properties": spark.createDataFrame(
            [(1, "n", None, 1, 1, 1, 1, "L", None, None)],
            "property_id bigint, property_name string, property_title string, property_type_id bigint, "
            "location_id bigint, room_config_id bigint, city_id bigint, location string, description string, balcony boolean",
        ),
    }
    got = sorted(tuple(r) for r in LD.audit_snowflake(tables).collect())
    assert ("cities", "city_id", "duplicate_key", 1) in got
    assert ("locations", "city_id", "orphan_key", 1) in got
    assert ("locations", "location", "too_long", 2) in got
    assert len([g for g in got if g[2] == "duplicate_key"]) == 2


def test_load_writes_nothing_when_audit_fails(spark, sf01, monkeypatch):
    target = fresh_output_dir(spark, "load-test")
    monkeypatch.setattr(LD, "split_rejected", lambda flat, limited: (flat, flat.limit(0)))
    with pytest.raises(ConstraintViolationError):
        LD.load_snowflake(spark, jobs.s2(spark, sf01), target)
    from listingmesh.session import path_exists

    assert not path_exists(spark, target)


def test_load_publishes_all_tables(spark, sf001):
    target = fresh_output_dir(spark, "load-test")
    flat = jobs.s2(spark, sf001).filter(F.char_length("property_name") <= 255)
    counts = {r["table_name"]: r["rows_loaded"] for r in LD.load_snowflake(spark, flat, target).collect()}
    assert counts["properties"] == flat.count()
    from listingmesh.sources.publish import read_published

    loaded = read_published(spark, target, "properties")
    assert loaded.columns == list(N.LOADED_FACT_COLUMNS)
    assert dict(loaded.dtypes)["balcony"] == "boolean"


@pytest.mark.parametrize("source, load, limited", [("s2", LD.load_snowflake, N.SNOWFLAKE_LIMITED_INPUT), ("s3", LD.load_vertical, N.VERTICAL_LIMITED_INPUT)])
def test_load_sets_long_texts_aside(spark, sf01, source, load, limited):
    from listingmesh.sources.publish import read_published

    flat, target = getattr(jobs, source)(spark, sf01), fresh_output_dir(spark, "load-test")
    counts = {r["table_name"]: r["rows_loaded"] for r in load(spark, flat, target).collect()}
    long_rows = {r["row_ord"]: r for r in flat.collect() if any(r[c] is not None and len(r[c]) > 255 for c in limited)}
    assert counts["rejected_listings"] == len(long_rows) > 0
    assert counts["properties"] + counts["rejected_listings"] == flat.count()
    for r in read_published(spark, target, "rejected_listings").collect():
        assert tuple(r)[:-1] == tuple(long_rows[r["row_ord"]])
        assert r["reason"].startswith("over 255 characters: ")


def test_rows_of_one_numbering_are_ranked_by_several_tasks(spark):
    rows = spark.range(0, 450_000, 1, 6).select((F.col("id") * 3 + 7).alias("place"))
    numbered = assign_row_ids(rows, "place", "n")
    assert numbered.where("place <> (n - 1) * 3 + 7").count() == 0
    bounds = range_bounds(rows, "place")
    assert len(bounds) == 4
    wanted = [(x, sum(bound <= x for bound in bounds)) for bound in bounds for x in (bound - 1, bound, bound + 1)]
    found = spark.createDataFrame(wanted, "x long, bucket int").withColumn("found", _bucket_expr(F.col("x"), bounds))
    assert found.where("found <> bucket").count() == 0


@pytest.mark.parametrize("table, normalise", [("listings_s2", N.normalise_snowflake), ("listings_s3", N.normalise_vertical)])
def test_listings_are_read_and_numbered_once_for_all_tables(spark, sf001, table, normalise):
    flat = read_table(spark, sf001, table)
    for df in normalise(flat).values():
        assert not set(flat.inputFiles()) & set(df.inputFiles())
