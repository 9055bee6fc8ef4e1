"""Similar locations, table differences, misread prices and stable keys against plain Python."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from listingmesh.plans import jobs
from listingmesh.plans.key_register import DIMENSIONS, keys_of_deliveries
from listingmesh.plans.similar_locations import similar_locations
from listingmesh.plans.version_diff import table_diff
from listingmesh.sources.publish import read_published


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        wrong = [i for i in range(len(a)) if a[i] != b[i]]
        return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and (a[wrong[0]], a[wrong[1]]) == (b[wrong[1]], b[wrong[0]]))
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_similar_locations_equal_all_pairs(spark):
    """Made-up places: short words over few letters, so that many are alike, with digits and characters beyond 16 bits."""
    rng = random.Random(2)
    names = ["".join(rng.choice("ab 1é🙂") for _ in range(rng.randrange(7))) for _ in range(600)] + [None, "", "sector 5", "sector 6", "sector 55", "Setcor 5", "sectro 5"]
    counts = {name: names.count(name) for name in names if name}
    found = similar_locations(spark.createDataFrame([(name, 1) for name in names], "location_key string, n int")).collect()

    def digits(text: str) -> str:
        return "".join(c for c in text if c in "0123456789")

    pairs = {tuple(sorted(pair)) for pair in combinations(counts, 2) if digits(pair[0]) == digits(pair[1]) and one_error(*pair)}
    assert sorted(tuple(row) for row in found) == sorted((a, b, counts[a], counts[b]) for a, b in pairs)
    assert ("sector 5", "sectro 5") in pairs and ("sector 5", "sector 6") not in pairs


def test_table_diff_equals_plain_comparison(spark):
    rng = random.Random(4)
    old = {k: (rng.choice((None, "", "a", "A ")), rng.choice((None, 1.5)), k) for k in range(-30_000, 30_000, 7)}
    new = {k: row for k, row in old.items() if rng.random() > 0.01}
    for k in rng.sample(sorted(new), 60):
        new[k] = (rng.choice((None, "", "a")), None, k)
    new |= {k: ("new", None, k) for k in (31_000, 99_999)}
    schema = "text string, number double, k bigint"
    found = {row.k: (row.change, row.changed_columns) for row in table_diff(*[spark.createDataFrame(list(v.values()), schema) for v in (old, new)], "k").collect()}
    expected = {k: ("removed", []) for k in old.keys() - new.keys()} | {k: ("added", []) for k in new.keys() - old.keys()}
    for k in old.keys() & new.keys():
        columns = [name for name, a, b in zip(("text", "number"), old[k], new[k]) if a != b]
        if columns:
            expected[k] = ("changed", columns)
    assert found == expected
    table = spark.createDataFrame(list(old.values()), schema)
    assert table_diff(table, table.repartition(5), "k").collect() == table_diff(table.limit(0), table.limit(0), "k").collect() == []


def test_misread_prices(spark, sf001):
    rows = {(r.source, r.source_key): r for r in jobs.misread_prices(spark, sf001).collect()}
    texts = {r.row_ord: r.price for r in jobs.s3(spark, sf001).collect()}
    expected = set()
    for r in jobs.global_listings(spark, sf001).collect():
        if min(r.price, r.total_area, r.price_per_sqft) > 0 and not Decimal("0.1") < r.price / (r.total_area * r.price_per_sqft) < 10:
            expected.add((r.source, r.source_key))
    assert expected and rows.keys() == expected
    assert all(r.price_text == (texts[key] if source == "source_3" else None) for (source, key), r in rows.items())


def delivery(day: int, payload_id: int, *listings: tuple) -> tuple:
    """A made-up payload that lands on a day of January; listings are (city, location, property type)."""
    body = json.dumps([dict(zip(("City", "location", "property_type"), values)) for values in listings])
    landed = datetime(2026, 1, 1) + timedelta(days=day)
    return payload_id, "source_2", landed, landed, body


def test_keys_never_change(spark, tmp_path):
    payload = "payload_id bigint, source string, fetched_at timestamp, landed_at timestamp, body string"
    listings = spark.createDataFrame(
        [(3, "Pune", "Main Road", None), (5, None, "Main Road", "Flat"), (4, "Pune", None, "Flat"), (9, "pune", "Main Road", "Flat")],
        "row_ord bigint, city string, location string, property_type string",
    )
    first = [
        delivery(3, 1, ("Agra", "Hill", "Barn"), ("Pune", "Main Road", "Flat")),
        delivery(2, 8, ("Unknown", "Unknown", "Not Specified"), ("Agra", "Main Road", "Barn"), ("unknown", "Hill", "Flat")),
        (7, "source_2", datetime(2026, 1, 1), datetime(2026, 1, 1), '{"error": "busy"}'),
    ]
    register = str(tmp_path / "register")

    def load(rows: list[tuple]) -> dict:
        found = keys_of_deliveries(spark, register, listings, spark.createDataFrame(rows, payload))
        return {(r.payload_id, r.position): (r.city_id, r.location_id, r.property_type_id) for r in found.collect()}

    # Loaded: Pune 1, NULL 2, pune 3; (Main Road, Pune) 1, (NULL, Pune) 2, (Main Road, NULL) 3, (Main Road, pune) 4; NULL 1, Flat 2.
    keys = load(first)
    assert keys == {(8, 1): (2, 5, 1), (8, 2): (4, 6, 3), (8, 3): (5, 7, 2), (1, 1): (4, 8, 3), (1, 2): (1, 1, 2)}
    tables = {table: sorted(map(tuple, read_published(spark, register, table).collect())) for table, _, _ in DIMENSIONS}
    assert load(first) == keys
    assert {table: sorted(map(tuple, read_published(spark, register, table).collect())) for table in tables} == tables
    later = load([*first, delivery(0, 2, ("Delhi", "Hill", "Barn"))])  # it landed first, but came too late for the first load
    assert later == keys | {(2, 1): (6, 9, 3)}


def test_keys_of_the_tables(spark, sf001):
    cities = {r.city: r.city_id for r in jobs.city_dimension(spark, sf001).collect()}
    found = jobs.stable_dimension_keys(spark, sf001).join(jobs.ingest_remote_payloads(spark, sf001), ["payload_id", "position"])
    rows = found.select("city_id", F.nullif("city", F.lit("Unknown")).alias("city")).distinct().collect()
    assert len({r.city_id for r in rows}) == len(rows) == len({r.city for r in rows})
    assert all(r.city_id == cities[r.city] if r.city in cities else r.city_id > len(cities) for r in rows)


def test_payloads_are_parsed_once_for_all_dimensions(spark, sf001):
    payloads = jobs.payloads(spark, sf001)
    assert not set(payloads.inputFiles()) & set(jobs.stable_dimension_keys(spark, sf001).inputFiles())
