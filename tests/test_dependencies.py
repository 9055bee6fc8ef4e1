"""Column dependencies against a plain Python count."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from listingmesh.plans import dependencies, jobs
from listingmesh.plans.dependencies import column_dependencies


def plain(rows: list[tuple], columns: list[str]) -> dict[tuple[str, str], int]:
    found = {}
    for given in [(i,) for i in range(len(columns))] + list(combinations(range(len(columns)), 2)):
        for dependent in set(range(len(columns))) - set(given):
            groups = defaultdict(Counter)
            for row in rows:
                groups[tuple(row[i] for i in given)][row[dependent]] += 1
            found[",".join(columns[i] for i in given), columns[dependent]] = len(rows) - sum(max(group.values()) for group in groups.values())
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_plain_count(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = jobs.column_dependencies(spark, tables).collect()
    assert Counter(r.table_name for r in found) == {"listings_s2": 792, "listings_s3": 324}
    for name, flat in (("listings_s2", jobs.s2(spark, tables)), ("listings_s3", jobs.s3(spark, tables))):
        flat = flat.drop("row_ord")
        assert {(r.determinant, r.dependent): r.n_exceptions for r in found if r.table_name == name} == plain([tuple(r) for r in flat.collect()], flat.columns)


def test_near_rules_and_empty_tables(spark):
    """Made-up places: one of four rows breaks the rule from location to city, and NULL is a value."""
    rows = [("Hill", "Pune", 1), ("Hill", "Pune", 2), ("Hill", "Agra", 3), (None, None, 4), (None, None, 5), ("hill", None, 6)]
    table = spark.createDataFrame(rows, "location string, city string, id int")
    found = {(r.determinant, r.dependent): r.n_exceptions for r in column_dependencies(table, "t").collect()}
    assert found == plain(rows, table.columns) and found["location", "city"] == 1 and found["id", "city"] == 0
    assert [r.n_exceptions for r in column_dependencies(table.limit(0), "t").collect()] == [0] * 9


def test_rows_are_dealt_out_by_column_not_by_rule(spark, monkeypatch):
    """Made-up rows in small buckets, with frequent values in some columns: 24 rules, but each row is sent four times at most."""
    sent = []
    deal_out = dependencies._deal_out
    monkeypatch.setattr(dependencies, "_deal_out", lambda *args: sent.append(deal_out(*args)) or sent[-1])
    monkeypatch.setattr(dependencies, "BUCKET_ROWS", 100)
    rows = [(i % 7 if i % 3 else None, i * i % 211, f"{i // 2}", "often" if i % 5 else f"{i % 50}") for i in range(1200)]
    table = spark.createDataFrame(rows, "a int, b int, c string, d string")
    found = {(r.determinant, r.dependent): r.n_exceptions for r in column_dependencies(table, "t").collect()}
    assert found == plain(rows, table.columns)
    assert 0 < sent[0].count() <= len(rows) * len(table.columns)
    assert sent[0].groupBy("lead", "bucket").count().agg({"count": "max"}).first()[0] < 300
