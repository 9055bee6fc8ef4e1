"""Profiles and audits against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from listingmesh.plans import jobs, profiles


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def _rows(spark, tables: str, name: str) -> list[dict]:
    return [r.asDict() for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()]


def test_null_profile_counts_every_column(spark, tables):
    want = set()
    for name in ("listings_s2", "listings_s3"):
        rows = _rows(spark, tables, name)
        want |= {(name, c, len(rows), sum(r[c] is None for r in rows)) for c in rows[0]}
    assert {tuple(r) for r in jobs.null_profile(spark, tables).collect()} == want


def test_name_variant_groups_list_all_spellings(spark, tables):
    names = [r["property_name"] for r in _rows(spark, tables, "listings_s2")] + [r["name"] for r in _rows(spark, tables, "listings_s3")]
    groups = defaultdict(Counter)
    for name in names:
        if name is not None and name.strip():
            groups[name.strip().lower()][name] += 1
    want = {key: (len(g), set(g), sum(g.values())) for key, g in groups.items() if len(g) > 1}
    got = jobs.name_variant_groups(spark, tables).collect()
    assert {r[0]: (r.n_spellings, set(r.spellings), r.n_rows) for r in got} == want
    assert len(got) == len(want)


def test_invalid_search_forms_name_each_problem(spark, tables):
    def problems(form: dict) -> list[str]:
        texts = [form[c] for c in ("property_name", "city", "location", "property_type") if form[c]]

        def crossed(low: str, high: str) -> bool:
            return form[low] is not None and form[high] is not None and form[low] > form[high]

        found = {
            "price_bounds_crossed": crossed("min_price", "max_price"),
            "area_bounds_crossed": crossed("min_area", "max_area"),
            "wildcard_text": any("%" in t or "_" in t for t in texts),
            "quote_or_backslash": any("'" in t or "\\" in t for t in texts),
            "padded_text": any(t != t.strip() for t in texts),
        }
        return sorted(name for name, is_so in found.items() if is_so)

    want = Counter((f["request_id"], tuple(problems(f))) for f in _rows(spark, tables, "search_forms") if problems(f))
    got = Counter((r.request_id, tuple(r.problems)) for r in jobs.invalid_search_forms(spark, tables).collect())
    assert got == want


def test_table_row_counts_match_the_distinct_values(spark, sf001):
    rows2, rows3 = _rows(spark, sf001, "listings_s2"), _rows(spark, sf001, "listings_s3")
    got = {r.table_name: r.n_rows for r in jobs.table_row_counts(spark, sf001).collect()}
    assert got["listings_s2"] == got["source_2.properties"] == len(rows2)
    assert got["listings_s3"] == got["source_3.properties"] == len(rows3)
    assert got["source_2.cities"] == len({r["city"] for r in rows2})


def test_catalog_missing_columns_looks_in_the_right_schema_and_database(spark):
    """A catalog made up for the test."""
    catalog = spark.createDataFrame(
        [("db1", "public", "t", "a"), ("db1", "staging", "t", "b"), ("db2", "public", "t", "c")],
        "table_catalog string, table_schema string, table_name string, column_name string",
    )
    missing = profiles.catalog_missing_columns(spark, catalog, {"db1": {"t": ("a", "b", "c")}})
    assert sorted(tuple(r) for r in missing.collect()) == [("db1", "t", "b"), ("db1", "t", "c")]


def test_sample_listing_names_is_a_repeatable_sample_of_distinct_names(spark, sf001):
    names = {r["property_name"] for r in _rows(spark, sf001, "listings_s2")} - {None}
    got = [r[0] for r in jobs.sample_listing_names(spark, sf001, n=7, seed=1).collect()]
    assert len(set(got)) == len(got) == 7 and set(got) <= names
    assert got == [r[0] for r in jobs.sample_listing_names(spark, sf001, n=7, seed=1).collect()]
    assert got != [r[0] for r in jobs.sample_listing_names(spark, sf001, n=7, seed=2).collect()]
    assert jobs.sample_listing_names(spark, sf001, n=len(names) + 5).count() == len(names)


def test_approximate_figures_by_city_are_close_to_the_exact_ones(spark, sf001):
    locations, prices = defaultdict(set), defaultdict(list)
    for r in jobs.global_listings(spark, sf001).collect():
        locations[r.city].add(r.location)
        if r.price is not None and r.price > 0:
            prices[r.city].append(float(r.price))
    distinct = {r.city: r.approx_locations for r in jobs.approx_distinct_locations_by_city(spark, sf001).collect()}
    assert distinct.keys() == locations.keys()
    assert all(abs(distinct[c] - len(found - {None})) <= 1 + 0.05 * len(found) for c, found in locations.items())
    quantiles = {r.city: r for r in jobs.approx_price_quantiles_by_city(spark, sf001).collect()}
    assert {c: r.n_rows for c, r in quantiles.items()} == {c: len(p) for c, p in prices.items()}
    for city, row in quantiles.items():
        for share, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)):
            below, up_to = (sum(test(p) for p in prices[city]) for test in (lambda p: p < value, lambda p: p <= value))
            assert below - 1 <= share * len(prices[city]) <= up_to + 1


def test_listing_report_rows_show_missing_values_as_not_available(spark):
    """Listings made up for the test."""
    listings = spark.createDataFrame(
        [("s", 1, None, "", "Oslo", "x" * 101, 0, False), ("s", 2, "Flat", "House", None, None, 3, True)],
        "source string, source_key int, property_title string, property_type string, city string, description string, "
        "number_of_rooms int, number_of_balconies boolean",
    )
    got = [tuple(r)[2:] for r in profiles.listing_report_rows(listings).orderBy("source_key").collect()]
    assert got[0] == ("N/A", "N/A", "Oslo", "x" * 101, "N/A", "N/A", True)
    assert got[1][:-1] == ("Flat", "House", "N/A", "N/A", "3", "true") and not got[1][-1]
