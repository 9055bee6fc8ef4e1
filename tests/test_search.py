"""Global views and the federated search against their reference SQL, plus plan properties."""

from __future__ import annotations
from listingmesh.plans import jobs
from listingmesh.plans.sqlfiles import load_sql

from conftest import assert_same

LISTINGS = ["listings_s2", "listings_s3"]


def test_global_listings_matches_sql(spark, sf01):
    assert_same(jobs.global_listings(spark, sf01), load_sql("global_listings"), sf01, LISTINGS)


def test_flagship_matches_sql(spark, sf01):
    assert_same(jobs.flagship_search(spark, sf01), load_sql("flagship_search"), sf01, LISTINGS)


def test_flagship_on_odd_tables(spark, odd_dir):
    assert_same(jobs.flagship_search(spark, odd_dir), load_sql("flagship_search"), odd_dir, LISTINGS)


def test_views_over_normalised_tables_equal_flat_views(spark, odd_dir):
    served = jobs.normalised_global_listings(spark, odd_dir)
    flat = jobs.global_listings(spark, odd_dir)
    assert served.count() == flat.count()
    assert served.exceptAll(flat).isEmpty() and flat.exceptAll(served).isEmpty()
