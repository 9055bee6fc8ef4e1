"""Column proposals against the known mappings, and their parts against plain Python."""

from __future__ import annotations

import random

import pytest

from listingmesh.plans import jobs

SOURCE_3 = {
    "name": "property_name", "title": "property_title", "price": "price", "location": "location", "total_area": "total_area",
    "price_per_sqft": "price_per_sqft", "description": "description", "baths": "number_of_rooms", "balcony": "number_of_balconies",
}
SOURCE_2 = {
    "property_name": "property_name", "property_title": "property_title", "price": "price", "location": "location",
    "total_area_sqft": "total_area", "price_per_sqft": "price_per_sqft", "description": "description",
    "balcony": "number_of_balconies", "city": "city", "property_type": "property_type",
}


def test_finds_the_known_mappings(spark, sf001):
    found = {(r.source_name, r.source_column): r for r in jobs.match_source_columns(spark, sf001).collect()}
    assert {c: found["listings_s3", c].shared_column for c in SOURCE_3} == SOURCE_3
    assert {c: found["listings_s2", c].shared_column for c in SOURCE_2} == SOURCE_2
    rooms = [found["listings_s2", c] for c in ("total_rooms", "bhk")]  # equal by their values: one is proposed, the other named as next best
    assert sorted([r.shared_column or "", r.next_column or ""] for r in rooms if r.shared_column is None) == [["", "number_of_rooms"]]
    assert all(r.shared_column == column for (name, column), r in found.items() if name == "api_payloads")
    assert len(found) == 12 + 9 + 11
