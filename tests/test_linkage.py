"""Fuzzy matching against brute-force Python over the same listings: pairs, removal, clusters."""

from __future__ import annotations

import os

import numpy as np
import pytest
from listingmesh.plans import jobs

SEPARATORS = "\x1c\x1d\x1e\x1f"



def _strip(text: str) -> str:
    out = text
    while out and (out[0].isspace() or out[0] in SEPARATORS):
        out = out[1:]
    while out and (out[-1].isspace() or out[-1] in SEPARATORS):
        out = out[:-1]
    return out


def keyed_rows(spark, tables_dir):
    rows = jobs.global_listings(spark, tables_dir).select("source", "source_key", "property_name", "location").collect()
    out = []
    for r in rows:
        rank = 3 if r["source"] == "source_3" else 2
        out.append(((rank, r["source_key"]), r["source"], r["source_key"], _strip(r["property_name"]).lower(), _strip(r["location"]).lower()))
    return out


def test_match_keys_agree_with_python(spark, sf01):
    got = {(r["source"], r["source_key"]): (r["name_key"], r["location_key"]) for r in jobs.listing_match_keys(spark, sf01).collect()}
    for rid, source, skey, nk, lk in keyed_rows(spark, sf01):
        assert got[(source, skey)] == (nk, lk)
