"""Duplicate removal by learned weights against comparisons of all pairs."""

from __future__ import annotations

import os
import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from listingmesh.plans import jobs
from listingmesh.plans import learned_dedup as LD
from listingmesh.plans import learned_matching as LM
from listingmesh.plans import listings as L


def plain_fit(pairs: dict[tuple, int]) -> dict[tuple, float]:
    """Duplicate probability of each agreement pattern, by many plain steps of expectation-maximisation."""
    patterns, counts = np.array(list(pairs), float), np.array(list(pairs.values()), float)
    p, m, u = 0.05, np.full(patterns.shape[1], 0.8), np.full(patterns.shape[1], 0.2)
    for _ in range(20_000):
        like_m, like_u = (np.where(patterns == 1, x, 1 - x).prod(axis=1) for x in (m, u))
        g = p * like_m / (p * like_m + (1 - p) * like_u)
        p = counts @ g / counts.sum()
        m, u = (np.clip(patterns.T @ (counts * w) / (counts @ w), 1e-12, 1 - 1e-12) for w in (g, 1 - g))
    return dict(zip(pairs, g))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_comparison_of_all_pairs(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    flats = jobs.flats(spark, tables)
    raw = L.union_sources([L.without_defaults(flats[spec.name], spec) for spec in L.DEFAULT_SOURCES]).collect()
    places: dict[str, list] = {}
    for row in raw:
        location, name = ((row[c] or "").strip().lower() or None for c in ("location", "property_name"))
        if location:
            places.setdefault(location, []).append(((row.source, row.source_key), (name, *(row[c] for c in LD.COMPARED[1:]))))
    pairs: dict[tuple, int] = {}
    agreed = []
    for rows in places.values():
        for (a, x), (b, y) in combinations(rows, 2):
            pattern = tuple(int(v is not None and v == w) for v, w in zip(x, y))
            pairs[pattern] = pairs.get(pattern, 0) + 1
            agreed.append((min(a, b), pattern))
    probability = plain_fit(pairs)
    assert all(abs(g - 0.5) > 0.01 for g in probability.values())
    gone = {record for record, pattern in agreed if probability[pattern] >= 0.5}
    found = jobs.dedup_listings_learned(spark, tables)
    everything = jobs.global_listings(spark, tables)
    assert found.columns == everything.columns
    assert gone and sorted((r.source, r.source_key) for r in found.collect()) == sorted({(r.source, r.source_key) for r in raw} - gone)
    assert found.exceptAll(everything).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_conditions_with_fields_that_speak_against_duplicates(spark, seed):
    rng, fields = random.Random(seed), list("abcd")
    rows = [(rng.choice(("x", "x", "x", "y")), k, *(rng.choice((None, "1", "2", "3")) for _ in fields)) for k in range(150)]
    p, m = 0.4, np.array([0.9, 0.8, 0.2, 0.3])
    u = np.array([0.2, 0.4, 0.7, 0.6 if seed else 0.1])
    conditions = LD.duplicate_conditions(fields, p, m, u)
    assert any(differ for _, differ in conditions)
    patterns = np.array(list(product([0.0, 1.0], repeat=4)))
    matches = {tuple(row): g >= 0.5 for row, g in zip(patterns.tolist(), LM.match_posterior(patterns, p, m, u))}
    gone = {
        min(a[1], b[1]) for a, b in combinations(rows, 2)
        if a[0] == b[0] and matches[tuple(float(x is not None and x == y) for x, y in zip(a[2:], b[2:]))]
    }
    table = spark.createDataFrame(rows, f"{LM.BLOCK} string, record bigint, a string, b string, c string, d string")
    keys = table.select(LM.BLOCK, F.col("record").alias("__record"), *LM.agreement_keys({c: F.col(c) for c in fields}, F.col("record").cast("string")))
    assert {r["__record"] for r in LD.records_to_keep(keys, conditions).collect()} == {r[1] for r in rows} - gone


def test_one_location_with_most_listings(spark, sf001):
    """The hot location is made by moving two thirds of the listings there."""
    flats = {
        name: flat.withColumn("location", F.when(F.col("row_ord") % 3 > 0, F.lit(" Main Road")).otherwise(F.col("location")))
        for name, flat in jobs.flats(spark, sf001).items()
    }
    n = sum(flat.count() for flat in flats.values())
    assert 0 < LD.dedup_learned(flats).count() < n


def test_nothing_to_compare(spark, sf001):
    flats = jobs.flats(spark, sf001)
    nowhere = {name: flat.withColumn("location", F.lit(" ").cast("string")) for name, flat in flats.items()}
    assert LD.dedup_learned(nowhere).count() == sum(flat.count() for flat in flats.values())
    assert LD.dedup_learned({name: flat.limit(0) for name, flat in flats.items()}).collect() == []
