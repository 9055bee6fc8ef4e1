"""Learned match weights: exact pattern counts, EM recovery, and held-out accuracy."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from listingmesh.plans import jobs
from listingmesh.plans import learned_matching as LM


def _brute_force_patterns(keys_rows, fields):
    blocks = defaultdict(list)
    for r in keys_rows:
        blocks[r[LM.BLOCK]].append(tuple((r[f]["missing"], r[f]["value"]) for f in fields))
    counts = Counter()
    for members in blocks.values():
        for i in range(len(members)):
            for j in range(i + 1, len(members)):
                a, b = members[i], members[j]
                counts[frozenset(f for f, x, y in zip(fields, a, b) if not x[0] and x == y)] += 1
    return counts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pattern_counts_equal_pair_enumeration(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    fields = list(LM.FIELDS)
    keys = LM.comparison_keys(jobs.global_listings(spark, tables_dir), fields)
    exact = LM.exact_pattern_counts(LM.agreement_at_least(keys, fields), fields)
    want = _brute_force_patterns(keys.collect(), fields)
    assert {s: n for s, n in exact.items() if n} == dict(want)


def test_missing_values_never_agree(spark):
    # Made-up listings: two rows share every value but all are missing or defaults.
    rows = [
        ("Unknown", None, "Unknown", "Not Specified", Decimal(0), Decimal(0), "X Road", 0, 1),
        ("  unknown ", "No title", "", "not specified", Decimal(0), Decimal(0), "x road", 0, 2),
        ("Green Park", "t", "Pune", "Flat", Decimal(5), Decimal(7), " X ROAD", 3, 3),
    ]
    df = spark.createDataFrame(
        rows,
        "property_name string, property_title string, city string, property_type string, price decimal(24,4), "
        "total_area decimal(20,4), location string, number_of_rooms int, source_key long",
    ).withColumn("source", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("source_2"))
    fields = list(LM.FIELDS)
    exact = LM.exact_pattern_counts(LM.agreement_at_least(LM.comparison_keys(df, fields), fields), fields)
    assert exact[frozenset()] == 3
    assert sum(exact.values()) == 3


def test_em_recovers_known_parameters():
    k = 5
    p, m, u = 0.02, np.array([0.95, 0.9, 0.8, 0.7, 0.85]), np.array([0.01, 0.05, 0.2, 0.3, 0.02])
    patterns = np.array(list(product([0, 1], repeat=k)), dtype="float64")
    like_m = np.prod(np.where(patterns == 1, m, 1 - m), axis=1)
    like_u = np.prod(np.where(patterns == 1, u, 1 - u), axis=1)
    counts = 1e7 * (p * like_m + (1 - p) * like_u)
    got_p, got_m, got_u, _ = LM.fit_fellegi_sunter(patterns, counts)
    assert abs(got_p - p) < 1e-4
    assert np.abs(got_m - m).max() < 1e-3
    assert np.abs(got_u - u).max() < 1e-3


def test_em_goes_on_until_overlapping_classes_are_fitted():
    p, m, u = 0.3, np.array([0.7, 0.65, 0.6, 0.75, 0.7]), np.array([0.4, 0.35, 0.3, 0.45, 0.3])
    patterns = np.array(list(product([0, 1], repeat=5)), dtype="float64")
    like_m, like_u = (np.prod(np.where(patterns == 1, x, 1 - x), axis=1) for x in (m, u))
    got_p, got_m, got_u, _ = LM.fit_fellegi_sunter(patterns, 1e7 * (p * like_m + (1 - p) * like_u))
    assert max(abs(got_p - p), np.abs(got_m - m).max(), np.abs(got_u - u).max()) < 1e-4


@pytest.mark.parametrize("counts", ["one class", "all agree", "none agree", "one pair", "even"])
def test_fit_ends_without_two_classes(counts):
    patterns = np.array(list(product([0, 1], repeat=7)), dtype="float64")
    rates = np.array([0.01, 0.3, 0.5, 0.2, 0.05, 0.9, 0.4])
    number = {
        "one class": 1e12 * np.prod(np.where(patterns == 1, rates, 1 - rates), axis=1),
        "all agree": 1e6 * (patterns.sum(axis=1) == 7), "none agree": 1e6 * (patterns.sum(axis=1) == 0),
        "one pair": 1.0 * (np.arange(128) == 37), "even": np.full(128, 1e9),
    }[counts]
    p, m, u, _ = LM.fit_fellegi_sunter(patterns, number)
    assert not LM.has_two_classes(patterns, number, p, m, u)
    assert np.isfinite([p, *m, *u]).all()


def test_no_pairs_give_no_weights(spark, sf001):
    listings = jobs.global_listings(spark, sf001)
    assert LM.learned_match_weights(listings.limit(0)).collect() == []
    assert LM.learned_match_weights(listings.limit(1)).collect() == []


def _made_up_listings(seed: int, n: int = 400, copies: int = 60):
    """Invented listings in the shared schema with planted duplicates (same id = same listing)."""
    rng = random.Random(seed)
    words = ["green", "park", "lotus", "maple", "harbor", "silver", "river", "court", "vista", "acres", "palm", "rose"]
    cities = ["Pune", "Nagpur", "Kestrelpur"]
    locations = ["Sector 7, Amberfield", "Main Road", "Lake View Road"]
    base = []
    for i in range(n):
        base.append({
            "id": i,
            "property_name": " ".join(rng.sample(words, 3)) + f" {i}",
            "property_title": f"{rng.randint(1, 4)} BHK Flat",
            "city": rng.choice(cities),
            "property_type": rng.choice(["Flat", "House", "Villa"]),
            "price": Decimal(rng.randrange(1_000_000, 40_000_000, 1000)),
            "total_area": Decimal(rng.randrange(400, 4000)),
            "location": rng.choice(locations),
            "number_of_rooms": rng.randint(1, 5),
        })
    rows = [dict(r) for r in base]
    for r in rng.sample(base, copies):
        dup = dict(r)
        dup["property_name"] = "  " + r["property_name"].upper()
        if rng.random() < 0.5:
            dup["price"] = Decimal(0)
        if rng.random() < 0.3:
            dup["city"] = "Unknown"
        rows.append(dup)
    for key, r in enumerate(rows):
        r["source_key"] = key
        r["source"] = "source_2" if key % 2 else "source_3"
    return rows


_SCHEMA = (
    "id int, property_name string, property_title string, city string, property_type string, price decimal(24,4), "
    "total_area decimal(20,4), location string, number_of_rooms int, source_key long, source string"
)


def test_learned_weights_classify_held_out_pairs(spark):
    cols = [c.split()[0] for c in _SCHEMA.split(", ")]
    train = spark.createDataFrame([tuple(r[c] for c in cols) for r in _made_up_listings(1)], _SCHEMA)
    fields = list(LM.FIELDS)
    p, m, u, _ = LM.fit_fellegi_sunter(*LM.pattern_table(LM.agreement_at_least(LM.comparison_keys(train, fields), fields), fields))
    test_rows = _made_up_listings(2)
    keyed = LM.comparison_keys(
        spark.createDataFrame([tuple(r[c] for c in cols) for r in test_rows], _SCHEMA), fields
    ).collect()
    ids = [r["id"] for r in test_rows]
    blocks = defaultdict(list)
    for rid, k in zip(ids, keyed):
        blocks[k[LM.BLOCK]].append((rid, [not k[f]["missing"] for f in fields], [k[f] for f in fields]))
    right = wrong = true_pairs = found = 0
    for members in blocks.values():
        for i in range(len(members)):
            for j in range(i + 1, len(members)):
                (ia, _, va), (ib, _, vb) = members[i], members[j]
                pattern = np.array([[1.0 if (not x["missing"] and x == y) else 0.0 for x, y in zip(va, vb)]])
                predicted = LM.match_posterior(pattern, p, m, u)[0] > 0.5
                truth = ia == ib
                true_pairs += truth
                found += truth and predicted
                right += predicted == truth
                wrong += predicted != truth
    assert true_pairs > 0
    assert found / true_pairs >= 0.95
    assert wrong / (right + wrong) <= 0.001


def test_job_returns_one_row_per_field(spark, sf001):
    rows = jobs.learned_match_classifier(spark, sf001).collect()
    assert [r["field"] for r in rows] == list(LM.FIELDS)
    for r in rows:
        assert 0 < r["u_probability"] < 1 and 0 < r["m_probability"] < 1
        assert r["agreeing_pairs"] <= r["candidate_pairs"]
    name = next(r for r in rows if r["field"] == "property_name")
    assert name["agree_weight"] > 0


def test_sets_of_fields_are_counted_where_their_lead_arrives(spark):
    """Made-up records: the sets of a lead's fields take no shuffle of their own."""
    row = "block bigint, name bigint, price bigint, rooms bigint, __w bigint"
    profiles = spark.createDataFrame([(1, 5, 9, 2, 1), (1, 5, 9, 3, 1), (1, 5, None, 2, 2), (1, 6, 9, 2, 1), (2, 5, 9, 2, 1)], row)
    found = LM._pairs_led_by(profiles.withColumnRenamed("block", LM.BLOCK), "name", ["price", "rooms"], {"name": 1, "price": 2, "rooms": 4})
    assert {r["__set"]: int(r["__pairs"]) for r in found.collect()} == {1: 6, 3: 1, 5: 3}
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "__values" in line]
