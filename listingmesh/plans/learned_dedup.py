"""Duplicate removal by match weights learned from the listings themselves.

Two listings of one location are compared on a few fields. A two-class model fitted to all such pairs
says which combinations of equal fields make a duplicate, and of each duplicate pair the earlier
record goes. Pairs are never listed, neither for the fit (see ``learned_matching``) nor here: which
fields must be equal boils down to a few sets, and a record survives if it is the latest of its group
for each of them. So a location that holds most of the listings costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingmesh.functions.text import match_key
from listingmesh.operators.dedup import order_code
from listingmesh.plans.learned_matching import (
    BLOCK, agreement_at_least, agreement_keys, fit_fellegi_sunter, has_two_classes, match_posterior, pattern_table,
)
from listingmesh.plans.listings import DEFAULT_SOURCES, GLOBAL_TYPES, RECORD_COLUMNS, record_id, to_global, union_sources
from listingmesh.session import stage_table

COMPARED = ("property_name", "price", "total_area", "number_of_rooms", "number_of_balconies")
_RECORD = "__record"
_RAW = "__raw_"

Condition = tuple[tuple[str, ...], tuple[str, ...]]
"""Fields that must be equal, and fields that must differ, for a pair to count as duplicates."""


def duplicate_conditions(fields: Sequence[str], p: float, m: np.ndarray, u: np.ndarray) -> list[Condition]:
    """The smallest conditions under which a pair is at least as likely a duplicate as not.

    More equal fields never speak against a duplicate, except fields that duplicates share less
    often than other pairs do: those may have to differ.
    """
    k = len(fields)
    speaks_for = m >= u
    signs = sorted(product([0.0, 1.0], repeat=k), key=sum)  # 1 where a field speaks for a duplicate
    patterns = np.array([[s if f else 1 - s for s, f in zip(row, speaks_for)] for row in signs])
    found: list[frozenset[int]] = []
    for row, probability in zip(signs, match_posterior(patterns, p, m, u)):
        met = frozenset(i for i in range(k) if row[i])
        if probability >= 0.5 and not any(smaller <= met for smaller in found):
            found.append(met)
    return [tuple(tuple(fields[i] for i in sorted(met) if speaks_for[i] == side) for side in (True, False)) for met in found]


def _latest_of_all_groups(keys: DataFrame, sets: list[tuple[str, ...]]) -> DataFrame:
    """Records that no later one of their location equals in all fields of any set."""
    fields = sorted({field for fields in sets for field in fields})
    groups = keys.groupingSets([[BLOCK, *fields] for fields in sets], BLOCK, *fields).agg(F.max(_RECORD).alias(_RECORD))
    return groups.groupBy(_RECORD).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(sets)).select(_RECORD)


def _without_later_partner(keys: DataFrame, same: tuple[str, ...], differ: tuple[str, ...]) -> DataFrame:
    """Records that no later one of their location equals in all fields of ``same`` and in none of ``differ``.

    Each group of equal ``same`` keeps its latest record, then the latest that differs from that one in a
    field, and so on. A record that shares a field with the latest looks among those that don't.
    """
    def name(path: tuple[str, ...]) -> str:
        return "__".join(["latest", *path])

    group, latest = [BLOCK, *same], F.max(F.struct(_RECORD, *differ))
    groups = stage_table(keys.groupBy(*group).agg(latest.alias(name(()))), "latest_records")
    for length in range(1, len(differ) + 1):
        paths, rows = list(permutations(differ, length)), keys.join(groups, group)
        further = []
        for path in paths:
            apart = F.lit(True)
            for step, field in enumerate(path):
                apart &= F.coalesce(F.col(field) != F.col(name(path[:step]))[field], F.lit(False))
            further.append(F.max(F.when(apart, F.struct(_RECORD, *differ))).alias(name(path)))
        groups = stage_table(groups.join(rows.groupBy(*group).agg(*further), group), "latest_records")

    def has_partner(path: tuple[str, ...]) -> Column:
        found = F.col(name(path))
        answer = F.when(F.coalesce(found[_RECORD] <= F.col(_RECORD), F.lit(True)), False)
        for field in differ:
            if field not in path:
                answer = answer.when(found[field] == F.col(field), has_partner((*path, field)))
        return answer.otherwise(True)

    return keys.join(groups, group).where(~has_partner(())).select(_RECORD)


def records_to_keep(keys: DataFrame, conditions: Sequence[Condition]) -> DataFrame:
    """Of located records (block, record and comparison keys), those that are no earlier half of a duplicate pair."""
    kept = keys.select(_RECORD)
    equal = [same for same, differ in conditions if not differ]
    if equal:
        kept = _latest_of_all_groups(keys, equal)
    for same, differ in conditions:
        if differ:
            kept = kept.join(_without_later_partner(keys, same, differ), _RECORD, "left_semi")
    return kept


def dedup_learned(flats: dict[str, DataFrame]) -> DataFrame:
    """All listings in the shared schema without earlier records of duplicates within a location.

    Names are compared without case and outer spaces, and so are locations. What a source doesn't say, or says
    unreadably, equals nothing; a listing without a location is always kept. A record goes if it is a duplicate of
    any later one, even if that one goes too. If the pairs don't fall into two classes, or there are none, all stay.
    """
    raw = union_sources([
        to_global(flats[spec.name], spec, *[
            spec.raw_column(name).cast(GLOBAL_TYPES[name]).cast("string").alias(_RAW + name) for name in ("location", *COMPARED)
        ])
        for spec in DEFAULT_SOURCES
    ]).withColumn(_RECORD, record_id(F.col("source"), F.col("source_key")))
    listings = raw.withColumn(_RECORD, order_code(raw, _RECORD))
    location, name = (F.nullif(match_key(F.col(_RAW + c)), F.lit("")) for c in ("location", "property_name"))
    values = {"property_name": name, **{c: F.col(_RAW + c) for c in COMPARED[1:]}}
    keys = stage_table(
        listings.select(location.alias(BLOCK), _RECORD, *agreement_keys(values, F.col(_RECORD).cast("string"))).where(F.col(BLOCK).isNotNull()),
        "comparison_keys",
    )
    patterns, counts = pattern_table(agreement_at_least(keys, COMPARED), COMPARED)
    conditions: list[Condition] = []
    if counts.any():
        fit = fit_fellegi_sunter(patterns, counts)[:3]
        if has_two_classes(patterns, counts, *fit):
            conditions = duplicate_conditions(COMPARED, *fit)
    if not conditions:
        return listings.select(*RECORD_COLUMNS)
    removed = keys.select(_RECORD).join(records_to_keep(keys, conditions), _RECORD, "left_anti")
    return listings.join(removed, _RECORD, "left_anti").select(*RECORD_COLUMNS)
