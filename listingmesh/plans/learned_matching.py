"""Field weights for duplicate matching, learned from the listings themselves.

The fixed rule calls two listings duplicates when both name and location agree (two votes). This
job instead fits a Fellegi-Sunter model: every field has a probability m of agreeing on a true
duplicate pair and u of agreeing on a non-duplicate pair, and agreement on a field adds
log2(m / u) to a pair's match weight, disagreement log2((1 - m) / (1 - u)). m, u and the share of
duplicates among candidate pairs are fitted by expectation-maximisation without any labels.

Candidate pairs are all pairs of listings under the same location key (the blocking the fuzzy
matcher uses); a listing whose location is missing or a fill default belongs to no block. Fields are compared by exact agreement of their normalised values; a missing value
(NULL, empty, or the source's fill default such as ``Unknown`` or a zero price) never agrees.

No pair is ever built. EM needs only the number of candidate pairs with each agreement pattern,
and those follow exactly from group sizes: for every set T of fields, the pairs agreeing on all
of T number sum(n (n - 1) / 2) over the groups of equal (location, T values), which one
grouping-sets aggregation yields for all T at once; inclusion-exclusion over supersets turns
"agrees on at least T" into "agrees on exactly T". Listings are first collapsed into distinct
field profiles with a count, so exact copies cost one row. The result of the aggregation is one
number per field set (2^k for k fields), so the EM iterations run on a table whose size does not
grow with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from itertools import combinations, count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingmesh.functions.text import match_key
from listingmesh.plans.listings import NO_TITLE, NOT_SPECIFIED, UNKNOWN
from listingmesh.session import stage_table

BLOCK = "__block"

# Normalised text values that mean "missing": empty, and the fill defaults of the shared schema.
_TEXT_MISSING = ("", UNKNOWN.lower(), NOT_SPECIFIED.lower(), NO_TITLE.lower())


def _text_field(col: str) -> Column:
    key = match_key(F.col(col))
    return F.when(key.isNull() | key.isin(*_TEXT_MISSING), F.lit(None)).otherwise(key)


def _number_field(col: str) -> Column:
    return F.when(F.col(col).isNull() | (F.col(col) == 0), F.lit(None)).otherwise(F.col(col).cast("string"))


# Comparison fields: name -> normalised value over a listing in the shared schema (NULL = missing).
FIELDS: dict[str, Callable[[], Column]] = {
    "property_name": lambda: _text_field("property_name"),
    "property_title": lambda: _text_field("property_title"),
    "city": lambda: _text_field("city"),
    "property_type": lambda: _text_field("property_type"),
    "price": lambda: _number_field("price"),
    "total_area": lambda: _number_field("total_area"),
    "number_of_rooms": lambda: _number_field("number_of_rooms"),
}

TOLERANCE = 1e-10
RANDOM_STARTS = 5
LEAST_GAIN = 20.0
"""Log-likelihood that a second class must gain over all pairs to count as one."""
_EPS = 1e-12


def agreement_keys(values: Mapping[str, Column], record: Column) -> list[Column]:
    """One comparison key per value, which must be text; a missing (NULL) value becomes a key no other row has."""
    return [
        F.when(value.isNull(), F.struct(F.lit(True).alias("missing"), record.alias("value")))
        .otherwise(F.struct(F.lit(False).alias("missing"), value.alias("value"))).alias(name)
        for name, value in values.items()
    ]


def comparison_keys(listings: DataFrame, fields: Sequence[str] = tuple(FIELDS)) -> DataFrame:
    """Block key plus one comparison key per field; a missing value becomes a key no other row has."""
    block = match_key(F.col("location"))
    record = F.concat_ws(":", F.col("source"), F.col("source_key").cast("string"))
    located = block.isNotNull() & ~block.isin(*_TEXT_MISSING)
    return listings.filter(located).select(block.alias(BLOCK), *agreement_keys({name: FIELDS[name]() for name in fields}, record))


def _pairs_led_by(profiles: DataFrame, lead: str, others: Sequence[str], bits: Mapping[str, int]) -> DataFrame:
    """Pairs (__set, __pairs) that agree on ``lead`` and at least on each set of ``others``.

    Rows with the same block and lead meet in one task, which counts all of these sets without another
    shuffle. A row that shares its lead with no other agrees with none on more fields either.
    """
    group = [BLOCK, lead]
    combined = profiles.where(F.col(lead).isNotNull()).groupBy(*group, *others).agg(F.sum("__w").alias("__w"))
    shared = F.sum("__w").over(Window.partitionBy(*group))
    rows = combined.withColumn("__shared", shared).where("__shared > 1").select(
        *group, *others, "__w", F.lit(bits[lead]).alias("__set"), F.lit(0).cast("bigint").alias("__values")
    )
    for field in others:
        without = F.struct(F.col("__set"), F.col("__values"))
        agreeing = F.struct((F.col("__set") + bits[field]).alias("__set"), F.xxhash64("__values", field).alias("__values"))
        both = F.when(F.col(field).isNull(), F.array(without)).otherwise(F.array(without, agreeing))
        rows = rows.select(*[c for c in rows.columns if c not in ("__set", "__values", field)], F.inline(both))
    return _pair_counts(rows.groupBy(*group, "__set", "__values").agg(F.sum("__w").alias("__n")))


def _pair_counts(groups: DataFrame) -> DataFrame:
    # Exact integer pair counts: n (n - 1) / 2 overflows a long for a block of a few billion rows.
    n = F.col("__n").cast("decimal(38,0)")
    return groups.where("__n > 1").groupBy("__set").agg(F.sum((n * (n - 1) / 2).cast("decimal(38,0)")).alias("__pairs"))


def agreement_at_least(keys: DataFrame, fields: Sequence[str]) -> dict[frozenset[str], int]:
    """For every set T of fields: candidate pairs (same block) agreeing on at least all of T.

    Values are compared by 64-bit hashes. Each set is counted with its field of most values as the lead.
    """
    codes = [F.when(~F.col(f)["missing"], F.xxhash64(F.col(f)["value"])).alias(f) for f in fields]
    profiles = stage_table(
        keys.select(F.xxhash64(BLOCK).alias(BLOCK), *codes).groupBy(BLOCK, *fields).agg(F.count(F.lit(1)).alias("__w")), "field_profiles"
    )
    distinct = profiles.agg(*[F.approx_count_distinct(f).alias(f) for f in fields]).first() if fields else {}
    leads = sorted(fields, key=lambda f: -distinct[f])
    bits = {f: 1 << i for i, f in enumerate(fields)}
    counts = [_pair_counts(profiles.groupBy(BLOCK).agg(F.sum("__w").alias("__n")).withColumn("__set", F.lit(0)))]
    counts += [_pairs_led_by(profiles, lead, leads[i + 1 :], bits) for i, lead in enumerate(leads)]
    out = {frozenset(s): 0 for r in range(len(fields) + 1) for s in combinations(fields, r)}
    for row in reduce(DataFrame.unionByName, counts).collect():
        out[frozenset(f for f in fields if row["__set"] & bits[f])] = int(row["__pairs"])
    return out


def exact_pattern_counts(at_least: dict[frozenset[str], int], fields: Sequence[str]) -> dict[frozenset[str], int]:
    """Pairs agreeing on exactly S (and on no other field), by inclusion-exclusion over supersets."""
    exact = {}
    for s in at_least:
        total = 0
        for t, n in at_least.items():
            if s <= t:
                total += n if (len(t) - len(s)) % 2 == 0 else -n
        exact[s] = total
    return exact


def _pattern_logs(patterns: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Log-probability of each agreement pattern if fields agree independently at the given rates."""
    return patterns @ np.log(rates) + (1 - patterns) @ np.log1p(-rates)


def _em_step(patterns: np.ndarray, shares: np.ndarray, rates: np.ndarray) -> tuple[np.ndarray, float]:
    """New rates (match share, m, u) and the log-likelihood a pair of those given."""
    k = patterns.shape[1]
    log_m = _pattern_logs(patterns, rates[1 : k + 1]) + np.log(rates[0])
    log_u = _pattern_logs(patterns, rates[k + 1 :]) + np.log1p(-rates[0])
    both = np.logaddexp(log_m, log_u)
    matched = shares * np.exp(log_m - both)
    p, unmatched = matched.sum(), shares - matched
    new = np.concatenate([[p], patterns.T @ matched / max(p, _EPS), patterns.T @ unmatched / max(1 - p, _EPS)])
    return np.clip(new, _EPS, 1 - _EPS), float(shares @ both)


def _climb(patterns: np.ndarray, shares: np.ndarray, rates: np.ndarray, tolerance: float) -> tuple[float, np.ndarray, int]:
    """Expectation-maximisation with extrapolated steps, until nothing moves or the likelihood no longer rises."""
    def odds(x: np.ndarray) -> np.ndarray:
        return np.log(x) - np.log1p(-x)

    best = -np.inf
    for iteration in count(1):
        once, height = _em_step(patterns, shares, rates)
        twice, _ = _em_step(patterns, shares, once)
        if np.abs(once - rates).max() < tolerance or height - best <= 1e-15 * abs(height):
            return height, once, iteration
        best = height
        step, bend = odds(once) - odds(rates), odds(twice) - 2 * odds(once) + odds(rates)
        length = max(1.0, np.sqrt((step @ step) / max(bend @ bend, 1e-300)))
        ahead = np.clip(odds(rates) + 2 * length * step + length**2 * bend, odds(_EPS), -odds(_EPS))
        ahead, _ = _em_step(patterns, shares, 1 / (1 + np.exp(-ahead)))
        rates = ahead if _em_step(patterns, shares, ahead)[1] >= _em_step(patterns, shares, twice)[1] else twice


def fit_fellegi_sunter(patterns: np.ndarray, counts: np.ndarray, tolerance: float = TOLERANCE) -> tuple[float, np.ndarray, np.ndarray, int]:
    """Maximum-likelihood fit of the two-class Fellegi-Sunter model to agreement-pattern counts.

    ``patterns`` is (P, k) of 0/1, ``counts`` the number of pairs with each pattern. Returns the
    match share p, m and u per field, and the iterations used. Matches are the class that agrees more
    often on the first field. The best of several starts is taken: the usual one (u at each field's
    agreement rate, m at 0.9, p at 0.01) and some random ones.
    """
    shares = counts.astype("float64") / max(counts.sum(), 1)
    if not counts.any():
        raise ValueError("no candidate pairs to learn from")
    k, rng = patterns.shape[1], np.random.default_rng(0)
    starts = [np.concatenate([[0.01], np.full(k, 0.9), np.clip(patterns.T @ shares, _EPS, 1 - _EPS)])]
    starts += [rng.uniform(0.05, 0.95, 2 * k + 1) for _ in range(RANDOM_STARTS)]
    _, rates, iterations = max((_climb(patterns, shares, start, tolerance) for start in starts), key=lambda found: found[0])
    p, m, u = float(rates[0]), rates[1 : k + 1], rates[k + 1 :]
    return (p, m, u, iterations) if m[0] >= u[0] else (1 - p, u, m, iterations)


def has_two_classes(patterns: np.ndarray, counts: np.ndarray, p: float, m: np.ndarray, u: np.ndarray) -> bool:
    """Whether a fit explains the counts better than one class whose fields agree independently.

    If not, p, m and u are one of many equally good answers and say nothing about duplicates.
    """
    rate = np.clip(patterns.T @ counts / max(counts.sum(), 1), _EPS, 1 - _EPS)
    two = np.logaddexp(_pattern_logs(patterns, m) + np.log(p), _pattern_logs(patterns, u) + np.log1p(-p))
    return bool(counts @ (two - _pattern_logs(patterns, rate)) > LEAST_GAIN)


def match_posterior(patterns: np.ndarray, p: float, m: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Probability that a pair with each agreement pattern is a duplicate."""
    against = _pattern_logs(patterns, u) + np.log1p(-p) - _pattern_logs(patterns, m) - np.log(p)
    return 1.0 / (1.0 + np.exp(np.clip(against, -700, 700)))


def pattern_table(at_least: dict[frozenset[str], int], fields: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Agreement patterns as rows of 0/1, and the number of pairs with exactly each."""
    exact = exact_pattern_counts(at_least, fields)
    return np.array([[f in s for f in fields] for s in exact], dtype="float64"), np.array(list(exact.values()), dtype="float64")


WEIGHTS_SCHEMA = (
    "field string, m_probability double, u_probability double, agree_weight double, disagree_weight double, "
    "agreeing_pairs decimal(38,0), candidate_pairs decimal(38,0), match_share double, iterations int, has_two_classes boolean"
)


def learned_match_weights(listings: DataFrame, fields: Sequence[str] = tuple(FIELDS)) -> DataFrame:
    """One row per comparison field with its learned m, u and log2 agreement weights.

    A pair's match weight is the sum over fields of agree_weight (field agrees) or
    disagree_weight (it does not); pairs whose weight exceeds log2((1 - p) / p), p the learned
    match share, are more likely duplicates than not. has_two_classes is false if the pairs look like one
    class, so that the weights mean nothing. Without pairs there are no rows.
    """
    spark, fields = listings.sparkSession, list(fields)
    at_least = agreement_at_least(comparison_keys(listings, fields), fields)
    candidates = at_least[frozenset()]
    if not candidates:
        return spark.createDataFrame([], WEIGHTS_SCHEMA)
    table = pattern_table(at_least, fields)
    p, m, u, iterations = fit_fellegi_sunter(*table)
    two = has_two_classes(*table, p, m, u)
    rows = [
        (
            f, float(m[i]), float(u[i]), float(np.log2(m[i] / u[i])), float(np.log2((1 - m[i]) / (1 - u[i]))),
            Decimal(at_least[frozenset([f])]), Decimal(candidates), float(p), int(iterations), two,
        )
        for i, f in enumerate(fields)
    ]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)
