"""Locations that are one typing error apart, and so probably one place.

Two texts that differ by one added, missing, replaced or swapped character become equal once at most one
character is taken out of each. So every location is listed under all texts that it becomes that way, as
hashes, and only locations with a common one are compared. Numbers must be the same, which also keeps the
numbered streets and sectors of a town from meeting each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_one(text: Column) -> Column:
    """Hashes of a text and of all texts that lack one of its characters."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.array_distinct(F.transform(
        F.concat(F.array(F.lit(0)), F.when(F.length(text) > 0, places).otherwise(F.array().cast("array<int>"))),
        lambda k: F.xxhash64(F.when(k == 0, text).otherwise(F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))),
    ))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one character is added, missing, replaced or swapped with its neighbour."""
    def swapped(k: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), k - 1), F.substring(a, k + 1, F.lit(1)), F.substring(a, k, F.lit(1)), F.substring(a, k + 2, F.length(a))) == b

    distance = F.levenshtein(a, b)
    may_be_swapped = (distance == 2) & (F.length(a) == F.length(b))
    return (distance == 1) | F.when(may_be_swapped, F.exists(F.sequence(F.lit(1), F.length(a) - 1), swapped)).otherwise(False)


def similar_locations(keys: DataFrame) -> DataFrame:
    """One row per pair of distinct ``location_key`` values that are one typing error apart, with the rows that have each.

    The digits 0 to 9 of both must be the same, in order. NULL and empty keys are ignored.
    """
    places = keys.where("location_key <> ''").groupBy(F.col("location_key").alias("location")).agg(F.count(F.lit(1)).alias("n"))
    listed = places.select("location", "n", F.regexp_replace("location", "[^0-9]+", "").alias("digits"), F.explode(_without_one(F.col("location"))).alias("form"))
    a = listed.select("digits", "form", F.col("location").alias("location_a"), F.col("n").alias("n_a"))
    b = listed.select("digits", "form", F.col("location").alias("location_b"), F.col("n").alias("n_b"))
    pairs = a.join(b, ["digits", "form"]).where("location_a < location_b").drop("digits", "form").distinct()
    return pairs.where(one_error_apart(F.col("location_a"), F.col("location_b"))).select("location_a", "location_b", "n_a", "n_b")
