"""URL filter: hand-written host and path rules, and for the rest path templates learned from labelled URLs.

The paths of a host form a tree. A segment that has digits, or that only a small share of the host's URLs
have in its place, becomes the wildcard ``*``, so each URL ends in a template such as ``/en/articles/*``.
Branches that differ in their first segment, continue alike and have statistically
equal shares of blocked URLs are merged and judged together. A branch without labels is judged by those
of its host with the same templates below them. A template is blocked if its smoothed share of blocked
URLs among the labelled ones is high. All steps work on counts per path shape, never on lists of URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingmesh.session import stage_table

LITERAL_SHARE = 0.05
"""A segment stays literal if at least this share of its host's URLs have it in this place; else it is a wildcard."""
BLOCK_PURITY = 0.9
SAME_RATE = 1.96
"""Branches are alike if their shares lie within so many standard errors of the merged share."""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule (verdict, "host/path") that fits, else NULL.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _shape(path: Column) -> Column:
    return F.regexp_replace(path, "[0-9]+", "0")


def path_templates(urls: DataFrame) -> DataFrame:
    """Per host and path shape of ``urls`` (host, path, blocked): its template, counts and purity.

    blocked is true, false or, for URLs without a label, NULL. purity is the share of blocked URLs
    among the template's labelled ones, smoothed towards one half, so a few labels condemn nothing.
    """
    shapes = stage_table(
        urls.groupBy("host", _shape(F.col("path")).alias("shape")).agg(
            F.count("*").alias("n"), F.count_if("blocked").alias("bad"), F.count("blocked").alias("labelled")
        ).withColumn("segments", F.split("shape", "/")),
        "path_shapes",
    )
    hosts = shapes.groupBy("host").agg((F.sum("n") * LITERAL_SHARE).alias("enough"))
    places = shapes.select("host", "n", F.posexplode("segments").alias("place", "segment")).where("not contains(segment, '0')")
    often = places.groupBy("host", "place", "segment").agg(F.sum("n").alias("taken")).join(hosts, "host").where("taken >= enough")
    literals = stage_table(  # at most 20 segments for each place
        often.groupBy("host", "place").agg(F.collect_list("segment").alias("segments"))
        .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("place", "segments"))).alias("literals")),
        "path_shapes",
    )
    kept = F.transform(
        "segments", lambda segment, place: F.when(F.array_contains(F.try_element_at("literals", place), segment), segment).otherwise("*")
    )
    template = F.concat(F.lit("/"), F.array_join(F.slice(kept, F.lit(2), F.greatest(F.size("segments") - 1, F.lit(1))), "/"))
    shapes = stage_table(
        shapes.join(literals, "host", "left").withColumn("template", F.when(F.size("segments") > 1, template).otherwise("")).drop("literals", "segments"),
        "path_shapes",
    )
    return shapes.select("host", "shape", "template").join(_purities(shapes), ["host", "template"])


def _purities(shapes: DataFrame) -> DataFrame:
    """Merge alike branches; per template the merged counts and smoothed purity."""
    branches = (
        shapes.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled"))
        .withColumn("mostly_bad", F.when(F.col("labelled") > 0, 2 * F.col("bad") > F.col("labelled")))
        .withColumn("first", F.regexp_extract("template", "^/[^/]+", 0))
        .withColumn("siblings", F.regexp_replace("template", "^/[^/]+", "/|"))
    )
    branches = stage_table(branches, "path_branches")
    below = stage_table(branches.groupBy("host", "first").agg(F.sort_array(F.collect_list("siblings")).alias("below")), "path_branches")
    branches = stage_table(branches.join(below, ["host", "first"]), "path_branches")
    known = branches.where("labelled > 0")

    def merged(rows: DataFrame, *key: str, name: str) -> DataFrame:
        return stage_table(rows.groupBy(*key).agg(*[F.sum(c).alias(f"{name}_{c}") for c in ("n", "bad", "labelled")]), "path_branches")

    kind = ["host", "siblings", "mostly_bad"]
    rate = F.col("all_bad") / F.col("all_labelled")
    error = F.sqrt(rate * (1 - rate) / F.col("labelled"))
    alike = known.join(merged(known, *kind, name="all"), kind).where(F.abs(F.col("bad") / F.col("labelled") - rate) <= SAME_RATE * error)
    alike = stage_table(alike.select("host", "template", *kind[1:], "n", "bad", "labelled"), "path_branches")
    together = alike.select("host", "template", *kind[1:]).join(merged(alike, *kind, name="all"), kind).drop(*kind[1:])
    structures = merged(known, "host", "siblings", "below", name="like")
    n, bad, labelled = (
        F.when(F.col("labelled") == 0, F.coalesce(f"like_{c}", F.lit(0)) + F.col(c)).otherwise(F.coalesce(f"all_{c}", c)) for c in ("n", "bad", "labelled")
    )
    found = branches.join(together, ["host", "template"], "left").join(structures, ["host", "siblings", "below"], "left")
    return found.select("host", "template", n.alias("n"), bad.alias("bad"), labelled.alias("labelled"), ((bad + 1) / (labelled + 2)).alias("purity"))


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id") -> DataFrame:
    """Per row of ``urls`` (``key``, url): key, host, path, rule, verdict, template and purity.

    verdict is that of the longest rule that fits. URLs with a rule are the labelled ones; any
    other is blocked if its template's smoothed share of blocked URLs among labelled ones is at
    least 0.9, else allowed. So without labelled URLs like it, a URL is allowed. NULL and text without ``://``
    have an empty host and path and are judged like any other. Other columns are ignored.
    An empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = urls.select(key, host.alias("host"), path.alias("path")).withColumns({"rule": rule, "verdict": verdict})
    templates = stage_table(path_templates(judged.select("host", "path", (F.col("verdict") == "block").alias("blocked"))), "path_templates")
    learned = F.when(F.col("purity") >= BLOCK_PURITY, "block").otherwise("allow")
    return judged.withColumn("shape", _shape(F.col("path"))).join(templates, ["host", "shape"], "left").select(
        key, "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "template", "purity"
    )
