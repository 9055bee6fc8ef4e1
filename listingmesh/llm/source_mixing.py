"""Mixing a corpus to target source weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_SOURCES = 10_000
"""Rates of at most this many sources are broadcast; more are joined by a shuffle."""

_PRECISION = 1 << 53


def _uniform(*values: Column | str) -> Column:
    """A number above 0 and below 1 that depends on the values alone."""
    return (F.pmod(F.xxhash64(*values), F.lit(_PRECISION)) + F.lit(0.5)) / F.lit(float(_PRECISION))


def _poisson_steps(rate: Column) -> Column:
    """P(count <= k) of a Poisson distribution for k = 0, 1, ... up to where the rest is negligible.

    Probabilities are carried as logarithms, so large rates don't vanish.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    begin = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))

    def add(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.log(rate / k)
        return F.struct(log.alias("log"), F.concat(so_far["steps"], F.array(F.element_at(so_far["steps"], -1) + F.exp(log))).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), begin, add, lambda x: x["steps"])


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, flatten: float = 0.5, size: float = 1.0) -> DataFrame:
    """Per source: its characters, target share of the mix, and how often to repeat its documents on average.

    ``weights`` gives the target weight of each source; sources that it doesn't name get none. If
    it is None, a source's weight is its share of all characters to the power ``flatten``: 1 keeps
    the shares, 0 makes them equal. ``size`` is the mix's length relative to the corpus. NULL is a
    source of its own. A source without any characters has no share and rate 1.
    """
    sources = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars"))
    if weights is None:
        weight = F.pow(F.col("chars").cast("double"), F.lit(float(flatten)))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    weighed = sources.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    total = weighed.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(float(total["weight"] or 1))
    rate = F.when(F.col("chars") > 0, F.lit(float(size) * (total["chars"] or 0)) * F.try_divide(share, "chars")).otherwise(1.0)
    return weighed.select("source", "chars", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, flatten: float = 0.5, size: float = 1.0, seed: int = 1
) -> DataFrame:
    """``docs`` (doc_id, text, source) with each row repeated so that sources reach their target shares, in random order.

    A row's count is drawn from the Poisson distribution whose mean is its source's rate (see
    ``repetition_rates``), by inverting it at a number hashed from the seed, doc_id and text. So
    the same input gives the same mix however it is split, and equal rows are repeated equally
    often. All columns are kept, and none added. An empty table stays empty.
    """
    rates = repetition_rates(docs, weights, flatten, size).select(F.col("source").alias("__source"), "rate")
    rates = rates.where("rate > 0").select("__source", _poisson_steps(F.col("rate")).alias("__steps"))
    if docs.select("source").distinct().limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    draw = _uniform(F.lit(seed), "doc_id", "text")
    count = F.size(F.filter("__steps", lambda step: step <= F.col("__draw")))
    drawn = docs.withColumn("__draw", draw).join(rates, F.col("source").eqNullSafe(F.col("__source"))).withColumn("__count", count)
    copies = drawn.where("__count > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__count"))))
    place = copies.withColumn("__place", F.xxhash64(F.lit(seed), "__draw", "__copy"))
    return place.repartition("__place").sortWithinPartitions("__place").select(*docs.columns)
