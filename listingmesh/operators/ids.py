"""Gap-free row ids and first-appearance keys without sending every row to one task.

``assign_row_ids`` numbers rows 1..N by a unique ordering column. A plain ``row_number()`` over
an unpartitioned window sorts everything in one task; instead the ordering column is cut into
range buckets at fixed boundaries (approximate quantiles, computed once and then used as literal
constants so every pass agrees), rows are ranked within their bucket, and each bucket's offset is
a running sum over the small table of bucket counts, which is broadcast (its size is bounded by
the bucket cap). Ids depend only on the ordering values, never on how the input is split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000
"""A bucket is ranked by one task, so this bounds what a task reads."""

MAX_BUCKETS = 4096
_BUCKET = "__id_bucket"
_OFFSET = "__id_offset"


def _bucket_expr(value: Column, bounds: list) -> Column:
    """Index of the bucket holding ``value``: how many of the sorted bounds it reaches.

    Bounds are searched in two steps, first for the run of them that holds the value, so that the work of a row
    grows with the square root of their number.
    """
    if not bounds:
        return F.lit(0)

    def above(some: Column) -> Column:
        return F.size(F.filter(some, lambda bound: value < bound))

    length = math.isqrt(len(bounds) - 1) + 1
    runs = [bounds[i : i + length] for i in range(0, len(bounds), length)]
    run = F.lit(len(runs) - 1) - above(F.array(*[F.lit(r[0]) for r in runs]))
    held = F.get(F.array(*[F.array(*[F.lit(x) for x in r]) for r in runs]), run)
    return F.when(run < 0, F.lit(0)).otherwise(run * length + F.size(held) - above(held))


def range_bounds(df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET, max_buckets: int = MAX_BUCKETS) -> list:
    """Bucket boundaries for ``order_col``: empty when one bucket suffices.

    One aggregate job returns the row count and a quantile grid; both are bounded in size.
    """
    grid = 1024
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(order_col), [i / grid for i in range(1, grid)], 10_000).alias("q"),
    ).first()
    n = stats["n"]
    buckets = min(max_buckets, max(1, math.ceil(n / rows_per_bucket)))
    if buckets <= 1 or stats["q"] is None:
        return []
    if buckets > grid:
        fine = df.agg(
            F.percentile_approx(F.col(order_col), [i / buckets for i in range(1, buckets)], 100_000).alias("q")
        ).first()["q"]
        return sorted(set(fine))
    step = grid / buckets
    picks = [stats["q"][min(len(stats["q"]) - 1, int(round(i * step)) - 1)] for i in range(1, buckets)]
    return sorted(set(picks))


def assign_row_ids(
    df: DataFrame,
    order_col: str,
    id_col: str,
    bounds: list | None = None,
    then_by: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``id_col`` = rank of ``order_col`` (non-NULL), 1..N with no gaps. ``then_by`` orders its equal values."""
    if bounds is None:
        bounds = range_bounds(df, order_col)
    bucketed = df.withColumn(_BUCKET, _bucket_expr(F.col(order_col), bounds))
    counts = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_BUCKET, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias(_OFFSET))
    if len(bounds) >= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        bucketed = bucketed.repartition(2 * len(bounds), _BUCKET)  # else tasks get more buckets as the table grows
    rank = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(order_col, *then_by))
    ranked = bucketed.join(F.broadcast(offsets), _BUCKET).withColumn(id_col, (F.col(_OFFSET) + rank).cast("bigint"))
    return ranked.drop(_BUCKET, _OFFSET)


def first_appearance(df: DataFrame, cols: list[str], order_col: str, first_col: str = "__first") -> DataFrame:
    """Distinct values of ``cols`` (NULL is a value) with the smallest ``order_col`` of each."""
    return df.groupBy(*cols).agg(F.min(order_col).alias(first_col))


def dense_dimension(df: DataFrame, cols: list[str], order_col: str, key_col: str) -> DataFrame:
    """Dimension keyed 1..K in order of first appearance: values b, b, a give b=1, a=2."""
    firsts = first_appearance(df, cols, order_col)
    return assign_row_ids(firsts, "__first", key_col).select(key_col, *cols)


def first_row_dimension(df: DataFrame, cols: list[str], id_col: str, key_col: str) -> DataFrame:
    """Dimension keyed by the id of its first row, so with gaps: b, b, a give b=1, a=3."""
    return df.groupBy(*cols).agg(F.min(id_col).alias(key_col)).select(key_col, *cols)
