"""Key lookups between a table and its dimensions, with NULL matching NULL.

Join strategy is left to Spark's adaptive execution: a dimension whose measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast at run time, and a larger one is
joined by shuffle, with skewed partitions split (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, left_cols: list[str], right_cols: list[str]):
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in zip(left_cols, right_cols)])


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: list[str],
    key_col: str,
    how: str = "left",
    dim_on: list[str] | None = None,
) -> DataFrame:
    """Add ``dim[key_col]`` to ``df`` by the natural key ``on`` (NULL matches NULL)."""
    dim_on = dim_on or on
    renamed = dim.select(F.col(key_col), *[F.col(c).alias(f"__lk_{i}") for i, c in enumerate(dim_on)])
    right_cols = [f"__lk_{i}" for i in range(len(dim_on))]
    joined = df.join(renamed, _null_safe_on(df, renamed, on, right_cols), how)
    return joined.drop(*right_cols)
