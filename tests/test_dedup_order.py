"""The decimal code that stands in for an integer record id orders exactly like the struct."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from listingmesh.operators.dedup import order_code


def _struct_key(rank, key):
    # Struct ordering: NULL below any value, field by field.
    return ((rank is not None, rank or 0), (key is not None, key or 0))


def testorder_code_matches_struct_order(spark):
    rng = random.Random(3)
    ranks = [None, -(2**31), -1, 0, 2, 3, 2**31 - 1]
    keys = [None, -(2**63), -5, 0, 1, 2**62, 2**63 - 1]
    rows = sorted({(rng.choice(ranks), rng.choice(keys)) for _ in range(200)}, key=repr)
    df = spark.createDataFrame(rows, "rank int, key bigint").withColumn("rid", F.struct("rank", "key"))
    code = order_code(df, "rid")
    assert code is not None
    got = [(r["rank"], r["key"]) for r in df.withColumn("code", code).orderBy("code").collect()]
    assert got == sorted(rows, key=lambda r: _struct_key(*r))
    assert df.withColumn("code", code).select("code").distinct().count() == len(rows)


def testorder_code_declines_wide_or_non_integer_structs(spark):
    wide = spark.range(1).select(F.struct(F.lit(1), F.col("id"), F.col("id")).alias("rid"))
    text = spark.range(1).select(F.struct(F.lit("a"), F.col("id")).alias("rid"))
    assert order_code(wide, "rid") is None
    assert order_code(text, "rid") is None
