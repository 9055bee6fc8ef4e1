"""Checks of a normalisation: counts, keys, a seeded spot check, and the lossless rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingmesh.operators.ids import assign_row_ids

from listingmesh.operators.quality import check_row, count_check, null_key_count, repeat_count, union_all
from listingmesh.plans.normalise import ORDER_COL, rejoin_snowflake, rejoin_vertical

SAMPLE_SIZE = 10
SAMPLE_SEED = 0


def sample_values(df: DataFrame, col: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Seeded sample of distinct non-NULL values, exactly min(n, distinct) rows.

    Values are ranked by a seeded hash (ties by the value), so the choice does not depend on
    partitioning; the top-n is a bounded ``TakeOrderedAndProject``.
    """
    distinct = df.select(col).filter(F.col(col).isNotNull()).distinct()
    ranked = distinct.withColumn("__h", F.xxhash64(F.lit(seed), F.col(col)))
    return ranked.orderBy("__h", col).limit(n).select(col)


def check_snowflake(flat: DataFrame, tables: dict[str, DataFrame], n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """row_count, keys_present, keys_unique and sample_rejoin, one row each."""
    fact = tables["properties"]
    row_count = fact.agg(F.count(F.lit(1)).alias("fact_rows")).crossJoin(
        flat.agg(F.count(F.lit(1)).alias("input_rows"))
    ).select(*check_row("row_count", F.abs(F.col("fact_rows") - F.col("input_rows"))))
    keys_present = count_check(
        "keys_present", fact, null_key_count(fact, ["city_id", "location_id", "property_type_id", "room_config_id"])
    )
    repeats = [
        repeat_count(tables["cities"], ["city_id"]), repeat_count(tables["cities"], ["city"]),
        repeat_count(tables["locations"], ["location_id"]), repeat_count(tables["locations"], ["location", "city_id"]),
        repeat_count(tables["property_types"], ["property_type_id"]), repeat_count(tables["property_types"], ["property_type"]),
        repeat_count(tables["rooms"], ["room_config_id"]), repeat_count(tables["rooms"], ["total_rooms", "bhk"]),
    ]
    keys_unique = union_all(repeats).agg(F.sum("v").alias("v")).select(*check_row("keys_unique", F.col("v")))

    names = F.broadcast(sample_values(flat, "property_name", n, seed).withColumnRenamed("property_name", "__name"))
    wanted = flat.join(names, flat["property_name"] == names["__name"], "left_semi").select(
        "property_name", "location", "city", "property_type", F.coalesce(F.col("price"), F.lit(0)).alias("price")
    )
    rebuilt = rejoin_snowflake(tables)
    got = rebuilt.join(names, rebuilt["property_name"] == names["__name"], "left_semi").select(
        "property_name", F.col("dim_location").alias("location"), "city", "property_type",
        F.coalesce(F.col("price"), F.lit(0)).alias("price"),
    )
    mismatches = wanted.exceptAll(got).unionByName(got.exceptAll(wanted))
    sample_rejoin = mismatches.agg(F.count(F.lit(1)).alias("v")).select(*check_row("sample_rejoin", F.col("v")))
    return union_all([row_count, keys_present, keys_unique, sample_rejoin])


VERTICAL_COLUMNS = ("name", "title", "price", "location", "total_area", "price_per_sqft", "description", "baths", "balcony")


def vertical_diff(flat: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per input column, how many rows differ between the input and the rebuild (NULL = NULL).

    Rows are matched by position: the input row of rank i against rebuilt propertyid i. A lost or
    repeated row counts as a mismatch in every column.
    """
    original = assign_row_ids(flat, ORDER_COL, "__pos").select(
        "__pos", F.lit(True).alias("__in_original"), *[F.col(c).alias(f"o_{c}") for c in VERTICAL_COLUMNS]
    )
    rebuilt = rejoin_vertical(tables).select(
        F.col("propertyid").alias("__pos"), F.lit(True).alias("__in_rebuilt"),
        *[F.col(c).alias(f"r_{c}") for c in VERTICAL_COLUMNS],
    )
    copies = F.count(F.lit(1)).over(Window.partitionBy("__pos"))
    joined = original.join(rebuilt, "__pos", "full_outer").withColumn("__copies", copies)
    broken = F.col("__in_original").isNull() | F.col("__in_rebuilt").isNull() | (F.col("__copies") > 1)
    aggs = [F.count_if(broken | ~F.col(f"o_{c}").eqNullSafe(F.col(f"r_{c}"))).alias(c) for c in VERTICAL_COLUMNS]
    pairs = ", ".join(f"'{c}', `{c}`" for c in VERTICAL_COLUMNS)
    stacked = F.expr(f"stack({len(VERTICAL_COLUMNS)}, {pairs}) as (column_name, mismatches)")
    return joined.agg(*aggs).select(stacked).withColumn("mismatches", F.col("mismatches").cast("bigint"))


def differing_examples(flat: DataFrame, tables: dict[str, DataFrame], column: str, n: int = 5) -> DataFrame:
    """Up to ``n`` differing values of one column, taken from rows that actually differ."""
    original = assign_row_ids(flat, ORDER_COL, "__pos").select("__pos", F.col(column).alias("original"))
    rebuilt = rejoin_vertical(tables).select(F.col("propertyid").alias("__pos"), F.col(column).alias("rebuilt"))
    joined = original.join(rebuilt, "__pos", "full_outer")
    return joined.filter(~F.col("original").eqNullSafe(F.col("rebuilt"))).orderBy("__pos").limit(n)
