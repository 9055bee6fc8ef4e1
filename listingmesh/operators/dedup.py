"""Duplicate removal by matching keys, written to survive hot keys.

The reference rule keeps, among rows with the same non-empty (name key, location key), only the
row with the highest record id. Rather than a window over each key (which sends a hot key to one
task), the winner of every key is found with a grouped ``max`` (partial aggregation combines a hot
key map-side), and the rows are then semi-joined on (key, winning record id). The join key contains
the unique record id, so its shuffle is balanced even when one key holds a third of all rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listingmesh.functions.text import match_key

NAME_KEY = "name_key"
LOCATION_KEY = "location_key"
_RID = "__record_id"


def add_match_keys(df: DataFrame, name_col: str = "property_name", location_col: str = "location") -> DataFrame:
    """Adds lower-cased, stripped copies of the name and location; originals are unchanged."""
    return df.withColumns(
        {NAME_KEY: match_key(F.col(name_col)), LOCATION_KEY: match_key(F.col(location_col))}
    )


def matchable(name_key: Column, location_key: Column) -> Column:
    """Rows with an empty (or NULL) key never match and always stay."""
    return (
        name_key.isNotNull() & location_key.isNotNull() & (name_key != F.lit("")) & (location_key != F.lit(""))
    )


# Decimal digits and offset that make each integer type a non-negative number (0 is kept for NULL).
_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 20}
_INTEGER_OFFSET = {"tinyint": 2**7 + 1, "smallint": 2**15 + 1, "int": 2**31 + 1, "bigint": 2**63 + 1}


def order_code(df: DataFrame, col: str) -> Column | None:
    """One decimal(38,0) that orders like a struct of integer fields, or None when none fits.

    Fields are shifted to non-negative numbers (NULL lowest, as in struct ordering) and laid side
    by side in decimal digits, so the encoding is injective and keeps the lexicographic order. A
    max over it is a hash aggregation, where a max over a struct is sort-based.
    """
    dt = df.schema[col].dataType
    if not isinstance(dt, StructType):
        return None
    types = [f.dataType.simpleString() for f in dt.fields]
    if not types or any(t not in _INTEGER_DIGITS for t in types) or sum(_INTEGER_DIGITS[t] for t in types) > 38:
        return None
    code = F.lit(0).cast("decimal(38,0)")
    for f, t in zip(dt.fields, types):
        value = F.col(f"{col}.{f.name}").cast("decimal(38,0)") + F.lit(Decimal(_INTEGER_OFFSET[t]))
        shifted = F.coalesce(value, F.lit(Decimal(0))).cast("decimal(38,0)")
        code = (code * F.lit(Decimal(10) ** _INTEGER_DIGITS[t]) + shifted).cast("decimal(38,0)")
    return code


def keep_latest_per_key(df: DataFrame, keys: list[str], rid: Column, keep: str = "last") -> DataFrame:
    """Keep only the row with the highest (``keep='last'``) or lowest record id of each key.

    Rows whose key is not matchable must be filtered out by the caller. ``rid`` must be unique.
    A record id made of integer fields is compared through an order-preserving decimal code, so
    the winners come from a hash aggregation.
    """
    agg = F.max if keep == "last" else F.min
    with_rid = df.withColumn(_RID, rid)
    code = order_code(with_rid, _RID)
    if code is not None:
        with_rid = with_rid.withColumn(_RID, code)
    winners = with_rid.groupBy(*keys).agg(agg(_RID).alias(_RID))
    return with_rid.join(winners, [*keys, _RID], "left_semi").drop(_RID)


def dedup_by_keys(
    df: DataFrame,
    rid: Column,
    name_col: str = "property_name",
    location_col: str = "location",
    keep: str = "last",
) -> DataFrame:
    """Window-equivalent dedup on matching keys; output has the input's columns."""
    cols = df.columns
    keyed = add_match_keys(df, name_col, location_col)
    ok = matchable(F.col(NAME_KEY), F.col(LOCATION_KEY))
    kept = keep_latest_per_key(keyed.filter(ok), [NAME_KEY, LOCATION_KEY], rid, keep)
    rest = keyed.filter(~ok)
    return kept.select(*cols).unionByName(rest.select(*cols))
