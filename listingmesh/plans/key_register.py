"""Dimension keys that outlive a load: known values keep their keys, new ones get the next numbers.

The register is a published set of tables, one per dimension. A load reads the current version, adds
what is new in order of first appearance and publishes the next version in one step. So a load that
is stopped leaves the register as it was, and loading the same rows again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingmesh.operators.ids import assign_row_ids
from listingmesh.operators.lookups import lookup_key
from listingmesh.plans.listings import NOT_SPECIFIED, UNKNOWN
from listingmesh.session import stage_table
from listingmesh.sources import payloads as PL
from listingmesh.sources.publish import current_version, publish_tables, read_published

# Dimension table, its key, and the columns that make a value. A location belongs to a city.
DIMENSIONS = (
    ("cities", "city_id", ("city",)),
    ("locations", "location_id", ("location", "city_id")),
    ("property_types", "property_type_id", ("property_type",)),
)


def extend_dimension(known: DataFrame | None, rows: DataFrame, key: str, value: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """``known`` (key and value) with the values of ``rows`` that it lacks, numbered on from its highest key.

    New values are numbered in the order of their first rows by ``order``, which is unique and starts with a number.
    NULL is a value. Without ``known``, numbers start at 1.
    """
    firsts = rows.groupBy(*value).agg(F.min(F.struct(*order)).alias("__first"))
    last = 0
    if known is not None:
        last = known.agg(F.max(key)).first()[0] or 0
        firsts = lookup_key(firsts, known, list(value), key).where(F.col(key).isNull()).drop(key)
    firsts = firsts.select(*value, *[F.col(f"__first.{c}").alias(f"__{c}") for c in order])
    new = assign_row_ids(firsts, f"__{order[0]}", key, then_by=tuple(f"__{c}" for c in order[1:]))
    new = new.select((F.col(key) + last).alias(key), *value)
    return new if known is None else known.select(key, *value).unionByName(new)


def register_keys(spark: SparkSession, register: str, rows: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Add the values of ``rows`` (city, location, property_type) to the register, and their keys to the rows.

    ``register`` is the folder of the published tables; the first load makes them.
    """
    started = current_version(spark, register) is not None
    tables: dict[str, DataFrame] = {}
    keyed = rows
    for table, key, value in DIMENSIONS:
        known = read_published(spark, register, table) if started else None
        tables[table] = stage_table(extend_dimension(known, keyed, key, value, order), "extended_dimensions")
        if table == "cities":
            keyed = lookup_key(keyed, tables[table], ["city"], "city_id")
    publish_tables(spark, tables, register)
    for table, key, value in DIMENSIONS:
        rows = lookup_key(rows, read_published(spark, register, table), list(value), key)
    return rows


def delivered_rows(payloads: DataFrame) -> DataFrame:
    """Delivered listings with the columns that have keys. The remote system's fillers are NULL again."""
    def said(name: str, filler: str) -> Column:
        return F.nullif(F.col(name), F.lit(filler)).alias(name)

    return PL.explode_rows(payloads, keep=("payload_id", "landed_at")).select(
        F.unix_micros("landed_at").alias("landed"), "payload_id", "position",
        said("city", UNKNOWN), said("location", UNKNOWN), said("property_type", NOT_SPECIFIED),
    )


def keys_of_deliveries(spark: SparkSession, register: str, listings: DataFrame, payloads: DataFrame) -> DataFrame:
    """Load the flat listings, then all delivered ones; per delivered listing its payload_id, position and keys."""
    register_keys(spark, register, listings.select("row_ord", "city", "location", "property_type"), ("row_ord",))
    delivered = stage_table(delivered_rows(payloads), "delivered_rows")  # every dimension reads them, so payloads are parsed once
    keyed = register_keys(spark, register, delivered, ("landed", "payload_id", "position"))
    return keyed.select("payload_id", "position", "city_id", "location_id", "property_type_id")
