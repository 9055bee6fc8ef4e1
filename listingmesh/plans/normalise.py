"""Normalising flat listing files into keyed tables, and rebuilding them.

Snowflake source: a fact (``properties``) with dimensions ``cities``, ``locations`` (keyed on
location *and* city, so a name shared by two cities cannot multiply fact rows), ``property_types``
and ``rooms``. Dimension keys are dense 1..K by first appearance; NULL is a value of its own and
gets a key, so lookups match NULL to NULL.

Vertical source: ``properties``, ``location``, ``pricing`` and ``features`` fragments keyed by row
id; ``location`` is keyed by the id of the first row holding the value, so its ids have gaps.

Every table is derived from one id-numbered table, which is staged, and so are the dimensions: listings are
numbered once, and small dimensions are broadcast instead of sending the listings to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingmesh.functions.flags import parse_flag, parse_whole_number
from listingmesh.operators.ids import assign_row_ids, dense_dimension, first_row_dimension
from listingmesh.operators.lookups import lookup_key
from listingmesh.session import stage_table

ORDER_COL = "row_ord"

SNOWFLAKE_TABLES = ("cities", "locations", "property_types", "rooms", "properties")
VERTICAL_TABLES = ("location", "properties", "features", "pricing")

FACT_COLUMNS = (
    "property_id", "property_name", "property_title", "price", "total_area_sqft", "price_per_sqft",
    "property_type_id", "location_id", "room_config_id", "city_id", "location", "description", "balcony",
)
# Columns of the loaded properties table (the load keeps the location text but not city_id).
LOADED_FACT_COLUMNS = (
    "property_id", "property_name", "property_title", "price", "total_area_sqft", "price_per_sqft",
    "property_type_id", "location_id", "room_config_id", "location", "description", "balcony",
)

# Primary keys, foreign keys (child column -> parent table and key) and length-limited text
# columns of the normalised snowflake tables.
SNOWFLAKE_KEYS = {
    "cities": "city_id",
    "locations": "location_id",
    "property_types": "property_type_id",
    "rooms": "room_config_id",
    "properties": "property_id",
}
SNOWFLAKE_FOREIGN_KEYS = {
    "locations": {"city_id": ("cities", "city_id")},
    "properties": {
        "property_type_id": ("property_types", "property_type_id"),
        "location_id": ("locations", "location_id"),
        "room_config_id": ("rooms", "room_config_id"),
        "city_id": ("cities", "city_id"),
    },
}
SNOWFLAKE_LIMITED_TEXT = {
    "cities": ("city",),
    "locations": ("location",),
    "property_types": ("property_type",),
    "rooms": (),
    "properties": ("property_name", "property_title", "location"),
}

VERTICAL_KEYS = {"location": "locationid", "properties": "propertyid", "features": "featureid", "pricing": "priceid"}
VERTICAL_FOREIGN_KEYS = {
    "properties": {"locationid": ("location", "locationid")},
    "features": {"propertyid": ("properties", "propertyid")},
    "pricing": {"propertyid": ("properties", "propertyid")},
}
VERTICAL_LIMITED_TEXT = {
    "location": ("location",),
    "properties": ("name", "title"),
    "features": (),
    "pricing": (),
}

MAX_TEXT_LENGTH = 255

# The columns of the flat listings that feed length-limited text.
SNOWFLAKE_LIMITED_INPUT = ("property_name", "property_title", "location", "city", "property_type")
VERTICAL_LIMITED_INPUT = ("name", "title", "location")


def snowflake_base(flat: DataFrame) -> DataFrame:
    """The flat source-2 rows with ``property_id`` and typed bhk / balcony columns."""
    typed = flat.withColumns(
        {"bhk_int": parse_whole_number(F.col("bhk")), "balcony_bool": parse_flag(F.col("balcony"))}
    )
    return assign_row_ids(typed, ORDER_COL, "property_id")


def city_dimension(flat: DataFrame) -> DataFrame:
    return dense_dimension(flat, ["city"], ORDER_COL, "city_id")


def property_type_dimension(flat: DataFrame) -> DataFrame:
    return dense_dimension(flat, ["property_type"], ORDER_COL, "property_type_id")


def room_config_dimension(flat: DataFrame) -> DataFrame:
    typed = flat.withColumn("bhk", parse_whole_number(F.col("bhk")))
    return dense_dimension(typed, ["total_rooms", "bhk"], ORDER_COL, "room_config_id")


def location_dimension(flat: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """Locations keyed on (location, city), carrying the city's key."""
    cities = cities if cities is not None else city_dimension(flat)
    locs = dense_dimension(flat, ["location", "city"], ORDER_COL, "location_id")
    return lookup_key(locs, cities, ["city"], "city_id").select("location_id", "location", "city_id", "city")


def normalise_snowflake(flat: DataFrame) -> dict[str, DataFrame]:
    """Flat source-2 listings to cities, locations, property_types, rooms and properties."""
    cities = stage_table(city_dimension(flat), "dimensions")
    types = stage_table(property_type_dimension(flat), "dimensions")
    rooms = stage_table(room_config_dimension(flat), "dimensions")
    locations = stage_table(location_dimension(flat, cities), "dimensions")
    base = stage_table(snowflake_base(flat), "numbered_listings")
    fact = lookup_key(base, locations.select("location_id", "location", "city"), ["location", "city"], "location_id")
    fact = lookup_key(fact, types, ["property_type"], "property_type_id")
    fact = lookup_key(fact, rooms, ["total_rooms", "bhk_int"], "room_config_id", dim_on=["total_rooms", "bhk"])
    fact = lookup_key(fact, cities, ["city"], "city_id")
    properties = fact.select(
        "property_id", "property_name", "property_title", "price", "total_area_sqft", "price_per_sqft",
        "property_type_id", "location_id", "room_config_id", "city_id", "location", "description",
        F.col("balcony_bool").alias("balcony"),
    )
    return {
        "cities": cities,
        "locations": locations.select("location_id", "location", "city_id"),
        "property_types": types,
        "rooms": rooms,
        "properties": properties,
    }


def rejoin_snowflake(tables: dict[str, DataFrame]) -> DataFrame:
    """The fact joined to its four dimensions (ordinary equality on the surrogate keys)."""
    fact = tables["properties"]
    locations = tables["locations"].select("location_id", F.col("location").alias("dim_location"))
    return (
        fact.join(tables["cities"], "city_id", "left")
        .join(tables["property_types"], "property_type_id", "left")
        .join(tables["rooms"], "room_config_id", "left")
        .join(locations, "location_id", "left")
    )


def vertical_base(flat: DataFrame) -> DataFrame:
    return assign_row_ids(flat, ORDER_COL, "propertyid")


def vertical_location_dimension(flat: DataFrame, base: DataFrame | None = None) -> DataFrame:
    base = base if base is not None else vertical_base(flat)
    return first_row_dimension(base, ["location"], "propertyid", "locationid")


def normalise_vertical(flat: DataFrame) -> dict[str, DataFrame]:
    """Flat source-3 listings to location, properties, features and pricing fragments."""
    base = stage_table(vertical_base(flat), "numbered_listings")
    location = stage_table(vertical_location_dimension(flat, base), "dimensions")
    keyed = lookup_key(base, location, ["location"], "locationid", how="inner")
    properties = keyed.select("propertyid", "name", "title", "description", "locationid", "total_area")
    pricing = base.select(F.col("propertyid").alias("priceid"), "price", "price_per_sqft", "propertyid")
    features = base.select(F.col("propertyid").alias("featureid"), "baths", "balcony", "propertyid")
    return {"location": location, "properties": properties, "features": features, "pricing": pricing}


def with_source_positions(view: DataFrame, flat: DataFrame) -> DataFrame:
    """``view`` with the generated row ids in its source_key replaced by the row positions of ``flat``."""
    positions = assign_row_ids(flat.select(ORDER_COL), ORDER_COL, "source_key")
    return view.join(positions, "source_key").withColumn("source_key", F.col(ORDER_COL).cast("bigint")).select(*view.columns)


def rejoin_vertical(tables: dict[str, DataFrame]) -> DataFrame:
    """The three-way rejoin of the fragments on propertyid, with the location text."""
    return (
        tables["properties"]
        .join(tables["location"], "locationid", "inner")
        .join(tables["pricing"], "propertyid", "inner")
        .join(tables["features"], "propertyid", "inner")
        .select(
            "propertyid", "name", "title", "description", "locationid", "location", "total_area",
            "priceid", "price", "price_per_sqft", "featureid", "baths", "balcony",
        )
    )


def typed_vertical(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Target types for loading: balcony as boolean; price stays text."""
    out = dict(tables)
    out["features"] = tables["features"].withColumn("balcony", parse_flag(F.col("balcony")))
    return out


def typed_snowflake(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Target types for loading; the loaded fact drops city_id (reachable through locations)."""
    out = dict(tables)
    out["properties"] = tables["properties"].select(*LOADED_FACT_COLUMNS)
    return out
