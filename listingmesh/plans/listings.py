"""The shared listing schema and the mapping of each source onto it.

A source is described by a :class:`SourceSpec`: its name, its rank (a later source outranks an
earlier one when duplicates are resolved), and, for every global column, the raw column that feeds
it (or None when the source has no such attribute), plus the default used for NULL. The same spec
drives the view (defaults applied) and the search predicates (which act on raw values), so every
predicate is written once and a missing attribute both yields a constant and excludes the source
from searches on that field.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingmesh.functions.flags import parse_flag
from listingmesh.functions.prices import parse_price

# Global listing columns in their published order, with Spark types.
GLOBAL_COLUMNS = (
    ("property_name", "string"),
    ("property_title", "string"),
    ("property_type", "string"),
    ("price", "decimal(24,4)"),
    ("total_area", "decimal(20,4)"),
    ("city", "string"),
    ("location", "string"),
    ("price_per_sqft", "decimal(20,4)"),
    ("description", "string"),
    ("number_of_rooms", "int"),
    ("number_of_balconies", "boolean"),
    ("source", "string"),
)
GLOBAL_NAMES = tuple(name for name, _ in GLOBAL_COLUMNS)
GLOBAL_TYPES = dict(GLOBAL_COLUMNS)
RECORD_COLUMNS = GLOBAL_NAMES + ("source_key",)

UNKNOWN = "Unknown"
NOT_SPECIFIED = "Not Specified"
NO_TITLE = "No title"
NO_DESCRIPTION = "No description available"


@dataclass(frozen=True)
class SourceSpec:
    """How one flat source maps onto the global schema.

    ``raw`` maps a global column to an expression over the source's rows *before* defaults (None
    when the source lacks the attribute); ``defaults`` gives the value used for NULL (None keeps
    NULL). ``key`` is the source's record key column.
    """

    name: str
    rank: int
    key: str
    raw: dict[str, Callable[[], Column] | None]
    defaults: dict[str, object] = field(default_factory=dict)

    def raw_column(self, name: str) -> Column | None:
        make = self.raw.get(name)
        return None if make is None else make()

    def supports(self, name: str) -> bool:
        return self.raw.get(name) is not None

    def view_column(self, name: str) -> Column:
        raw = self.raw_column(name)
        default = self.defaults.get(name)
        if raw is None:
            value = F.lit(default)
        elif default is None:
            value = raw
        else:
            value = F.coalesce(raw, F.lit(default))
        return value.cast(GLOBAL_TYPES[name]).alias(name)


SOURCE_2 = SourceSpec(
    name="source_2",
    rank=2,
    key="row_ord",
    raw={
        "property_name": lambda: F.col("property_name"),
        "property_title": lambda: F.col("property_title"),
        "property_type": lambda: F.col("property_type"),
        "price": lambda: F.col("price"),
        "total_area": lambda: F.col("total_area_sqft"),
        "city": lambda: F.col("city"),
        "location": lambda: F.col("location"),
        "price_per_sqft": lambda: F.col("price_per_sqft"),
        "description": lambda: F.col("description"),
        "number_of_rooms": lambda: F.col("total_rooms"),
        "number_of_balconies": lambda: parse_flag(F.col("balcony")),
    },
    defaults={
        "property_name": UNKNOWN,
        "property_title": None,
        "property_type": NOT_SPECIFIED,
        "price": 0,
        "total_area": 0,
        "city": UNKNOWN,
        "location": UNKNOWN,
        "price_per_sqft": 0,
        "description": NO_DESCRIPTION,
        "number_of_rooms": 0,
        "number_of_balconies": False,
        "source": "source_2",
    },
)

SOURCE_3 = SourceSpec(
    name="source_3",
    rank=3,
    key="row_ord",
    raw={
        "property_name": lambda: F.col("name"),
        "property_title": lambda: F.col("title"),
        "property_type": None,
        "price": lambda: parse_price(F.col("price")),
        "total_area": lambda: F.col("total_area"),
        "city": None,
        "location": lambda: F.col("location"),
        "price_per_sqft": lambda: F.col("price_per_sqft"),
        "description": lambda: F.col("description"),
        "number_of_rooms": lambda: F.col("baths"),
        "number_of_balconies": lambda: parse_flag(F.col("balcony")),
    },
    defaults={
        "property_name": UNKNOWN,
        "property_title": NO_TITLE,
        "property_type": NOT_SPECIFIED,
        "price": 0,
        "total_area": 0,
        "city": UNKNOWN,
        "location": UNKNOWN,
        "price_per_sqft": 0,
        "description": NO_DESCRIPTION,
        "number_of_rooms": 0,
        "number_of_balconies": False,
        "source": "source_3",
    },
)

DEFAULT_SOURCES = (SOURCE_2, SOURCE_3)


def to_global(df: DataFrame, spec: SourceSpec, *more: Column) -> DataFrame:
    """Map a source's flat rows to the global schema plus ``source_key`` (and ``more`` of the flat columns)."""
    cols = [spec.view_column(name) for name in GLOBAL_NAMES[:-1]]
    cols.append(F.lit(spec.name).alias("source"))
    cols.append(F.col(spec.key).cast("bigint").alias("source_key"))
    return df.select(*cols, *more)


def without_defaults(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Like ``to_global``, but what the source doesn't say stays NULL."""
    return to_global(df, replace(spec, defaults={}))


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name, in registry order."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def global_listings(s2_flat: DataFrame, s3_flat: DataFrame) -> DataFrame:
    """Every listing of both sources in the shared schema: no filter, cap or dedup."""
    return union_sources([to_global(s2_flat, SOURCE_2), to_global(s3_flat, SOURCE_3)])


def source_rank(source: Column) -> Column:
    """Registry rank of a source name; a later source outranks an earlier one."""
    expr = F.lit(0)
    for spec in DEFAULT_SOURCES:
        expr = F.when(source == F.lit(spec.name), F.lit(spec.rank)).otherwise(expr)
    return expr


def record_id(source: Column, key: Column, *more: Column) -> Column:
    """Comparable record id: source rank, then source key (then any tie-breakers)."""
    return F.struct(source_rank(source).alias("rank"), key.alias("key"), *more)


# --- the same sources served from their normalised tables ---------------------------------


NORMALISED_SOURCE_2 = replace(
    SOURCE_2,
    key="property_id",
    raw={**SOURCE_2.raw, "number_of_balconies": lambda: F.col("balcony"), "location": lambda: F.col("dim_location")},
)
NORMALISED_SOURCE_3 = replace(SOURCE_3, key="propertyid")


def view_snowflake(tables: dict[str, DataFrame]) -> DataFrame:
    """Source 2 in the shared schema from its normalised tables: the fact left-joined to its
    dimensions (the city is two hops away, through the location)."""
    locations = tables["locations"].select(
        "location_id", F.col("location").alias("dim_location"), F.col("city_id").alias("loc_city_id")
    )
    cities = tables["cities"].select(F.col("city_id").alias("loc_city_id"), "city")
    joined = (
        tables["properties"].drop("city_id", "location")
        .join(locations, "location_id", "left")
        .join(cities, "loc_city_id", "left")
        .join(tables["property_types"], "property_type_id", "left")
        .join(tables["rooms"].select("room_config_id", "total_rooms"), "room_config_id", "left")
    )
    return to_global(joined, NORMALISED_SOURCE_2)


def view_vertical(tables: dict[str, DataFrame]) -> DataFrame:
    """Source 3 in the shared schema from its fragments (left joins; repeated children multiply)."""
    joined = (
        tables["properties"]
        .join(tables["location"], "locationid", "left")
        .join(tables["pricing"].drop("priceid"), "propertyid", "left")
        .join(tables["features"].drop("featureid"), "propertyid", "left")
    )
    return to_global(joined, NORMALISED_SOURCE_3)
