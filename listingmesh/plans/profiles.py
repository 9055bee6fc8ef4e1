"""Profiles and audits over the flat listing tables and the global listings.

Every job here is one or two grouped aggregates: Spark combines map-side, so a hot value (one
location holding a large share of rows) costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingmesh.functions.flags import parse_flag
from listingmesh.functions.prices import parse_price
from listingmesh.functions.text import has_edge_space, match_key
from listingmesh.operators.dedup import LOCATION_KEY, NAME_KEY, add_match_keys, matchable
from listingmesh.operators.quality import union_all
from listingmesh.plans.listings import record_id


def _stack(pairs: list[tuple[str, Column]], names: tuple[str, str]) -> Column:
    body = ", ".join(f"'{label}', `{alias}`" for label, alias in pairs)
    return F.expr(f"stack({len(pairs)}, {body}) as ({names[0]}, {names[1]})")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULLs per column of each table, in one aggregate pass per table."""
    parts = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__total")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
        summary = df.agg(*aggs)
        stacked = _stack([(c, f"__n{i}") for i, c in enumerate(df.columns)], ("column_name", "null_rows"))
        parts.append(summary.select(F.lit(table).alias("table_name"), stacked, F.col("__total").alias("total_rows")))
    return union_all(parts).select(
        "table_name", "column_name", F.col("total_rows").cast("bigint"), F.col("null_rows").cast("bigint")
    )


def balcony_form_audit(tables: dict[str, DataFrame], col: str = "balcony") -> DataFrame:
    """Every raw flag spelling (NULL included) per table, how it loads, and how often it occurs."""
    parts = [
        df.groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("table_name"), "raw_value", parse_flag(F.col("raw_value")).alias("loads_as"),
            F.col("n_rows").cast("bigint"),
        )
        for table, df in tables.items()
    ]
    return union_all(parts)


def price_texts(flat: DataFrame, text_col: str = "price") -> DataFrame:
    """row_ord, price_text, price and price_invalid for every row."""
    parsed = parse_price(F.col(text_col))
    return flat.select(
        "row_ord", F.col(text_col).alias("price_text"), parsed.alias("price"),
        (F.col(text_col).isNotNull() & parsed.isNull()).alias("price_invalid"),
    )


def price_parse_failures(flat: DataFrame, text_col: str = "price") -> DataFrame:
    """Unreadable price texts with their row counts, most frequent first."""
    return (
        price_texts(flat, text_col).filter("price_invalid").groupBy("price_text")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).orderBy(F.desc("n_rows"), "price_text")
    )


def text_price_range(flat: DataFrame, lo=None, hi=None, text_col: str = "price") -> DataFrame:
    """Rows whose price (unreadable as 0) lies in the inclusive bounds."""
    value = F.coalesce(parse_price(F.col(text_col)), F.lit(0).cast("decimal(24,4)"))
    out = flat.select("row_ord", F.col(text_col).alias("price_text"), value.alias("price_value"))
    if lo is not None:
        out = out.filter(F.col("price_value") >= F.lit(lo))
    if hi is not None:
        out = out.filter(F.col("price_value") <= F.lit(hi))
    return out


def long_text_values(tables: dict[str, tuple[DataFrame, tuple[str, ...]]], limit: int = 255) -> DataFrame:
    """(table, row_ord, column, length) for text over ``limit`` characters (code points)."""
    parts = []
    for table, (df, cols) in tables.items():
        for c in cols:
            n = F.char_length(F.col(c))
            parts.append(df.filter(n > limit).select(
                F.lit(table).alias("table_name"), F.col("row_ord").cast("bigint"), F.lit(c).alias("column_name"),
                n.cast("int").alias("length"),
            ))
    return union_all(parts)


def ambiguous_locations(flat: DataFrame) -> DataFrame:
    """Location names under two or more city values (NULL city counts), with the rows a name-only
    lookup would add: rows x (n_cities - 1)."""
    per_city = flat.filter(F.col("location").isNotNull()).groupBy("location", "city").agg(
        F.count(F.lit(1)).alias("__rows")
    )
    per_location = per_city.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_cities"), F.sum("__rows").alias("__rows")
    )
    return per_location.filter("n_cities >= 2").select(
        "location", F.col("n_cities").cast("bigint"),
        (F.col("__rows") * (F.col("n_cities") - 1)).cast("bigint").alias("extra_fact_rows"),
    )


def candidate_block_sizes(listings: DataFrame) -> DataFrame:
    """Every (name key, location key) held by two or more rows, with per-source counts and pairs."""
    keyed = add_match_keys(listings)
    blocks = keyed.groupBy(NAME_KEY, LOCATION_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("source") == "source_2").alias("n_source_2"),
        F.count_if(F.col("source") == "source_3").alias("n_source_3"),
    )
    return blocks.filter("n_rows >= 2").select(
        NAME_KEY, LOCATION_KEY, F.col("n_rows").cast("bigint"), F.col("n_source_2").cast("bigint"),
        F.col("n_source_3").cast("bigint"), F.expr("n_rows * (n_rows - 1) div 2").alias("n_pairs"),
    )


def dedup_stats(listings: DataFrame) -> DataFrame:
    """Rows in, candidate pairs (empty keys included), matched pairs, rows removed and rows out."""
    keyed = add_match_keys(listings)
    blocks = keyed.groupBy(NAME_KEY, LOCATION_KEY).agg(F.count(F.lit(1)).alias("n"))
    ok = matchable(F.col(NAME_KEY), F.col(LOCATION_KEY))
    pairs = F.expr("n * (n - 1) div 2").cast("decimal(20,0)")
    summary = blocks.agg(
        F.sum("n").alias("rows_in"),
        F.sum(pairs).alias("candidate_pairs"),
        F.sum(F.when(ok, pairs).otherwise(0)).alias("matched_pairs"),
        F.sum(F.when(ok, F.col("n") - 1).otherwise(0)).alias("rows_removed"),
    )
    return summary.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_in", "candidate_pairs", "matched_pairs", "rows_removed")],
        (F.coalesce(F.col("rows_in"), F.lit(0)) - F.coalesce(F.col("rows_removed"), F.lit(0))).cast("bigint").alias("rows_out"),
    )


def kept_flags(listings: DataFrame) -> DataFrame:
    """The listings with ``kept``: whether duplicate removal by matching keys keeps the row."""
    keyed = add_match_keys(listings).withColumn("__rid", record_id(F.col("source"), F.col("source_key")))
    ok = matchable(F.col(NAME_KEY), F.col(LOCATION_KEY))
    winners = keyed.filter(ok).groupBy(NAME_KEY, LOCATION_KEY).agg(F.max("__rid").alias("__rid")).withColumn(
        "__win", F.lit(True)
    )
    flagged = keyed.join(winners, [NAME_KEY, LOCATION_KEY, "__rid"], "left")
    return flagged.withColumn("kept", ~ok | F.coalesce(F.col("__win"), F.lit(False))).drop("__rid", "__win")


def listings_per_city_and_source(listings: DataFrame) -> DataFrame:
    return kept_flags(listings).groupBy("city", "source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_listings"), F.count_if("kept").cast("bigint").alias("n_kept")
    )


def cross_source_pairs(listings: DataFrame) -> DataFrame:
    """Every (source-2 row, source-3 row) pair with equal non-empty name and location keys."""
    keyed = add_match_keys(listings).filter(matchable(F.col(NAME_KEY), F.col(LOCATION_KEY)))
    left = keyed.filter(F.col("source") == "source_2").select(F.col("source_key").alias("key_source_2"), NAME_KEY, LOCATION_KEY)
    right = keyed.filter(F.col("source") == "source_3").select(F.col("source_key").alias("key_source_3"), NAME_KEY, LOCATION_KEY)
    return left.join(right, [NAME_KEY, LOCATION_KEY]).select("key_source_2", "key_source_3", NAME_KEY, LOCATION_KEY)


def name_variant_groups(names: DataFrame) -> DataFrame:
    """Name keys spelled in two or more raw ways; ``names`` has one raw ``name`` column."""
    keyed = names.filter(F.col("name").isNotNull()).withColumn(NAME_KEY, match_key(F.col("name")))
    keyed = keyed.filter(F.col(NAME_KEY) != "")
    spellings = keyed.groupBy(NAME_KEY, "name").agg(F.count(F.lit(1)).alias("__n"))
    groups = spellings.groupBy(NAME_KEY).agg(
        F.count(F.lit(1)).alias("n_spellings"), F.array_sort(F.collect_list("name")).alias("spellings"),
        F.sum("__n").alias("n_rows"),
    )
    return groups.filter("n_spellings >= 2").select(
        NAME_KEY, F.col("n_spellings").cast("bigint"), "spellings", F.col("n_rows").cast("bigint")
    )


def source_location_overlap(locations: DataFrame) -> DataFrame:
    """``locations`` has (source, location); keys are compared after lower-casing and trimming."""
    keyed = locations.filter(F.col("location").isNotNull()).withColumn(LOCATION_KEY, match_key(F.col("location")))
    keyed = keyed.filter(F.col(LOCATION_KEY) != "")
    return keyed.groupBy(LOCATION_KEY).agg(
        F.max(F.col("source") == "source_2").alias("in_source_2"),
        F.max(F.col("source") == "source_3").alias("in_source_3"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def approx_distinct_locations_by_city(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct locations per city (relative standard deviation ``rsd``)."""
    return listings.groupBy("city").agg(F.approx_count_distinct("location", rsd).cast("bigint").alias("approx_locations"))


def approx_price_quantiles_by_city(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of positive prices per city; rank error about 1/accuracy."""
    qs = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], accuracy)
    summary = listings.filter(F.col("price") > 0).groupBy("city").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), qs.alias("__q")
    )
    return summary.select(
        "city", "n_rows", *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))]
    )


def listing_report_rows(listings: DataFrame) -> DataFrame:
    """Display values of the result page: NULL, '', 0 or false shown as N/A."""

    def shown_text(c: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("N/A")).otherwise(F.col(c))

    rooms = F.when(F.col("number_of_rooms").isNull() | (F.col("number_of_rooms") == 0), F.lit("N/A")).otherwise(
        F.col("number_of_rooms").cast("string")
    )
    balcony = F.when(F.coalesce(F.col("number_of_balconies"), F.lit(False)), F.lit("true")).otherwise(F.lit("N/A"))
    return listings.select(
        "source", "source_key",
        shown_text("property_title").alias("title_shown"), shown_text("property_type").alias("type_shown"),
        shown_text("city").alias("city_shown"), shown_text("description").alias("description_shown"),
        rooms.alias("rooms_shown"), balcony.alias("balcony_shown"),
        (F.char_length("description") > 100).alias("long_description"),
    )


def columns_by_table(catalog: DataFrame, schema: str = "public") -> DataFrame:
    """Each table's columns in ordinal order for one schema (copies of a column count once)."""
    cols = catalog.filter(F.col("table_schema") == F.lit(schema)).groupBy(
        "table_catalog", "table_name", "column_name"
    ).agg(F.min("ordinal_position").alias("pos"))
    return cols.groupBy("table_catalog", "table_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "column_name"))), lambda s: s["column_name"]).alias("columns")
    )


# Columns that the source views read, per database and table.
REQUIRED_COLUMNS = {
    "realty_src2": {
        "properties": ("property_id", "property_name", "property_title", "price", "total_area_sqft", "price_per_sqft",
                       "property_type_id", "location_id", "room_config_id", "description", "balcony"),
        "locations": ("location_id", "location", "city_id"),
        "cities": ("city_id", "city"),
        "property_types": ("property_type_id", "property_type"),
        "rooms": ("room_config_id", "total_rooms"),
    },
    "realty_src3": {
        "properties": ("propertyid", "name", "title", "description", "locationid", "total_area"),
        "location": ("locationid", "location"),
        "pricing": ("propertyid", "price", "price_per_sqft"),
        "features": ("propertyid", "baths", "balcony"),
    },
}


def catalog_missing_columns(spark, catalog: DataFrame, required: dict = REQUIRED_COLUMNS, schema: str = "public") -> DataFrame:
    """Required (database, table, column) triples that the catalog does not list in ``schema``."""
    wanted = spark.createDataFrame(
        [(db, t, c) for db, tables in required.items() for t, cols in tables.items() for c in cols],
        "table_catalog string, table_name string, column_name string",
    )
    present = catalog.filter(F.col("table_schema") == F.lit(schema)).select("table_catalog", "table_name", "column_name")
    return wanted.join(present, ["table_catalog", "table_name", "column_name"], "left_anti")


SEARCH_TEXT_FIELDS = ("property_name", "city", "location", "property_type")


def invalid_search_forms(forms: DataFrame) -> DataFrame:
    """Forms with bounds that can never match or text whose characters change meaning."""

    def any_text(pred) -> Column:
        cols = [F.coalesce(pred(F.col(c)), F.lit(False)) for c in SEARCH_TEXT_FIELDS]
        out = cols[0]
        for c in cols[1:]:
            out = out | c
        return out

    def nonempty(c: Column) -> Column:
        return c.isNotNull() & (c != "")

    checks = [
        ("price_bounds_crossed", F.coalesce(F.col("min_price") > F.col("max_price"), F.lit(False))),
        ("area_bounds_crossed", F.coalesce(F.col("min_area") > F.col("max_area"), F.lit(False))),
        ("wildcard_text", any_text(lambda c: nonempty(c) & (F.contains(c, F.lit("%")) | F.contains(c, F.lit("_"))))),
        ("quote_or_backslash", any_text(lambda c: F.contains(c, F.lit("'")) | F.contains(c, F.lit("\\")))),
        ("padded_text", any_text(lambda c: nonempty(c) & has_edge_space(c))),
    ]
    problems = F.array_sort(F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()))
    return forms.select("request_id", problems.alias("problems")).filter(F.size("problems") > 0)
