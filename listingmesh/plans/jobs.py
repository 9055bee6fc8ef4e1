"""Named jobs over a table folder: each takes (spark, tables_dir) and returns a DataFrame.

These are the entry points a scheduler or notebook runs. ``tables_dir`` holds one Parquet table per
name (``listings_s2``, ``listings_s3``, ``api_payloads``, ``search_forms``, ``column_catalog``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingmesh.operators.filters import SearchRequest
from listingmesh.plans import listings as L
from listingmesh.plans import search as S
from listingmesh.sources.tables import read_table


def flats(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        L.SOURCE_2.name: read_table(spark, tables_dir, "listings_s2"),
        L.SOURCE_3.name: read_table(spark, tables_dir, "listings_s3"),
    }


def all_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = flats(spark, tables_dir)
    return L.global_listings(f[L.SOURCE_2.name], f[L.SOURCE_3.name])


# The fixed sample search of the result page: 'green' listings priced 1,000,000 to 40,000,000
# with at least two rooms and a balcony, duplicates hidden.
SAMPLE_REQUEST = SearchRequest(
    property_name="green",
    min_price=1_000_000,
    max_price=40_000_000,
    min_rooms=2,
    has_balcony=True,
    hide_duplicates=True,
)


def flagship_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.federated_search(flats(spark, tables_dir), SAMPLE_REQUEST, limit=S.DEFAULT_LIMIT)


def federated_search(spark: SparkSession, tables_dir: str, request: SearchRequest | None = None, limit: int | None = S.DEFAULT_LIMIT) -> DataFrame:
    return S.federated_search(flats(spark, tables_dir), request or SearchRequest(), limit=limit)


def snowflake_global_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.to_global(read_table(spark, tables_dir, "listings_s2"), L.SOURCE_2)


def vertical_global_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.to_global(read_table(spark, tables_dir, "listings_s3"), L.SOURCE_3)


def global_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_listings(spark, tables_dir)


def dedup_listings_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dedup_listings(all_listings(spark, tables_dir))


# --- normalisation --------------------------------------------------------------------------

from pyspark.sql import functions as F

from listingmesh.plans import checks as C
from listingmesh.plans import loading as LD
from listingmesh.plans import normalise as N
from listingmesh.session import fresh_output_dir, join_path, output_root
from listingmesh.sources.publish import read_published


def s2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings_s2")


def s3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings_s3")


def normalise_snowflake_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = join_path(output_root(spark), "source_2", "normalised")
    LD.write_snowflake(spark, s2(spark, tables_dir), target)
    return read_published(spark, target, "properties").select(*N.FACT_COLUMNS)


def normalise_vertical_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = join_path(output_root(spark), "source_3", "normalised")
    LD.write_vertical(spark, s3(spark, tables_dir), target)
    written = {name: read_published(spark, target, name) for name in N.VERTICAL_TABLES}
    return N.rejoin_vertical(written)


def city_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.city_dimension(s2(spark, tables_dir))


def location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.location_dimension(s2(spark, tables_dir)).select("location_id", "location", "city_id")


def property_type_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.property_type_dimension(s2(spark, tables_dir))


def room_config_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.room_config_dimension(s2(spark, tables_dir))


def vertical_location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.vertical_location_dimension(s3(spark, tables_dir))


def assign_listing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    from listingmesh.operators.ids import assign_row_ids

    return assign_row_ids(s2(spark, tables_dir).select("row_ord"), "row_ord", "listing_id")


def check_snowflake_normalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = s2(spark, tables_dir)
    return C.check_snowflake(flat, N.normalise_snowflake(flat))


def check_vertical_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = s3(spark, tables_dir)
    return C.vertical_diff(flat, N.normalise_vertical(flat))


def reconstruct_snowflake_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    from listingmesh.operators.ids import assign_row_ids

    flat = s2(spark, tables_dir)
    rebuilt = N.rejoin_snowflake(N.normalise_snowflake(flat))
    positions = assign_row_ids(flat.select("row_ord"), "row_ord", "property_id")
    return rebuilt.join(positions, "property_id").select(
        "property_id", "row_ord", "city", "property_type", "total_rooms", "bhk",
        F.col("dim_location").alias("location"),
    )


def audit_source_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LD.audit_snowflake(N.normalise_snowflake(s2(spark, tables_dir)))


def load_snowflake_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LD.load_snowflake(spark, s2(spark, tables_dir), join_path(output_root(spark), "source_2", "loaded"))


def load_vertical_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LD.load_vertical(spark, s3(spark, tables_dir), join_path(output_root(spark), "source_3", "loaded"))


def coerce_snowflake_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    from listingmesh.functions.flags import parse_flag, parse_whole_number

    return s2(spark, tables_dir).select(
        "row_ord", parse_flag(F.col("balcony")).alias("balcony"), parse_whole_number(F.col("bhk")).alias("bhk")
    )


# --- profiles, audits and matching keys -----------------------------------------------------

from listingmesh.operators.dedup import add_match_keys
from listingmesh.plans import profiles as P


def standardise_text_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.price_texts(s3(spark, tables_dir))


def text_price_range_search(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    return P.text_price_range(s3(spark, tables_dir), lo, hi)


def price_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.price_parse_failures(s3(spark, tables_dir))


def listing_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_match_keys(all_listings(spark, tables_dir)).select(
        "source", "source_key", "property_name", "location", "name_key", "location_key"
    )


def truncate_listing_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_listings(spark, tables_dir).select(
        "source", "source_key", S.whole_number(F.col("price")).alias("price_whole"),
        S.whole_number(F.col("total_area")).alias("area_whole"),
    )


def listing_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.listing_report_rows(all_listings(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.null_profile({"listings_s2": s2(spark, tables_dir), "listings_s3": s3(spark, tables_dir)})


def balcony_form_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.balcony_form_audit({"listings_s2": s2(spark, tables_dir), "listings_s3": s3(spark, tables_dir)})


def long_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.long_text_values({
        "listings_s2": (s2(spark, tables_dir), ("property_name", "property_title", "location")),
        "listings_s3": (s3(spark, tables_dir), ("name", "title", "location")),
    })


def ambiguous_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ambiguous_locations(s2(spark, tables_dir))


def candidate_block_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.candidate_block_sizes(all_listings(spark, tables_dir))


def dedup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dedup_stats(all_listings(spark, tables_dir))


def listings_per_city_and_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.listings_per_city_and_source(all_listings(spark, tables_dir))


def cross_source_duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cross_source_pairs(all_listings(spark, tables_dir))


def name_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = s2(spark, tables_dir).select(F.col("property_name").alias("name")).unionByName(
        s3(spark, tables_dir).select("name")
    )
    return P.name_variant_groups(names)


def source_location_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    locations = s2(spark, tables_dir).select(F.lit("source_2").alias("source"), "location").unionByName(
        s3(spark, tables_dir).select(F.lit("source_3").alias("source"), "location")
    )
    return P.source_location_overlap(locations)


def approx_distinct_locations_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_distinct_locations_by_city(all_listings(spark, tables_dir))


def approx_price_quantiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_price_quantiles_by_city(all_listings(spark, tables_dir))


def sample_listing_names(spark: SparkSession, tables_dir: str, n: int = C.SAMPLE_SIZE, seed: int = C.SAMPLE_SEED) -> DataFrame:
    return C.sample_values(s2(spark, tables_dir), "property_name", n, seed)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat2, flat3 = s2(spark, tables_dir), s3(spark, tables_dir)
    named = {"listings_s2": flat2, "listings_s3": flat3}
    named.update({f"source_2.{k}": v for k, v in N.normalise_snowflake(flat2).items()})
    named.update({f"source_3.{k}": v for k, v in N.normalise_vertical(flat3).items()})
    from listingmesh.operators.quality import union_all

    return union_all([
        df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in named.items()
    ])


def columns_by_table(spark: SparkSession, tables_dir: str, schema: str = "public") -> DataFrame:
    return P.columns_by_table(read_table(spark, tables_dir, "column_catalog"), schema)


def catalog_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.catalog_missing_columns(spark, read_table(spark, tables_dir, "column_catalog"))


def invalid_search_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.invalid_search_forms(read_table(spark, tables_dir, "search_forms"))


# --- remote payloads ------------------------------------------------------------------------

from listingmesh.plans import remote as R
from listingmesh.session import fresh_output_dir
from listingmesh.sources import payloads as PL
from listingmesh.sources.records import read_json_records, write_json_records


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_payloads")


def ingest_remote_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.ingest_payloads(payloads(spark, tables_dir))


def quarantined_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.quarantine(payloads(spark, tables_dir))


def remote_unknown_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.unknown_fields(payloads(spark, tables_dir))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.repeated_payloads(payloads(spark, tables_dir))


def payload_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.arrival_lag(payloads(spark, tables_dir))


def integrate_remote_and_local(spark: SparkSession, tables_dir: str, dedup: bool = True) -> DataFrame:
    return R.integrate(ingest_remote_payloads(spark, tables_dir), vertical_global_view(spark, tables_dir), dedup)


def export_listings_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = all_listings(spark, tables_dir)
    path = fresh_output_dir(spark, "listings_json")
    write_json_records(listings, path)
    return read_json_records(spark, path, listings.schema)


# --- fuzzy matching -------------------------------------------------------------------------

from listingmesh.plans import linkage as LK


def name_similarity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LK.scored_name_pairs(all_listings(spark, tables_dir))


def dedup_listings_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LK.dedup_fuzzy(all_listings(spark, tables_dir))


def duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LK.duplicate_clusters(all_listings(spark, tables_dir))


def learned_match_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field weights for duplicate matching fitted by EM over all same-location listing pairs."""
    from listingmesh.plans.learned_matching import learned_match_weights

    return learned_match_weights(all_listings(spark, tables_dir))


def dedup_listings_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listings without duplicates, by weights learned from which fields duplicates share."""
    from listingmesh.plans.learned_dedup import dedup_learned

    return dedup_learned(flats(spark, tables_dir))


# --- saved searches -------------------------------------------------------------------------

from listingmesh.plans import saved_searches as SS


def saved_search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SS.saved_search_batch(flats(spark, tables_dir), read_table(spark, tables_dir, "search_forms"))


def saved_searches_without_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SS.searches_without_results(flats(spark, tables_dir), read_table(spark, tables_dir, "search_forms"))


# --- CSV files ------------------------------------------------------------------------------

from listingmesh.sources import csv as CSV

# Headers of the landed source-3 file, with the names the library uses for them.
S3_CSV_HEADERS = (
    ("Name", "name"), ("Property Title", "title"), ("Price", "price"), ("Location", "location"),
    ("Total_Area", "total_area"), ("Price_per_SQFT", "price_per_sqft"), ("Description", "description"),
    ("Baths", "baths"), ("Balcony", "balcony"),
)
S3_TEXT_COLUMNS = ("name", "title", "price", "location", "description", "balcony")
S3_TYPES = {"total_area": "decimal(20,4)", "price_per_sqft": "decimal(20,4)", "baths": "int"}


def scan_landed_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed flat source-3 CSV by header, as the project's reader does."""
    raw = CSV.read_csv(spark, path)
    positioned = CSV.with_file_position(raw)
    named = positioned.select(
        "row_pos", *[F.col(f"`{header}`").alias(name) for header, name in S3_CSV_HEADERS]
    )
    typed = named.withColumns({c: F.col(c).try_cast(t) for c, t in S3_TYPES.items()})
    return CSV.null_missing_tokens(typed, list(S3_TEXT_COLUMNS)).select(
        "row_pos", *[name for _, name in S3_CSV_HEADERS]
    )


def scan_listing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land listings_s3 as a headed CSV (original headers, in row order), then read it back."""
    path = fresh_output_dir(spark, "landed_s3_csv")
    landed = CSV.in_files(s3(spark, tables_dir), "row_ord").select(
        *[F.col(name).alias(header) for header, name in S3_CSV_HEADERS]
    )
    CSV.write_csv(landed, path)
    return scan_landed_listings(spark, path)


EXPORTED_FACT_COLUMNS = ("property_id", "property_name", "property_title", "price", "location", "description", "balcony")


def export_normalised_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = N.normalise_snowflake(s2(spark, tables_dir))
    base = join_path(output_root(spark), "source_2", "csv")
    CSV.write_csv_tables(tables, base)
    schema = tables["properties"].schema
    return CSV.read_csv(spark, join_path(base, "properties"), schema, keep_empty=True).select(*EXPORTED_FACT_COLUMNS)


# --- partial availability -------------------------------------------------------------------

from listingmesh.plans import availability as AV


def source_loaders(spark: SparkSession, tables_dir: str) -> dict:
    return {
        L.SOURCE_2.name: lambda: snowflake_global_view(spark, tables_dir),
        L.SOURCE_3.name: lambda: vertical_global_view(spark, tables_dir),
    }


def union_available_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings of every source that can be read, with the status of each source beside them."""
    rows, status = AV.union_available(spark, source_loaders(spark, tables_dir), fresh_output_dir(spark, "available_sources"))
    if rows is None:
        raise RuntimeError("no source could be read")
    return AV.with_status(rows, status)


# --- streams over landed payloads -----------------------------------------------------------

from listingmesh.sources.tables import table_path
from listingmesh.streaming import payload_stream as ST

STREAM_INGEST_COLUMNS = (
    "payload_id", "position", "fetched_at", "property_name", "price", "location", "city", "number_of_rooms",
    "number_of_balconies",
)


def stream_ingest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(tables_dir, "api_payloads")
    rows_dir, _quarantine_dir = ST.ingest_stream(spark, path)
    schema = R.ingest_payloads(payloads(spark, tables_dir)).schema
    return ST.read_output(spark, rows_dir, schema).select(*STREAM_INGEST_COLUMNS)


def stream_saved_search_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(tables_dir, "api_payloads")
    forms = read_table(spark, tables_dir, "search_forms")
    out = ST.alert_stream(spark, path, forms)
    schema = ST.alerts_for(R.ingest_payloads(payloads(spark, tables_dir)), forms).schema
    return ST.read_output(spark, out, schema)


def stream_latest_remote_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(tables_dir, "api_payloads")
    return ST.read_latest(spark, ST.latest_stream(spark, path))


def normalised_global_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listings served from the normalised tables of both sources."""
    flat2, flat3 = s2(spark, tables_dir), s3(spark, tables_dir)
    return L.union_sources([
        N.with_source_positions(L.view_snowflake(N.normalise_snowflake(flat2)), flat2),
        N.with_source_positions(L.view_vertical(N.normalise_vertical(flat3)), flat3),
    ])


# --- what several records say together ------------------------------------------------------

from listingmesh.plans import enrichment as EN


def fused_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete row per listing, merged from all its records."""
    return EN.fused_listings(flats(spark, tables_dir))


def infer_listing_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities for the listings that have none, so that city searches can find them."""
    return EN.inferred_cities(flats(spark, tables_dir))


def locality_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's price per unit of area against its locality's, which shows bargains and misread prices."""
    return EN.locality_prices(flats(spark, tables_dir))


def remote_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each remote listing had which price."""
    return EN.price_history(R.ingest_payloads(payloads(spark, tables_dir)))


def misread_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose price was read in the wrong unit, by their area and rate."""
    return EN.misread_prices(flats(spark, tables_dir))


# --- keys that outlive a load ----------------------------------------------------------------


def stable_dimension_keys(spark: SparkSession, tables_dir: str, register: str | None = None) -> DataFrame:
    """Keys of newly delivered remote listings in the loaded source-2 dimensions; ``register`` keeps them for later loads."""
    from listingmesh.plans.key_register import keys_of_deliveries

    return keys_of_deliveries(spark, register or fresh_output_dir(spark, "key_register"), s2(spark, tables_dir), payloads(spark, tables_dir))


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the flat listings determine others, to choose keys and dimension tables by."""
    from listingmesh.plans.dependencies import column_dependencies as dependencies

    named = {"listings_s2": s2(spark, tables_dir), "listings_s3": s3(spark, tables_dir)}
    found = [dependencies(flat.drop("row_ord"), name) for name, flat in named.items()]
    return found[0].unionByName(found[1])


def match_source_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of each feed correspond to the shared schema, found from the values of the other feeds' listings."""
    from listingmesh.plans.column_matching import column_histograms, match_histograms

    names = [name for name in L.GLOBAL_NAMES if name != "source"]
    flat2, flat3 = s2(spark, tables_dir), s3(spark, tables_dir)
    local2, local3 = (column_histograms(L.without_defaults(flat, spec).select(names)) for flat, spec in ((flat2, L.SOURCE_2), (flat3, L.SOURCE_3)))
    remote = column_histograms(ingest_remote_payloads(spark, tables_dir).select(names))
    flat2, flat3 = flat2.drop("row_ord"), flat3.drop("row_ord")
    return L.union_sources([
        match_histograms(column_histograms(flat2), [local3, remote], flat2.columns, names, "listings_s2"),
        match_histograms(column_histograms(flat3), [local2, remote], flat3.columns, names, "listings_s3"),
        match_histograms(remote, [local2, local3], names, names, "api_payloads"),
    ])
