"""listingmesh: Spark-native integration of property listings from differently shaped sources.

The package normalises flat listing files into keyed tables and proves nothing was lost, maps
each source onto one shared listing schema, standardises messy values such as prices written
as text, searches every source with one request, and removes duplicate records by blocking and
string similarity. Every job is a DataFrame plan: Spark partitions, shuffles and spills the work.

Layout:
    sources/    readers and writers (Parquet tables, CSV, JSON payloads, JDBC, versioned loads)
    functions/  column expressions (price text, flags, match keys, Jaro-Winkler)
    operators/  DataFrame operators (ids, dimensions, lookups, filters, dedup, pairs, checks)
    plans/      end-to-end jobs over whole tables (normalise, views, search, linkage, audits)
    streaming/  Structured Streaming jobs over landed remote payloads
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
