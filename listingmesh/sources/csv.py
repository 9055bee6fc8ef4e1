"""Headed CSV tables: exact round trips, and reading landed listing files with missing-value tokens.

Writing: quotes are escaped by doubling them, surrounding spaces are kept (Spark trims them by
default), NULL is an empty unquoted field and the empty string is an empty quoted field, so both
come back as they were. Reading: ``multiLine`` keeps quoted newlines inside one value.

File order: a CSV folder written from a sorted frame has part files in key order; when reading,
a row's place in the folder is (file name, position inside the file). Files are never split when
``multiLine`` is on, so the position inside a file follows ``monotonically_increasing_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingmesh.operators.ids import assign_row_ids

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}

# Field texts that a landed-file reader treats as missing (the common data-frame reader defaults).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A",
    "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


ROWS_PER_FILE = 50_000
"""A file with quoted newlines is read by one task, so this bounds what a task reads."""


def in_files(df: DataFrame, order_col: str) -> DataFrame:
    """``df`` sorted by ``order_col``, in as many partitions as its rows need files."""
    return df.repartitionByRange(df.count() // ROWS_PER_FILE + 1, order_col).sortWithinPartitions(order_col)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one headed CSV folder (no index column)."""
    writer = df.write.mode("overwrite")
    for key, value in WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def write_csv_tables(tables: dict[str, DataFrame], base: str) -> None:
    for name, df in tables.items():
        write_csv(df, f"{base.rstrip('/')}/{name}")


# Read-side NULL marker used when empty strings must stay distinct from NULL: an unquoted empty
# field still reads as NULL, while a quoted empty field reads as ''. Only a value exactly equal
# to this marker would be misread, and the writer never produces it.
DISTINCT_EMPTY_NULL_MARKER = "\u0001\u0002NULL\u0002\u0001"


def read_csv(spark: SparkSession, path: str, schema=None, keep_empty: bool = False) -> DataFrame:
    """Read a headed CSV folder; with a schema the columns are typed, otherwise all text.

    ``keep_empty`` keeps the empty string distinct from NULL (exact round trips of our own
    writes); otherwise both read as NULL, as landed files are usually read.
    """
    reader = spark.read
    for key, value in READ_OPTIONS.items():
        reader = reader.option(key, value)
    if keep_empty:
        reader = reader.option("nullValue", DISTINCT_EMPTY_NULL_MARKER)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def with_file_position(df: DataFrame, col: str = "row_pos") -> DataFrame:
    """Add the 1-based place of each row in a CSV folder read with ``multiLine``."""
    files = df.select(F.col("_metadata.file_name").alias("__file")).distinct()
    ranked = files.withColumn("__file_idx", F.dense_rank().over(_by_file()) - 1)
    positioned = df.withColumn("__file", F.col("_metadata.file_name")).withColumn("__mono", F.monotonically_increasing_id())
    keyed = positioned.join(F.broadcast(ranked), "__file").withColumn(
        "__order", F.col("__file_idx") * F.lit(1 << 33) + (F.col("__mono") % F.lit(1 << 33))
    )
    return assign_row_ids(keyed, "__order", col).drop("__file", "__mono", "__file_idx", "__order")


def _by_file():
    """Files in the order they were written in: by the number in their names, which may outgrow its padding."""
    from pyspark.sql import Window

    return Window.orderBy(F.regexp_extract("__file", r"^part-(\d+)", 1).try_cast("bigint"), "__file")


def null_missing_tokens(df: DataFrame, cols: list[str]) -> DataFrame:
    """Text exactly equal to a missing-value token becomes NULL."""
    return df.withColumns({c: F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)) for c in cols})
