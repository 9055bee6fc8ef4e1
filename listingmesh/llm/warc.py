"""WARC archives of web pages: written by Spark's text writer, read back and joined into captures.

A capture is a response (or, if its payload was archived before, a revisit that refers to it)
with the request and metadata records that name it in WARC-Concurrent-To. Archives are gzip files,
each read from its start by one task, record by record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingmesh.session import stage_table

REVISIT_BYTES = 100
"""Payloads of at least this size are archived once; later records revisit the first."""
BROADCAST_DIGESTS = 100_000
"""At most this many digests (some 80 bytes each) are broadcast; more are joined by a shuffle."""

_BREAK = "\r\n"
_END = "\r\n\r\n"
_NEXT = "WARC/1."
"""Where archives are cut into records. No part of it repeats its beginning, so a reader can't miss it."""


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """A record without its closing line breaks; headers whose value is NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(_BREAK, F.lit("WARC/1.1"), *lines, length), F.lit(_END), block)


def _name(page_id: Column | str, kind: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(f":{kind}>"))


def write_warc(pages: DataFrame, path: str, captured: datetime | None = None) -> None:
    """Archive ``pages`` (page_id, url, html) below ``path``: three records a page.

    The payload is html in UTF-8, nothing for NULL. Of pages with equal payloads of at least 100
    bytes, the one with the smallest page_id is a response, and the others are revisits that refer
    to it. ``captured`` (now, unless given) is the date of all records. ``path`` must not exist.
    Other columns are ignored; an empty table gives an archive without records.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("bytes"), F.sha2(html.cast("binary"), 256).alias("digest"))
    firsts = stage_table(
        rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1").drop("n"),
        "payload_digests",
    )
    if firsts.count() <= BROADCAST_DIGESTS:
        firsts = F.broadcast(firsts)
    rows = rows.join(firsts, "digest", "left").withColumn("again", F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False)))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    shared = {"WARC-Date": date, "WARC-Target-URI": uri}
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "), F.col("bytes").cast("string"), F.lit(_END))
    response = _record(
        {
            "WARC-Type": F.when(F.col("again"), "revisit").otherwise("response"), "WARC-Record-ID": _name("page_id", "response"), **shared,
            "WARC-Profile": F.when(F.col("again"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Refers-To": F.when(F.col("again"), _name("first_id", "response")),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")), "Content-Type": "application/http;msgtype=response",
        },
        F.when(F.col("again"), head).otherwise(F.concat(head, F.col("html"))),
    )
    host, target = (F.coalesce(F.regexp_extract(uri, r"^[^:]*://([^/?#]*)(.*)$", k), F.lit("")) for k in (1, 2))
    request = _record(
        {"WARC-Type": "request", "WARC-Record-ID": _name("page_id", "request"), "WARC-Concurrent-To": _name("page_id", "response"), **shared, "Content-Type": "application/http;msgtype=request"},
        F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(f" HTTP/1.1{_BREAK}Host: "), host, F.lit(_END)),
    )
    metadata = _record(
        {"WARC-Type": "metadata", "WARC-Record-ID": _name("page_id", "metadata"), "WARC-Concurrent-To": _name("page_id", "response"), **shared, "Content-Type": "application/warc-fields"},
        F.concat_ws(_BREAK, F.concat(F.lit("page_id: "), F.col("page_id").cast("string")), F.concat(F.lit("revisit_of: "), F.when(F.col("again"), F.col("first_id")).cast("string")), F.lit("")),
    )
    records = rows.select(F.explode(F.array(response, request, metadata)).alias("value"))
    records.write.option("lineSep", _END).option("compression", "gzip").text(path)


_FIELDS = [
    ("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
    ("date", pa.string()), ("http_head", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
]
_SCHEMA = ", ".join(f"{name} {'binary' if name == 'payload' else 'bigint' if name == 'payload_bytes' else 'string'}" for name, _ in _FIELDS)


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def _parsed(head: bytes, block: bytes) -> tuple:
    headers = _headers(head)
    kind, http, payload = headers.get("warc-type"), None, block
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
    if kind == "revisit":  # its payload lies in the record it refers to
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        length = _headers(http or b"").get("content-length", "")
        size = int(length) if length.isdigit() else None
    names = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-date")
    return *map(headers.get, names), None if http is None else http.decode("utf-8", "replace"), payload, size, digest


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of archives that were cut at every ``_NEXT``; one inside a record's headers or payload is put back."""
    archive, head, blank, block, length = None, b"", b"", b"", -1
    for batch in batches:
        found = []
        for value, path in zip(batch.column("value"), batch.column("archive")):
            piece, path = value.as_py(), path.as_py()
            if path == archive and len(block) < length:
                block += _NEXT.encode() + piece
            else:
                if path == archive and not blank:  # the headers go on
                    piece = head + _NEXT.encode() + piece
                head, blank, block = piece.partition(b"\r\n\r\n")
                declared = _headers(head).get("content-length", "") if blank else ""
                archive, length = path, int(declared) if declared.isdigit() else -1
            if 0 <= length <= len(block):
                found.append(_parsed(head, block[:length]))
                length = -1
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*found), _FIELDS)], [n for n, _ in _FIELDS])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed archives below ``path``.

    payload is the record's block, without the HTTP head if it has one. A revisit's size and
    digest are those of the payload that it stands for. A record cut off by the end of its
    archive, or without a length, is left out.
    """
    text = spark.read.option("lineSep", _NEXT).text(path)
    return text.select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("archive")).mapInArrow(_records, _SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit of ``records``: capture_id, type, target_uri, date, refers_to, response, request and metadata.

    The last three are nested; request and metadata are NULL where no record names the capture.
    Of several requests (or metadata records) for one capture, the one with the highest id is taken.
    """
    def named_by(kind: str, **fields: str) -> DataFrame:
        value = F.struct("record_id", *[F.col(old).alias(new) for new, old in fields.items()])
        chosen = records.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
        return chosen.groupBy(F.col("concurrent_to").alias("capture_id")).agg(F.max(value).alias(kind))

    main = records.where(F.col("type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), "type", "target_uri", "date", "refers_to",
        F.struct("http_head", "payload", "payload_bytes", "payload_digest").alias("response"),
    )
    return main.join(named_by("request", http_head="http_head"), "capture_id", "left").join(
        named_by("metadata", fields="payload"), "capture_id", "left"
    )
