"""Remote payload ingest against a brute-force reading with Python's json module."""

from __future__ import annotations

import json
import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from listingmesh.plans import jobs

TRUE_WORDS = {"yes", "y", "true", "t", "1"}
FALSE_WORDS = {"no", "n", "false", "f", "0"}


def _payload_rows(tables_dir: str):
    return pq.read_table(os.path.join(tables_dir, "api_payloads.parquet")).to_pylist()


def _decimal(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(str(v)) if not isinstance(v, Decimal) else v
    except InvalidOperation:
        return None
    return d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def _flag(v):
    if isinstance(v, bool):
        return v
    if v is None:
        return None
    s = str(v).strip(" ").lower()
    return True if s in TRUE_WORDS else False if s in FALSE_WORDS else None


def _int(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return int(Decimal(str(v)))
    except (InvalidOperation, ValueError):
        return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def test_arrival_lag_matches_brute_force(spark, sf01):
    rows = _payload_rows(sf01)
    want = {}
    for r in rows:
        later = [s for s in rows if s["fetched_at"] > r["fetched_at"] and s["landed_at"] < r["landed_at"]]
        want[r["payload_id"]] = bool(later)
    got = {r["payload_id"]: r["out_of_order"] for r in jobs.payload_arrival_lag(spark, sf01).collect()}
    assert got == want


def test_arrival_lag_continues_its_minima(spark, sf01, capsys):
    """A frame that reaches to the last row is computed anew for each row, which is quadratic."""
    jobs.payload_arrival_lag(spark, sf01).explain()
    plan = capsys.readouterr().out.lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_repeated_payloads_brute_force(spark, sf01):
    rows = _payload_rows(sf01)
    by_body = {}
    for r in rows:
        by_body.setdefault(r["body"], []).append(r)
    want = set()
    for group in by_body.values():
        if len(group) > 1:
            first = min(group, key=lambda r: (r["fetched_at"], r["payload_id"]))
            want |= {(r["payload_id"], first["payload_id"], len(group)) for r in group if r is not first}
    assert {tuple(r) for r in jobs.repeated_payloads(spark, sf01).collect()} == want
