"""Connected components, duplicate clusters of long chains, and publishing in one step."""

from decimal import Decimal

import pytest

from listingmesh.functions.prices import parse_price
from listingmesh.operators.components import connected_components
from listingmesh.sources import publish
from pyspark.sql import functions as F


def test_chain_with_highest_ids_at_its_ends_is_one_component(spark):
    order = [109, *range(1, 109), 110]
    edges = spark.createDataFrame([*zip(order, order[1:]), (200, 201), (7, 7), (None, 5)], "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {n: 1 for n in order} | {200: 200, 201: 200}


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_stopped_publish_keeps_the_old_version(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "tables")
    publish.publish_tables(spark, {"t": spark.range(1)}, target)

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(publish, "write_text_file", stop)
    with pytest.raises(OSError):
        publish.publish_tables(spark, {"t": spark.range(2)}, target)
    assert publish.read_published(spark, target, "t").count() == 1
    monkeypatch.undo()
    publish.publish_tables(spark, {"t": spark.range(3)}, target)
    assert publish.read_published(spark, target, "t").count() == 3


def test_prices_agree_with_decimal_arithmetic(spark):
    texts = {"1.123456789 Cr": Decimal("11234567.8900"), "₹0.12345678901 L": Decimal("12345.6789"), "5\n": Decimal(5), "5\nk": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_price(F.col("t")).alias("p")).collect()
    assert {r["t"]: r["p"] for r in rows} == texts
