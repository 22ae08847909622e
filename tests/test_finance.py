"""Settlement, cost, price and logistics operators on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from funnelscope.operators import finance as FI

D1, D2 = dt.date(2025, 12, 31), dt.date(2026, 1, 2)


@pytest.fixture(scope="module")
def ops(spark):
    rows = [(1, "P1", "delivery", D1, Decimal("120.00"), Decimal("0")),
            (2, "P1", "acquiring", D1, Decimal("0"), Decimal("-2.50")),
            (3, "P2", "acquiring", D1, Decimal("0"), Decimal("-1.00")),
            (4, "P3", "return", D2, Decimal("-110.00"), Decimal("0")),
            (5, "P4", "reversal", D2, Decimal("0"), Decimal("0")),
            (6, "P5", "delivery", D2, Decimal("122.00"), Decimal("0")),
            (7, "P5", "storage", D2, Decimal("0"), Decimal("-3.00"))]
    return spark.createDataFrame(rows, "operation_id long, posting string, operation_type string, "
                                 "operation_date date, accrual decimal(18,2), amount decimal(18,2)")


def test_warehouse_stock(spark):
    wide = spark.createDataFrame([("I1", "3", None, "x", "2.5"), ("I1", "1", "1", "", None)],
                                 "item_id string, w1 string, w2 string, w3 string, w4 string")
    assert FI.warehouse_stock_total(wide, ["w1", "w2", "w3", "w4"]).first()["units"] == Decimal("7.5")


def test_sku_mappings(spark, ops):
    lines = spark.createDataFrame([(1, 11), (1, 11), (6, 12), (9, 13)], "operation_id long, sku long")
    skus = spark.createDataFrame([(11, "I1", 100, 1), (12, "I2", 200, 1), (12, "I9", 200, 0)],
                                 "sku long, item_id string, fulfilment_sku long, actual int")
    got = sorted((r["operation_id"], r["item_id"]) for r in FI.settlement_items(ops, lines, skus).collect())
    assert got == [(1, "I1"), (6, "I2")]
    niches = spark.createDataFrame([(100, "Shoes")], "fulfilment_sku long, niche string")
    got = {r[0]: r[2] for r in FI.item_niche(skus, niches).collect()}
    assert got == {"I1": "Shoes", "I2": None}


def test_storefront_price_takes_latest(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    prices = spark.createDataFrame(
        [("I1", t1, Decimal("10"), Decimal("8")), ("I1", t2, Decimal("12"), None)],
        "item_id string, updated_at timestamp, buyer_price decimal(18,2), seller_price decimal(18,2)")
    r = FI.storefront_price(prices).first()
    assert (r["updated_at"], r["buyer_price"], r["seller_price"]) == (t2, Decimal("12"), Decimal("8"))


def test_inbound_share(spark):
    t = dt.datetime(2025, 1, 1)
    inbound = spark.createDataFrame([(t, "North", 3), (t, "South", 1), (t, "North", None)],
                                    "snapshot_at timestamp, region string, qty long")
    got = {r[1]: r[3] for r in FI.inbound_share(inbound).collect()}
    assert got == {"North": 0.75, "South": 0.25}
