"""Ledger, funnel, stock and catalog measures on a few made-up rows, with the
expected rows worked out by hand: NULLs, repeats, zero divisors, padded codes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from funnelscope.operators import funnel as FN
from funnelscope.operators import ledger as LG
from funnelscope.operators import quality as QA
from funnelscope.operators import settlement as ST
from funnelscope.operators import stock as SK
from funnelscope.plans import facets as FC

OLD, NEW = dt.date(2025, 12, 31), dt.date(2026, 1, 1)
SUNDAY, MONDAY = dt.date(2025, 12, 28), dt.date(2025, 12, 29)
WEEK_BEFORE = dt.date(2025, 12, 22)


def rows_of(df):
    """All rows as tuples, in an order that NULLs do not upset."""
    return sorted(map(tuple, df.collect()), key=repr)


def expect(df, *rows):
    assert rows_of(df) == sorted(rows, key=repr)


@pytest.fixture(scope="module")
def ledger(spark):
    sale = (1, " ab1 ", "Sale", "Sale", 2, D(100), D(90), D(10), OLD)
    rows = [
        sale, sale,
        (2, "AB1", "Return", "Return", 1, D(100), D(90), D(10), OLD),
        (3, "AB1", "Sale", None, None, None, None, D(10), OLD),
        (5, "C", "Sale", "Sale", 0, D(50), D(40), None, NEW),
        (5, "C", "Sale", "Sale", 3, D(50), D(40), None, NEW),
        (6, "C", "Return", "Defect", 1, D(50), D(40), D(5), NEW),
        (7, "C", "sale", "", 9, D(7), D(7), D(7), NEW),
        (8, "c", None, None, 1, D(1), D(1), D(1), OLD),
        (9, "Z", "Sale", "Sale", 0, D(20), D(10), D(10), OLD)]
    return spark.createDataFrame(
        rows, "line_id bigint, item_id string, doc_type string, reason string, qty int, "
              "retail_price decimal(18,2), discounted_price decimal(18,2), "
              "commission_pct decimal(5,2), sale_date date")


@pytest.fixture(scope="module")
def funnel(spark):
    twice = (MONDAY, 1, 200, None, 1, D(12), "2025-12-30 05:00:00")
    rows = [
        (SUNDAY, 1, 100, 10, 2, D(20), "2025-12-29 01:00:00"),
        twice, twice,
        (MONDAY, 2, 43, 0, 0, None, "2026-01-02 00:00:00"),
        (MONDAY, 2, 50, 5, 0, None, "2025-12-30 23:59:59"),
        (MONDAY, 3, 7, 1, 1, D(5), "2025-12-29 10:00:00"),
        (MONDAY, 4, 0, 0, 1, D(3), "2025-12-30 00:00:00")]
    return spark.createDataFrame(
        rows, "dt date, listing_id bigint, impressions bigint, clicks bigint, orders bigint, "
              "order_amount decimal(18,2), landed string").selectExpr(
        "dt", "listing_id", "impressions", "clicks", "orders", "order_amount",
        "to_timestamp(landed) AS loaded_at")


@pytest.fixture(scope="module")
def listing(spark):
    return spark.createDataFrame(
        [("A", 1), ("A", 1), ("A", 2), ("B", 2), ("B", None), ("C", 4)],
        "item_id string, listing_id bigint")


@pytest.fixture(scope="module")
def catalog(spark):
    columns = ("business_group", "department", "group_code", "group_name", "season", "brand",
               "buyer", "collection")
    rows = [("A", "g", "Food", "01", "Tea", "s", "x", "u", "k"),
            ("A", "g", "Food", "01", "Tea", "S", None, "u", "k"),
            ("B", "g", None, "01", "Tea", "s", " b ", "u", "k"),
            ("C", "g", "Food", None, None, "s", "B", "u", ""),
            (" ab1 ", "g", "Food", "02", "Cups", "s", "b", "u", None)]
    return spark.createDataFrame(rows, "item_id string, " + ", ".join(f"{c} string" for c in columns))


def test_ledger_money(ledger):
    assert {r[:2]: r[2] for r in rows_of(LG.net_gmv(ledger))} == {
        ("AB1", OLD): 100, ("C", OLD): 0, ("C", NEW): 50, ("Z", OLD): 20}
    assert {r[:2]: r[2:] for r in rows_of(LG.avg_sale_price(ledger))} == {
        ("AB1", OLD): (4, 200, 50.0), ("C", NEW): (3, 100, 100 / 3), ("Z", OLD): (0, 20, None)}
    assert {r[:2]: r[2] for r in rows_of(LG.commission(ledger))} == {
        ("AB1", OLD): 27, ("C", OLD): D("0.01"), ("C", NEW): D("2.49"), ("Z", OLD): 1}
    assert {r[0]: r[1:] for r in rows_of(ST.revenue_ex_vat(ledger))} == {
        OLD: (270, pytest.approx(270 / 1.2)), NEW: (80, pytest.approx(80 / 1.22))}


def test_ledger_profile_and_duplicates(ledger):
    expect(LG.ledger_profile(ledger), ("Sale", "Sale", 5, 3, 7), ("Sale", None, 1, 1, 0),
           ("Return", "Return", 1, 1, 1), ("Return", "Defect", 1, 1, 1), ("sale", "", 1, 1, 9),
           (None, None, 1, 1, 1))
    expect(LG.ledger_duplicates(ledger), (1, 2, True), (5, 2, False))


def test_weekly_funnel(funnel, listing, catalog):
    expect(FN.item_weekly_funnel(funnel, listing),
           (WEEK_BEFORE, "A", 100, 10, 2, 0.1, 0.2), (MONDAY, "A", 493, 5, 2, 5 / 493, 0.4),
           (MONDAY, "B", 93, 5, 0, 5 / 93, 0.0), (MONDAY, "C", 0, 0, 1, None, None))
    expect(FN.group_week_funnel(catalog, listing, funnel),
           (WEEK_BEFORE, "01 Tea", 1, 100, 10, 2, 0.1, 0.2),
           (MONDAY, "01 Tea", 2, 493, 5, 2, 5 / 493, 0.4), (MONDAY, " ", 1, 0, 0, 1, None, None))


def test_late_and_repeated_funnel_rows(funnel):
    expect(FN.late_funnel_rows(funnel), (SUNDAY, 1, 1, 0, 0, 0.0), (MONDAY, 6, 4, 1, 43, 0.086))
    expect(FN.funnel_duplicates(funnel), (MONDAY, 1, 2, True, 200), (MONDAY, 2, 2, False, 43))


def test_price_elasticity(spark):
    points = spark.createDataFrame(
        [("halves", 8, 1.0), ("halves", 4, 2.0), ("halves", 2, 4.0), ("one price", 1, 2.0),
         ("one price", 5, 2.0), ("one day", 3, 3.0), ("one day", 3, 0.0), ("free", 1, 0.0)],
        "item_id string, orders bigint, price double")
    got = {r[0]: r[1:] for r in rows_of(FN.price_elasticity(points))}
    assert got == {"halves": (3, pytest.approx(-1), pytest.approx(1)),
                   "one price": (2, None, None), "one day": (1, None, None)}


def test_stock_days(spark):
    stock = spark.createDataFrame(
        [(SUNDAY, "A", "S", 2), (SUNDAY, "A", "S", 2), (SUNDAY, "A", "", None), (SUNDAY, "A", None, 5),
         (SUNDAY, "A", "M", 0), (SUNDAY, "B", " ", 0), (OLD, "A", "S", None), (OLD, "B", "S", 3)],
        "dt date, item_id string, size_id string, qty int")
    expect(SK.item_stock_daily(stock), (SUNDAY, "A", 9, 2, 1), (SUNDAY, "B", 0, 1, 0),
           (OLD, "A", 0, 1, 0), (OLD, "B", 3, 1, 1))
    expect(SK.stock_out_days(stock, SUNDAY, OLD), ("A", 2, 1, 2, 0), ("B", 2, 1, 2, 3))
    expect(SK.stock_out_days(stock, SUNDAY, MONDAY), ("A", 1, 0, 1, None), ("B", 1, 1, 1, None))


def test_join_coverage(funnel, listing, catalog, ledger):
    expect(QA.join_coverage(funnel, listing, catalog, ledger),
           ("funnel_listing", 4, 3, 0.75), ("listing_item", 3, 3, 1.0),
           ("ledger_item", 3, 2, 2 / 3), ("catalog_listing", 4, 3, 0.75))


def test_catalog_checks(spark, catalog, listing):
    expect(QA.catalog_attribute_conflicts(catalog), ("A", "season", 2, "s"), ("A", "brand", 2, "x"))
    owners = spark.createDataFrame(
        [("01", "x", "Ann"), ("01", "X", "Zed"), ("01", " b ", None), ("03", "b", "Eve")],
        "group_code string, brand string, manager_name string")
    expect(QA.owner_by_group_brand(catalog, owners), ("A", "01", "x", "Zed", "Ann"),
           ("B", "01", " b ", "Zed", None), ("C", None, "B", None, None),
           (" ab1 ", "02", "b", None, None))
    expect(QA.item_category(listing, catalog), ("A", "Tea", "Food"), ("B", "Tea", None))
    master = spark.createDataFrame(
        [("A", "C01", "Goods"), ("B", "C01", "Goods"), ("C", "C01", "Goods"), (" ab1 ", "C02", "Goods")],
        "item_id string, company string, item_kind string")
    got = rows_of(FC.facet_values(catalog, master, owners))
    assert [r for r in got if r[0] in ("brand", "group", "owner", "collection")] == [
        ("brand", "B", 1), ("brand", "b", 2), ("brand", "x", 3), ("collection", "k", 1),
        ("group", "01 Tea", 1), ("owner", "Zed", 1)]
