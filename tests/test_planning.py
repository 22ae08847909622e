"""Replenishment, alerts and the stored ledger on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from funnelscope.operators.funnel import ctr_drop_alerts
from funnelscope.operators.ledger import clean_lines
from funnelscope.operators.planning import replenishment_plan
from funnelscope.sources.ledger_store import read_ledger, store_ledger
from funnelscope.sources.tables import SCHEMAS

DAY = dt.date(2025, 12, 28)


def _funnel(spark, rows):
    """(days before DAY, listing, impressions, clicks, orders)."""
    return spark.createDataFrame([(DAY - dt.timedelta(d), i, s, c, o, None, None, None, None, None) for d, i, s, c, o in rows],
                                 SCHEMAS["funnel_daily"])


def test_needs_are_split_by_sales(spark):
    listing = spark.createDataFrame([("A", 1), ("A", 1), ("A", 2), ("B", 2), ("C", 3), ("D", 4), ("E", None)], SCHEMAS["listing"])
    funnel = _funnel(spark, [(0, 1, 9, 9, 3), (6, 2, 9, 9, 2), (7, 2, 9, 9, 90), (0, 3, 9, 9, 1), (0, 4, 9, 9, None)])
    stock = spark.createDataFrame([(DAY, "A", "M", 2), (DAY, "A", "L", 1), (DAY, "C", "M", 2), (DAY - dt.timedelta(1), "B", "M", 50)],
                                  SCHEMAS["stock_daily"])
    detail = spark.createDataFrame([("Sale", "A", "X", 1), ("Sale", "A", "Y", 1), ("Sale", "A", "Z", 1), ("Return", "A", "Z", 9),
                                    ("Sale", "A", None, 5), ("Sale", "A", "V", 0)],
                                   "doc_type string, item_id string, office_name string, quantity long")
    got = {(r.item_id, r.office_name): tuple(r)[2:] for r in replenishment_plan(
        listing, funnel, stock, detail, DAY - dt.timedelta(6), DAY).collect()}
    # A orders 5 and holds 3, so 7 are dealt 3, 2, 2; B has no sales by warehouse; C has what it needs.
    assert got == {("A", "X"): (5, 3, 7, 1, 3), ("A", "Y"): (5, 3, 7, 1, 2), ("A", "Z"): (5, 3, 7, 1, 2), ("B", None): (2, 0, 4, 0, 4)}


def test_alerts_look_at_the_days_before(spark):
    funnel = _funnel(spark, [
        (0, 1, 2000, 40, 0), (28, 1, 2000, 200, 0),   # 2 % after 10 %
        (0, 2, 2000, 99, 0), (29, 2, 2000, 900, 0), (3, 2, 2000, 198, 0),   # just half of 9.9 %
        (0, 3, 1199, 0, 0), (1, 3, 5000, 500, 0),     # too few shows
        (0, 4, 1200, None, 0), (1, 4, 600, 60, 0), (1, 4, 600, 60, 0)])
    got = {(r.dt, r.listing_id): (r.ctr, r.base_ctr, r.lost_clicks) for r in ctr_drop_alerts(funnel).collect()}
    assert got == {(DAY, 1): (0.02, 0.1, 160.0), (DAY, 4): (0.0, 0.1, 120.0),
                   (DAY - dt.timedelta(3), 2): (0.099, 0.45, 702.0)}  # 26 days after 45 %


def test_a_repeated_load_leaves_every_line_once(spark, tmp_path):
    line = lambda i, item, doc, qty: (i, item, doc, None, DAY, qty, 10, None, None)
    rows = [line(1, " ab1 ", "Sale", 2), line(1, " ab1 ", "Sale", 2), line(2, None, "Return", 1), line(3, "zz", "Sale", 1),
            line(4, "AB1", "Return", 0), line(5, "AB1", None, None), line(6, "AB1", "Return", 1)]
    ledger = spark.createDataFrame([(*r[:6], Decimal(r[6]), *r[7:]) for r in rows], SCHEMAS["sales_ledger"])
    catalog = spark.createDataFrame([("AB1",)], "item_id string")
    store, want = str(tmp_path / "ledger"), {1: (2, "loaded"), 2: (-1, "no_item"), 3: (1, "unknown_item"), 4: (0, "no_quantity"),
                                             5: (0, "other"), 6: (-1, "loaded")}
    for items in (catalog, catalog, catalog.union(spark.createDataFrame([("ZZ",)], "item_id string"))):
        store_ledger(clean_lines(ledger, items), store)
        found = read_ledger(spark, store).collect()
        if items.count() > 1:
            want[3] = (1, "loaded")
        assert {r.line_id: (r.units, r.status) for r in found} == want and len(found) == len(want)
    assert {r.line_id for r in read_ledger(spark, store, "quarantine").collect()} == {2, 4}
