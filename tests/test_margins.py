"""Costs, margins and settlement results on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from funnelscope.operators import costs, margin, settlement_ops
from funnelscope.operators.asof import with_latest
from funnelscope.streaming import common, fees

MON = dt.date(2025, 12, 1)
EXTRACT = "extract_date date, item_id string, partner string, cost_date date, cost_gross decimal(18,2), cost_net decimal(18,2)"
DETAIL = ("sale_date date, doc_type string, item_id string, office_name string, quantity long, payout decimal(18,2), "
          "delivery_cost decimal(18,2), unit_cost decimal(18,2), vat_rate decimal(4,2)")
OPS = ("operation_id long, posting_number string, operation_type string, operation_date date, accruals decimal(18,2), "
       "sale_commission decimal(18,2), amount decimal(18,2)")


def day(n: int) -> dt.date:
    return MON + dt.timedelta(days=n)


def test_latest_value_not_after_the_row(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 3), ("a", 5), ("a", 5), ("b", 9), (None, 4)], "k string, t int")
    changes = spark.createDataFrame([("a", 3, 30.0), ("a", 4, None), ("a", 6, 60.0), ("b", 10, 1.0)], "k string, s int, v double")
    got = with_latest(rows, changes, on=["k"], time="t", changed_at="s", value="v").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("a", 1, None), ("a", 3, 30.0), ("a", 5, 30.0), ("a", 5, 30.0), ("b", 9, None), (None, 4, None)], key=str)


def test_item_margin(spark):
    detail = spark.createDataFrame([
        (day(0), "Sale", "A", "W", 2, D(240), D(12), D(50), D("0.20")),     # own cost
        (day(3), "Sale", "A", "W", 1, D(120), None, None, D("0.20")),       # cost of day 2
        (day(4), "Return", "A", None, 1, D(120), D(12), D(0), D("0.20")),   # the same, taken back
        (day(5), None, "A", "W", None, None, D(24), None, D("0.20")),       # logistics alone
        (day(8), "Sale", "A", "W", 1, D(110), D(0), None, D("0.10")),       # restated cost of day 7
        (day(1), "Sale", "B", "W", 3, D(30), D(0), None, D("0.20")),        # no cost until day 2
        (day(3), "Sale", "B", "W", 1, D(30), D(0), D(5), D("0.20")),
        (day(3), "Sale", None, "W", 1, D(30), D(0), D(5), D("0.20"))], DETAIL)
    extracts = spark.createDataFrame([
        (day(3), "A", "Market A", day(2), D(48), None), (day(3), "B", "Market A", day(2), D(12), D(10)),
        (day(8), "A", "Market A", day(7), D(1), None), (day(9), "A", "Market A", day(7), D(1), D(70)),
        (day(9), "A", "Market B", day(7), D(9), D(9))], EXTRACT)
    known = costs.unit_cost_ex_vat(costs.newest_costs(extracts), "Market A")
    got = {(r.week, r.item_id): r for r in margin.item_margin(detail, known).collect()}
    assert len(got) == 3
    first = got[MON, "A"]
    assert (first.units, first.payout, first.logistics, first.uncosted_units) == (2, 240, 48, 0)
    assert first.cost == pytest.approx(2 * 50 + 40 - 40)
    assert first.margin == pytest.approx((240 - 48) / 1.2 - 100)
    assert got[day(7), "A"].margin == pytest.approx(110 / 1.1 - 70)
    b = got[MON, "B"]
    assert (b.units, b.cost, b.uncosted_units, b.margin) == (4, 5, 3, None)
    warehouses = {r.office_name: (r.units, r.payout, r.logistics) for r in margin.sales_by_warehouse(detail).collect()}
    assert warehouses == {"W": (9, 560, 36), None: (-1, -120, 12)}


def test_cost_history_keeps_versions_and_repeats_change_nothing(spark, tmp_path):
    def extract(at, rows):
        return spark.createDataFrame([(day(at), i, "Market A", day(d), D(g), None) for i, d, g in rows], EXTRACT)

    first = extract(5, [("A", 0, 10), ("A", 0, 10), ("A", 4, 11)])
    second = extract(10, [("A", 4, 12), ("A", 9, 13), ("B", 4, 7)])
    third = extract(12, [("A", 4, 12), ("A", 9, None or 13)])
    folder = str(tmp_path / "history")
    want = {("A", day(0), 10, day(5), None), ("A", day(4), 11, day(5), day(10)), ("A", day(4), 12, day(10), None),
            ("A", day(9), 13, day(10), None), ("B", day(4), 7, day(10), None)}

    def stored():
        rows = costs.read_cost_history(spark, folder).collect()
        assert len(rows) == len(set(rows))
        return {(r.item_id, r.cost_date, r.cost_gross, r.valid_from, r.valid_to) for r in rows}

    costs.merge_costs(first, folder)
    untouched = set((tmp_path / "history" / f"cost_date={day(0)}").iterdir())
    costs.merge_costs(second, folder)
    assert stored() == want
    for again in (third, second, third):
        costs.merge_costs(again, folder)
        assert stored() == want
    assert set((tmp_path / "history" / f"cost_date={day(0)}").iterdir()) == untouched
    costs.merge_costs(first.union(second).union(third), folder)
    assert stored() == want


@pytest.fixture
def ops(spark):
    new_year = dt.date(2026, 1, 1)
    return spark.createDataFrame([
        (1, "P1", "Acquiring", day(0), D(0), None, D("-2.40")), (2, "P1", "Delivery", day(2), D(120), D(-12), D(100)),
        (3, "P1", "Client return", day(3), D(-120), D(12), None), (4, "P2", "Acquiring", day(0), D(0), D(0), D("-9.00")),
        (5, None, "Acquiring", day(0), D(0), D(0), D("-5.00")), (6, None, "Delivery", day(4), D(12), D(0), D(1)),
        (7, None, "Storage", day(5), D(0), D(0), D(-50)), (8, None, "Promotion", day(0), None, None, D(-24)),
        (9, None, "Promotion", new_year, None, None, D("-12.20")), (10, "P3", "Delivery reversal", new_year, D("-1.22"), D(0), D(0)),
        (11, "P1", "Acquiring", day(2), D(0), None, None)], OPS)


def test_daily_settlement_result(spark, ops):
    got = {r.day: tuple(r)[1:] for r in settlement_ops.daily_result(ops).collect()}
    want = {day(0): (0, 0, 0, -2.4, 20, -2 - 20), day(2): (1, 120, -12, 0, 0, 90), day(3): (-1, -120, 12, 0, 0, -90),
            day(4): (1, 12, 0, 0, 0, 10), day(5): (0, 0, 0, 0, 0, 0),
            dt.date(2026, 1, 1): (-1, -1.22, 0, 0, 10, -11)}
    assert got.keys() == want.keys()
    for d, values in want.items():
        assert [float(v) for v in got[d]] == pytest.approx(values), d
    assert [tuple(r) for r in settlement_ops.acquiring_fees(ops).orderBy("operation_date").collect()] == [
        (day(0), D("-2.40"), 1), (day(2), 0, 1)]
    orders = spark.createDataFrame([("P1", "10"), ("P1", "10"), ("P3", "junk")], "posting_number string, vat_code string")
    revenue = {r.operation_date: r.revenue_ex_vat for r in settlement_ops.revenue_by_vat_code(ops, orders).collect()}
    assert revenue[day(2)] == pytest.approx(120 / 1.1) and revenue[dt.date(2026, 1, 1)] == pytest.approx(-1)


def test_a_waiting_fee_counts_once_its_delivery_lands(spark, ops, tmp_path):
    source, store, checkpoint = (str(tmp_path / n) for n in ("settlement_ops.parquet", "store", "checkpoint"))

    def land(rows):
        rows.write.mode("append").parquet(source)
        fees.keep_acquiring_fees(common.stream_table(spark, str(tmp_path), "settlement_ops"), store, checkpoint)
        return {r.operation_date: r.acquiring for r in fees.read_acquiring_fees(spark, store).collect()}

    assert land(ops.where("operation_id IN (1, 4, 5, 6)")) == {}
    assert land(ops.where("operation_id = 2")) == {day(0): D("-2.40")}  # after a restart
    everything = land(ops.where("operation_id NOT IN (1, 2, 4, 5, 6)").union(ops.where("operation_id = 2")))
    assert everything == {r.operation_date: r.acquiring for r in settlement_ops.acquiring_fees(ops).collect()}
