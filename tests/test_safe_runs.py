"""What must hold when data lands late, is damaged, or is written oddly."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from funnelscope import jobs
from funnelscope.operators import lookup as L
from funnelscope.params import ReportParams
from funnelscope.plans import backfill as BF
from funnelscope.plans import base as B
from funnelscope.plans import manifest as MF
from funnelscope.sources import sinks
from funnelscope.sources.tables import SCHEMAS, Tables
from funnelscope.streaming import common as SCM
from funnelscope.streaming import funnel as SF

DAY = dt.date(2025, 3, 10)


def _funnel(spark, rows):
    """(days before DAY, listing, impressions, clicks, orders, landing lag)."""
    full = [(DAY - dt.timedelta(d), listing, i, c, o, None, None, None, None,
             dt.datetime.combine(DAY - dt.timedelta(d - lag), dt.time(6))) for d, listing, i, c, o, lag in rows]
    return spark.createDataFrame(full, SCHEMAS["funnel_daily"])


def _tables(spark):
    """Four made-up items: A sells, B has stock only, C has traffic only, D is a service."""
    frames = {
        "assortment": [(i, "BG", "Dep", "007", "Shoes", s, "Br", buyer, None) for i, s, buyer in
                       [("A", "S1", "Ann"), ("A", "S2", "Ann"), ("B", "S1", "Bob"), ("C", "S1", "Ann"), ("D", "S1", "Ann")]],
        "item_barcode": [(i, d, "C01") for i, d in [("A", "d1"), ("A", "d2"), ("A", "d2"), ("B", "d1"), ("C", "d3"), ("D", "d1")]],
        "item_dim": [("d1", "M", "C01"), ("d2", "L", "C01"), ("d3", None, "C01")],
        "item_master": [(i, "C01", "Goods") for i in "ABC"] + [("D", "C01", "Service")],
        "group_owner": [("007", "Br", "Max"), ("007", "Other", None), ("007", "Other", "Lea")],
        "listing": [("A", 1), ("B", 2), ("C", 3), ("D", 4)],
        "stock_daily": [(DAY, "A", "M", 5), (DAY, "A", "L", 0), (DAY, "B", "M", 2), (DAY - dt.timedelta(1), "B", "M", 90)],
    }
    made = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()}
    made["funnel_daily"] = _funnel(spark, [(0, 1, 100, 10, 1, 1), (3, 1, 100, None, 1, 1), (1, 3, 40, 4, 0, 9), (50, 2, 999, 9, 9, 1)])
    return Tables.from_frames(spark, made)


def _base(spark, variant, **filters):
    rows = jobs.base(_tables(spark), ReportParams(end_date=DAY, **filters), variant).collect()
    return {r.item_id: (r.season, r.owner, r.impressions, r.clicks, r.orders, r.stock, float(r.distribution_pct)) for r in rows}


A, B_, C_ = ("S2", 200, 10, 2, 5), ("S1", 0, 0, 0, 2), ("S1", 40, 4, 0, 0)


@pytest.mark.parametrize("variant,expected", [
    ("catalog", {"A": ("Max", A, 100.0), "B": ("Max", B_, 100.0), "C": ("Max", C_, 0.0)}),
    ("activity", {"A": ("Max", A, 50.0), "B": ("Max", B_, 100.0), "C": ("Max", C_, 0.0)}),
    ("stocked_or_active", {"A": ("Ann", A, 50.0), "B": ("Bob", B_, 100.0), "C": ("Ann", C_, 0.0)}),
    ("stocked", {"A": ("Ann", A, 50.0), "B": ("Bob", B_, 100.0)}),
])
def test_base_rows_worked_out_by_hand(spark, variant, expected):
    assert _base(spark, variant) == {i: (v[0], owner, *v[1:], pct) for i, (owner, v, pct) in expected.items()}


@pytest.mark.parametrize("variant,owner,items", [
    ("catalog", "Max", "ABC"), ("activity", "Max", "ABC"), ("stocked_or_active", "Ann", "AC"), ("stocked", "Bob", "B")])
def test_owner_filter_uses_the_owner_shown(spark, variant, owner, items):
    params = ReportParams(end_date=DAY, filters={"owner": [owner]})
    assert "".join(sorted(r.item_id for r in jobs.base(_tables(spark), params, variant).collect())) == items
    t = _tables(spark)
    sizes = B.size_distribution(t.assortment, t.item_barcode, t.item_dim, t.item_master, t.group_owner, t.stock_daily,
                                ReportParams(end_date=DAY, filters={"owner": ["Max"]})).collect()
    assert {(r.item_id, r.total_sizes, r.listed_sizes) for r in sizes} == {("A", 2, 2), ("B", 1, 1), ("C", 1, 0)}


def test_on_time_rows_count_after_their_day_closed(spark, tmp_path):
    landed, store, ckpt = (str(tmp_path / n) for n in ("in", "store", "ckpt"))
    batches = [[(5, 1, 10, 1, 0, 1)], [(0, 1, 7, 1, 1, 1)], [(5, 2, 30, 3, 1, 2), (5, 2, 99, 9, 9, 8)]]
    for rows in batches:  # the last batch brings an on-time row for a day that has closed
        _funnel(spark, rows).write.mode("append").parquet(f"{landed}/funnel_daily.parquet")
        SF.keep_closed_days(SCM.stream_table(spark, landed, "funnel_daily"), store, ckpt)
    early, late = DAY - dt.timedelta(5), DAY
    assert {tuple(r) for r in SF.read_closed_days(spark, store).collect()} == {(early, 2, 40, 4, 1, 1), (late, 1, 7, 1, 1, 0)}
    assert [r.dt for r in SF.read_closed_days(spark, store, complete=False).collect()] == [early]


def test_files_that_land_between_two_jobs_are_seen(spark, tmp_path):
    path = str(tmp_path / "funnel_daily.parquet")
    _funnel(spark, [(3, 1, 1, 1, 1, 1)]).write.parquet(path)
    before = jobs.latest_funnel_day(Tables(spark, str(tmp_path)).funnel_daily)
    _funnel(spark, [(0, 1, 1, 1, 1, 1)]).write.mode("append").parquet(path)
    assert (before, jobs.latest_funnel_day(Tables(spark, str(tmp_path)).funnel_daily)) == (DAY - dt.timedelta(3), DAY)


def test_a_rerun_without_rows_clears_its_date_only(spark, tmp_path):
    out = str(tmp_path / "out")
    for end, keep in ((DAY, True), (DAY + dt.timedelta(1), True), (DAY, False)):
        params = ReportParams(end_date=end)
        date = params.report_date
        report = spark.createDataFrame([("A", 5, date)] if keep else [], "item_id string, impressions long, report_date date")
        sinks.write_report(report, report.select("impressions", "report_date"), MF.manifest(spark, params), out)
    assert [r.report_date for r in spark.read.parquet(f"{out}/report").collect()] == [ReportParams(end_date=DAY + dt.timedelta(1)).report_date]


def test_a_damaged_cache_is_rebuilt_and_a_good_one_is_left_alone(spark, tmp_path):
    fresh = spark.createDataFrame([(1, 3, "", True)], sinks.CACHE_SCHEMA)
    path = tmp_path / "cache"
    path.mkdir()
    (path / "part-0.parquet").write_text("not a table")
    assert sinks.cached_cards(spark, str(path), lambda: fresh, reuse=True).count() == 1
    assert sinks.cached_cards(spark, str(path), lambda: pytest.fail("no refresh needed"), reuse=True).count() == 1


def test_only_an_unreadable_manager_sheet_gives_an_empty_lookup(spark, tmp_path):
    missing = os.path.join(tmp_path, "none.parquet")
    assert L.load_mapping(spark, lambda: spark.read.parquet(missing)).count() == 0
    with pytest.raises(RuntimeError, match="cluster"):
        L.load_mapping(spark, lambda: (_ for _ in ()).throw(RuntimeError("no shared folder on this cluster")))


def test_a_backfill_that_stops_keeps_its_finished_weeks(spark, tmp_path):
    built = []

    def build(params, ends):
        if len(built) == 2:
            raise RuntimeError("stopped")
        built.append(ends)
        empty = {c: "CAST(NULL AS string)" for c in BF.BACKFILL_COLUMNS} | {"report_date": "day"}
        return spark.createDataFrame([(params.with_end(e).report_date,) for e in ends], "day date") \
            .selectExpr(*[f"{value} AS {name}" for name, value in empty.items()])

    params, out = ReportParams(end_date=DAY), str(tmp_path / "weeks")
    first = DAY - dt.timedelta(weeks=4)
    with pytest.raises(RuntimeError):
        BF.backfill(spark, build, params, first, DAY, out, group_weeks=2)
    # A week that was written but not marked is not read.
    build_last = built.pop()
    (build(params, [DAY]).write.mode("append").partitionBy("report_date").parquet(out))
    built.clear()
    assert BF.read_backfill(spark, out).count() == 4
    assert BF.backfill(spark, build, params, first, DAY, out, group_weeks=2) == [params.report_date]
    assert built == [[DAY]] and DAY not in build_last
    assert BF.read_backfill(spark, out).count() == 5
