"""Queries without a DuckDB statement, checked against brute-force Python,
round trips or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from funnelscope import jobs
from funnelscope.operators.graph import item_components
from funnelscope.plans import backfill as BF
from funnelscope.plans import model as MD
from funnelscope.plans import report as R
from funnelscope.sources.tables import Tables


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for item, listing in pairs:
        a, b = find(("i", item)), find(("l", listing))
        if a != b:
            parent[max(a, b)] = min(a, b)
    return find


def test_components_match_union_find(spark, sf001):
    listing = Tables(spark, sf001).listing
    pairs = {(r[0], r[1]) for r in listing.collect() if r[1] is not None}
    find = _union_find(pairs)
    members = {}
    for item, lst in pairs:
        root = find(("i", item))
        members.setdefault(root, (set(), set()))
        members[root][0].add(item)
        members[root][1].add(lst)
    want = {}
    for items, listings in members.values():
        for item in items:
            want[item] = (min(items), len(items), len(listings))
    got = {r["item_id"]: (r["component"], r["items"], r["listings"])
           for r in item_components(listing).collect()}
    assert got == want


def test_components_chain(spark):
    # Made-up listing rows: a chain a-1-b-2-c plus a lone item d.
    rows = [("c", 2), ("b", 2), ("b", 1), ("a", 1), ("d", 9), ("e", None)]
    df = spark.createDataFrame(rows, "item_id string, listing_id long")
    got = {r["item_id"]: (r["component"], r["items"], r["listings"])
           for r in item_components(df).collect()}
    assert got == {"a": ("a", 3, 2), "b": ("a", 3, 2), "c": ("a", 3, 2), "d": ("d", 1, 1)}


def test_verdict_changes_against_two_reports(spark, sf001):
    t = Tables(spark, sf001)
    p = jobs.report_params(t)
    prev_p = p.with_end(p.end - dt.timedelta(days=7))
    prev = {r["item_id"]: r["verdict"] for r in R.classify(jobs.base(t, prev_p), prev_p).collect()}
    cur = {r["item_id"]: r["verdict"] for r in R.classify(jobs.base(t, p), p).collect()}
    want = {}
    for item in set(prev) | set(cur):
        a = prev[item] if item in prev else "absent"
        b = cur[item] if item in cur else "absent"
        if item not in prev or item not in cur or a != b:
            want[item] = (a, b)
    got = {r["item_id"]: (r["previous_verdict"], r["current_verdict"])
           for r in jobs.verdict_changes_job(spark, sf001).collect()}
    assert got == want


def test_backfill_equals_weekly_reports_and_resumes(spark, sf001):
    t = Tables(spark, sf001)
    p = jobs.report_params(t)
    out = tempfile.mkdtemp(prefix="backfill-test-")
    first = p.end - dt.timedelta(days=14)

    def build(week):
        return jobs.report(t, week, with_cards=False)

    def build_weeks(params, ends):
        return jobs.weekly_reports(t, params, ends)

    written = BF.backfill(spark, build_weeks, p, first, p.end, out)
    assert len(written) == 3
    assert BF.backfill(spark, build_weeks, p, first, p.end, out) == []
    got = BF.read_backfill(spark, out)
    for end in BF.week_ends(first, p.end):
        week = p.with_end(end)
        want = build(week).select(*BF.BACKFILL_COLUMNS).collect()
        have = got.where(got.report_date == week.report_date).collect()
        key = lambda r: r["item_id"]
        assert sorted(map(tuple, sorted(want, key=key))) == sorted(map(tuple, sorted(have, key=key)))
    # Weeks whose markers are missing (a stop before they were written) are
    # written again, once.
    marker = os.path.join(out, "_done")
    for name in os.listdir(marker):
        os.remove(os.path.join(marker, name))
    os.rmdir(marker)
    assert BF.backfill(spark, build_weeks, p, first, p.end, out) == written
    assert BF.read_backfill(spark, out).where(f"report_date = '{p.report_date}'").count() == \
        build(p).count()


def test_expected_ctr_beats_global_rate_on_held_out_week(spark, sf001):
    t = Tables(spark, sf001)
    p = jobs.report_params(t)
    traffic = MD.traffic_by_part(t.funnel_daily, t.listing, p.start, p.end)
    history = (traffic.where("part != 'scored'").groupBy("item_id")
               .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))
    expected = {r["item_id"]: r["expected_ctr"]
                for r in MD.fit(history, MD.item_attributes(t.assortment)).collect()}
    held_out = traffic.where("part = 'scored'").collect()
    hist = history.agg({"clicks": "sum", "impressions": "sum"}).first()
    global_rate = hist["sum(clicks)"] / hist["sum(impressions)"]
    model_err = base_err = 0.0
    for r in held_out:
        if r["impressions"] and r["item_id"] in expected:
            ctr = r["clicks"] / r["impressions"]
            model_err += r["impressions"] * (ctr - expected[r["item_id"]]) ** 2
            base_err += r["impressions"] * (ctr - global_rate) ** 2
    assert model_err < base_err


def test_base_weeks_with_overlapping_and_gapped_periods(spark, sf001):
    from funnelscope.plans import base as B
    from funnelscope.params import ReportParams
    t = Tables(spark, sf001)
    last = jobs.latest_funnel_day(t.funnel_daily)
    ends = [last - dt.timedelta(days=14), last - dt.timedelta(days=7), last]
    for period in (10, 3):
        p = ReportParams(end_date=last, period_days=period)
        weeks = B.base_weeks(t.assortment, t.item_barcode, t.item_dim, t.item_master,
                             t.group_owner, t.listing, t.stock_daily, t.funnel_daily, p, ends)
        for end in ends:
            want = sorted(tuple(r) for r in jobs.base(t, p.with_end(end)).collect())
            got = sorted(tuple(r)[1:] for r in weeks.where(weeks.period_end == end).collect())
            assert got == want, (period, end)


def test_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    from funnelscope.operators import graph

    stored = []
    keep = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, name: stored.append(1) or keep(df, name))
    chain = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    rows = graph.connected_components(chain.union(spark.sql("SELECT 5000L, 5000L"))).collect()
    assert {(r.node, r.component) for r in rows} == {(n, 0) for n in range(1001)}
    assert len(stored) < 25
