"""Approximate queries against exact brute-force answers over the same tables."""

from __future__ import annotations

import math

import pyspark.sql.functions as F

from funnelscope import jobs
from funnelscope.operators.sketches import heavy_listings
from funnelscope.sources.tables import Tables
from tests.oracle import duck


def _within(estimate, exact, rel=0.05):
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) <= rel * exact


def test_listing_reach_within_five_percent(spark, sf001):
    got = {r["dt"]: r for r in jobs.approx_listing_reach_job(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT dt, count(DISTINCT listing_id) FILTER (WHERE impressions > 0), "
        "count(DISTINCT listing_id) FILTER (WHERE clicks > 0) FROM funnel_daily GROUP BY dt").fetchall()
    assert len(got) == len(exact)
    for dt, shown, clicked in exact:
        assert _within(got[dt]["shown"], shown) and _within(got[dt]["clicked"], clicked)


def test_active_items_within_five_percent(spark, sf001):
    got = {r["sale_date"]: r["items"] for r in jobs.approx_ledger_active_items_job(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT sale_date, count(DISTINCT upper(trim(item_id))) FROM sales_ledger "
        "WHERE doc_type = 'Sale' GROUP BY sale_date").fetchall()
    assert len(got) == len(exact)
    for day, n in exact:
        assert _within(got[day], n)


def test_ctr_quartiles_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    p = jobs.report_params(t)
    from funnelscope.plans import report as R
    gated = R.gate(jobs.base(t, p), p).where("eligible = 1")
    values = {}
    for r in gated.select("group_label", "ctr").collect():
        values.setdefault(r["group_label"], []).append(r["ctr"])
    got = jobs.approx_ctr_quartiles_job(spark, sf001).collect()
    assert {r["group_label"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["group_label"]])
        n = len(vals)
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for p_, q in ((0.25, r["q1"]), (0.5, r["q2"]), (0.75, r["q3"])):
            target = math.ceil(p_ * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_listings_bounds(spark, sf001):
    funnel = Tables(spark, sf001).funnel_daily
    exact = {r[0]: r[1] for r in funnel.groupBy("listing_id").agg(
        F.sum(F.coalesce("impressions", F.lit(0)))).collect()}
    total = sum(exact.values())
    got = {r["listing_id"]: r["impressions"] for r in heavy_listings(funnel).collect()}
    for lid, value in exact.items():
        if value > 0.001 * total:
            assert lid in got
        if value < 0.0005 * total:
            assert lid not in got
    for lid, est in got.items():
        assert exact[lid] - 0.0005 * total <= est <= exact[lid]


def test_heavy_listings_with_tight_summary(spark):
    # Made-up traffic: one hot listing with a third of all impressions and a
    # long tail, summarised with few counters so the reduction really cuts.
    rows = [(1, 3000)] + [(100 + i, 10) for i in range(600)]
    df = spark.createDataFrame(rows, "listing_id long, impressions long").repartition(4)
    got = {r["listing_id"]: r["impressions"]
           for r in heavy_listings(df, share=0.05, floor_share=0.02).collect()}
    assert set(got) == {1}
    assert 3000 - 9000 * 0.02 <= got[1] <= 3000
