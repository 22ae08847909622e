"""Runs of weekly reviews, on verdicts worked out by hand and on whole reports."""

from __future__ import annotations

import datetime as dt

import pytest

from funnelscope import jobs
from funnelscope.plans.reviews import review_recovery, review_streaks
from funnelscope.sources.tables import Tables

LAST = dt.date(2025, 12, 29)


def week(back: int) -> dt.date:
    return LAST - dt.timedelta(days=7 * back)


#: Verdicts by item, the newest report first; '-' is a missing row.
VERDICTS = {
    "steady": "RRRR", "new": "RNNN", "gap": "RR-R", "null": "R0RR", "gated": "RLRR",
    "mended": "NRRR", "gone": "-RNR", "never": "NNNN",
}
NAMES = {"R": "review", "N": "normal", "L": "low_stock", "0": None}


@pytest.fixture(scope="module")
def verdicts(spark):
    return spark.createDataFrame(
        [(item, week(back), NAMES[v]) for item, row in VERDICTS.items() for back, v in enumerate(row) if v != "-"],
        "item_id string, report_date date, verdict string")


def test_streaks(verdicts):
    got = {r.item_id: (r.weeks, r.since, r.reviews) for r in review_streaks(verdicts, LAST).collect()}
    assert got == {"steady": (4, week(3), 4), "new": (1, week(0), 1), "gap": (2, week(1), 3),
                   "null": (1, week(0), 3), "gated": (1, week(0), 3)}


def test_recovery(verdicts):
    got = {(r.entered, r.weeks_later): tuple(r)[2:] for r in review_recovery(verdicts, week(3), LAST).collect()}
    # Only 'gone' enters at week(1), and 'gap' does too, after its missing week.
    assert got == {(week(1), 1): (2, 0, 1, 0, 1)}


def test_streaks_equal_those_of_single_reports(spark, sf0001):
    t = Tables(spark, sf0001)
    p = jobs.report_params(t)
    first_day = t.funnel_daily.selectExpr("min(dt)").first()[0]
    reports, end = [], p.end
    while end - dt.timedelta(days=6) >= first_day:
        rows = jobs.R.classify(jobs.base(t, p.with_end(end)), p.with_end(end))
        reports.append({r.item_id for r in rows.where("verdict = 'review'").select("item_id").collect()})
        end -= dt.timedelta(days=7)
    want = {}
    for item in reports[0]:
        run = next((i for i, r in enumerate(reports) if item not in r), len(reports))
        want[item] = (run, p.report_date - dt.timedelta(days=7 * (run - 1)), sum(item in r for r in reports))
    got = {r.item_id: (r.weeks, r.since, r.reviews) for r in jobs.review_streaks_job(spark, sf0001).collect()}
    assert want and got == want


def test_coverage_counts_what_the_report_holds(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    p = jobs.report_params(t)
    out = str(tmp_path / "weekly")
    rows = jobs.run_weekly_report(t, p, out).collect()
    found = {r.listing_id: r.found for r in spark.read.parquet(f"{out}/card_cache").collect()}
    got = spark.read.parquet(f"{out}/coverage").first().asDict()
    assert rows and got == {
        "report_date": p.report_date, "rows": len(rows), "with_manager": sum(r.manager != "unknown" for r in rows),
        "with_card": sum(found.get(r.listing_id, False) for r in rows),
        "with_created_on": sum(r.created_on != "" for r in rows),
        "targets": len(found), "targets_found": sum(found.values())}
    assert 0 < got["with_card"] < got["rows"]
