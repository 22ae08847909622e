"""Weekly reports for a run of past weeks, resumable after a stop.

Pending weeks are built in groups, each in one plan (one pass over the
facts, each funnel row tagged with its week), and written as one
``report_date`` partition per week with dynamic partition overwrite, so a
rerun replaces those weeks and nothing else.  Marker rows of a finished
group (in ``<out>/_done``) let a restarted backfill skip its weeks.  Weeks
cut off before their markers are not read and are written again.
"""

from __future__ import annotations

import datetime as _dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..params import ReportParams

#: Weeks that are built and marked together.
GROUP_WEEKS = 8

#: Columns kept for each week of the backfill.
BACKFILL_COLUMNS = ("report_date", "item_id", "listing_id", "group_label", "manager",
                    "impressions", "clicks", "orders", "ctr", "cr", "stock",
                    "distribution", "eligible", "verdict", "group_verdict")


def week_ends(first_end: _dt.date, last_end: _dt.date) -> list[_dt.date]:
    """End dates from first to last in steps of 7 days (a whole number of weeks)."""
    days = (last_end - first_end).days
    if days < 0 or days % 7:
        raise ValueError("first and last end date must be a whole number of weeks apart")
    return [first_end + _dt.timedelta(days=7 * i) for i in range(days // 7 + 1)]


def completed_weeks(spark: SparkSession, out: str) -> set[_dt.date]:
    """Report dates whose week finished writing (marker rows)."""
    try:
        rows = spark.read.parquet(f"{out}/_done").select("report_date").distinct().collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise
    return {r[0] for r in rows}


def backfill(spark: SparkSession, build_weeks: Callable[[ReportParams, list], DataFrame],
             params: ReportParams, first_end: _dt.date, last_end: _dt.date,
             out: str, *, group_weeks: int = GROUP_WEEKS) -> list[_dt.date]:
    """Write every not-yet-completed week, ``group_weeks`` at a time; return
    the report dates written.

    ``build_weeks(params, ends)`` returns the report rows of all given
    period ends (with their ``report_date``).  A group's markers follow only
    after its write committed, so a stop leaves at most one group to repeat.
    """
    done = completed_weeks(spark, out)
    pending = [e for e in week_ends(first_end, last_end)
               if params.with_end(e).report_date not in done]
    written = []
    for at in range(0, len(pending), group_weeks):
        group = pending[at:at + group_weeks]
        rows = build_weeks(params, group).select(*BACKFILL_COLUMNS)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("report_date").parquet(out))
        dates = [params.with_end(e).report_date for e in group]
        (spark.createDataFrame([(d,) for d in dates], "report_date date")
         .write.mode("append").parquet(f"{out}/_done"))
        written += dates
    return written


def read_backfill(spark: SparkSession, out: str) -> DataFrame:
    """The rows of all completed weeks."""
    done = sorted(completed_weeks(spark, out))
    return spark.read.parquet(out).where(F.col("report_date").isin(done)).select(*BACKFILL_COLUMNS)
