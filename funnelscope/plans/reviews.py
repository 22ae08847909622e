"""What became of items sent for review, over a run of weekly reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import LOW_IMPRESSIONS, LOW_STOCK, NORMAL, REVIEW


def review_streaks(verdicts: DataFrame, last: _dt.date) -> DataFrame:
    """(item_id, weeks, since, reviews) per item sent for review on ``last``.

    ``verdicts`` is (item_id, report_date, verdict) of weekly reports.  weeks
    counts the unbroken run of reviews that ends on ``last``, since is its first
    report, and reviews counts all reports that sent the item for review.  A
    missing week or any other verdict, NULL included, breaks a run.
    """
    reviews = verdicts.where((F.col("verdict") == REVIEW) & (F.col("report_date") <= F.lit(last)))
    back = Window.partitionBy("item_id").orderBy(F.desc("report_date"))
    # In an unbroken run, the n-th newest review is n - 1 weeks old.
    in_run = F.datediff(F.lit(last), "report_date") == 7 * (F.row_number().over(back) - 1)
    return (reviews.withColumn("in_run", in_run).groupBy("item_id").agg(
        F.count_if("in_run").alias("weeks"),
        F.min(F.when(F.col("in_run"), F.col("report_date"))).alias("since"),
        F.count(F.lit(1)).alias("reviews")).where("weeks > 0"))


def review_recovery(verdicts: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """(entered, weeks_later, items, normal, review, gated, gone): what the items
    that a report newly sent for review are in each later report.

    An item enters with a review that no review a week earlier precedes; the
    report of ``first`` has none before it, so nothing enters there.
    """
    weekly = verdicts.select("item_id", "report_date", "verdict")
    own = Window.partitionBy("item_id").orderBy("report_date")
    before = F.lag(F.struct("report_date", "verdict")).over(own)
    repeated = (before["verdict"] == REVIEW) & (F.datediff("report_date", before["report_date"]) == 7)
    entries = (weekly.withColumn("repeated", F.coalesce(repeated, F.lit(False)))
               .where((F.col("verdict") == REVIEW) & ~F.col("repeated") & (F.col("report_date") > F.lit(first)))
               .select("item_id", F.col("report_date").alias("entered")))
    weeks = F.floor(F.datediff(F.lit(last), "entered") / 7).cast("int")
    asked = entries.where(weeks > 0).select(
        "item_id", "entered", F.explode(F.sequence(F.lit(1), weeks)).alias("weeks_later"))
    later = asked.withColumn("report_date", F.date_add("entered", F.col("weeks_later") * 7)) \
        .join(weekly, ["item_id", "report_date"], "left")
    verdict = F.col("verdict")
    return later.groupBy("entered", "weeks_later").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(verdict == NORMAL).alias("normal"),
        F.count_if(verdict == REVIEW).alias("review"),
        F.count_if(verdict.isin(LOW_STOCK, LOW_IMPRESSIONS)).alias("gated"),
        F.count_if(verdict.isNull()).alias("gone"))
