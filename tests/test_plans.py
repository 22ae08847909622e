"""Shape of the physical plans: pushdown, pruning, no single-task steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from funnelscope import jobs
from funnelscope.operators import stock
from funnelscope.sources.tables import Tables


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filters_reach_the_scans(spark, sf001):
    t = Tables(spark, sf001)
    p = jobs.report_params(t)
    plan = _plan(jobs.base(t, p))
    assert f"GreaterThanOrEqual(dt,{p.start.isoformat()})" in plan
    assert f"LessThanOrEqual(dt,{p.end.isoformat()})" in plan
    assert f"EqualTo(dt,{p.end.isoformat()})" in plan
    assert "EqualTo(company,C01)" in plan


def test_funnel_scan_reads_only_needed_columns(spark, sf001):
    t = Tables(spark, sf001)
    p = jobs.report_params(t)
    plan = _plan(jobs.base(t, p))
    funnel = [line for line in plan.splitlines() if "funnel_daily.parquet" in line]
    assert funnel and all("loaded_at" not in line and "order_amount" not in line for line in funnel)


def test_report_has_no_single_partition_step_and_one_udf(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(jobs.report(t, jobs.report_params(t)))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only one partial row per task may meet in one task: a keyless
            # aggregate (the overall baseline), never raw rows.
            assert "HashAggregate(keys=[]" in lines[i + 1] and "partial_" in lines[i + 1]
    assert "BatchEvalPython" not in plan
    # The NFC key normaliser: once on report labels, once on the sheet.
    assert plan.count("ArrowEvalPython") <= 2


def test_base_runs_without_python(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(jobs.base(t, jobs.report_params(t)))
    assert "Python" not in plan


def test_ledger_measures_combine_on_the_map_side(spark, sf001):
    plan = _plan(jobs.net_units_job(spark, sf001))
    assert plan.count("HashAggregate") >= 2


def test_fact_jobs_do_not_copy_rows_for_distinct_counts(spark, sf001):
    # A distinct aggregate next to other aggregates plans an Expand, which
    # copies every input row before the shuffle.
    for name in ("item_stock_daily", "listing_funnel_totals", "ledger_profile",
                 "base_catalog", "group_week_funnel"):
        plan = _plan(getattr(jobs, f"{name}_job")(spark, sf001))
        assert "Expand" not in plan, name


def test_stock_series_tasks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(stock, "ROWS_PER_TASK", 100)
    rows = spark.range(6000).selectExpr(
        "date_add(date'2025-12-01', cast(id div 3000 as int)) dt",
        "cast(id div 2 as string) item_id", "cast(id % 2 as string) size_id", "1 qty")
    series = stock.item_stock_daily(rows).withColumn("task", F.spark_partition_id())
    items = [r["count"] for r in series.groupBy("task").count().collect()]
    assert sum(items) == 3000 and max(items) <= 100
    assert _plan(series).count("Exchange") == 1  # rows are dealt out once
