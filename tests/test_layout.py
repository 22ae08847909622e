"""Fact tables stored partitioned by day give the same results and are
pruned by directory."""

from __future__ import annotations

import os

from funnelscope import jobs
from funnelscope.plans import sql_text
from funnelscope.sources.tables import Tables
from funnelscope.streaming import common as SCM
from funnelscope.streaming import funnel as SF
from tests.oracle import assert_same, duck


def test_partitioned_facts(spark, sf001, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for name in os.listdir(sf001):
        if name.endswith(".parquet") and name not in ("funnel_daily.parquet", "stock_daily.parquet"):
            os.symlink(os.path.join(sf001, name), root / name)
    for name in ("funnel_daily", "stock_daily"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) \
            .write.partitionBy("dt").parquet(str(root / f"{name}.parquet"))
    t = Tables(spark, str(root))
    p = jobs.report_params(t)
    df = jobs.base(t, p)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, jobs.base_catalog_job(spark, sf001).collect()))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    stream = SCM.stream_table(spark, str(root), "funnel_daily")
    SF.keep_funnel_totals(stream, store, ckpt)
    assert_same(SF.read_funnel_totals(spark, store), duck(sf001), sql_text("funnel_stream_totals"))
