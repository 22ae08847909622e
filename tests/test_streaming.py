"""Streams fed in several landings with a restart in between end where a
single batch over all rows ends, and match the statements."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelscope.plans import sql_text
from funnelscope.sources.tables import Tables
from funnelscope.streaming import common as SCM
from funnelscope.streaming import funnel as SF
from funnelscope.streaming import ledger as SL
from funnelscope.streaming import stock as SS
from tests.oracle import assert_same, duck


def _land_in_parts(df, order_col, parts, folder, name):
    """Write ``df`` as ``parts`` files in ``order_col`` order (made-up landing
    schedule for the test); returns the file paths in landing order."""
    # A test-sized table: one ordered window is fine here.
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"staging-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        part_file = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        paths.append((os.path.join(path, part_file), f"{name}_part{i}.parquet"))
    return paths


def _run_in_two_sessions_of_landings(spark, df, order_col, name, keep, parts=4):
    base = tempfile.mkdtemp(prefix="stream-test-")
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    files = _land_in_parts(df, order_col, parts, base, name)
    store, ckpt = os.path.join(base, "store"), os.path.join(base, "ckpt")
    half = parts // 2
    for src, dst in files[:half]:
        os.link(src, os.path.join(inbox, dst))
    keep(SCM.stream_table(spark, inbox, name, max_files_per_trigger=1), store, ckpt)
    # Restart from the checkpoint after more files landed.
    for src, dst in files[half:]:
        os.link(src, os.path.join(inbox, dst))
    keep(SCM.stream_table(spark, inbox, name, max_files_per_trigger=1), store, ckpt)
    return store


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


@pytest.fixture(autouse=True)
def compact_after_every_run(monkeypatch):
    monkeypatch.setattr(SCM, "COMPACT_AFTER", 1)


def test_funnel_totals_across_restart(spark, sf001, tables):
    store = _run_in_two_sessions_of_landings(spark, tables.funnel_daily, "loaded_at",
                                             "funnel_daily", SF.keep_funnel_totals)
    assert_same(SF.read_funnel_totals(spark, store), duck(sf001), sql_text("funnel_stream_totals"))


def test_closed_days_across_restart(spark, sf001, tables):
    store = _run_in_two_sessions_of_landings(spark, tables.funnel_daily, "loaded_at",
                                             "funnel_daily", SF.keep_closed_days)
    assert_same(SF.read_closed_days(spark, store), duck(sf001),
                sql_text("funnel_stream_closed_days"))


def test_ledger_dedup_across_restart(spark, sf001, tables):
    store = _run_in_two_sessions_of_landings(spark, tables.sales_ledger, "line_id",
                                             "sales_ledger", SL.keep_dedup_units)
    assert_same(SL.read_dedup_units(spark, store), duck(sf001),
                sql_text("ledger_stream_dedup_units"))


def test_latest_stock_ignores_older_late_snapshots(spark, sf001, tables):
    # Land the snapshots newest first, so older days always arrive late.
    store = _run_in_two_sessions_of_landings(spark, tables.stock_daily, F.col("dt").desc(),
                                             "stock_daily", SS.keep_latest_stock)
    assert_same(SS.read_latest_stock(spark, store), duck(sf001), sql_text("stock_stream_latest"))
    assert spark.read.parquet(f"{store}/_snapshots").count() == 2


def test_a_snapshot_without_its_entry_is_not_read(spark, tmp_path):
    store = str(tmp_path)
    rows = spark.createDataFrame([("a", 1)], "item_id string, stock bigint").selectExpr(
        "item_id", "date'2024-01-01' AS latest_dt", "stock")
    for batch in range(2):
        SCM.write_batch(rows, store, batch)
    rows.selectExpr("*", "1L AS batch_id").write.parquet(f"{store}/_merged/cut-off")
    assert [r.stock for r in SS.read_latest_stock(spark, store).collect()] == [2]
    SCM.compact(spark, store, SS.STORE_SCHEMA, SS.latest_stock)
    SCM.write_batch(rows, store, 2)
    SCM.write_batch(rows, store, 2)
    assert [r.stock for r in SS.read_latest_stock(spark, store).collect()] == [3]
