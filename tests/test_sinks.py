"""Writers and readers: round trips, reruns and cache reuse."""

from __future__ import annotations

import datetime as dt
import os

from funnelscope import jobs
from funnelscope.operators.requests import photo_audit, parse_id_list
from funnelscope.plans.facets import facet_values
from funnelscope.sources import sinks
from funnelscope.sources.files import read_id_text, read_manager_sheet
from funnelscope.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_weekly_run_is_idempotent_per_date(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    p = jobs.report_params(t)
    earlier = p.with_end(p.end - dt.timedelta(days=7))
    out = str(tmp_path / "out")
    first_earlier = _rows(jobs.run_weekly_report(t, earlier, out))
    first = _rows(jobs.run_weekly_report(t, p, out, write_base=True))
    again = _rows(jobs.run_weekly_report(t, p, out))
    assert first == again
    assert first == _rows(jobs.report(t, p).select(*jobs.R.REPORT_COLUMNS))
    stored = spark.read.parquet(f"{out}/report")
    assert stored.where(f"report_date = '{earlier.report_date}'").count() == len(first_earlier)
    totals = spark.read.parquet(f"{out}/totals").where(f"report_date = '{p.report_date}'").collect()
    assert len(totals) == 1 and totals[0]["impressions"] == sum(r[11] for r in first)
    manifest = spark.read.parquet(f"{out}/manifest").where(f"report_date = '{p.report_date}'")
    assert manifest.count() == 7 and "run_at" in manifest.columns
    assert spark.read.parquet(f"{out}/base").count() == len(first)
    cache = sinks.read_card_cache(spark, f"{out}/card_cache")
    ids = [r[0] for r in cache.collect()]
    assert ids == sorted(ids)


def test_cache_reuse_is_not_topped_up(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    p = jobs.report_params(t)
    path = str(tmp_path / "cache")
    # An older two-column cache holding one listing only.
    spark.createDataFrame([(140000005, 9)], "listing_id long, photos int").write.parquet(path)
    old = sinks.read_card_cache(spark, path).collect()
    assert [tuple(r) for r in old] == [(140000005, 9, "", None)]
    out = str(tmp_path / "out")
    os.makedirs(out)
    os.rename(path, f"{out}/card_cache")
    rows = jobs.run_weekly_report(t, p, out, reuse_card_cache=True).collect()
    by_listing = {r["listing_id"]: r for r in rows}
    assert by_listing[140000005]["photo_count_adj"] == 7
    others = [r for r in rows if r["listing_id"] != 140000005]
    assert others and all(r["photo_count_adj"] == 0 and r["created_on"] == "" for r in others)


def test_photo_audit_writes_found_and_missing(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    audit = photo_audit(parse_id_list(t.id_requests), t.card_pages)
    out = str(tmp_path / "audit")
    sinks.write_photo_audit(audit, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("status=")) == [
        "status=found", "status=missing"]
    back = spark.read.parquet(out)
    assert back.count() == audit.count()


def test_facets_replace_previous_set(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    out = str(tmp_path / "facets")
    values = facet_values(t.assortment, t.item_master, t.group_owner)
    sinks.write_facets(values, out, dt.datetime(2025, 1, 1))
    sinks.write_facets(values, out, dt.datetime(2025, 1, 2))
    back = spark.read.parquet(out)
    assert back.count() == values.count()
    assert {r[0] for r in back.select("refreshed_at").distinct().collect()} == {dt.datetime(2025, 1, 2)}


def test_manager_sheet_headers_and_id_text(spark, tmp_path):
    # Made-up sheet: Russian headers ("group", "responsible") and a repeated key.
    sheet = tmp_path / "sheet.csv"
    sheet.write_text("Группа,Ответственный\n072 Café,Anna\n072 café ,Boris\n", encoding="utf-8")
    rows = read_manager_sheet(spark, str(sheet)).orderBy("row_no").collect()
    assert [(r[1], r[2]) for r in rows] == [("072 Café", "Anna"), ("072 café ", "Boris")]
    text = tmp_path / "ids.txt"
    text.write_text("ids: 007, 12\n\n12 | 5\n", encoding="utf-8")
    ids = parse_id_list(read_id_text(spark, str(text))).orderBy("request_order").collect()
    assert [r[1] for r in ids] == ["7", "12", "5"]
    empty = tmp_path / "nohead.csv"
    empty.write_text("a,b\n1,2\n", encoding="utf-8")
    assert read_manager_sheet(spark, str(empty)).count() == 0


def test_lines_of_several_files_keep_their_order(spark, tmp_path):
    # Large files are read first and in blocks, so read order is not line order.
    lines = []
    for name, count in [("a", 3), ("b", 4000), ("c", 900), ("d", 1)]:
        own = [f"{name}{i}" for i in range(count)]
        (tmp_path / f"{name}.txt").write_text("\n".join(own), encoding="utf-8")
        lines += own
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = read_id_text(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.text) for r in rows) == list(enumerate(lines, 1))


def test_weekly_run_with_card_store_equals_page_refresh(spark, sf001, tmp_path):
    from funnelscope.streaming import cards as SC
    from funnelscope.streaming import common as SCM
    t = Tables(spark, sf001)
    p = jobs.report_params(t)
    store = str(tmp_path / "card_store")
    SC.keep_card_cache(SCM.stream_table(spark, sf001, "card_pages"), store, str(tmp_path / "ckpt"))
    from_store = _rows(jobs.run_weekly_report(t, p, str(tmp_path / "a"), card_store=store))
    from_pages = _rows(jobs.run_weekly_report(t, p, str(tmp_path / "b")))
    assert from_store == from_pages
