"""Rules of the report and its expressions on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelscope import jobs
from funnelscope.functions import expressions as X
from funnelscope.operators import lookup as L
from funnelscope.operators.requests import NoIdsError, parse_id_list
from funnelscope.params import ParameterError, ReportParams
from funnelscope.plans import base as B
from funnelscope.plans import report as R
from funnelscope.plans.manifest import shown_text
from funnelscope.sources.tables import MissingColumnError, Tables, read_table

E = dt.date(2024, 1, 14)
PARAMS = ReportParams(end_date=E)


def _one(spark, expr, ddl="x string", rows=((None,),)):
    return [r[0] for r in spark.createDataFrame(list(rows), ddl).select(expr).collect()]


def test_percent_rounding_is_exact_half_up(spark):
    df = spark.createDataFrame([(201, 20000), (30, 2), (5, 0), (1, 8), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(X.pct_hundredths("n", "d")).collect()]
    assert got == [Decimal("1.01"), Decimal("1500.00"), Decimal("0.00"),
                   Decimal("12.50"), Decimal("33.33")]


def test_group_label_keeps_the_space(spark):
    got = _one(spark, X.group_label("c", "n"), "c string, n string", [("072", None), (None, None)])
    assert got == ["072 ", " "]


def test_normalize_id(spark):
    got = _one(spark, X.normalize_id("x"), rows=[(" 123.0 ",), ("nan",), ("x",), (None,), ("17",)])
    assert got == [123, None, None, None, 17]


def test_created_on_layouts(spark):
    rows = [("2024-01-05T23:30:00Z",), ("2024-01-05T23:30:00+03:00",), ("",),
            ("2024-01-05T23:30:00.123456",), ("2024-01-05T23:30:00.123456789Z",),
            ("2024-02-30T10:00:00",), ("junk",)]
    got = _one(spark, X.created_on("x"), rows=rows)
    assert got == ["05.01.2024", "2024-01-05T23:30:00+03:00", "", "05.01.2024",
                   "2024-01-05T23:30:00.123456789Z", "2024-02-30T10:00:00", "junk"]


def test_photo_adjustment(spark):
    got = _one(spark, X.photo_adjusted("x"), "x int", [(None,), (0,), (2,), (5,)])
    assert got == [0, 0, 0, 3]


def _golden_base(spark):
    rows = [  # item, group, impressions, clicks, orders, stock, listed, total
        ("A", "G1", 10000, 500, 50, 100, 4, 4), ("B", "G1", 10000, 100, 10, 100, 4, 4),
        ("C", "G2", 2000, 60, 1, 10, 1, 5), ("D", "G2", 1200, 36, 8, 50, 1, 1),
        ("E", "G1", 1199, 24, 2, 50, 2, 4), ("F", "G3", 500, 5, 0, 9, 4, 4),
        ("G", "G2", 0, 0, 0, 40, 1, 6)]
    df = spark.createDataFrame(rows, "item_id string, group_label string, impressions long, "
                               "clicks long, orders long, stock long, listed long, total long")
    return df.withColumn("distribution_pct", X.pct_hundredths("listed", "total"))


def test_golden_report(spark):
    got = {r["item_id"]: r for r in R.classify(_golden_base(spark), PARAMS).collect()}
    want = {
        "A": (1, "normal", "high", "high", "normal", "high", "high"),
        "B": (1, "review", "low", "high", "review", "low", "high"),
        "C": (1, "review", "high", "low", "review", "high", "low"),
        "D": (1, "normal", "high", "high", "normal", "high", "high"),
        "E": (0, "low_impressions", "mid", "mid", "normal", "mid", "mid"),
        "F": (0, "low_stock", "low", "low", None, None, None),
        "G": (0, "low_stock", "low", "low", "review", "low", "low"),
    }
    cols = ("eligible", "verdict", "ctr_band", "cr_band", "group_verdict",
            "group_ctr_band", "group_cr_band")
    for item, values in want.items():
        assert tuple(got[item][c] for c in cols) == values, item
    rates = {(r["scope"], r["group_label"]): r for r in
             R.baseline_rates(R.gate(_golden_base(spark), PARAMS)).collect()}
    assert rates[("all", None)]["ctr_baseline"] == pytest.approx(696 / 23200)
    assert rates[("all", None)]["cr_baseline"] == pytest.approx(69 / 696)
    assert rates[("group", "G2")]["cr_baseline"] == pytest.approx(0.09375)
    assert rates[("group", "G3")]["ctr_baseline"] is None
    totals = R.report_totals(R.classify(_golden_base(spark), PARAMS), E).first()
    assert (totals["impressions"], totals["clicks"], totals["orders"]) == (24899, 725, 71)


def test_group_without_eligible_clicks(spark):
    # Made-up group whose only eligible row has impressions but no clicks.
    rows = [("A", "G", 5000, 0, 0, 100, 1, 1), ("B", "H", 5000, 100, 10, 100, 1, 1)]
    df = spark.createDataFrame(rows, "item_id string, group_label string, impressions long, "
                               "clicks long, orders long, stock long, listed long, total long") \
        .withColumn("distribution_pct", X.pct_hundredths("listed", "total"))
    a = [r for r in R.classify(df, PARAMS).collect() if r["item_id"] == "A"][0]
    assert a["group_verdict"] is None and a["group_cr_band"] is None
    # The CTR baseline is 0/5000 = 0: defined, and a value on it is high.
    assert a["group_ctr_band"] == "high"


def test_empty_report_totals(spark):
    empty = spark.createDataFrame([], "impressions long, clicks long, orders long")
    row = R.report_totals(empty, E).collect()
    assert len(row) == 1 and row[0]["impressions"] == 0 and row[0]["ctr"] is None


def _catalog_tables(spark, stock_rows, listing_rows, funnel_rows, dims=None):
    dims = dims or [("D1", "S", "C01"), ("D2", "M", "C01")]
    return Tables.from_frames(spark, {
        "assortment": spark.createDataFrame(
            [("I1", "BG", "Dep", "072", None, "S1", "Br", "Buyer", "Col")],
            "item_id string, business_group string, department string, group_code string, "
            "group_name string, season string, brand string, buyer string, collection string"),
        "item_barcode": spark.createDataFrame(
            [("I1", d[0], "C01") for d in dims], "item_id string, dim_id string, company string"),
        "item_dim": spark.createDataFrame(dims, "dim_id string, size_id string, company string"),
        "item_master": spark.createDataFrame([("I1", "C01", "Goods")],
                                             "item_id string, company string, item_kind string"),
        "group_owner": spark.createDataFrame([("072", "x", "Owner")],
                                             "group_code string, brand string, manager_name string"),
        "listing": spark.createDataFrame(listing_rows, "item_id string, listing_id long"),
        "stock_daily": spark.createDataFrame(stock_rows,
                                             "dt date, item_id string, size_id string, qty long"),
        "funnel_daily": spark.createDataFrame(
            funnel_rows, "dt date, listing_id long, impressions long, clicks long, orders long"),
    })


def test_sizes_with_zero_stock_count_in_catalog_not_in_activity(spark):
    t = _catalog_tables(spark, [(E, "I1", "S", 0), (E, "I1", "M", 3)], [("I1", 5)], [])
    cat = jobs.base(t, PARAMS, "catalog").first()
    act = jobs.base(t, PARAMS, "activity").first()
    assert cat["distribution_pct"] == Decimal("100.00")
    assert act["distribution_pct"] == Decimal("50.00")
    assert cat["group_label"] == "072 " and cat["owner"] == "Owner"


def test_one_size_goods_and_missing_snapshot(spark):
    dims = [("D1", None, "C01"), ("D2", "", "C01"), ("D3", " ", "C01")]
    t = _catalog_tables(spark, [(E, "I1", None, 4)], [("I1", 5)], [], dims)
    row = jobs.base(t, PARAMS).first()
    assert row["distribution_pct"] == Decimal("100.00")
    t2 = _catalog_tables(spark, [(E - dt.timedelta(days=1), "I1", "S", 4)], [("I1", 5)],
                         [(E, 5, 10, 1, 0)])
    assert jobs.base(t2, PARAMS).first()["distribution_pct"] == Decimal("0.00")


def test_only_the_smallest_listing_counts(spark):
    t = _catalog_tables(spark, [(E, "I1", "S", 3)], [("I1", 9), ("I1", 5)], [(E, 9, 100, 5, 1)])
    row = jobs.base(t, PARAMS).first()
    assert row["listing_id"] == 5 and row["impressions"] == 0


def test_parameters_are_checked():
    with pytest.raises(ParameterError):
        ReportParams(period_days=0)
    with pytest.raises(ParameterError):
        ReportParams(offset_days=-1)
    p = ReportParams(as_of=dt.date(2025, 12, 29))
    assert (p.start, p.end, p.report_date) == (dt.date(2025, 12, 22), dt.date(2025, 12, 28),
                                               dt.date(2025, 12, 29))


def test_missing_required_column_is_rejected(spark, tmp_path):
    spark.createDataFrame([("I1",)], "item_id string").write.parquet(str(tmp_path / "listing.parquet"))
    with pytest.raises(MissingColumnError):
        read_table(spark, str(tmp_path), "listing")


def test_manager_keys_normalise(spark):
    # Made-up sheet rows: one label in three spellings, the last row wins.
    sheet = spark.createDataFrame([
        (1, "072 Café", "First"), (2, " 072 CAFÉ\t", " Second "),
        (3, None, "Nobody"), (4, "  ", "Blank")], "row_no long, group_label string, manager string")
    labels = spark.createDataFrame([("072 Café",), ("999 None",), ("",)], "group_label string")
    got = {r[0]: r[1] for r in L.manager_for_labels(labels, L.mapping_from_sheet(sheet)).collect()}
    assert got == {"072 Café": "Second", "999 None": "unknown", "": "unknown"}


def test_unreadable_sheet_gives_empty_lookup(spark):
    def broken():
        raise OSError("sheet cannot be opened")
    assert L.load_mapping(spark, broken).count() == 0


def test_id_parsing_order_and_digits(spark):
    # Made-up request lines with junk words, leading zeros and Arabic-Indic digits.
    lines = spark.createDataFrame([(2, "x12 ; 007"), (1, "007, 7;x12"), (3, "١٢")],
                                  "line_no long, text string")
    got = [tuple(r) for r in parse_id_list(lines).collect()]
    assert sorted(got) == [(1, "7"), (2, "12")]
    with pytest.raises(NoIdsError):
        parse_id_list(spark.createDataFrame([(1, "no ids here")], "line_no long, text string"))


def test_manifest_shows_at_most_thirty_values():
    assert shown_text([]) == "all"
    assert shown_text(["a", "b"]) == "a, b"
    text = shown_text([str(i) for i in range(35)])
    assert text.endswith(" (+5 more)") and text.count(",") == 29


def test_period_labels():
    from funnelscope.params import period_labels
    labels = period_labels(ReportParams(end_date=dt.date(2025, 12, 28)))
    assert labels == {"stock_label": "28.12", "report_date": "29.12.2025",
                      "period_text": "22.12.2025 — 28.12.2025"}


def test_corrupt_sheet_file_gives_empty_lookup(spark, tmp_path):
    # A made-up sheet file whose bytes are not Parquet.
    bad = tmp_path / "manager_map.parquet"
    bad.write_bytes(b"PAR1 this is not a parquet file PAR1")
    from funnelscope.sources.tables import SCHEMAS
    got = L.load_mapping(spark, lambda: spark.read.schema(SCHEMAS["manager_map"]).parquet(str(bad)))
    assert got.count() == 0
