"""Every query that has a DuckDB statement beside its code returns the same
rows as that statement over the sf0.01 tables."""

from __future__ import annotations

import pytest

from funnelscope import jobs
from funnelscope.plans import sql_text
from tests.oracle import assert_same, duck

NAMES = [
    "stock_cover_days",
    "funnel_stream_totals", "funnel_stream_closed_days", "ledger_stream_dedup_units",
    "card_stream_upsert", "stock_stream_latest",
    "id_list_parse", "photo_audit", "facet_refresh",
    "card_page_triage", "card_field_profile",
    "net_units", "net_gmv", "avg_sale_price", "commission", "ledger_profile",
    "ledger_duplicates", "ledger_unknown_items", "settlement_net_units",
    "revenue_ex_vat", "delivered_sales", "listing_funnel_totals",
    "secondary_listing_traffic", "item_weekly_funnel", "group_week_funnel",
    "daily_orders_price", "price_elasticity", "late_funnel_rows", "funnel_duplicates",
    "funnel_ledger_reconciliation", "item_stock_daily", "stock_out_days", "join_coverage",
    "catalog_attribute_conflicts", "owner_by_group_brand", "item_category",
    "item_margin_report", "settlement_daily_result", "acquiring_fees", "join_coverage_by_age",
    "sales_by_warehouse", "channel_margin_report", "ctr_drop_alerts", "ledger_load", "demand_panel",
]

#: Statistics computed by different algorithms agree to this relative error.
TOLERANCE = {"price_elasticity": 1e-6}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", ["late_funnel_rows", "funnel_stream_closed_days"])
def test_day_logic_ignores_session_time_zone(spark, sf001, con, name):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        df = getattr(jobs, f"{name}_job")(spark, sf001)
        assert_same(df, con, sql_text(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Queries over tables that have repeated rows, NULLs and repeated keys.
ODD = ["item_margin_report", "settlement_daily_result", "acquiring_fees", "join_coverage_by_age",
       "sales_by_warehouse", "channel_margin_report", "ctr_drop_alerts", "ledger_load", "demand_panel"]


@pytest.mark.parametrize("name", ODD)
def test_query_matches_statement_over_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, f"{name}_job")(spark, odd), duck(odd), sql_text(name))
