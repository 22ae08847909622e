"""Ready-to-run jobs: each takes a session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that keep
a store or reuse an intermediate result write it to the checkpoint folder first.

Jobs without an explicit period end use the latest funnel day in the data,
i.e. they run as if it were the morning after the last complete day.  Pass
``end_date`` (or ``as_of``) to pin the period.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import cards as C
from .operators import costs as CO
from .operators import funnel as FN
from .operators import graph as GR
from .operators import ledger as LG
from .operators import lookup as L
from .operators import margin as MG
from .operators import planning as PL
from .operators import quality as QA
from .operators import requests as RQ
from .operators import settlement as ST
from .operators import settlement_ops as SO
from .operators import sketches as SKT
from .operators import stock as SK
from .params import ReportParams
from .plans import backfill as BF
from .plans import base as B
from .plans import facets as FC
from .plans import manifest as MF
from .plans import model as MD
from .plans import report as R
from .plans import reviews as RV
from .plans import trends as TR
from .session import materialize, scratch_path
from .sources import ledger_store as LST
from .sources import sinks
from .sources.tables import Tables, table_path
from .streaming import cards as SC
from .streaming import common as SCM
from .streaming import fees as SFE
from .streaming import funnel as SF
from .streaming import ledger as SL
from .streaming import stock as SS


def latest_funnel_day(funnel_daily: DataFrame) -> _dt.date:
    """The last day with funnel rows: a one-column aggregate, one scalar back."""
    value = funnel_daily.agg(F.max("dt")).first()[0]
    if value is None:
        raise ValueError("funnel_daily holds no rows, so no period end can be derived")
    return value


def report_params(tables: Tables, **overrides) -> ReportParams:
    """Default parameters with the period ending on the latest funnel day."""
    if "end_date" not in overrides and "as_of" not in overrides:
        overrides["end_date"] = latest_funnel_day(tables.funnel_daily)
    return ReportParams(**overrides)


def base(tables: Tables, params: ReportParams, variant: str = "catalog", *,
         stored: bool = False) -> DataFrame:
    """The base rows of one variant; ``stored`` computes them once into the
    checkpoint folder for plans that read them several times."""
    rows = B.base_frame(
        tables.assortment, tables.item_barcode, tables.item_dim, tables.item_master,
        tables.group_owner, tables.listing, tables.stock_daily, tables.funnel_daily,
        params, variant)
    return materialize(rows, f"base-{variant}") if stored else rows


def manager_mapping(tables: Tables) -> DataFrame:
    return L.load_mapping(tables.spark, lambda: tables.manager_map)


def card_cache(tables: Tables, base_rows: DataFrame) -> DataFrame:
    return C.refresh_cache(C.cache_targets(base_rows), tables.card_pages)


def report(tables: Tables, params: ReportParams, *, with_manager: bool = True,
           with_cards: bool = True, cache: DataFrame | None = None,
           rows: DataFrame | None = None) -> DataFrame:
    """The full weekly report for ``params``.

    The base rows feed the baselines, the manager lookup and the card
    targets, so they are computed once and read back (or passed in as
    ``rows`` when the caller already holds them).
    """
    rows = rows if rows is not None else base(tables, params, stored=True)
    classified = R.classify(rows, params)
    managers = (L.manager_for_labels(rows, manager_mapping(tables))
                if with_manager else None)
    if with_cards and cache is None:
        cache = card_cache(tables, rows)
    return R.assemble(classified, managers, cache if with_cards else None, params).drop("card_found")


# --- registered jobs: (spark, tables_dir) -> DataFrame -----------------------

def base_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return base(t, report_params(t), "catalog")


def base_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return base(t, report_params(t), "activity")


def base_stocked_or_active_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return base(t, report_params(t), "stocked_or_active")


def base_stocked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return base(t, report_params(t), "stocked")


def size_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.size_distribution(t.assortment, t.item_barcode, t.item_dim, t.item_master,
                               t.group_owner, t.stock_daily, report_params(t))


def outlier_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return report(t, report_params(t))


def report_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = report_params(t)
    # Totals cover every report row whatever its gate, so no classification.
    return R.report_totals(base(t, p), p.report_date)


def baseline_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = report_params(t)
    return R.baseline_rates(R.gate(base(t, p, stored=True), p))


def eligibility_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = report_params(t)
    return R.eligibility_counts(R.classify(base(t, p, stored=True), p))


def top_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.top_items(base(t, report_params(t)), 10)


def review_items_by_manager_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.review_items_by_manager(report(t, report_params(t), with_cards=False))


def manager_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return L.manager_for_labels(base(t, report_params(t)), manager_mapping(t))


def card_page_triage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.triage(t.card_pages).drop("doc")


def card_cache_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return card_cache(t, base(t, report_params(t), stored=True))


def card_cache_reuse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's card columns from the stored cache as it is.  Only a missing
    or unreadable cache is rebuilt from the landed cards, and stored."""
    t = Tables(spark, tables_dir)
    p = report_params(t)
    rows = base(t, p)
    cache = sinks.cached_cards(spark, table_path(tables_dir, "card_cache"),
                               lambda: card_cache(t, rows), reuse=True)
    known = cache.groupBy("listing_id").agg(F.max(F.struct("created_at", "photos")).alias("c")) \
        .select("listing_id", "c.*") \
        .withColumn("created_at", F.regexp_replace("created_at", r"^\s+|\s+$", ""))
    marked = rows.join(known.select("listing_id", F.lit(True).alias("in_cache")), "listing_id", "left")
    return C.enrich_with_cards(marked, known, p.photo_offset).select(
        "item_id", "listing_id", "photo_count_adj", "created_on",
        F.coalesce("in_cache", F.lit(False)).alias("in_cache"))


def report_card_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = report_params(t)
    rows = base(t, p, stored=True)
    out = C.enrich_with_cards(rows, card_cache(t, rows), p.photo_offset)
    return out.select("item_id", "listing_id", "photo_count_adj", "created_on")


def card_field_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.field_profile(t.card_pages)


# --- sales ledger and settlement stand-ins -----------------------------------

def net_units_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LG.net_units(Tables(spark, tables_dir).sales_ledger)


def net_gmv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LG.net_gmv(Tables(spark, tables_dir).sales_ledger)


def avg_sale_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LG.avg_sale_price(Tables(spark, tables_dir).sales_ledger)


def commission_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LG.commission(Tables(spark, tables_dir).sales_ledger)


def ledger_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LG.ledger_profile(Tables(spark, tables_dir).sales_ledger)


def ledger_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LG.ledger_duplicates(Tables(spark, tables_dir).sales_ledger)


def ledger_unknown_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return LG.unknown_items(t.sales_ledger, t.assortment)


def settlement_net_units_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.settlement_net_units(Tables(spark, tables_dir).sales_ledger)


def revenue_ex_vat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.revenue_ex_vat(Tables(spark, tables_dir).sales_ledger)


def delivered_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.delivered_sales(Tables(spark, tables_dir).sales_ledger)


# --- margins, unit costs and the second marketplace's settlements --------------

#: Whose unit costs the first marketplace's jobs take.
COST_PARTNER = "Market A"


def unit_cost_ex_vat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CO.unit_cost_ex_vat(CO.newest_costs(Tables(spark, tables_dir).cost_extracts), COST_PARTNER)


def unit_cost_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    held = CO.last_extract(Tables(spark, tables_dir).cost_extracts)
    return CO.unit_cost_rollup(CO.unit_cost_ex_vat(CO.newest_costs(held), COST_PARTNER))


def cost_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after a first load of all extracts but the newest, and a
    nightly merge of that one."""
    extracts = Tables(spark, tables_dir).cost_extracts
    history = scratch_path(spark, "cost-history")
    newest = CO.last_extract(extracts)
    CO.merge_costs(extracts.join(newest.select("extract_date").distinct(), "extract_date", "left_anti"), history)
    CO.merge_costs(newest, history)
    return CO.read_cost_history(spark, history)


def item_margin_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly margin per item; costs that the sales detail lacks come from the
    cost extracts."""
    t = Tables(spark, tables_dir)
    return MG.item_margin(t.sales_detail, CO.unit_cost_ex_vat(CO.newest_costs(t.cost_extracts), COST_PARTNER))


def sales_by_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MG.sales_by_warehouse(Tables(spark, tables_dir).sales_detail)


def channel_margin_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return MG.channel_margins(t.sales_detail, SO.daily_result(t.settlement_ops))


def settlement_daily_result_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SO.daily_result(Tables(spark, tables_dir).settlement_ops)


def acquiring_fees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SO.acquiring_fees(Tables(spark, tables_dir).settlement_ops)


def promo_ex_vat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SO.promo_ex_vat(Tables(spark, tables_dir).settlement_ops)


def replenishment_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units to send to each warehouse so that stock covers two weeks of orders."""
    t = Tables(spark, tables_dir)
    p = report_params(t)
    return PL.replenishment_plan(t.listing, t.funnel_daily, t.stock_daily, t.sales_detail, p.start, p.end)


def demand_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return PL.demand_panel(t.funnel_daily, t.listing, t.stock_daily, latest_funnel_day(t.funnel_daily))


def ledger_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of the sales report as a load stores them."""
    t = Tables(spark, tables_dir)
    store = scratch_path(spark, "ledger")
    LST.store_ledger(LG.clean_lines(t.sales_ledger, t.assortment), store)
    return LST.read_ledger(spark, store)


# --- funnel, stock and catalog analytics -------------------------------------

def listing_funnel_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = report_params(t)
    return FN.listing_funnel_totals(t.funnel_daily, p.start, p.end)


def secondary_listing_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = report_params(t)
    return FN.secondary_listing_traffic(t.listing, t.funnel_daily, p.start, p.end)


def item_weekly_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return FN.item_weekly_funnel(t.funnel_daily, t.listing)


def group_week_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return FN.group_week_funnel(t.assortment, t.listing, t.funnel_daily)


def daily_orders_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return FN.daily_orders_price(t.funnel_daily, t.listing).select(
        "dt", "item_id", "orders", "amount", "price")


def price_elasticity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return FN.price_elasticity(FN.daily_orders_price(t.funnel_daily, t.listing))


def late_funnel_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.late_funnel_rows(Tables(spark, tables_dir).funnel_daily)


def ctr_drop_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.ctr_drop_alerts(Tables(spark, tables_dir).funnel_daily)


def funnel_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FN.funnel_duplicates(Tables(spark, tables_dir).funnel_daily)


def funnel_ledger_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return TR.funnel_ledger_reconciliation(t.funnel_daily, t.listing, t.sales_ledger)


def item_stock_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.item_stock_daily(Tables(spark, tables_dir).stock_daily)


def stock_out_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = report_params(t)
    return SK.stock_out_days(t.stock_daily, p.start, p.end)


def join_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return QA.join_coverage(t.funnel_daily, t.listing, t.assortment, t.sales_ledger)


def join_coverage_by_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return QA.join_coverage_by_age(t.funnel_daily, t.listing, t.assortment, t.sales_ledger,
                                   t.settlement_ops)


def catalog_attribute_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return QA.catalog_attribute_conflicts(Tables(spark, tables_dir).assortment)


def owner_by_group_brand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return QA.owner_by_group_brand(t.assortment, t.group_owner)


def item_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return QA.item_category(t.listing, t.assortment)


# --- requests, audit, facets, manifest, coverage -----------------------------

def id_list_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RQ.parse_id_list(Tables(spark, tables_dir).id_requests)


def photo_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return RQ.photo_audit(RQ.parse_id_list(t.id_requests), t.card_pages)


def facet_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return FC.facet_values(t.assortment, t.item_master, t.group_owner)


def report_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.manifest(spark, report_params(Tables(spark, tables_dir)))


def enrichment_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coverage that a weekly run counts while it writes its report."""
    t = Tables(spark, tables_dir)
    out = scratch_path(spark, "weekly-report")
    run_weekly_report(t, report_params(t), out)
    return spark.read.parquet(f"{out}/coverage").select(
        "report_date", "rows", "with_manager", "with_card", "with_created_on", "targets", "targets_found")


def verdict_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict changes between the report of the latest week and the one
    before, both classified in one plan with their own baselines."""
    t = Tables(spark, tables_dir)
    p = report_params(t)
    before = p.end - _dt.timedelta(days=7)
    rows = B.base_weeks(t.assortment, t.item_barcode, t.item_dim, t.item_master,
                        t.group_owner, t.listing, t.stock_daily, t.funnel_daily,
                        p, [before, p.end])
    classified = R.classify(materialize(rows, "base-two-weeks"), p, by=("period_end",))
    return R.verdict_changes(classified.where(F.col("period_end") == F.lit(before)),
                             classified.where(F.col("period_end") == F.lit(p.end)))


# --- streams: run to the end of the landed data, return the stored table -----

def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/store", f"{root}/checkpoint"


def funnel_stream_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, ckpt = _stream_paths(spark, "funnel-totals")
    SF.keep_funnel_totals(SCM.stream_table(spark, tables_dir, "funnel_daily"), store, ckpt)
    return SF.read_funnel_totals(spark, store)


def funnel_stream_closed_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, ckpt = _stream_paths(spark, "funnel-closed-days")
    SF.keep_closed_days(SCM.stream_table(spark, tables_dir, "funnel_daily"), store, ckpt)
    return SF.read_closed_days(spark, store)


def ledger_stream_dedup_units_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, ckpt = _stream_paths(spark, "ledger-units")
    SL.keep_dedup_units(SCM.stream_table(spark, tables_dir, "sales_ledger"), store, ckpt)
    return SL.read_dedup_units(spark, store)


def card_stream_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, ckpt = _stream_paths(spark, "card-cache")
    SC.keep_card_cache(SCM.stream_table(spark, tables_dir, "card_pages"), store, ckpt)
    return SC.read_card_cache_stream(spark, store)


def stock_stream_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, ckpt = _stream_paths(spark, "latest-stock")
    SS.keep_latest_stock(SCM.stream_table(spark, tables_dir, "stock_daily"), store, ckpt)
    return SS.read_latest_stock(spark, store)


def acquiring_fee_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquiring fees by day, each counted once its posting's delivery lands."""
    store, ckpt = _stream_paths(spark, "acquiring-fees")
    SFE.keep_acquiring_fees(SCM.stream_table(spark, tables_dir, "settlement_ops"), store, ckpt)
    return SFE.read_acquiring_fees(spark, store)


# --- approximate dashboards --------------------------------------------------

def approx_listing_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SKT.listing_reach(Tables(spark, tables_dir).funnel_daily)


def approx_ledger_active_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SKT.active_items(Tables(spark, tables_dir).sales_ledger)


def approx_ctr_quartiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = report_params(t)
    return SKT.ctr_quartiles(R.gate(base(t, p), p))


def approx_top_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SKT.heavy_listings(Tables(spark, tables_dir).funnel_daily)


# --- graph, backfill, model ---------------------------------------------------

def listing_item_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GR.item_components(Tables(spark, tables_dir).listing)


def first_full_week_end(funnel_daily: DataFrame, last_end: _dt.date, period_days: int = 7) -> _dt.date:
    """The earliest end date, a whole number of weeks before ``last_end``,
    whose period lies inside the funnel history."""
    first_day = funnel_daily.agg(F.min("dt")).first()[0]
    earliest = first_day + _dt.timedelta(days=period_days - 1)
    weeks = max(0, (last_end - earliest).days // 7)
    return last_end - _dt.timedelta(days=7 * weeks)


def outlier_report_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = report_params(t)
    out = scratch_path(spark, "report-backfill")
    first = first_full_week_end(t.funnel_daily, p.end, p.period_days)
    BF.backfill(spark, lambda params, ends: weekly_reports(t, params, ends), p, first, p.end, out)
    return BF.read_backfill(spark, out)


def weekly_reports(tables: Tables, params: ReportParams, ends: list) -> DataFrame:
    """Reports (without card columns) of several period ends in one plan,
    each row stamped with its own report date; baselines are per week."""
    rows = B.base_weeks(
        tables.assortment, tables.item_barcode, tables.item_dim, tables.item_master,
        tables.group_owner, tables.listing, tables.stock_daily, tables.funnel_daily,
        params, list(ends))
    rows = materialize(rows.withColumn("report_date", F.date_add("period_end", 1))
                       .drop("period_end"), "base-weeks")
    classified = R.classify(rows, params, by=("report_date",))
    managers = L.manager_for_labels(rows, manager_mapping(tables))
    return R.assemble(classified, managers, None, params).drop("card_found")


def weekly_verdicts(tables: Tables, params: ReportParams) -> tuple[DataFrame, _dt.date, _dt.date]:
    """(item_id, report_date, verdict) of the report for ``params`` and of every
    week before it that the funnel history covers, with the first and the last
    report date."""
    first = first_full_week_end(tables.funnel_daily, params.end, params.period_days)
    ends = BF.week_ends(first, params.end)
    rows = B.base_weeks(
        tables.assortment, tables.item_barcode, tables.item_dim, tables.item_master,
        tables.group_owner, tables.listing, tables.stock_daily, tables.funnel_daily, params, ends)
    rows = materialize(rows.withColumn("report_date", F.date_add("period_end", 1)), "base-weeks")
    verdicts = R.classify(rows, params, by=("report_date",)).select("item_id", "report_date", "verdict")
    return verdicts, params.with_end(first).report_date, params.report_date


def review_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that the latest report sends for review, with how long it has been so."""
    t = Tables(spark, tables_dir)
    verdicts, _, last = weekly_verdicts(t, report_params(t))
    return RV.review_streaks(verdicts, last)


def review_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of the items that each weekly report newly sent for review."""
    t = Tables(spark, tables_dir)
    return RV.review_recovery(*weekly_verdicts(t, report_params(t)))


def expected_ctr_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = report_params(t)
    return MD.expected_ctr_report(t.assortment, t.listing, t.funnel_daily, p.start, p.end)


# --- the full weekly run: report, totals, manifest, cache --------------------

def run_weekly_report(tables: Tables, params: ReportParams, out: str, *,
                      reuse_card_cache: bool = False, write_base: bool = False,
                      card_store: str | None = None) -> DataFrame:
    """Build and store one week's report with its totals, manifest and card
    cache under ``out``; return the stored report rows of that date.

    The card cache (``out/card_cache``) is refreshed unless
    ``reuse_card_cache`` is set and a readable cache exists.  A refresh
    parses the landed pages, or, with ``card_store``, reads the newest
    cards the card-page stream keeps there, which avoids parsing the whole
    page history every week.
    """
    spark = tables.spark
    rows = base(tables, params, stored=True)

    def refresh() -> DataFrame:
        if card_store:
            return C.cache_from_store(C.cache_targets(rows),
                                      SC.read_card_cache_stream(spark, card_store))
        return card_cache(tables, rows)

    cache = sinks.cached_cards(spark, f"{out}/card_cache", refresh, reuse=reuse_card_cache)
    rep = R.assemble(R.classify(rows, params), L.manager_for_labels(rows, manager_mapping(tables)),
                     cache, params)
    # Totals cover every report row whatever its gate, so the base rows will do.
    totals = R.report_totals(rows, params.report_date)
    counts = sinks.write_report(rep, totals, MF.manifest(spark, params), out,
                                counts=R.coverage_counts())
    found = F.count_if("found").alias("targets_found")
    coverage = cache.agg(F.count(F.lit(1)).alias("targets"), found).select(
        F.lit(params.report_date).alias("report_date"),
        *[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()], "targets", "targets_found")
    sinks.write_coverage(coverage, out)
    if write_base:
        sinks.write_base_dump(rows, params.report_date, f"{out}/base")
    return (spark.read.parquet(f"{out}/report")
            .where(F.col("report_date") == F.lit(params.report_date))
            .select(*R.REPORT_COLUMNS))


def weekly_report_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole weekly run into a new folder under the checkpoint root:
    report, totals, manifest, base dump and a refreshed card cache; the
    stored report rows of the date are the result."""
    t = Tables(spark, tables_dir)
    return run_weekly_report(t, report_params(t), scratch_path(spark, "weekly-report"),
                             write_base=True)


# --- added: group review summary, stock cover ---------------------------------

def group_review_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group label of the weekly report: manager, rows, eligible rows,
    rows for review and the group baselines (the group owner's work list)."""
    t = Tables(spark, tables_dir)
    return R.group_review_summary(report(t, report_params(t), with_cards=False))


def stock_cover_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing stock of the period end against the period's funnel orders
    over all of an item's listings: days of stock cover per stocked item."""
    t = Tables(spark, tables_dir)
    p = report_params(t)
    closing = SK.closing_snapshot(t.stock_daily, p.end).select("item_id", "stock")
    totals = FN.period_totals(t.funnel_daily, p.start, p.end)
    orders = (totals.join(FN.item_listing_pairs(t.listing), "listing_id")
              .groupBy("item_id").agg(F.sum("orders").alias("orders")))
    return SK.stock_cover(closing, orders, p.period_days)
