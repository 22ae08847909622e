"""Marketplace funnel: period totals per listing and item-level series.

Funnel traffic is heavily skewed across listings.  Every aggregation here is
a plain ``groupBy`` with decomposable aggregates, so Spark combines rows on
the map side and a hot listing costs one pre-aggregated row per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import ratio_or_null, zero_fill

COUNTS = ("impressions", "clicks", "orders")


def in_period(funnel_daily: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Funnel rows dated in [start, end]; the filter reaches the Parquet scan."""
    return funnel_daily.where(F.col("dt").between(F.lit(start), F.lit(end)))


def period_totals(funnel_daily: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """(listing_id, impressions, clicks, orders) summed over the period.

    NULL counts add 0; repeated rows count again.
    """
    return in_period(funnel_daily, start, end).groupBy("listing_id").agg(
        *[F.sum(zero_fill(c)).cast("bigint").alias(c) for c in COUNTS])


def listing_funnel_totals(funnel_daily: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every listing with traffic rows in the period, mapped or not.

    Rows are first summed per (listing, day), so days are counted without a
    distinct aggregate.
    """
    sums = ("impressions", "clicks", "orders", "cart_adds", "buyouts")
    daily = in_period(funnel_daily, start, end).groupBy("listing_id", "dt").agg(
        *[F.sum(zero_fill(c)).alias(c) for c in sums],
        F.sum(F.coalesce(F.col("order_amount"), F.lit(0).cast("decimal(18,2)")))
        .alias("order_amount"))
    return daily.groupBy("listing_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
        F.sum("order_amount").cast("decimal(38,2)").alias("order_amount"))


def items_with_funnel(listing: DataFrame, funnel_daily: DataFrame,
                      start: _dt.date, end: _dt.date) -> DataFrame:
    """Item ids with a funnel row in the period under any of their listings."""
    active = in_period(funnel_daily, start, end).select("listing_id").distinct()
    return (listing.join(active, "listing_id", "left_semi")
            .select("item_id").distinct())


def item_listing_pairs(listing: DataFrame) -> DataFrame:
    """Distinct (item_id, listing_id) pairs with a listing id.

    A listing shared by two items appears once per item, so its traffic
    counts for both; repeated listing rows count once.
    """
    return listing.where(F.col("listing_id").isNotNull()).select(
        "item_id", "listing_id").distinct()


def week_start(c: str) -> F.Column:
    """Monday of the ISO week of a date column."""
    return F.date_trunc("week", F.col(c)).cast("date")


def item_weekly_funnel(funnel_daily: DataFrame, listing: DataFrame) -> DataFrame:
    """Weekly totals and rates per item over all of its listings.

    Funnel rows are first reduced to (week, listing) so the join to the
    item pairs sees one row per listing and week, not per day.
    """
    weekly = (funnel_daily.withColumn("week", week_start("dt"))
              .groupBy("week", "listing_id")
              .agg(*[F.sum(zero_fill(c)).alias(c) for c in COUNTS]))
    joined = weekly.join(item_listing_pairs(listing), "listing_id", "inner")
    out = joined.groupBy("week", "item_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS])
    return out.select("week", "item_id", *COUNTS,
                      ratio_or_null("clicks", "impressions").alias("ctr"),
                      ratio_or_null("orders", "clicks").alias("cr"))


def daily_orders_price(funnel_daily: DataFrame, listing: DataFrame,
                       since: _dt.date | None = None) -> DataFrame:
    """Orders and average order price per (dt, item) over rows with orders > 0.

    Rows are reduced to (dt, listing) before the join to item pairs.
    """
    rows = funnel_daily.where(F.col("orders") > 0)
    if since is not None:
        rows = rows.where(F.col("dt") >= F.lit(since))
    per_listing = rows.groupBy("dt", "listing_id").agg(
        F.sum("orders").alias("orders"),
        F.sum(F.coalesce(F.col("order_amount"), F.lit(0).cast("decimal(18,2)")))
        .alias("amount"))
    joined = per_listing.join(item_listing_pairs(listing), "listing_id", "inner")
    out = joined.groupBy("dt", "item_id").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"))
    return out.withColumn("price", ratio_or_null("amount", "orders"))


def utc_date(c: str | F.Column) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    column = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))


def lag_days() -> F.Column:
    """Days between a row's funnel day and the UTC calendar day it landed."""
    return F.datediff(utc_date("loaded_at"), F.col("dt"))


def late_funnel_rows(funnel_daily: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per funnel day: rows, largest lag, rows landing more than
    ``late_after_days`` late and the share of impressions they carry."""
    lag = lag_days()
    late = lag > late_after_days
    imp = zero_fill("impressions")
    out = funnel_daily.groupBy("dt").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count(F.when(late, 1)).cast("bigint").alias("late_rows"),
        F.sum(F.when(late, imp).otherwise(0)).cast("bigint").alias("late_impressions"),
        F.sum(imp).alias("_imp"))
    return out.withColumn("late_share", ratio_or_null("late_impressions", "_imp")).drop("_imp")


def funnel_duplicates(funnel_daily: DataFrame) -> DataFrame:
    """(dt, listing_id) delivered in two or more rows.

    Keys are found with a key-only ``groupBy``; only their rows are looked
    at in full (identical rows, extra impressions over the largest row).
    """
    keys = ["dt", "listing_id"]
    rep = (funnel_daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") >= 2).select(*keys))
    rows = funnel_daily.join(rep, keys, "left_semi")
    per_row = rows.groupBy(*funnel_daily.columns).agg(F.count(F.lit(1)).alias("_copies"))
    imp = zero_fill("impressions")
    return per_row.groupBy(*keys).agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        (F.count(F.lit(1)) == 1).alias("identical"),
        (F.sum(imp * F.col("_copies")) - F.max(imp)).cast("bigint").alias("extra_impressions"))


def secondary_listing_traffic(listing: DataFrame, funnel_daily: DataFrame,
                              start: _dt.date, end: _dt.date) -> DataFrame:
    """Traffic of items' non-primary listings in the period.

    Items with two or more distinct listings only; primary = smallest id.
    """
    pairs = item_listing_pairs(listing)
    multi = (pairs.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.min("listing_id").alias("primary_listing_id"))
        .where(F.col("listings") >= 2))
    totals = period_totals(funnel_daily, start, end)
    rows = (pairs.join(multi, "item_id", "inner")
            .join(totals, "listing_id", "left"))
    is_primary = F.col("listing_id") == F.col("primary_listing_id")

    def part(c, primary):
        cond = is_primary if primary else ~is_primary
        return F.sum(F.when(cond, zero_fill(c)).otherwise(0)).cast("bigint")

    return rows.groupBy("item_id", "listings", "primary_listing_id").agg(
        part("impressions", True).alias("primary_impressions"),
        part("impressions", False).alias("secondary_impressions"),
        part("clicks", False).alias("secondary_clicks"),
        part("orders", False).alias("secondary_orders"))


def group_week_funnel(assortment: DataFrame, listing: DataFrame,
                      funnel_daily: DataFrame) -> DataFrame:
    """Weekly totals and pooled rates per group label over primary listings."""
    items = assortment.groupBy("item_id").agg(
        F.concat(F.coalesce(F.max("group_code"), F.lit("")), F.lit(" "),
                 F.coalesce(F.max("group_name"), F.lit(""))).alias("group_label"))
    primary = (listing.where(F.col("listing_id").isNotNull())
               .groupBy("item_id").agg(F.min("listing_id").alias("listing_id")))
    item_map = items.join(primary, "item_id", "inner")
    weekly = (funnel_daily.withColumn("week", week_start("dt"))
              .groupBy("week", "listing_id")
              .agg(*[F.sum(zero_fill(c)).alias(c) for c in COUNTS]))
    rows = weekly.join(item_map, "listing_id", "inner")
    # Items are counted after a per-item step, not with a distinct count.
    per_item = rows.groupBy("week", "group_label", "item_id").agg(
        *[F.sum(c).alias(c) for c in COUNTS])
    out = per_item.groupBy("week", "group_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS])
    return out.select("week", "group_label", "items", *COUNTS,
                      ratio_or_null("clicks", "impressions").alias("ctr"),
                      ratio_or_null("orders", "clicks").alias("cr"))


def price_elasticity(points: DataFrame) -> DataFrame:
    """Per item: OLS slope of ln(orders) on ln(price) and its R².

    ``points`` are daily (item_id, orders, price) rows; only price > 0
    counts.  Slope is NULL with fewer than two points or a constant price;
    R² is NULL then too, or when ln(orders) is constant.
    """
    rows = (points.where(F.col("price") > 0)
            .select("item_id", F.ln(F.col("orders").cast("double")).alias("y"),
                    F.ln(F.col("price")).alias("x"), "price", "orders"))
    agg = rows.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_r2("y", "x").alias("_r2"),
        (F.min("price") == F.max("price")).alias("_flat_x"),
        (F.min("orders") == F.max("orders")).alias("_flat_y"))
    slope = F.when((F.col("days") < 2) | F.col("_flat_x"), F.lit(None)).otherwise(F.col("_slope"))
    r2 = F.when(slope.isNull() | F.col("_flat_y"), F.lit(None)).otherwise(F.col("_r2"))
    return agg.select("item_id", "days", slope.cast("double").alias("elasticity"),
                      r2.cast("double").alias("r2"))


def ctr_drop_alerts(funnel_daily: DataFrame, *, window: int = 28, min_shows: int = 1200,
                    factor: float = 0.5) -> DataFrame:
    """(dt, listing_id, impressions, clicks, ctr, base_ctr, lost_clicks): days on
    which a listing's CTR is below ``factor`` times its own level.

    The level is pooled over the ``window`` calendar days before, whether or not
    all of them have rows; day and level both need ``min_shows`` impressions.
    lost_clicks is what the day would have had at that level, less what it has.
    """
    days = funnel_daily.groupBy("dt", "listing_id").agg(
        *[F.sum(zero_fill(c)).cast("bigint").alias(c) for c in ("impressions", "clicks")])
    before = Window.partitionBy("listing_id").orderBy(F.unix_date("dt")).rangeBetween(-window, -1)
    rates = days.select(
        "*", *[F.sum(c).over(before).alias(f"base_{c}") for c in ("impressions", "clicks")]).where(
        (F.col("impressions") >= min_shows) & (F.col("base_impressions") >= min_shows))
    rates = rates.withColumn("ctr", F.col("clicks") / F.col("impressions")) \
        .withColumn("base_ctr", F.col("base_clicks") / F.col("base_impressions"))
    return rates.where(F.col("ctr") < factor * F.col("base_ctr")).select(
        "dt", "listing_id", "impressions", "clicks", "ctr", "base_ctr",
        (F.col("base_ctr") * F.col("impressions") - F.col("clicks")).alias("lost_clicks"))
