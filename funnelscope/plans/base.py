"""The base query: one row per item with attributes, traffic, stock and sizes.

Four variants exist, from the earliest to the one in use.  They differ in
which items form the population, how the listing is joined, how sizes are
counted and where the owner comes from:

================  ==========================  =======  ============  =========
variant           population                  listing  listed sizes  owner
================  ==========================  =======  ============  =========
catalog           catalog, then activity      inner    all rows      group
activity          any stock row ∪ funnel      left     qty > 0       group
stocked_or_active stock qty > 0 ∪ funnel      left     qty > 0       buyer
stocked           stock qty > 0               left     raw, qty > 0  buyer
================  ==========================  =======  ============  =========

Every fact table is reduced to one row per item (stock) or listing (funnel)
before it meets the catalog, so the joins never fan out.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import pct_hundredths, zero_fill
from ..operators import catalog as cat
from ..operators import funnel as fun
from ..operators import stock as stk
from ..params import ReportParams

#: Columns of every base variant, in report order.
BASE_COLUMNS: tuple[str, ...] = (
    "item_id", "listing_id", "business_group", "department", "group_label",
    "season", "brand", "owner", "collection", "impressions", "clicks", "orders",
    "ctr_pct", "cr_pct", "stock", "distribution_pct")


@dataclass(frozen=True)
class Variant:
    population: str          # "catalog", "stock_or_funnel", "positive_stock_or_funnel", "positive_stock"
    listing_join: str        # "inner" or "left"
    in_stock_sizes: bool     # listed sizes count only rows with qty > 0
    one_size_rule: bool      # blank-only items count as one size
    owner_source: str        # "group" or "buyer"


VARIANTS: dict[str, Variant] = {
    "catalog": Variant("catalog", "inner", False, True, "group"),
    "activity": Variant("stock_or_funnel", "left", True, True, "group"),
    "stocked_or_active": Variant("positive_stock_or_funnel", "left", True, True, "buyer"),
    "stocked": Variant("positive_stock", "left", True, False, "buyer"),
}


def base_frame(assortment: DataFrame, item_barcode: DataFrame, item_dim: DataFrame,
               item_master: DataFrame, group_owner: DataFrame | None, listing: DataFrame,
               stock_daily: DataFrame, funnel_daily: DataFrame, params: ReportParams,
               variant: str = "catalog") -> DataFrame:
    """Build one base variant for the period of ``params``."""
    v = VARIANTS[variant]
    start, end = params.start, params.end
    items = cat.catalog_items(
        assortment, item_barcode, item_dim, item_master,
        group_owner if v.owner_source == "group" else None,  # else the buyer is the owner
        company=params.company, item_kind=params.item_kind,
        filters=params.active_filters(),
        owner_filter_column="buyer" if v.owner_source == "buyer" else params.owner_filter_column,
        owner_source=v.owner_source, one_size_rule=v.one_size_rule)

    if v.population != "catalog":
        if v.population == "positive_stock":
            population = stk.items_with_stock(stock_daily, start, end, True)
        else:
            population = stk.items_with_stock(
                stock_daily, start, end, v.population == "positive_stock_or_funnel"
            ).unionByName(fun.items_with_funnel(listing, funnel_daily, start, end)).distinct()
        items = items.join(population, "item_id", "left_semi")

    rows = items.join(cat.primary_listing(listing), "item_id", v.listing_join)
    in_stock = v.in_stock_sizes or params.in_stock_only
    snapshot = stk.closing_snapshot(
        stock_daily, end, in_stock_only=in_stock,
        size_rule="one_size" if v.one_size_rule else "raw")
    rows = rows.join(snapshot, "item_id", "left")
    rows = rows.join(fun.period_totals(funnel_daily, start, end), "listing_id", "left")

    rows = rows.select(
        "item_id", "listing_id", "business_group", "department", "group_label",
        "season", "brand", "owner", "collection",
        *[zero_fill(c).cast("bigint").alias(c) for c in fun.COUNTS],
        zero_fill("stock").cast("bigint").alias("stock"),
        zero_fill("listed_sizes").alias("listed_sizes"), "total_sizes")
    out = rows.select(
        *BASE_COLUMNS[:12],
        pct_hundredths("clicks", "impressions").alias("ctr_pct"),
        pct_hundredths("orders", "clicks").alias("cr_pct"),
        "stock",
        pct_hundredths("listed_sizes", "total_sizes").alias("distribution_pct"))
    if v.population == "catalog":
        out = out.where((F.col("stock") > 0) | (F.col("impressions") > 0)
                        | (F.col("clicks") > 0) | (F.col("orders") > 0))
    return out


def size_distribution(assortment: DataFrame, item_barcode: DataFrame, item_dim: DataFrame,
                      item_master: DataFrame, group_owner: DataFrame, stock_daily: DataFrame,
                      params: ReportParams) -> DataFrame:
    """Per scoped catalog item: catalog sizes, sizes on the closing snapshot
    and the distribution percentage the gate uses."""
    items = cat.catalog_items(
        assortment, item_barcode, item_dim, item_master, group_owner,
        company=params.company, item_kind=params.item_kind,
        filters=params.active_filters(), owner_filter_column=params.owner_filter_column)
    snap = stk.closing_snapshot(stock_daily, params.end, in_stock_only=params.in_stock_only)
    rows = items.select("item_id", "total_sizes").join(snap, "item_id", "left")
    return rows.select(
        "item_id", "total_sizes",
        zero_fill("listed_sizes").cast("bigint").alias("listed_sizes"),
        pct_hundredths(zero_fill("listed_sizes"), "total_sizes").alias("distribution_pct"))


def week_of_rows(dt_col: str, ends: list, period_days: int) -> F.Column:
    """Array of the period end dates whose period contains the row's day.

    Ends are 7 days apart; a period of ``period_days`` days ending on E
    covers E − (period_days − 1) … E.  A day belongs to no period (empty
    array) when the periods are shorter than a week and leave a gap.
    """
    first, last = min(ends), max(ends)
    day = F.col(dt_col)
    k0 = F.greatest(F.ceil(F.datediff(day, F.lit(first)) / 7), F.lit(0)).cast("int")
    e0 = F.date_add(F.lit(first), k0 * 7)
    upper = F.floor((F.lit(period_days - 1) - F.datediff(e0, day)) / 7).cast("int")
    offsets = F.when(upper >= 0, F.sequence(F.lit(0), upper)).otherwise(
        F.array().cast("array<int>"))
    ends_of_row = F.transform(offsets, lambda j: F.date_add(e0, j * 7))
    return F.filter(ends_of_row, lambda e: e <= F.lit(last))


def base_weeks(assortment: DataFrame, item_barcode: DataFrame, item_dim: DataFrame,
               item_master: DataFrame, group_owner: DataFrame | None, listing: DataFrame,
               stock_daily: DataFrame, funnel_daily: DataFrame, params: ReportParams,
               ends: list) -> DataFrame:
    """The base rows (catalog variant) of several weekly periods in one plan.

    Each funnel row is tagged with the period(s) containing it and summed
    per (period end, listing); the stock snapshot is taken on each period
    end; only (item, period) pairs with stock or traffic are built, so no
    item is crossed with every week.  Columns: ``period_end`` then the
    base columns.
    """
    items = cat.catalog_items(
        assortment, item_barcode, item_dim, item_master, group_owner,
        company=params.company, item_kind=params.item_kind,
        filters=params.active_filters(), owner_filter_column=params.owner_filter_column)
    rows = items.join(cat.primary_listing(listing), "item_id", "inner")
    first = min(ends) - _dt.timedelta(days=params.period_days - 1)
    tagged = (funnel_daily.where(F.col("dt").between(F.lit(first), F.lit(max(ends))))
              .select(F.explode(week_of_rows("dt", ends, params.period_days)).alias("period_end"),
                      "listing_id", *fun.COUNTS))
    totals = tagged.groupBy("period_end", "listing_id").agg(
        *[F.sum(zero_fill(c)).cast("bigint").alias(c) for c in fun.COUNTS])
    snaps = (stock_daily.where(F.col("dt").isin(list(ends)))
             .withColumnRenamed("dt", "period_end"))
    snapshot = stk.per_size(snaps, ["period_end", "item_id"]).groupBy("period_end", "item_id").agg(
        F.sum("q").cast("bigint").alias("stock"),
        stk.listed_sizes_count(F.col("pos") == 1 if params.in_stock_only else None)
        .alias("listed_sizes"))
    active = (totals.where((F.col("impressions") > 0) | (F.col("clicks") > 0)
                           | (F.col("orders") > 0))
              .join(rows.select("item_id", "listing_id"), "listing_id")
              .select("period_end", "item_id")
              .unionByName(snapshot.where(F.col("stock") > 0).select("period_end", "item_id"))
              .distinct())
    out = (active.join(rows, "item_id", "inner")
           .join(snapshot, ["period_end", "item_id"], "left")
           .join(totals, ["period_end", "listing_id"], "left"))
    out = out.select(
        "period_end", "item_id", "listing_id", "business_group", "department", "group_label",
        "season", "brand", "owner", "collection",
        *[zero_fill(c).cast("bigint").alias(c) for c in fun.COUNTS],
        zero_fill("stock").cast("bigint").alias("stock"),
        zero_fill("listed_sizes").alias("listed_sizes"), "total_sizes")
    return out.select(
        "period_end", *BASE_COLUMNS[:12],
        pct_hundredths("clicks", "impressions").alias("ctr_pct"),
        pct_hundredths("orders", "clicks").alias("cr_pct"),
        "stock",
        pct_hundredths("listed_sizes", "total_sizes").alias("distribution_pct"))
