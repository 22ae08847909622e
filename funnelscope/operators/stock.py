"""Stock snapshots: closing stock, listed sizes, daily series and gaps.

Stock rows are end-of-day snapshots: they add up over sizes of one day and
never over days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import non_blank, zero_fill

#: Stock rows that one task of the daily series holds, about.
ROWS_PER_TASK = 1_200_000


def per_size(stock_rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys…, size_id): summed qty and whether any row had qty > 0.

    This first step collapses repeated and per-size rows with map-side
    combining, so the per-item step counts sizes without any distinct
    aggregation (which would make Spark copy every row once per distinct
    count before the shuffle).
    """
    return stock_rows.groupBy(*keys, "size_id").agg(
        F.sum(zero_fill("qty")).alias("q"),
        F.max(F.when(F.col("qty") > 0, 1).otherwise(0)).alias("pos"))


def listed_sizes_count(cond=None) -> F.Column:
    """Over per-size rows: non-blank sizes (meeting ``cond``); 1 if such
    rows exist but none has a non-blank size; 0 if there is no such row."""
    counted = non_blank("size_id").isNotNull()
    present = F.lit(1)
    if cond is not None:
        counted = counted & cond
        present = F.max(F.when(cond, 1).otherwise(0))
    n = F.count(F.when(counted, 1))
    return F.when(n > 0, n).when(present == 1, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def closing_snapshot(stock_daily: DataFrame, end: _dt.date, *,
                     in_stock_only: bool = False, size_rule: str = "one_size") -> DataFrame:
    """(item_id, stock, listed_sizes) over the snapshot of day ``end`` only.

    stock = Σ qty with NULL as 0, repeated rows counted again.  No earlier
    snapshot is used when ``end`` has none.  ``size_rule`` ``"one_size"``
    counts non-blank sizes with the one-size rule; ``"raw"`` counts every
    distinct non-NULL size text of rows with qty > 0, blanks included.
    """
    sizes = per_size(stock_daily.where(F.col("dt") == F.lit(end)), ["item_id"])
    positive = F.col("pos") == 1
    if size_rule == "raw":
        listed = F.count(F.when(positive & F.col("size_id").isNotNull(), 1)).cast("bigint")
    else:
        listed = listed_sizes_count(positive if in_stock_only else None)
    return sizes.groupBy("item_id").agg(
        F.sum("q").cast("bigint").alias("stock"), listed.alias("listed_sizes"))


def items_with_stock(stock_daily: DataFrame, start: _dt.date, end: _dt.date,
                     positive_only: bool) -> DataFrame:
    """Distinct item ids with a snapshot row in [start, end] (qty > 0 if asked)."""
    rows = stock_daily.where(F.col("dt").between(F.lit(start), F.lit(end)))
    if positive_only:
        rows = rows.where(F.col("qty") > 0)
    return rows.select("item_id").distinct()


def item_stock_daily(stock_daily: DataFrame) -> DataFrame:
    """Closing stock, listed sizes and in-stock sizes per (dt, item_id).

    Hardly any row repeats a (dt, item_id, size_id), so combining rows before
    the shuffle only fills memory.  They are dealt out once, over as many
    tasks as their number asks for, and both steps run on that.
    """
    tasks = max(stock_daily.sparkSession.sparkContext.defaultParallelism,
                -(-stock_daily.count() // ROWS_PER_TASK))
    sizes = per_size(stock_daily.repartition(tasks, "dt", "item_id"), ["dt", "item_id"])
    return sizes.groupBy("dt", "item_id").agg(
        F.sum("q").cast("bigint").alias("stock"),
        listed_sizes_count().alias("listed_sizes"),
        listed_sizes_count(F.col("pos") == 1).alias("in_stock_sizes"))


def stock_out_days(stock_daily: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Per item with a snapshot in [start, end]: snapshot, zero and missing
    days, and the closing stock on ``end`` (NULL if ``end`` has no row)."""
    period_days = (end - start).days + 1
    daily = (stock_daily.where(F.col("dt").between(F.lit(start), F.lit(end)))
             .groupBy("item_id", "dt")
             .agg(F.sum(zero_fill("qty")).alias("day_stock")))
    return daily.groupBy("item_id").agg(
        F.count("dt").cast("bigint").alias("snapshot_days"),
        F.count(F.when(F.col("day_stock") == 0, 1)).cast("bigint").alias("zero_days"),
        (F.lit(period_days) - F.count("dt")).cast("bigint").alias("missing_days"),
        F.max(F.when(F.col("dt") == F.lit(end), F.col("day_stock")))
        .cast("bigint").alias("closing_stock"))


def stock_cover(closing: DataFrame, daily_orders: DataFrame, period_days: int) -> DataFrame:
    """Days of stock cover per item: closing stock over the average daily
    orders of the period (NULL when nothing was ordered).

    ``closing`` is (item_id, stock); ``daily_orders`` is (item_id, orders)
    summed over the period.
    """
    rows = closing.join(daily_orders, "item_id", "left")
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    per_day = orders.cast("double") / F.lit(period_days)
    return rows.select(
        "item_id", "stock", orders.alias("orders"),
        F.try_divide(F.col("stock").cast("double"), per_day).alias("cover_days"))
