"""Inputs of planning: what to replenish, and a gapless history per item."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .asof import with_latest
from .funnel import daily_orders_price, item_listing_pairs, period_totals
from .ledger import SALE


def replenishment_plan(listing: DataFrame, funnel_daily: DataFrame, stock_daily: DataFrame,
                       detail: DataFrame, start: _dt.date, end: _dt.date, *, cover: int = 2) -> DataFrame:
    """(item_id, office_name, orders, stock, need, sold, send): units to send.

    An item needs ``cover`` times the orders of the period [start, end] less its
    stock on the last day, and has rows only where that is above 0.  The need is
    split over warehouses by the units each has sold: every part is rounded down,
    and the units left go one each to the largest remainders, ties to the smaller
    name.  An item without sales by warehouse has one row without a warehouse.
    """
    none = F.lit(0)
    totals = period_totals(funnel_daily, start, end).select("listing_id", "orders")
    orders = item_listing_pairs(listing).join(totals, "listing_id").groupBy("item_id").agg(
        F.sum("orders").alias("orders"))
    stock = stock_daily.where(F.col("dt") == F.lit(end)).groupBy("item_id").agg(F.sum("qty").alias("stock"))
    # Only items with orders can need anything.
    needs = (orders.join(stock, "item_id", "left").withColumn("stock", F.coalesce("stock", none))
             .withColumn("need", cover * F.col("orders") - F.col("stock")).where("need > 0"))
    sold = (detail.where((F.col("doc_type") == SALE) & F.col("office_name").isNotNull())
            .groupBy("item_id", "office_name").agg(F.sum("quantity").alias("sold")).where("sold > 0"))
    parts = needs.join(sold, "item_id", "left")
    item = Window.partitionBy("item_id")
    whole = F.expr("need * sold div total")
    parts = (parts.withColumn("total", F.sum("sold").over(item)).withColumn("whole", whole)
             .withColumn("left", F.col("need") - F.sum("whole").over(item))
             .withColumn("place", F.row_number().over(
                 item.orderBy((F.col("need") * F.col("sold") % F.col("total")).desc(), "office_name"))))
    send = F.when(F.col("sold").isNull(), F.col("need")).otherwise(
        F.col("whole") + (F.col("place") <= F.col("left")).cast("int"))
    return parts.select("item_id", "office_name", "orders", "stock", "need",
                        F.coalesce("sold", none).alias("sold"), send.cast("bigint").alias("send"))


def demand_panel(funnel_daily: DataFrame, listing: DataFrame, stock_daily: DataFrame,
                 last: _dt.date) -> DataFrame:
    """(item_id, dt, orders, price, price_age, impressions, stock): one row per item
    and calendar day, from its first day with orders to ``last``.

    Days without orders keep the last price, price_age days old.  stock is NULL
    on days without a snapshot, which is not the same as none in stock.
    """
    sales = daily_orders_price(funnel_daily, listing).select(
        "item_id", "dt", F.struct("dt", "orders", "price").alias("sale"))
    days = sales.groupBy("item_id").agg(F.min("dt").alias("first")).select(
        "item_id", F.explode(F.sequence("first", F.lit(last))).alias("dt"))
    panel = with_latest(days, sales, on=["item_id"], time="dt", changed_at="dt", value="sale")
    traffic = (funnel_daily.groupBy("dt", "listing_id").agg(F.sum("impressions").alias("impressions"))
               .join(item_listing_pairs(listing), "listing_id")
               .groupBy("item_id", "dt").agg(F.sum("impressions").alias("impressions")))
    stock = stock_daily.groupBy("item_id", "dt").agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("stock"))
    age = F.datediff("dt", "sale.dt")
    return panel.join(traffic, ["item_id", "dt"], "left").join(stock, ["item_id", "dt"], "left").select(
        "item_id", "dt", F.when(age == 0, F.col("sale.orders")).otherwise(0).alias("orders"),
        F.col("sale.price").alias("price"), age.alias("price_age"),
        F.coalesce("impressions", F.lit(0)).alias("impressions"), "stock")
