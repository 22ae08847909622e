"""Price, SKU and logistics measures over their own tables.

The tables (settlement operations and their lines, SKUs, price snapshots,
niches, inbound snapshots and wide warehouse stock) are passed in as
DataFrames with the columns named in each function.  Every function is a
decomposable aggregate or a key join on tables reduced to one row per key
first, so none of them fans out or gathers a key into one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def warehouse_stock_total(wide: DataFrame, warehouses: Sequence[str]) -> DataFrame:
    """(item_id, units): the sum of the text warehouse cells; NULL or
    non-numeric cells count 0."""
    cell = [F.coalesce(F.col(w).try_cast("decimal(38,6)"), F.lit(0)) for w in warehouses]
    total = cell[0]
    for c in cell[1:]:
        total = total + c
    return wide.groupBy("item_id").agg(F.sum(total).cast("decimal(38,6)").alias("units"))


def settlement_items(ops: DataFrame, lines: DataFrame, skus: DataFrame) -> DataFrame:
    """(operation_id, operation_date, operation_type, sku, item_id): each
    operation's SKU lines mapped to items through current SKU rows."""
    current = skus.where(F.col("actual") == 1).groupBy("sku").agg(F.max("item_id").alias("item_id"))
    return (ops.select("operation_id", "operation_date", "operation_type")
            .join(lines.select("operation_id", "sku").distinct(), "operation_id")
            .join(current, "sku"))


def item_niche(skus: DataFrame, niches: DataFrame) -> DataFrame:
    """(item_id, fulfilment_sku, niche) through current SKU rows."""
    current = skus.where(F.col("actual") == 1).select("item_id", "fulfilment_sku").distinct()
    one_niche = niches.groupBy("fulfilment_sku").agg(F.max("niche").alias("niche"))
    return current.join(one_niche, "fulfilment_sku", "left").select(
        "item_id", "fulfilment_sku", "niche")


def storefront_price(prices: DataFrame) -> DataFrame:
    """(item_id, updated_at, buyer_price, seller_price): the latest snapshot
    per item; each price is the latest non-null one."""
    return prices.groupBy("item_id").agg(
        F.max("updated_at").alias("updated_at"),
        F.max_by("buyer_price", F.when(F.col("buyer_price").isNotNull(), F.col("updated_at")))
        .alias("buyer_price"),
        F.max_by("seller_price", F.when(F.col("seller_price").isNotNull(), F.col("updated_at")))
        .alias("seller_price"))


def inbound_share(inbound: DataFrame) -> DataFrame:
    """(snapshot_at, region, qty, share): each region's share of the units in
    transit within its snapshot (a groupBy joined to snapshot totals)."""
    per_region = inbound.groupBy("snapshot_at", "region").agg(
        F.sum(F.coalesce("qty", F.lit(0))).cast("bigint").alias("qty"))
    totals = per_region.groupBy("snapshot_at").agg(F.sum("qty").alias("_total"))
    return per_region.join(totals, "snapshot_at").select(
        "snapshot_at", "region", "qty",
        F.try_divide(F.col("qty").cast("double"), F.col("_total").cast("double")).alias("share"))
