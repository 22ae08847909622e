"""Margins from the enriched sales detail of the first marketplace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .asof import with_latest
from .funnel import week_start
from .ledger import RETURN, SALE


def _signed(amount: Column) -> Column:
    """Sales add, returns subtract, other documents count nothing."""
    doc = F.col("doc_type")
    return F.coalesce(F.when(doc == SALE, amount).when(doc == RETURN, -amount), F.lit(0))


def _money_ex_vat() -> Column:
    """What a document leaves of its payout after logistics, without VAT."""
    left = _signed(F.col("payout")) - F.coalesce(F.col("delivery_cost"), F.lit(0))
    return left.cast("double") / (1 + F.col("vat_rate").cast("double"))


def item_margin(detail: DataFrame, costs: DataFrame) -> DataFrame:
    """(week, item_id, units, payout, logistics, cost, uncosted_units, margin).

    A document without a unit cost of its own takes the latest cost of its item
    that was known on the day of sale; ``costs`` is (item_id, cost_date,
    unit_cost), one row per item and day.  Units without any cost are counted
    in uncosted_units and leave the week's margin NULL.

    Documents are summed per item and day before costs are looked up, so a
    best-selling item is as small as any other by then.
    """
    own = F.col("unit_cost") > 0
    quantity = F.coalesce("quantity", F.lit(0))
    sold = F.col("doc_type").isin(SALE, RETURN)
    open_units = F.when(~F.coalesce(own, F.lit(False)), quantity)
    days = detail.where("item_id IS NOT NULL").groupBy("item_id", "sale_date").agg(
        F.sum(_signed(quantity)).alias("units"), F.sum(_signed(F.col("payout"))).alias("payout"),
        F.sum("delivery_cost").alias("logistics"), F.sum(_money_ex_vat()).alias("money"),
        F.sum(F.when(own, _signed(quantity) * F.col("unit_cost"))).cast("double").alias("own_cost"),
        F.sum(_signed(open_units)).alias("open_net"),
        F.sum(F.when(sold, open_units)).alias("open_units"))
    costed = with_latest(days, costs, on=["item_id"], time="sale_date", changed_at="cost_date",
                         value="unit_cost")
    none = F.lit(0)
    weeks = costed.groupBy(week_start("sale_date").alias("week"), "item_id").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("payout").cast("decimal(38,2)").alias("payout"),
        F.coalesce(F.sum("logistics"), none).cast("decimal(38,2)").alias("logistics"),
        F.sum(F.coalesce("own_cost", none) + F.coalesce(F.col("open_net") * F.col("unit_cost"), none))
        .alias("cost"),
        F.coalesce(F.sum(F.when(F.col("unit_cost").isNull(), F.col("open_units"))), none)
        .cast("bigint").alias("uncosted_units"),
        F.sum("money").alias("money"))
    return weeks.withColumn(
        "margin", F.when(F.col("uncosted_units") == 0, F.col("money") - F.col("cost"))).drop("money")


def sales_by_warehouse(detail: DataFrame) -> DataFrame:
    """(office_name, units, payout, logistics) per shipping warehouse: net units
    and payout of sales less returns, and logistics of all documents.  Documents
    without a warehouse have a row of their own."""
    return detail.groupBy("office_name").agg(
        F.sum(_signed(F.col("quantity"))).cast("bigint").alias("units"),
        F.sum(_signed(F.col("payout"))).cast("decimal(38,2)").alias("payout"),
        F.coalesce(F.sum("delivery_cost"), F.lit(0)).cast("decimal(38,2)").alias("logistics"))


def channel_margins(detail: DataFrame, settled: DataFrame) -> DataFrame:
    """Both marketplaces by week, before unit cost and without VAT: units_a,
    margin_a and unit_margin_a from the sales detail, units_b, margin_b and
    unit_margin_b from ``settled``, the daily result of the second one.

    A marketplace without rows in a week has 0 units and 0 margin there; a
    margin per unit is NULL where no units are left.
    """
    first = detail.groupBy(week_start("sale_date").alias("week")).agg(
        F.sum(_signed(F.col("quantity"))).alias("units_a"), F.sum(_money_ex_vat()).alias("margin_a"))
    second = settled.groupBy(week_start("day").alias("week")).agg(
        F.sum("units").alias("units_b"), F.sum("result").alias("margin_b"))
    weeks = first.join(second, "week", "full_outer")
    columns = []
    for side in "ab":
        units = F.coalesce(f"units_{side}", F.lit(0)).cast("bigint")
        margin = F.coalesce(f"margin_{side}", F.lit(0.0))
        columns += [units.alias(f"units_{side}"), margin.alias(f"margin_{side}"),
                    F.when(units > 0, margin / units).alias(f"unit_margin_{side}")]
    return weeks.select("week", *columns)
