"""Settlement measures, with sales-ledger rows standing in for settlement
operations: a 'Sale' row is a delivery, a 'Return' row with reason 'Return'
a return and any other 'Return' row a reversal."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ledger import RETURN, SALE

#: Standard VAT rates: 20 % until 2025-12-31, 22 % from 2026-01-01.
VAT_RATES: tuple[tuple[_dt.date, float], ...] = (
    (_dt.date(1900, 1, 1), 0.20),
    (_dt.date(2026, 1, 1), 0.22),
)


def vat_rate(day: F.Column, rates=VAT_RATES) -> F.Column:
    """The standard rate in force on ``day`` (latest start not after it)."""
    expr = F.lit(rates[0][1])
    for start, rate in rates[1:]:
        expr = F.when(day >= F.lit(start), F.lit(rate)).otherwise(expr)
    return expr


def settlement_net_units(ledger: DataFrame) -> DataFrame:
    """Deliveries, returns, reversals and net units per operation day."""
    doc, reason = F.col("doc_type"), F.col("reason")
    is_delivery = doc == SALE
    is_return = (doc == RETURN) & (reason == RETURN)
    is_reversal = (doc == RETURN) & ~F.coalesce(reason == RETURN, F.lit(False))
    rows = ledger.where((doc == SALE) | (doc == RETURN))
    out = rows.groupBy(F.col("sale_date").alias("operation_date")).agg(
        F.count(F.when(is_delivery, 1)).cast("bigint").alias("deliveries"),
        F.count(F.when(is_return, 1)).cast("bigint").alias("returns"),
        F.count(F.when(is_reversal, 1)).cast("bigint").alias("reversals"))
    return out.withColumn("net_units", F.col("deliveries") - F.col("returns")
                          - F.col("reversals"))


def revenue_ex_vat(ledger: DataFrame, rates=VAT_RATES) -> DataFrame:
    """Gross accruals (qty × discounted price, negative for returns) and the
    revenue without VAT at each day's standard rate."""
    doc = F.col("doc_type")
    rows = ledger.where((doc == SALE) | (doc == RETURN))
    amount = F.col("qty").cast("decimal(20,0)") * F.col("discounted_price")
    accrual = F.when(doc == RETURN, -amount).otherwise(amount)
    out = rows.groupBy(F.col("sale_date").alias("operation_date")).agg(
        F.sum(accrual).cast("decimal(38,2)").alias("accrual_gross"))
    return out.withColumn(
        "revenue_ex_vat",
        F.col("accrual_gross").cast("double") / (F.lit(1.0) + vat_rate(F.col("operation_date"), rates)))


def delivered_sales(ledger: DataFrame, delivered_status: str = SALE) -> DataFrame:
    """One row: count and value of rows whose status is ``delivered_status``."""
    sales = ledger.where(F.col("doc_type") == delivered_status)
    return sales.groupBy().agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.sum("discounted_price").cast("decimal(38,2)").alias("revenue"))
