"""Daily money of the second marketplace, from its settlement operations.

An acquiring fee counts only on a posting that was delivered.  Operations are
first summed per posting and day, so the charges without a posting (storage,
subscription, promotion) shrink to one row per day before postings meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .settlement import vat_rate

DELIVERY, CLIENT_RETURN, REVERSAL = "Delivery", "Client return", "Delivery reversal"
ACQUIRING, PROMOTION = "Acquiring", "Promotion"
#: The reduced VAT rate and the code that orders carry for it.
REDUCED_VAT_CODE, REDUCED_VAT = 10, 0.10


def _is(*kinds: str) -> Column:
    return F.col("operation_type").isin(*kinds)


def _total(amount: str, which: Column) -> Column:
    return F.coalesce(F.sum(F.when(which, F.col(amount))), F.lit(0)).cast("decimal(38,2)")


def _by_posting(ops: DataFrame) -> DataFrame:
    """Sums per posting and day, with whether the posting was ever delivered."""
    settled = _is(DELIVERY, CLIENT_RETURN, REVERSAL)
    sums = ops.groupBy("posting_number", "operation_date").agg(
        F.sum(F.when(_is(DELIVERY), 1).when(settled, -1).otherwise(0)).alias("units"),
        _total("accruals", settled).alias("revenue"),
        _total("sale_commission", settled).alias("commission"),
        _total("amount", _is(ACQUIRING)).alias("fee"),
        F.count_if(_is(ACQUIRING)).alias("fees"),
        _total("amount", _is(PROMOTION)).alias("promotion"),
        F.count_if(_is(DELIVERY)).alias("deliveries"))
    delivered = F.max("deliveries").over(Window.partitionBy("posting_number")) > 0
    return sums.withColumn("charged", delivered & F.col("posting_number").isNotNull())


def acquiring_fees(ops: DataFrame) -> DataFrame:
    """(operation_date, acquiring, postings): a day's acquiring charges on
    postings that have a delivery on any day, and how many postings that are.
    Charges are negative."""
    return _by_posting(ops).where("charged AND fees > 0").groupBy("operation_date").agg(
        F.sum("fee").cast("decimal(38,2)").alias("acquiring"), F.count(F.lit(1)).alias("postings"))


def promo_ex_vat(ops: DataFrame) -> DataFrame:
    """(operation_date, spend_gross, spend_ex_vat): promotion spend, positive,
    with and without the standard VAT of its day."""
    spent = ops.where(_is(PROMOTION)).groupBy("operation_date").agg(
        (-_total("amount", F.lit(True))).cast("decimal(38,2)").alias("spend_gross"))
    return spent.withColumn("spend_ex_vat", F.col("spend_gross").cast("double")
                            / (1 + vat_rate(F.col("operation_date"))))


def daily_result(ops: DataFrame) -> DataFrame:
    """(day, units, revenue, commission, acquiring, promotion, result).

    Revenue, commission and acquiring fees keep VAT and their stored signs
    (charges and returns are negative); promotion is spend without VAT and
    result is what is left of all of them without VAT.  Every day with an
    operation of any type has a row.  One pass over the operations.
    """
    days = _by_posting(ops).groupBy(F.col("operation_date").alias("day")).agg(
        F.sum("units").alias("units"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("revenue", "commission")],
        F.sum(F.when(F.col("charged"), F.col("fee")).otherwise(0)).cast("decimal(38,2)").alias("acquiring"),
        F.sum("promotion").alias("promotion"))
    without_vat = 1 + vat_rate(F.col("day"))
    gross = (F.col("revenue") + F.col("commission") + F.col("acquiring")).cast("double")
    return (days.withColumn("promotion", -F.col("promotion").cast("double") / without_vat + F.lit(0.0))
            .withColumn("result", gross / without_vat - F.col("promotion")))


def revenue_by_vat_code(ops: DataFrame, posting_orders: DataFrame) -> DataFrame:
    """(operation_date, accrual_gross, revenue_ex_vat): settled accruals without
    VAT, at 10 % where the posting's order carries that code, else at the
    standard rate of the day.

    ``posting_orders`` holds (posting_number, vat_code) and may repeat a
    posting; it is reduced to one row per posting, so no accrual counts twice.
    """
    codes = posting_orders.groupBy("posting_number").agg(
        F.max(F.col("vat_code").try_cast("int")).alias("code"))
    rate = F.when(F.col("code") == REDUCED_VAT_CODE, REDUCED_VAT).otherwise(
        vat_rate(F.col("operation_date")))
    settled = ops.where(_is(DELIVERY, CLIENT_RETURN, REVERSAL))
    return settled.join(codes, "posting_number", "left").groupBy("operation_date").agg(
        F.sum("accruals").cast("decimal(38,2)").alias("accrual_gross"),
        F.sum(F.col("accruals").cast("double") / (1 + rate)).alias("revenue_ex_vat"))
