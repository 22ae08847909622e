"""Acquiring fees as a stream: a fee counts once its posting is delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.settlement_ops import ACQUIRING, DELIVERY
from .common import compact, read_batches, run_to_end, write_batch

FEES_SCHEMA = "operation_date date, acquiring decimal(38,2), batch_id bigint"


def delivered_fees(ops: DataFrame) -> DataFrame:
    """(operation_date, amount) of acquiring operations on delivered postings.

    A join of two streams, since many deliveries land after their fee.  Fees and
    delivered posting numbers wait in the state store until the other side
    lands, however long that takes; the checkpoint carries them over a restart.
    """
    delivered = (ops.where((F.col("operation_type") == DELIVERY) & F.col("posting_number").isNotNull())
                 .select(F.col("posting_number").alias("delivered")).dropDuplicates(["delivered"]))
    fees = ops.where(F.col("operation_type") == ACQUIRING).select("posting_number", "operation_date", "amount")
    return fees.join(delivered, F.col("posting_number") == F.col("delivered")) \
        .select("operation_date", "amount")


def keep_acquiring_fees(ops: DataFrame, store: str, checkpoint: str) -> None:
    """Add the fees that have become chargeable to the table in ``store``."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(_sums(batch.withColumnRenamed("amount", "acquiring")), store, batch_id)

    run_to_end(delivered_fees(ops), handler, checkpoint=checkpoint, output_mode="append")
    compact(ops.sparkSession, store, FEES_SCHEMA, _sums)


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("operation_date").agg(
        F.coalesce(F.sum("acquiring"), F.lit(0)).cast("decimal(38,2)").alias("acquiring"))


def read_acquiring_fees(spark: SparkSession, store: str) -> DataFrame:
    """(operation_date, acquiring) of all fees counted so far."""
    return _sums(read_batches(spark, store, FEES_SCHEMA))
