"""Stock snapshots as a stream: the latest closing stock per item.

Every micro-batch stores, per item, the latest day in it and the stock summed
over that day's rows.  Readers take the latest day over all batches and add up
its parts, so a late snapshot never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import zero_fill
from .common import compact, read_batches, run_to_end, write_batch

STORE_SCHEMA = "item_id string, latest_dt date, stock bigint, batch_id bigint"


def latest_stock(rows: DataFrame) -> DataFrame:
    """Per item the latest day in ``rows`` (item_id, latest_dt, stock) and its total stock."""
    per_day = rows.groupBy("item_id", "latest_dt").agg(F.sum("stock").cast("bigint").alias("stock"))
    return per_day.groupBy("item_id").agg(
        F.max(F.struct("latest_dt", "stock")).alias("latest")).select("item_id", "latest.*")


def keep_latest_stock(stock: DataFrame, store: str, checkpoint: str) -> None:
    def handler(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("item_id", F.col("dt").alias("latest_dt"), zero_fill("qty").alias("stock"))
        write_batch(latest_stock(rows), store, batch_id)

    run_to_end(stock, handler, checkpoint=checkpoint, output_mode="append")
    compact(stock.sparkSession, store, STORE_SCHEMA, latest_stock)


def read_latest_stock(spark: SparkSession, store: str) -> DataFrame:
    return latest_stock(read_batches(spark, store, STORE_SCHEMA))
