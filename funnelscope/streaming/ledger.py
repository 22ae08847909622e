"""Sales-ledger lines as a stream, each line counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ledger import RETURN, SALE, item_code
from .common import compact, latest_per_key, read_batches, run_to_end, write_batch

UNITS_SCHEMA = T.StructType([
    T.StructField("item_code", T.StringType()), T.StructField("sale_date", T.DateType()),
    T.StructField("lines", T.LongType()), T.StructField("net_units", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def dedup_units_stream(ledger: DataFrame) -> DataFrame:
    """Net units per (item_code, sale_date) over first-seen line ids.

    ``dropDuplicates(['line_id'])`` keeps every seen line id in the state
    store, which the checkpoint carries across restarts; no watermark
    expires them, because a line may be delivered again at any time.
    """
    qty = F.coalesce(F.col("qty"), F.lit(0))
    doc = F.col("doc_type")
    units = F.when(doc == SALE, qty).when(doc == RETURN, -qty).otherwise(F.lit(0))
    return (ledger.dropDuplicates(["line_id"])
            .withColumn("item_code", item_code())
            .groupBy("item_code", "sale_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.sum(units).cast("bigint").alias("net_units")))


def keep_dedup_units(ledger: DataFrame, store: str, checkpoint: str) -> None:
    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                    store, batch_id)

    run_to_end(dedup_units_stream(ledger), handler, checkpoint=checkpoint,
               output_mode="update")
    compact(ledger.sparkSession, store, UNITS_SCHEMA, _newest)


def _newest(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, ["item_code", "sale_date"], ["batch_id"])


def read_dedup_units(spark: SparkSession, store: str) -> DataFrame:
    return _newest(read_batches(spark, store, UNITS_SCHEMA)).select(
        "item_code", "sale_date", "lines", "net_units")
