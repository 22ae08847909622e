"""The clean ledger and its quarantine, stored as whole versions.

A load writes both tables into a folder of its own and then names that folder in
``<store>/_loads``.  Readers take the last one named, so they never see half a
load, and a load that is repeated or cut off leaves no line doubled or lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Statuses whose lines make up the ledger; the others are set aside.
IN_LEDGER = ("loaded", "other")


def store_ledger(lines: DataFrame, store: str) -> None:
    """Store clean lines: the ledger by sale_date, the rest with their status."""
    spark, folder = lines.sparkSession, f"load-{uuid.uuid4().hex[:12]}"
    accepted = F.col("status").isin(*IN_LEDGER)
    (lines.withColumn("part", F.when(accepted, "ledger").otherwise("quarantine"))
     .repartition("part", "sale_date").write.partitionBy("part", "sale_date").parquet(f"{store}/{folder}"))
    spark.sql("SELECT current_timestamp() AS loaded_at").withColumn("folder", F.lit(folder)) \
        .write.mode("append").parquet(f"{store}/_loads")


def read_ledger(spark: SparkSession, store: str, part: str | None = None) -> DataFrame:
    """The lines of the last load: its ``ledger``, its ``quarantine``, or both."""
    last = spark.read.parquet(f"{store}/_loads").agg(F.max_by("folder", "loaded_at")).first()[0]
    lines = spark.read.schema("line_id bigint, item_code string, units bigint, gmv decimal(18,2), status string, "
                              "part string, sale_date date").parquet(f"{store}/{last}")
    return lines.where(F.col("part") == part if part else F.lit(True)).select(
        "line_id", "sale_date", "item_code", "units", "gmv", "status")
