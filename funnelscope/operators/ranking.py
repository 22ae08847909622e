"""Dense 1, 2, 3 … numbering of ordered rows without a single-task window.

``row_number().over(Window.orderBy(...))`` with no partition key moves every
row into one task.  Here the rows are range-partitioned on the ordering
keys and sorted inside each partition; each row's index inside its
partition comes from ``monotonically_increasing_id``; a small table of
per-partition counts (one row per partition and group) gives each
partition its starting offset.  The indexed rows are written once to the
shared checkpoint folder and read back, so the ids are computed once and
the count table and the rows always agree, even if an executor is lost.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def positions(df: DataFrame, order: Sequence[str | Column], *,
              groups: Sequence[str] = (), name: str = "position",
              num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, … in ``order`` within each group of ``groups``.

    The ordering keys (with the group keys) should identify rows uniquely,
    otherwise ties are numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *order]
    indexed = materialize(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_mid", F.monotonically_increasing_id()), "positions")
    stats = indexed.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = (Window.partitionBy(*groups) if groups else Window).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    # One row per (partition, group): the window runs over partition counts only.
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    out = indexed.join(stats.select("_pid", *groups, "_first", "_offset"),
                       ["_pid", *groups], "inner")
    return out.withColumn(name, (F.col("_mid") - F.col("_first") + F.col("_offset") + 1)
                          .cast("bigint")).drop("_pid", "_mid", "_first", "_offset")
