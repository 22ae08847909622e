"""As-of join: for every row, the latest value known at its time."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, changes: DataFrame, *, on: Sequence[str], time: str,
                changed_at: str, value: str) -> DataFrame:
    """``rows`` with ``value`` of the latest row of ``changes`` that has the same
    ``on`` columns, is not later than ``time`` and holds a non-null value.

    Both tables are laid out on one time line per key and the last value is
    carried forward, so the work grows with their rows and not with the pairs
    of a key.  The rows of a key meet in one task: sum up ``rows`` by key and
    time first where a key may hold very many.
    """
    asked = rows.select(*on, F.col(time).alias("_at"), F.lit(1).alias("_asks"),
                        F.lit(None).cast(changes.schema[value].dataType).alias("_value"),
                        F.struct(*rows.columns).alias("_row"))
    known = changes.select(*on, F.col(changed_at).alias("_at"), F.lit(0).alias("_asks"),
                           F.col(value).alias("_value"))
    so_far = Window.partitionBy(*on).orderBy("_at", "_asks").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (asked.unionByName(known, allowMissingColumns=True)
            .withColumn("_value", F.last("_value", ignorenulls=True).over(so_far))
            .where("_asks = 1").select("_row.*", F.col("_value").alias(value)))
