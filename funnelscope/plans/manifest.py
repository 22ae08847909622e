"""The audit record written beside each report: period, thresholds, filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..params import FACETS, ReportParams, period_labels

#: At most this many filter values are spelled out in the manifest.
SHOWN_VALUES = 30


def shown_text(values: list[str], limit: int = SHOWN_VALUES) -> str:
    """'all' for no values; else up to ``limit`` values and a remainder count."""
    if not values:
        return "all"
    text = ", ".join(values[:limit])
    if len(values) > limit:
        text += f" (+{len(values) - limit} more)"
    return text


def manifest(spark: SparkSession, params: ReportParams) -> DataFrame:
    """One row per filter with the run's period and thresholds repeated."""
    filters = params.active_filters()
    schema = T.StructType([
        T.StructField("filter_name", T.StringType()),
        T.StructField("shown", T.StringType()),
        T.StructField("value_count", T.IntegerType()),
    ])
    rows = [(f, shown_text(filters.get(f, [])), len(filters.get(f, []))) for f in FACETS]
    period_text = period_labels(params)["period_text"]
    return spark.createDataFrame(rows, schema).select(
        F.lit(params.report_date).alias("report_date"),
        F.lit(params.start).alias("period_start"),
        F.lit(params.end).alias("period_end"),
        F.lit(period_text).alias("period_text"),
        F.lit(params.min_stock).cast("int").alias("min_stock"),
        F.lit(params.min_distrib_percent).cast("int").alias("min_distrib_percent"),
        F.lit(params.min_shows).cast("int").alias("min_shows"),
        "filter_name", "shown", "value_count")
