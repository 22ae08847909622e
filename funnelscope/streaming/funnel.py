"""Funnel rows as a stream: running totals and days that close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import zero_fill
from ..operators.funnel import lag_days, utc_date
from .common import compact, latest_per_key, read_batches, run_to_end, write_batch

TOTALS_SCHEMA = T.StructType([
    T.StructField("dt", T.DateType()), T.StructField("listing_id", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()), T.StructField("orders", T.LongType()),
    T.StructField("last_loaded_at", T.TimestampType()), T.StructField("batch_id", T.LongType()),
])


def totals_stream(funnel: DataFrame) -> DataFrame:
    """Running totals per (dt, listing): a stateful streaming aggregation.

    Late rows have no deadline, so there is no watermark: every (dt,
    listing) key stays in the state store, as large as the totals table.
    """
    return funnel.groupBy("dt", "listing_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        *[F.sum(zero_fill(c)).cast("bigint").alias(c) for c in ("impressions", "clicks", "orders")],
        F.max("loaded_at").alias("last_loaded_at"))


def keep_funnel_totals(funnel: DataFrame, store: str, checkpoint: str) -> None:
    """Update the stored totals table from the funnel stream.

    In update mode each micro-batch carries the keys it changed with their
    full new totals; they are written as that batch's version.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                    store, batch_id)

    run_to_end(totals_stream(funnel), handler, checkpoint=checkpoint, output_mode="update")
    compact(funnel.sparkSession, store, TOTALS_SCHEMA, _newest)


def _newest(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, ["dt", "listing_id"], ["batch_id"])


def read_funnel_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals: the newest version of each (dt, listing)."""
    return _newest(read_batches(spark, store, TOTALS_SCHEMA)).select(
        "dt", "listing_id", "rows", "impressions", "clicks", "orders", "last_loaded_at")


def keep_closed_days(funnel: DataFrame, store: str, checkpoint: str,
                     close_after_days: int = 3) -> None:
    """Daily sums of the rows that land at most ``close_after_days`` days after
    their day (UTC date of loaded_at); later rows go to a side table.

    Every micro-batch stores its on-time sums by day and listing, so an
    on-time row still counts when its files arrive after the day has closed.
    Writes are per batch id, so a repeated batch counts once.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("lag_days", lag_days())
        late = F.col("lag_days") > close_after_days
        write_batch(rows.where(F.col("lag_days") <= close_after_days).groupBy("dt", "listing_id").agg(
            *[F.sum(zero_fill(c)).cast("bigint").alias(c) for c in ("impressions", "clicks", "orders")]),
            f"{store}/on_time", batch_id)
        write_batch(rows.where(late).select("dt", "listing_id", "loaded_at", "lag_days"),
                    f"{store}/dropped", batch_id)
        write_batch(batch.agg(F.date_sub(F.max(utc_date("loaded_at")), close_after_days + 1)
                              .alias("last_closed")), f"{store}/clock", batch_id)

    run_to_end(funnel, handler, checkpoint=checkpoint, output_mode="append")
    spark = funnel.sparkSession
    compact(spark, f"{store}/on_time", ON_TIME_SCHEMA, _on_time_sums)
    compact(spark, f"{store}/dropped", DROPPED_SCHEMA, lambda rows: rows)
    compact(spark, f"{store}/clock", CLOCK_SCHEMA,
            lambda rows: rows.agg(F.max("last_closed").alias("last_closed")))


ON_TIME_SCHEMA = ("dt date, listing_id bigint, impressions bigint, clicks bigint, orders bigint, "
                  "batch_id bigint")
CLOCK_SCHEMA = "last_closed date, batch_id bigint"
DROPPED_SCHEMA = "dt date, listing_id bigint, loaded_at timestamp, lag_days int, batch_id bigint"


def _on_time_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dt", "listing_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("impressions", "clicks", "orders")])


def read_closed_days(spark: SparkSession, store: str, *, complete: bool = True) -> DataFrame:
    """Daily totals with the count of rows dropped for landing too late.

    ``complete`` says that the data has ended, which closes every day.  While
    more is to come, pass False: only days whose last on-time landing day has
    passed, by the latest loaded_at seen, are returned.
    """
    on_time = read_batches(spark, f"{store}/on_time", ON_TIME_SCHEMA)
    if not complete:
        clock = read_batches(spark, f"{store}/clock", CLOCK_SCHEMA).agg(F.max("last_closed")).first()[0]
        on_time = on_time.where(F.col("dt") <= F.lit(clock))
    closed = _on_time_sums(on_time).groupBy("dt").agg(
        F.count("listing_id").alias("listings"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("impressions", "clicks", "orders")])
    dropped = (read_batches(spark, f"{store}/dropped", DROPPED_SCHEMA)
               .groupBy("dt").agg(F.count(F.lit(1)).cast("bigint").alias("dropped_rows")))
    return closed.join(dropped, "dt", "left").select(
        "dt", "listings", "impressions", "clicks", "orders",
        F.coalesce("dropped_rows", F.lit(0)).cast("bigint").alias("dropped_rows"))
