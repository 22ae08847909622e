"""Landed card pages as a stream: the newest card per listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cards import card_fields, landed_cards
from .common import compact, latest_per_key, read_batches, run_to_end, write_batch

CACHE_SCHEMA = T.StructType([
    T.StructField("card_key", T.StringType()), T.StructField("photos", T.IntegerType()),
    T.StructField("created_at", T.StringType()), T.StructField("page_no", T.LongType()),
    T.StructField("pos", T.IntegerType()), T.StructField("batch_id", T.LongType()),
])


def newest_cards_stream(pages: DataFrame) -> DataFrame:
    """Per card key, the card of the highest (page_no, position) so far.

    Pages that are not ok (throttled, failed, cut off) yield no cards and
    are skipped; the stream goes on.
    """
    fields = card_fields(landed_cards(pages)).where(F.col("card_key").isNotNull())
    return fields.groupBy("card_key").agg(
        F.max_by(F.struct("photos", "created_at", "page_no", "pos"),
                 F.struct("page_no", "pos")).alias("c")
    ).select("card_key", "c.photos", "c.created_at", "c.page_no", "c.pos")


def keep_card_cache(pages: DataFrame, store: str, checkpoint: str) -> None:
    """Upsert the stored card cache by card key from the page stream."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                    store, batch_id)

    run_to_end(newest_cards_stream(pages), handler, checkpoint=checkpoint,
               output_mode="update")
    compact(pages.sparkSession, store, CACHE_SCHEMA, _newest)


def _newest(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, ["card_key"], ["page_no", "pos"])


def read_card_cache_stream(spark: SparkSession, store: str) -> DataFrame:
    return _newest(read_batches(spark, store, CACHE_SCHEMA)).select(
        "card_key", "photos", "created_at", "page_no")
