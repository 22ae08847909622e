"""Writers of the report, its satellites and the caches.

Dated outputs are partitioned by ``report_date``; a rerun overwrites exactly
the partition of its own date, also when it has no rows.  Rows are written in a fixed order, so a rerun of
the same date produces the same rows in the same order.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import normalize_id

_log = logging.getLogger(__name__)


def _write_dated(df: DataFrame, path: str, date: _dt.date) -> None:
    df.drop("report_date").write.mode("overwrite").parquet(f"{path}/report_date={date}")


def write_report(report: DataFrame, totals: DataFrame, manifest: DataFrame, out: str,
                 run_at: _dt.datetime | None = None, counts: list[Column] = ()) -> dict[str, int]:
    """Write the report, its header totals and its manifest under ``out``.

    ``out/report`` holds the rows by descending impressions (ties by item
    id); ``out/totals`` the header line; ``out/manifest`` the applied
    parameters with the run time.  Each replaces only its report date.
    ``counts`` are aggregates of the report's rows, taken while they are
    written, and are returned by name.
    """
    run_at = run_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    date = manifest.select("report_date").first()[0]
    ordered = report.orderBy(F.col("impressions").desc(), F.col("item_id"))
    counted = Observation()
    if counts:  # above the sort, which reads its input twice
        ordered = ordered.observe(counted, *counts)
    _write_dated(ordered.drop("card_found"), f"{out}/report", date)
    _write_dated(totals, f"{out}/totals", date)
    _write_dated(manifest.withColumn("run_at", F.lit(run_at).cast("timestamp"))
                 .orderBy("filter_name"), f"{out}/manifest", date)
    return counted.get if counts else {}


def write_coverage(coverage: DataFrame, out: str) -> None:
    """Replace the coverage row of the report date that it is for."""
    _write_dated(coverage, f"{out}/coverage", coverage.first()["report_date"])


def write_base_dump(base: DataFrame, report_date: _dt.date, out: str) -> None:
    """The raw base rows of one run, stamped with its report date, by item id."""
    _write_dated(base.orderBy("item_id"), out, report_date)


CACHE_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()), T.StructField("photos", T.IntegerType()),
    T.StructField("created_at", T.StringType()), T.StructField("found", T.BooleanType()),
])


def write_card_cache(cache: DataFrame, path: str) -> None:
    """Replace the whole cache with this run's rows, in ascending listing id."""
    cache.select(*CACHE_SCHEMA.fieldNames()).orderBy("listing_id") \
        .write.mode("overwrite").parquet(path)


def read_card_cache(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored cache.  The older two-column layout (listing_id,
    photos) gives created_at '' and found NULL; ids kept as text ('123.0') are
    read as numbers, rows without an id are skipped and a NULL photo count reads
    as 0."""
    stored = spark.read.parquet(path)
    cols = set(stored.columns)
    created = F.col("created_at") if "created_at" in cols else F.lit("")
    found = F.col("found") if "found" in cols else F.lit(None).cast("boolean")
    return (stored.withColumn("listing_id", normalize_id("listing_id")).where("listing_id IS NOT NULL")
            .select("listing_id",
                    F.coalesce(F.col("photos").cast("int"), F.lit(0)).alias("photos"),
                    F.coalesce(created.cast("string"), F.lit("")).alias("created_at"),
                    found.alias("found")))


def is_unreadable(exc: Exception) -> bool:
    """Whether an error says that stored data is missing or damaged."""
    signs = ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA", "FAILED_READ_FILE",
             "CANNOT_READ_FILE_FOOTER", "is not a Parquet file", "UNRESOLVED_COLUMN")
    return any(sign in str(exc) for sign in signs)


def cached_cards(spark: SparkSession, path: str, refresh, *, reuse: bool) -> DataFrame:
    """The card cache for a run.

    With ``reuse`` and a readable cache at ``path`` it is returned as it is,
    never topped up (ids it lacks then get 0 photos and no date).  Otherwise
    ``refresh()`` builds the cache, which replaces the stored one and is read
    back.
    """
    if reuse:
        try:
            cache = read_card_cache(spark, path)
            cache.agg(*[F.count(c) for c in cache.columns]).first()  # also finds a damaged file
            return cache
        except Exception as exc:
            if not is_unreadable(exc):
                raise
            _log.warning("card cache %s is rebuilt: %s", path, str(exc).splitlines()[0])
    write_card_cache(refresh(), path)
    return read_card_cache(spark, path)


def write_photo_audit(audit: DataFrame, out: str) -> None:
    """Found and missing ids as two outputs (``status=found``,
    ``status=missing``) in a new folder; an existing one is left alone."""
    audit.orderBy("request_order").write.mode("errorifexists").partitionBy("status").parquet(out)


def write_facets(values: DataFrame, out: str, refreshed_at: _dt.datetime | None = None) -> None:
    """Replace the stored facet values with this refresh, stamped with its time."""
    refreshed_at = refreshed_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    (values.withColumn("refreshed_at", F.lit(refreshed_at).cast("timestamp"))
     .orderBy("facet", "position").write.mode("overwrite").parquet(out))
