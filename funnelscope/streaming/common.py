"""Stream sources, idempotent batch sinks and readers of the stored tables."""

from __future__ import annotations

import uuid
from typing import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import SCHEMAS, table_path

#: Batches that a store gathers before they are merged into a snapshot.
COMPACT_AFTER = 20


def _is_folder(spark: SparkSession, path: str, name: str) -> bool:
    try:
        files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    except AnalysisException:
        return False
    return any(f"/{name}.parquet/" in file for file in files)


def stream_table(spark: SparkSession, root: str, name: str, *,
                 max_files_per_trigger: int | None = None,
                 path: str | None = None) -> DataFrame:
    """Read table ``name`` as a stream.

    By default the table is the folder of part files ``<name>.parquet`` in
    ``root`` or, where that is no folder, every file named ``<name>*.parquet``
    there; files landing later are picked up by later micro-batches.  ``path``
    names a folder that holds only this table instead.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path is None:
        # A pattern would hide the days of a partitioned folder.
        path = table_path(root, name)
        if not _is_folder(spark, path, name):
            path = path.removesuffix(".parquet") + "*.parquet"
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing them on
    replay, so a re-run batch never adds its rows twice."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], *,
               checkpoint: str, output_mode: str = "update",
               name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``handler``, then stop."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handler).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _snapshot(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The last batch in the newest finished snapshot, and its folder."""
    found = _read(spark, f"{path}/_snapshots", "batch_id bigint, folder string").agg(
        F.max(F.struct("batch_id", "folder")).alias("s")).select("s.*").first()
    return (-1, None) if found.folder is None else (found.batch_id, f"{path}/{found.folder}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest snapshot of a stored table and all batches after it (empty
    if none was written).  ``schema`` ends with batch_id."""
    last, folder = _snapshot(spark, path)
    batches = _read(spark, path, schema)
    if folder is None:
        return batches
    return batches.where(F.col("batch_id") > last).unionByName(_read(spark, folder, schema))


def compact(spark: SparkSession, path: str, schema,
            merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge a stored table into a new snapshot once more than COMPACT_AFTER
    batches have followed the last one, so that readers open few folders.

    For use between runs of the stream, when no batch can be repeated.
    ``merge`` reduces rows of several batches to the rows they stand for.  A
    snapshot counts once its entry in ``_snapshots`` is written; a stop before
    that leaves the table as it was.  Nothing is deleted, so open readers go on.
    """
    last, _ = _snapshot(spark, path)
    count, newest = _read(spark, path, schema).where(F.col("batch_id") > last).agg(
        F.count_distinct("batch_id"), F.max("batch_id")).first()
    if count <= COMPACT_AFTER:
        return
    folder = f"_merged/{uuid.uuid4().hex}"
    merge(read_batches(spark, path, schema)).withColumn(
        "batch_id", F.lit(newest).cast("bigint")).write.parquet(f"{path}/{folder}")
    spark.createDataFrame([(newest, folder)], "batch_id bigint, folder string").coalesce(1) \
        .write.mode("append").parquet(f"{path}/_snapshots")


def latest_per_key(changes: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The newest row per key, by ``order`` (batch id first)."""
    value_cols = [c for c in changes.columns if c not in keys and c != "batch_id"]
    newest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
