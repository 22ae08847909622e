"""Ready-to-run jobs over the text, vector and page tables of a folder.

Each takes a session and the folder that holds ``<table>.parquet`` and returns
one row per document, page, piece or find, with digests that make two runs easy
to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import bpe, licences, near_dups, neighbours, packing, passages, quality, secrets, sharding, toxicity, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.toxicity_scores(_table(spark, folder, "documents"),
                                      _table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts of the basic kinds, and all spans."""
    basic = ["assign", "access", "hex"]
    found = _table(spark, folder, "documents").select("doc_id", secrets.secret_spans("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, basic),
        F.sha2(_joined(F.filter("found", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"))


def token_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    decoded = bpe.decode(bpe.encode(_table(spark, folder, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licences.licence_notices(_table(spark, folder, "documents"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 1024."""
    return packing.pack_documents(_table(spark, folder, "documents"), capacity=1024)


def passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand in an earlier document too."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 % or more."""
    return near_dups.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    return quality.quality_verdicts(_table(spark, folder, "documents"))


def warc_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from the archives that it was written to.

    The archives and their index stay below the shared checkpoint folder.
    """
    index = warc.write_archives(_table(spark, folder, "pages"), scratch_path(spark, "warc"))
    records = warc.read_archives(index).select(
        "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest"), "record_type", "refers_to",
        F.col("payload_digest").alias("stated"))
    # A revisit has the payload of the page it refers to.
    held = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("held_bytes"))
    return records.join(held, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "held_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "stated").alias("payload_digest"), "record_type", "refers_to")


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of the documents, cut along a Hilbert curve through source,
    language and length; only sizes and checksums of the texts are moved."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(docs, ["source", "lang", "n_chars"], shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
