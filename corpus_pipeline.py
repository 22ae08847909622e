"""Raw documents to packed token sequences, stage by stage.

Every stage takes the documents that the one before it kept, as a table of its
own, so a run can be inspected or resumed between any two stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelscope.llm.near_dups import drop_near_duplicates
from funnelscope.llm.packing import pack_documents
from funnelscope.llm.passages import cut_repeated_passages
from funnelscope.llm.quality import keep_good_documents
from funnelscope.llm.secrets import redact_secrets
from funnelscope.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every passage of 50 words or more, only the first copy stays."""
    return cut_repeated_passages(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Credentials in the texts give way to their kind in brackets."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all tokens in sequences of 1024."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written to the
    shared checkpoint folder and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
