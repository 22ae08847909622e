"""Approximate measures for dashboards over the whole history.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna sketch (``percentile_approx``); both merge
per-task sketches, so memory per task is fixed whatever the data size.
Heavy listings use Misra-Gries summaries built per partition (bounded
memory) and merged with a shuffle of at most k counters per partition.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import zero_fill
from ..session import materialize
from .ledger import SALE, item_code

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Relative standard deviation of the distinct-count sketches (1 %).
DISTINCT_RSD = 0.01
#: Rank accuracy parameter of the quantile sketch: error ≤ n / accuracy.
QUANTILE_ACCURACY = 10_000


def listing_reach(funnel_daily: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day, estimated distinct listings shown and clicked."""
    return funnel_daily.groupBy("dt").agg(
        F.approx_count_distinct(F.when(F.col("impressions") > 0, F.col("listing_id")), rsd)
        .cast("double").alias("shown"),
        F.approx_count_distinct(F.when(F.col("clicks") > 0, F.col("listing_id")), rsd)
        .cast("double").alias("clicked"))


def active_items(ledger: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per sale day, estimated distinct item codes with a 'Sale' row."""
    return (ledger.where(F.col("doc_type") == SALE)
            .groupBy("sale_date")
            .agg(F.approx_count_distinct(item_code(), rsd).cast("double").alias("items")))


def ctr_quartiles(report: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate CTR quartiles per group label over eligible report rows."""
    q = F.percentile_approx("ctr", [0.25, 0.5, 0.75], accuracy)
    out = (report.where(F.col("eligible") == 1).groupBy("group_label")
           .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")))
    return out.select("group_label", "n", *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(3)])


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Weighted Misra-Gries reduction to at most ``k`` counters: subtract the
    (k+1)-th largest weight from every counter and drop the non-positive.
    Each estimate stays ≤ the true weight and falls short by at most
    total / (k + 1)."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def heavy_listings(funnel_daily: DataFrame, share: float = 0.001,
                   floor_share: float = 0.0005) -> DataFrame:
    """Listings holding more than ``share`` of all impressions.

    Each partition keeps a Misra-Gries summary of k = ⌈1/floor_share⌉
    counters (bounded memory); the summaries are merged and reduced to k
    counters again.  Estimates are never above the exact total and at most
    ``floor_share`` of all impressions below it, so returning the
    listings whose estimate reaches ``floor_share`` of the total includes
    every listing above ``share`` and none below ``floor_share``.
    """
    k = int(1 / floor_share) + 1

    def summarise(batches):
        acc = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += int(pdf["impressions"].sum())
            part = pdf.groupby("listing_id")["impressions"].sum()
            acc = _misra_gries(acc.add(part, fill_value=0), k)
        # The partition's total travels with its summary (listing_id NULL),
        # so the table is read once.
        yield pd.DataFrame({"listing_id": pd.array(list(acc.index) + [None], dtype="Int64"),
                            "impressions": list(acc.values.astype("int64")) + [total]})

    rows = funnel_daily.select("listing_id", zero_fill("impressions").alias("impressions"))
    partial = rows.mapInPandas(summarise, "listing_id long, impressions long")
    # At most k counters per partition: stored once, read three times below.
    merged = materialize(partial.groupBy("listing_id").agg(F.sum("impressions").alias("impressions")),
                         "heavy-listings")
    total = merged.where(F.col("listing_id").isNull()).select(F.col("impressions").alias("_total"))
    counters = merged.where(F.col("listing_id").isNotNull())
    # Final Misra-Gries reduction without a single task: the (k+1)-th
    # largest merged counter comes from a bounded top-(k+1), and every
    # counter is lowered by it.
    cut = (counters.orderBy(F.col("impressions").desc()).limit(k + 1)
           .agg(F.min("impressions").alias("_cut"), F.count(F.lit(1)).alias("_n")))
    lowered = F.when(F.col("_n") > k, F.col("impressions") - F.col("_cut")) \
        .otherwise(F.col("impressions"))
    summary = (counters.crossJoin(F.broadcast(cut))
               .select("listing_id", lowered.alias("impressions"))
               .where(F.col("impressions") > 0))
    return (summary.crossJoin(F.broadcast(total))
            .where(F.col("impressions") >= F.col("_total") * floor_share)
            .select("listing_id", F.col("impressions").cast("double").alias("impressions")))
