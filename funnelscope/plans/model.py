"""Expected CTR learned from catalog attributes and history: an alternative
to the fixed half-baseline rule.

The model is an empirical-Bayes shrinkage estimator.  It starts from the
overall CTR, walks down the catalog hierarchy (business group →
department → group → brand), where each level's pooled CTR (without the
item's own traffic) is shrunk toward its parent with a prior worth
``prior_impressions`` impressions, and ends with the item's own past
traffic shrunk toward its catalog estimate with a prior worth
``item_prior_impressions``.  An item with little history is expected to
behave like its catalog peers; one with a long history like itself.
Both prior strengths are learned by validating on the last history week.

Everything is ``groupBy`` and joins on item-level tables: the funnel is
reduced to one row per item before any model step.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import zero_fill
from ..operators.funnel import item_listing_pairs
from ..session import materialize

#: Catalog levels from the broadest to the finest.
LEVELS: tuple[tuple[str, ...], ...] = (
    ("business_group",),
    ("business_group", "department"),
    ("business_group", "department", "group_code"),
    ("business_group", "department", "group_code", "brand"),
)


@dataclass(frozen=True)
class ModelParams:
    prior_impressions: float = 20000.0
    item_prior_impressions: float = 500.0
    flag_ratio: float = 0.5
    min_impressions: int = 1200


#: Prior strengths tried when the model is tuned on a validation week.
PRIOR_GRID = (2000.0, 20000.0, 200000.0)
ITEM_PRIOR_GRID = (100.0, 500.0, 2000.0, 10000.0)


#: Parts of the history: training weeks, the validation week, the scored period.
PARTS = ("older", "recent", "scored")


def traffic_by_part(funnel_daily: DataFrame, listing: DataFrame,
                    start: _dt.date, end: _dt.date) -> DataFrame:
    """(item_id, part, impressions, clicks) over all of an item's listings, in
    one pass over the funnel up to ``end``; the scored part begins at ``start``."""
    day = F.col("dt")
    part = (F.when(day < start - _dt.timedelta(days=7), PARTS[0])
            .when(day < start, PARTS[1]).otherwise(PARTS[2]))
    per_listing = (funnel_daily.where(day <= end).groupBy("listing_id", part.alias("part"))
                   .agg(*[F.sum(zero_fill(c)).alias(c) for c in ("impressions", "clicks")]))
    return (per_listing.join(item_listing_pairs(listing), "listing_id").groupBy("item_id", "part")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("impressions", "clicks")]))


def item_attributes(assortment: DataFrame) -> DataFrame:
    cols = sorted({c for level in LEVELS for c in level})
    return assortment.groupBy("item_id").agg(
        *[F.coalesce(F.max(c), F.lit("")).alias(c) for c in cols])


def _fit_grid(train: DataFrame, attributes: DataFrame, grid: DataFrame) -> DataFrame:
    """Expected CTR per item for every (m, mi) prior pair of ``grid``.

    ``grid`` is a handful of rows, broadcast and crossed with the items so
    all candidate models are fitted in one pass.
    """
    rows = attributes.join(train, "item_id", "left").select(
        *attributes.columns, zero_fill("impressions").alias("imp"), zero_fill("clicks").alias("clk"))
    totals = rows.agg(F.sum("imp").alias("T_imp"), F.sum("clk").alias("T_clk"))
    # Level 0: the overall rate without the item itself.
    out = (rows.crossJoin(F.broadcast(totals)).crossJoin(F.broadcast(grid))
           .withColumn("rate", F.coalesce(
               F.try_divide((F.col("T_clk") - F.col("clk")).cast("double"),
                            (F.col("T_imp") - F.col("imp")).cast("double")), F.lit(0.0))))
    for level in LEVELS:
        sums = rows.groupBy(*level).agg(F.sum("imp").alias("L_imp"), F.sum("clk").alias("L_clk"))
        out = out.join(sums, list(level), "left")
        own_imp = F.col("L_imp") - F.col("imp")
        own_clk = F.col("L_clk") - F.col("clk")
        out = out.withColumn("rate", (own_clk + F.col("m") * F.col("rate")) / (own_imp + F.col("m"))) \
                 .drop("L_imp", "L_clk")
    out = out.withColumn("rate", (F.col("clk") + F.col("mi") * F.col("rate"))
                         / (F.col("imp") + F.col("mi")))
    return out.select("item_id", "m", "mi", F.col("rate").alias("expected_ctr"))


def fit(train: DataFrame, attributes: DataFrame, params: ModelParams = ModelParams()) -> DataFrame:
    """Per item with attributes: the expected CTR learned from ``train``
    traffic (item_id, impressions, clicks)."""
    spark = train.sparkSession
    grid = spark.createDataFrame([(float(params.prior_impressions),
                                   float(params.item_prior_impressions))], "m double, mi double")
    return _fit_grid(train, attributes, grid).select("item_id", "expected_ctr")


def tune(train: DataFrame, validation: DataFrame, attributes: DataFrame,
         base: ModelParams = ModelParams()) -> ModelParams:
    """The prior strengths with the least error on the validation traffic.

    All grid points are fitted and scored in one job; only one error per
    grid point comes back to the driver.
    """
    from dataclasses import replace
    spark = train.sparkSession
    grid = spark.createDataFrame([(m, mi) for m in PRIOR_GRID for mi in ITEM_PRIOR_GRID],
                                 "m double, mi double")
    expected = _fit_grid(train, attributes, grid)
    actual = validation.where(F.col("impressions") > 0)
    ctr = F.col("clicks") / F.col("impressions")
    errors = (actual.join(expected, "item_id")
              .groupBy("m", "mi")
              .agg(F.sum(F.col("impressions") * (ctr - F.col("expected_ctr")) ** 2).alias("err"))
              .collect())
    if not errors:
        return base
    best = min(errors, key=lambda r: (r["err"], r["m"], r["mi"]))
    return replace(base, prior_impressions=best["m"], item_prior_impressions=best["mi"])


def score(week: DataFrame, expected: DataFrame, params: ModelParams = ModelParams()) -> DataFrame:
    """Compare a week's item traffic with its expected CTR and flag items far below."""
    rows = week.join(expected, "item_id", "inner")
    ctr = F.coalesce(F.try_divide(F.col("clicks").cast("double"),
                                  F.col("impressions").cast("double")), F.lit(0.0))
    return rows.select(
        "item_id", "impressions", "clicks", ctr.alias("ctr"), "expected_ctr",
        F.try_divide(ctr, F.col("expected_ctr")).alias("ratio"),
        ((F.col("impressions") >= params.min_impressions)
         & (ctr < F.col("expected_ctr") * params.flag_ratio)).alias("flagged"))


def expected_ctr_report(assortment: DataFrame, listing: DataFrame, funnel_daily: DataFrame,
                        start: _dt.date, end: _dt.date,
                        params: ModelParams = ModelParams()) -> DataFrame:
    """Learn from all traffic before ``start`` and score the period [start, end].

    The prior strengths are tuned on the last week before ``start`` with
    the weeks before it as training data, then the model is refitted on
    the whole history.
    """
    attributes = materialize(item_attributes(assortment), "item-attributes")
    traffic = materialize(traffic_by_part(funnel_daily, listing, start, end), "item-traffic")
    older, recent, scored = (traffic.where(F.col("part") == part).drop("part") for part in PARTS)
    params = tune(older, recent, attributes, params)
    history = older.union(recent).groupBy("item_id").agg(
        *[F.sum(c).alias(c) for c in ("impressions", "clicks")])
    return score(scored, fit(history, attributes, params), params)
