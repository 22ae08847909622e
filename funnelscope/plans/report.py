"""The weekly outlier report and the summaries read off it.

The report gates each base row on stock, size distribution and impressions,
then compares its CTR and CR with baselines pooled over the eligible rows:
one overall, one per group label.  Baselines are ratios of sums, never
means of ratios.  The overall baseline is a one-row aggregate that is
broadcast; group baselines are a ``groupBy`` joined back on the label, not
a window, so one dominant group cannot end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..params import ReportParams

#: Report columns in order.
REPORT_COLUMNS: tuple[str, ...] = (
    "report_date", "item_id", "listing_id", "business_group", "department",
    "group_label", "season", "brand", "owner", "manager", "collection",
    "impressions", "clicks", "orders", "ctr", "cr", "stock", "distribution",
    "eligible", "verdict", "ctr_band", "cr_band", "group_verdict",
    "group_ctr_band", "group_cr_band", "photo_count_adj", "created_on")

_SUMS = ("impressions", "clicks", "orders")


def gate(base: DataFrame, params: ReportParams) -> DataFrame:
    """Add ctr, cr, distribution, eligible and the gate label.

    low_stock if stock or distribution is under its minimum, else
    low_impressions if impressions are; a value on a threshold passes.
    """
    gate_label = (F.when((F.col("stock") < params.min_stock)
                         | (F.col("distribution_pct") < params.min_distrib_percent),
                         F.lit(X.LOW_STOCK))
                  .when(F.col("impressions") < params.min_shows, F.lit(X.LOW_IMPRESSIONS)))
    return base.select(
        "*",
        X.ratio_or_zero("clicks", "impressions").alias("ctr"),
        X.ratio_or_zero("orders", "clicks").alias("cr"),
        (F.col("distribution_pct").cast("double") / 100).alias("distribution"),
        gate_label.alias("_gate"),
    ).withColumn("eligible", F.when(F.col("_gate").isNull(), 1).otherwise(0).cast("int"))


def _eligible_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    aggs = [F.sum(F.when(F.col("eligible") == 1, F.col(c)).otherwise(0)).cast("bigint").alias(c)
            for c in _SUMS]
    aggs.append(F.sum("eligible").cast("bigint").alias("eligible_rows"))
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(*aggs)


def _with_rates(sums: DataFrame) -> DataFrame:
    return sums.withColumn("ctr_baseline", X.ratio_or_null("clicks", "impressions")) \
               .withColumn("cr_baseline", X.ratio_or_null("orders", "clicks"))


def overall_baseline(gated: DataFrame) -> DataFrame:
    """One row: eligible sums and the pooled CTR and CR baselines."""
    return _with_rates(_eligible_sums(gated, []))


def group_baselines(gated: DataFrame) -> DataFrame:
    """One row per group label, groups without eligible rows included."""
    return _with_rates(_eligible_sums(gated, ["group_label"]))


def classify(base: DataFrame, params: ReportParams, by: tuple[str, ...] = ()) -> DataFrame:
    """Gate, baselines, verdicts and bands for every base row.

    ``by`` names columns that split the rows into separate reports (the
    period of a multi-week run); each report gets its own baselines.
    """
    gated = gate(base, params)
    f = params.outlier_factor
    keys = list(by)
    # Sums per group once; the overall sums add up the (few) group rows.
    group_sums = _eligible_sums(gated, [*keys, "group_label"])
    overall_sums = (group_sums.groupBy(*keys) if keys else group_sums.groupBy()).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in (*_SUMS, "eligible_rows")])
    overall = _with_rates(overall_sums).select(
        *keys, F.col("ctr_baseline").alias("_ctr_b"), F.col("cr_baseline").alias("_cr_b"))
    groups = _with_rates(group_sums).select(
        *keys, "group_label", F.col("ctr_baseline").alias("_gctr_b"),
        F.col("cr_baseline").alias("_gcr_b"))
    # One overall row per report: a handful of rows, always broadcast.
    rows = (gated.join(F.broadcast(overall), keys, "left") if keys
            else gated.crossJoin(F.broadcast(overall)))
    rows = rows.join(groups, [*keys, "group_label"], "left")
    return rows.select(
        "*",
        F.coalesce(F.col("_gate"), X.below_either("ctr", "cr", "_ctr_b", "_cr_b", f))
        .alias("verdict"),
        X.band("ctr", "_ctr_b", f).alias("ctr_band"),
        X.band("cr", "_cr_b", f).alias("cr_band"),
        X.below_either("ctr", "cr", "_gctr_b", "_gcr_b", f).alias("group_verdict"),
        X.band("ctr", "_gctr_b", f).alias("group_ctr_band"),
        X.band("cr", "_gcr_b", f).alias("group_cr_band"),
    ).drop("_gate", "_ctr_b", "_cr_b", "_gctr_b", "_gcr_b")


def assemble(classified: DataFrame, managers: DataFrame | None, cache: DataFrame | None,
             params: ReportParams) -> DataFrame:
    """Attach manager and card columns and put the columns in report order,
    followed by card_found, which :func:`coverage_counts` reads."""
    from ..operators.cards import enrich_with_cards
    rows = classified
    if managers is not None:
        rows = rows.join(managers, "group_label", "left").withColumn(
            "manager", F.coalesce(F.col("manager"), F.lit(X.UNKNOWN_MANAGER)))
    else:
        rows = rows.withColumn("manager", F.lit(X.UNKNOWN_MANAGER))
    if cache is not None:
        rows = enrich_with_cards(rows, cache, params.photo_offset)
    else:
        rows = (rows.withColumn("photo_count_adj", F.lit(0)).withColumn("created_on", F.lit(""))
                .withColumn("card_found", F.lit(False)))
    if "report_date" not in rows.columns:
        rows = rows.withColumn("report_date", F.lit(params.report_date))
    return rows.select(*REPORT_COLUMNS, "card_found")


def report_totals(report: DataFrame, report_date) -> DataFrame:
    """The header line: sums and pooled rates over all report rows.

    Always exactly one row; an empty report gives zero sums and NULL rates.
    """
    sums = report.groupBy().agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in _SUMS])
    return sums.select(
        F.lit(report_date).alias("report_date"), *_SUMS,
        X.ratio_or_null("clicks", "impressions").alias("ctr"),
        X.ratio_or_null("orders", "clicks").alias("cr"))


def baseline_rates(report: DataFrame) -> DataFrame:
    """Overall and per-group baselines with the sums behind them."""
    cols = ["eligible_rows", *_SUMS, "ctr_baseline", "cr_baseline"]
    overall = overall_baseline(report).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("group_label"), *cols)
    groups = group_baselines(report).select(F.lit("group").alias("scope"), "group_label", *cols)
    return overall.unionByName(groups)


def eligibility_counts(report: DataFrame) -> DataFrame:
    """Rows and impressions per (eligible, verdict) pair."""
    return report.groupBy("eligible", "verdict").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("impressions").cast("bigint").alias("impressions"))


def top_items(report: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the most impressions, ties by item id; rank 1..k.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition, so no full sort happens.
    """
    top = report.orderBy(F.col("impressions").desc(), F.col("item_id").asc()).limit(k)
    # The window sees only the k rows left after the limit.
    order = Window.orderBy(F.col("impressions").desc(), F.col("item_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "item_id", "listing_id", "group_label",
                         "impressions", "clicks", "orders")


def review_items_by_manager(report: DataFrame) -> DataFrame:
    """Per manager: rows, rows for review (overall and by group) and the
    impressions of the rows for review."""
    is_review = F.col("verdict") == X.REVIEW
    return report.groupBy("manager").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(is_review, 1)).cast("bigint").alias("review"),
        F.count(F.when(F.col("group_verdict") == X.REVIEW, 1)).cast("bigint").alias("group_review"),
        F.coalesce(F.sum(F.when(is_review, F.col("impressions"))), F.lit(0))
        .cast("bigint").alias("review_impressions"))


def coverage_counts() -> list[Column]:
    """What the weekly run counts while it writes the report: its rows, and those
    with a known manager, a found card and a creation date."""
    return [F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("manager") != X.UNKNOWN_MANAGER).alias("with_manager"),
            F.count_if("card_found").alias("with_card"),
            F.count_if(F.col("created_on") != "").alias("with_created_on")]


def verdict_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Items whose verdict differs between two reports, or that are in one only.

    previous/current_verdict is 'absent' for a missing row and NULL for a
    NULL verdict; NULLs compare equal.
    """
    p = previous.select("item_id", F.col("verdict").alias("_p"), F.lit(1).alias("_hp"))
    c = current.select("item_id", F.col("verdict").alias("_c"), F.lit(1).alias("_hc"))
    j = p.join(c, "item_id", "full_outer")
    changed = F.col("_hp").isNull() | F.col("_hc").isNull() | ~F.col("_p").eqNullSafe(F.col("_c"))
    return j.where(changed).select(
        "item_id",
        F.when(F.col("_hp").isNull(), F.lit("absent")).otherwise(F.col("_p")).alias("previous_verdict"),
        F.when(F.col("_hc").isNull(), F.lit("absent")).otherwise(F.col("_c")).alias("current_verdict"))


def group_review_summary(report: DataFrame) -> DataFrame:
    """Per group label of a report: its manager, rows, eligible rows, rows
    for review (overall and within the group) and the group baselines."""
    is_review = F.col("verdict") == X.REVIEW
    sums = report.groupBy("group_label").agg(
        F.max("manager").alias("manager"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("eligible").cast("bigint").alias("eligible_rows"),
        F.count(F.when(is_review, 1)).cast("bigint").alias("review"),
        F.count(F.when(F.col("group_verdict") == X.REVIEW, 1)).cast("bigint").alias("group_review"),
        *[F.sum(F.when(F.col("eligible") == 1, F.col(c)).otherwise(0)).alias(f"_{c}")
          for c in _SUMS])
    return sums.select(
        "group_label", "manager", "rows", "eligible_rows", "review", "group_review",
        X.ratio_or_null("_clicks", "_impressions").alias("ctr_baseline"),
        X.ratio_or_null("_orders", "_clicks").alias("cr_baseline"))
