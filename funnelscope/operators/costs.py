"""Unit costs per item and day, and their lasting history.

The cost source holds only about the last seven days, so a cost stands in
several extracts and may be restated by a later one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .settlement import vat_rate

#: A cost belongs to an item, a marketplace partner and a day.
COST_KEY = ("item_id", "partner", "cost_date")

HISTORY_SCHEMA = ("item_id string, partner string, cost_gross decimal(18,2), cost_net decimal(18,2), "
                  "valid_from date, valid_to date, cost_date date")


def newest_costs(extracts: DataFrame) -> DataFrame:
    """(item_id, partner, cost_date, cost_gross, cost_net) as the newest extract
    that holds the day states them."""
    return extracts.groupBy(*COST_KEY).agg(
        F.max_by(F.struct("cost_gross", "cost_net"), "extract_date").alias("cost")
    ).select(*COST_KEY, "cost.*")


def last_extract(extracts: DataFrame) -> DataFrame:
    """The rows of the newest extract: what the source still holds."""
    newest = extracts.agg(F.max("extract_date")).first()[0]
    return extracts.where(F.col("extract_date") == F.lit(newest))


def unit_cost_ex_vat(costs: DataFrame, partner: str) -> DataFrame:
    """(item_id, cost_date, unit_cost) for one partner: the net cost where it is
    above 0, else the gross cost less the standard VAT of its day.  Days
    without either are left out."""
    net = F.when(F.col("cost_net") > 0, F.col("cost_net").cast("double"))
    gross = F.col("cost_gross").cast("double") / (1 + vat_rate(F.col("cost_date")))
    return (costs.where(F.col("partner") == partner)
            .select("item_id", "cost_date", F.coalesce(net, gross).alias("unit_cost"))
            .where("unit_cost IS NOT NULL"))


def unit_cost_rollup(costs: DataFrame) -> DataFrame:
    """(item_id, days, avg_cost, max_cost) over days of :func:`unit_cost_ex_vat`."""
    return costs.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("days"), F.avg("unit_cost").alias("avg_cost"),
        F.max("unit_cost").alias("max_cost"))


def cost_versions(rows: DataFrame) -> DataFrame:
    """Every cost with the extracts between which it held.

    ``rows`` are costs with ``valid_from``, the extract that states them.  A
    version lasts until an extract restates it (``valid_to``, exclusive; NULL
    for the current one).  Copies, and extracts that repeat the cost known
    before them, add no version.
    """
    in_order = Window.partitionBy(*COST_KEY).orderBy("valid_from")
    stated = rows.groupBy(*COST_KEY, "valid_from").agg(
        F.max(F.struct("cost_gross", "cost_net")).alias("cost"))
    return (stated.withColumn("before", F.lag("cost").over(in_order))
            .where(~F.col("cost").eqNullSafe(F.col("before")))
            .withColumn("valid_to", F.lead("valid_from").over(in_order))
            .select("item_id", "partner", "cost.*", "valid_from", "valid_to", "cost_date"))


def merge_costs(extracts: DataFrame, history: str) -> None:
    """Merge one or more extracts into the history stored in folder ``history``.

    The history has one partition per cost day, and only the days that the
    extracts hold are read and replaced.  Their versions are stored apart
    first, so a partition is never overwritten while it is read.  Merging an
    extract again changes nothing, so a run that was cut off is repeated as it
    was.
    """
    spark = extracts.sparkSession
    rows = extracts.select(*COST_KEY, "cost_gross", "cost_net", F.col("extract_date").alias("valid_from"))
    try:
        stored = read_cost_history(spark, history)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        days = rows.select("cost_date").distinct()
        rows = rows.unionByName(stored.join(days, "cost_date", "left_semi").drop("valid_to"))
    (materialize(cost_versions(rows), "cost-days").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("cost_date").parquet(history))


def read_cost_history(spark, history: str) -> DataFrame:
    """All versions of all costs; those with a NULL ``valid_to`` are current."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(history)
