"""Sales-ledger measures: signed units and money per item and day.

The ledger is the largest table, and one best-selling item holds about a
tenth of its lines.  Every measure here is a decomposable aggregate
(sums, counts, min/max), so Spark pre-aggregates on the map side and the
hot item never reaches a reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALE, RETURN = "Sale", "Return"


def item_code(c: str | Column = "item_id") -> Column:
    """Item code as the catalog writes it: outer spaces removed, upper-cased."""
    column = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(column))


def net_units(ledger: DataFrame) -> DataFrame:
    """(item_code, sale_date, net_units): sales add qty, returns subtract it."""
    qty = F.coalesce(F.col("qty"), F.lit(0))
    doc = F.col("doc_type")
    units = F.when(doc == SALE, qty).when(doc == RETURN, -qty).otherwise(F.lit(0))
    return (ledger.withColumn("item_code", item_code())
            .groupBy("item_code", "sale_date")
            .agg(F.sum(units).cast("bigint").alias("net_units")))


def net_gmv(ledger: DataFrame) -> DataFrame:
    """(item_code, sale_date, net_gmv): retail price of sales minus that of
    returns, per document line (not multiplied by qty)."""
    zero = F.lit(0).cast("decimal(18,2)")
    price = F.coalesce(F.col("retail_price"), zero)
    doc = F.col("doc_type")
    value = F.when(doc == SALE, price).when(doc == RETURN, -price).otherwise(zero)
    return (ledger.withColumn("item_code", item_code())
            .groupBy("item_code", "sale_date")
            .agg(F.sum(value).cast("decimal(38,2)").alias("net_gmv")))


def avg_sale_price(ledger: DataFrame) -> DataFrame:
    """Units, revenue and average price per (item_code, sale_date) of sales."""
    sales = ledger.where(F.col("doc_type") == SALE).withColumn("item_code", item_code())
    out = sales.groupBy("item_code", "sale_date").agg(
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("retail_price").cast("decimal(38,2)").alias("revenue"))
    return out.withColumn("avg_price", F.try_divide(
        F.col("revenue").cast("double"), F.col("units").cast("double")))


def commission(ledger: DataFrame) -> DataFrame:
    """Σ discounted price × commission % / 100 per (item_code, sale_date),
    VAT included, exact decimals, no sign change for returns."""
    product = F.coalesce(F.col("discounted_price") * F.col("commission_pct"),
                         F.lit(0).cast("decimal(24,4)"))
    out = (ledger.withColumn("item_code", item_code())
           .groupBy("item_code", "sale_date").agg(F.sum(product).alias("_c")))
    return out.select("item_code", "sale_date",
                      (F.col("_c") / F.lit(100)).cast("decimal(38,6)").alias("commission"))


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """Rows, distinct lines and units per exact (doc_type, reason) pair.

    A per-line step first (which also folds repeated lines), then the pair:
    no distinct aggregate copies the ledger rows.
    """
    per_line = ledger.groupBy("doc_type", "reason", "line_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.coalesce(F.col("qty"), F.lit(0))).alias("_units"))
    return per_line.groupBy("doc_type", "reason").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count("line_id").cast("bigint").alias("lines"),
        F.sum("_units").cast("bigint").alias("units"))


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring in two or more rows, with their row count.

    A ``groupBy`` on the key alone (map-side combined) finds them; only the
    rows of repeated keys are then looked at in full.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") >= 2))


def duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per repeated key: (keys..., copies, identical).

    identical is true when all rows of the key agree in every column, NULL
    equal to NULL (grouping semantics).
    """
    rep = repeated_keys(df, keys)
    rows = df.join(rep.select(*keys), keys, "left_semi")
    distinct_rows = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("copies"),
        (F.count(F.lit(1)) == 1).alias("identical"))


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    return duplicates(ledger, ["line_id"])


def unknown_items(ledger: DataFrame, assortment: DataFrame) -> DataFrame:
    """Ledger item codes matching no catalog code, with rows and date span.

    The ledger is first reduced to one row per code, so the anti join sees
    as many rows as there are codes.
    """
    per_code = (ledger.withColumn("item_code", item_code())
                .groupBy("item_code").agg(
                    F.count(F.lit(1)).cast("bigint").alias("rows"),
                    F.min("sale_date").alias("first_date"),
                    F.max("sale_date").alias("last_date")))
    catalog = assortment.select(item_code("item_id").alias("item_code")).distinct()
    return per_code.join(catalog, "item_code", "left_anti")


def clean_lines(ledger: DataFrame, assortment: DataFrame) -> DataFrame:
    """(line_id, sale_date, item_code, units, gmv, status): every line once.

    Sales count up and returns down; other documents count 0 and have status
    'other'.  A sale or return is 'loaded' unless its item is missing
    ('no_item') or not in the catalog ('unknown_item'), or its quantity is
    missing or below 1 ('no_quantity').  Rows that share a line_id are copies.
    """
    catalog = assortment.select(item_code().alias("item_code")).where("item_code IS NOT NULL").distinct()
    lines = ledger.dropDuplicates(["line_id"]).withColumn("item_code", item_code())
    lines = lines.join(catalog.withColumn("known", F.lit(True)), "item_code", "left")
    doc = F.col("doc_type")
    signed = lambda c: F.when(doc == SALE, F.col(c)).when(doc == RETURN, -F.col(c)).otherwise(0)
    status = (F.when(~F.coalesce(doc.isin(SALE, RETURN), F.lit(False)), "other")
              .when(F.coalesce("item_code", F.lit("")) == "", "no_item")
              .when(F.col("known").isNull(), "unknown_item")
              .when(F.coalesce("qty", F.lit(0)) < 1, "no_quantity").otherwise("loaded"))
    return lines.select("line_id", "sale_date", "item_code", signed("qty").cast("bigint").alias("units"),
                        signed("retail_price").cast("decimal(18,2)").alias("gmv"), status.alias("status"))
