"""Data-quality checks over the catalog, listing, funnel and ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ledger import item_code
from .settlement_ops import ACQUIRING, DELIVERY

#: Catalog attributes compared by the conflict check.
CATALOG_ATTRIBUTES = ("business_group", "department", "group_code", "group_name",
                      "season", "brand", "buyer", "collection")


def _coverage(name: str, left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """keys = distinct left keys; matched = those present on the right."""
    left = left_keys.where(F.col("k").isNotNull()).distinct()
    right = right_keys.where(F.col("k").isNotNull()).distinct().withColumn("_hit", F.lit(1))
    joined = left.join(right, "k", "left")
    return joined.groupBy().agg(
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count("_hit").cast("bigint").alias("matched")
    ).select(F.lit(name).alias("check_name"), "keys", "matched",
             F.try_divide(F.col("matched").cast("double"), F.col("keys").cast("double"))
             .alias("share"))


def join_coverage(funnel_daily: DataFrame, listing: DataFrame, assortment: DataFrame,
                  ledger: DataFrame) -> DataFrame:
    """Share of keys finding a partner across the main joins."""
    checks = [
        _coverage("funnel_listing", funnel_daily.select(F.col("listing_id").alias("k")),
                  listing.select(F.col("listing_id").alias("k"))),
        _coverage("listing_item", listing.select(F.col("item_id").alias("k")),
                  assortment.select(F.col("item_id").alias("k"))),
        _coverage("ledger_item", ledger.select(item_code("item_id").alias("k")),
                  assortment.select(item_code("item_id").alias("k"))),
        _coverage("catalog_listing", assortment.select(F.col("item_id").alias("k")),
                  listing.where(F.col("listing_id").isNotNull())
                  .select(F.col("item_id").alias("k"))),
    ]
    return reduce(DataFrame.unionByName, checks)


def catalog_attribute_conflicts(assortment: DataFrame) -> DataFrame:
    """(item_id, attribute) whose catalog rows hold two or more distinct
    values, NULL counting as a value; chosen = the maximum the report shows."""
    stack = ", ".join(f"'{a}', {a}" for a in CATALOG_ATTRIBUTES)
    long = assortment.selectExpr(
        "item_id", f"stack({len(CATALOG_ATTRIBUTES)}, {stack}) as (attribute, value)")
    per = long.groupBy("item_id", "attribute").agg(
        (F.count_distinct("value") + F.max(F.when(F.col("value").isNull(), 1).otherwise(0)))
        .cast("bigint").alias("values"),
        F.max("value").alias("chosen"))
    return per.where(F.col("values") >= 2)


def owner_by_group_brand(assortment: DataFrame, group_owner: DataFrame) -> DataFrame:
    """Per item: max group code and brand, the group's owner and the owner of
    the (group, brand) pair (exact brand text)."""
    items = assortment.groupBy("item_id").agg(
        F.max("group_code").alias("group_code"), F.max("brand").alias("brand"))
    named = group_owner.where(F.col("manager_name").isNotNull())
    by_group = named.groupBy("group_code").agg(F.max("manager_name").alias("owner_by_group"))
    by_brand = named.groupBy("group_code", "brand").agg(
        F.max("manager_name").alias("owner_by_brand"))
    # The owner sheet is small, and Spark broadcasts it after checking its size.
    return (items.join(by_group, "group_code", "left")
            .join(by_brand, ["group_code", "brand"], "left")
            .select("item_id", "group_code", "brand", "owner_by_group", "owner_by_brand"))


def item_category(listing: DataFrame, assortment: DataFrame) -> DataFrame:
    """Distinct (item_code, subject_name, parent_name) of listed items, with
    the catalog's group name and department standing in for subject and
    parent."""
    listed = listing.where(F.col("listing_id").isNotNull()).select("item_id").distinct()
    attrs = assortment.select("item_id", F.col("group_name").alias("subject_name"),
                              F.col("department").alias("parent_name")).distinct()
    rows = listed.join(attrs, "item_id", "inner").where(F.col("subject_name").isNotNull())
    return rows.select(item_code("item_id").alias("item_code"), "subject_name",
                       "parent_name").distinct()


#: Keys at most this many days older than the newest row are fresh.
FRESH_DAYS = 7


def _coverage_by_age(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Two rows, fresh and older, from dated keys ``left`` (k, day) and keys ``right``."""
    keys = left.where("k IS NOT NULL").groupBy("k").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    found = right.where("k IS NOT NULL").distinct().withColumn("hit", F.lit(1))
    # Keys are counted per first day, so what is gathered below is one entry a day.
    days = keys.join(found, "k", "left").groupBy("first").agg(
        F.count(F.lit(1)).alias("keys"), F.count("hit").alias("matched"), F.max("last").alias("last"))
    one = days.groupBy().agg(F.max("last").alias("newest"),
                             F.collect_list(F.struct("first", "keys", "matched")).alias("days"))
    ages = one.select("newest", "days", F.explode(F.array(F.lit("fresh"), F.lit("older"))).alias("age"))
    own = F.filter("days", lambda d: (F.datediff(F.col("newest"), d["first"]) <= FRESH_DAYS)
                   == (F.col("age") == "fresh"))

    def total(field: str):
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda sum_, d: sum_ + d[field]).alias(field)

    return ages.select(F.lit(name).alias("check_name"), "age", total("keys"), total("matched")) \
        .withColumn("share", F.try_divide(F.col("matched").cast("double"), F.col("keys").cast("double")))


def join_coverage_by_age(funnel_daily: DataFrame, listing: DataFrame, assortment: DataFrame,
                         ledger: DataFrame, settlement_ops: DataFrame) -> DataFrame:
    """Share of keys finding a partner, for fresh and for older keys.

    A key is as old as its first row.  Listings of the funnel are looked up in
    the catalog's listings, ledger items in the catalog, and postings with an
    acquiring fee among the delivered ones.
    """
    kind, posting = F.col("operation_type"), F.col("posting_number").alias("k")
    checks = [
        _coverage_by_age("funnel_listing",
                         funnel_daily.select(F.col("listing_id").alias("k"), F.col("dt").alias("day")),
                         listing.select(F.col("listing_id").alias("k"))),
        _coverage_by_age("ledger_item",
                         ledger.select(item_code("item_id").alias("k"), F.col("sale_date").alias("day")),
                         assortment.select(item_code("item_id").alias("k"))),
        _coverage_by_age("posting_delivery",
                         settlement_ops.where(kind == ACQUIRING).select(posting, F.col("operation_date").alias("day")),
                         settlement_ops.where(kind == DELIVERY).select(posting)),
    ]
    return reduce(DataFrame.unionByName, checks)
