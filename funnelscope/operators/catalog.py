"""Catalog side of the report: scoped items, sizes, attributes and owners.

The catalog tables are item-sized, far smaller than the daily facts.  Each
step reduces to one row per item (or per group) before it is joined, so no
join fans out and no step shuffles fact rows.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import group_label, non_blank

def group_owners(group_owner: DataFrame) -> DataFrame:
    """(group_code, owner): the greatest non-null manager name per group."""
    return (group_owner.where(F.col("manager_name").isNotNull())
            .groupBy("group_code").agg(F.max("manager_name").alias("owner")))


def goods_items(item_master: DataFrame, company: str, item_kind: str) -> DataFrame:
    """Item ids of one company's items of one kind (exact text match)."""
    return (item_master.where((F.col("company") == company)
                              & (F.col("item_kind") == item_kind))
            .select("item_id"))


def item_sizes(item_barcode: DataFrame, item_dim: DataFrame, company: str) -> DataFrame:
    """(item_id, size_id) of the company's barcodes, NULL sizes included.

    ``item_dim`` holds one row per (dim, company), so the join does not fan
    out; repeated barcodes are collapsed when sizes are counted.
    """
    barcodes = (item_barcode.where(F.col("company") == company)
                .select("item_id", "dim_id"))
    dims = item_dim.where(F.col("company") == company).select("dim_id", "size_id")
    return barcodes.join(dims, "dim_id", "inner").select("item_id", "size_id")


def size_counts(sizes: DataFrame, one_size_rule: bool = True) -> DataFrame:
    """(item_id, total_sizes) per item of ``sizes``.

    With ``one_size_rule`` the count is of distinct non-blank sizes (texts
    compared untrimmed), raised to 1 for one-size goods; without it, every
    distinct non-NULL size text counts, blanks included, and 0 stays 0.
    """
    distinct = sizes.select("item_id", "size_id").distinct()
    if one_size_rule:
        total = F.greatest(F.count(non_blank("size_id")), F.lit(1))
    else:
        total = F.count("size_id")
    return distinct.groupBy("item_id").agg(total.cast("bigint").alias("total_sizes"))


def with_row_attributes(assortment: DataFrame, owners: DataFrame | None) -> DataFrame:
    """Assortment rows with their group label and (optionally) group owner.

    ``owners`` is one row per group code.
    """
    rows = assortment.withColumn("group_label", group_label("group_code", "group_name"))
    if owners is not None:
        rows = rows.join(owners, "group_code", "left")
    else:
        rows = rows.withColumn("owner", F.lit(None).cast("string"))
    return rows


#: Facet name → row column the filter reads.
FACET_COLUMNS: dict[str, str] = {
    "business_group": "business_group", "department": "department",
    "group": "group_label", "season": "season", "brand": "brand",
    "owner": "owner", "collection": "collection",
}


def facet_filter(rows: DataFrame, filters: Mapping[str, Sequence[str]],
                 owner_column: str = "owner") -> DataFrame:
    """AND of IN-lists; an empty list or unknown facet is skipped.

    Values match exactly (case, spaces and quotes included).  ``owner``
    reads the displayed group owner unless ``owner_column='buyer'``.
    """
    cond = None
    for facet, values in filters.items():
        if facet not in FACET_COLUMNS or not values:
            continue
        column = owner_column if facet == "owner" else FACET_COLUMNS[facet]
        term = F.col(column).isin(list(values))
        cond = term if cond is None else cond & term
    return rows if cond is None else rows.where(cond)


def catalog_items(assortment: DataFrame, item_barcode: DataFrame, item_dim: DataFrame,
                  item_master: DataFrame, group_owner: DataFrame | None, *,
                  company: str = "C01", item_kind: str = "Goods",
                  filters: Mapping[str, Sequence[str]] | None = None,
                  owner_filter_column: str = "owner", owner_source: str = "group",
                  one_size_rule: bool = True) -> DataFrame:
    """One row per scoped catalog item with its attributes and size count.

    Scope: the item has a master row of ``company`` and ``item_kind`` and at
    least one barcode of the company whose dimension exists.  Filters apply
    to assortment rows before the per-item maxima, so every attribute is
    the maximum over the item's surviving rows (values may come from
    different rows).  ``owner_source`` is ``"group"`` (greatest manager of
    the group code) or ``"buyer"`` (the catalog buyer).

    Columns: item_id, business_group, department, group_label, season,
    brand, owner, collection, total_sizes.
    """
    owners = group_owners(group_owner) if group_owner is not None else None
    rows = with_row_attributes(assortment, owners)
    rows = facet_filter(rows, filters or {}, owner_filter_column)
    rows = rows.join(goods_items(item_master, company, item_kind),
                     "item_id", "left_semi")
    shown_owner = F.col("owner") if owner_source == "group" else F.col("buyer")
    attrs = rows.groupBy("item_id").agg(
        F.max("business_group").alias("business_group"),
        F.max("department").alias("department"),
        F.max("group_label").alias("group_label"),
        F.max("season").alias("season"),
        F.max("brand").alias("brand"),
        F.max(shown_owner).alias("owner"),
        F.max("collection").alias("collection"))
    sizes = size_counts(item_sizes(item_barcode, item_dim, company), one_size_rule)
    return attrs.join(sizes, "item_id", "inner")


def primary_listing(listing: DataFrame) -> DataFrame:
    """(item_id, listing_id): the smallest listing id per item.

    An item whose listing rows are all NULL keeps one row with a NULL id.
    """
    return listing.groupBy("item_id").agg(F.min("listing_id").alias("listing_id"))
