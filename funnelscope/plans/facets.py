"""Values offered for the seven report filters, refreshed from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import group_label
from ..functions.text import strip_unicode
from ..operators.catalog import goods_items, group_owners
from ..operators.ranking import positions
from ..params import FACETS


def facet_values(assortment: DataFrame, item_master: DataFrame, group_owner: DataFrame,
                 company: str = "C01", item_kind: str = "Goods") -> DataFrame:
    """(facet, value, position): distinct stripped non-empty values per facet,
    numbered in code-point order.

    Catalog rows are those of the company's goods (no barcode join, no user
    filter); the owner facet is the greatest named manager of the group.
    """
    rows = (assortment.join(goods_items(item_master, company, item_kind),
                            "item_id", "left_semi")
            .join(group_owners(group_owner), "group_code", "left")
            .withColumn("group", group_label("group_code", "group_name")))
    stack = ", ".join(f"'{f}', `{f}`" for f in FACETS)
    long = rows.selectExpr(f"stack({len(FACETS)}, {stack}) as (facet, raw)")
    values = (long.select("facet", strip_unicode("raw").alias("value"))
              .where(F.col("value").isNotNull() & (F.col("value") != ""))
              .distinct())
    ranked = positions(values, ["value"], groups=["facet"], name="position")
    return ranked.select("facet", "value", F.col("position").cast("int").alias("position"))
