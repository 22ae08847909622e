"""Connected components by alternating star contraction.

Each round rewires the links twice: first every node hands its larger
neighbours to the smallest node it knows, then every node ties its smaller
neighbours to the smallest of them.  Chains shorten by a constant factor a
round, so the number of rounds follows the logarithm of the depth.  Each
step is an aggregation with map-side combining and a join, so a node with
very many links is never gathered into one task.  Every round's links are
written to the shared checkpoint folder and read back: the plan stays
short, and a lost executor costs the current round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
        F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of the two columns of ``links``.

    component is the smallest node reachable.  Links to itself and links with
    a NULL end are ignored; a node without any other link has no row.
    """
    a, b = (F.col(name) for name in links.columns[:2])
    links = materialize(links.where(a != b).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = _fingerprint(links)
    while state[0]:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = both.groupBy("node").agg(
            F.least(F.min("other"), F.first("node")).alias("smallest"))
        upward = both.where("other > node").join(smallest, "node").select(
            F.col("other").alias("high"), F.col("smallest").alias("low")).distinct()
        lowest = upward.groupBy("high").agg(F.min("low").alias("smallest"))
        downward = (upward.join(lowest, "high").where("low != smallest")
                    .select(F.col("low").alias("high"), F.col("smallest").alias("low")))
        links = materialize(
            downward.union(lowest.select("high", F.col("smallest").alias("low"))).distinct(),
            "links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return ends.union(links.select(F.col("low"), F.col("low")).distinct())


def item_components(listing: DataFrame) -> DataFrame:
    """(item_id, component, items, listings) for every item with a listing.

    component is the smallest item id (byte order) reachable through
    shared listings.
    """
    edges = (listing.where(F.col("listing_id").isNotNull() & F.col("item_id").isNotNull())
             .select("item_id", "listing_id").distinct())
    first = edges.groupBy("listing_id").agg(F.min("item_id").alias("first_item"))
    found = connected_components(edges.join(first, "listing_id").select("item_id", "first_item"))
    labels = (edges.select("item_id").distinct()
              .join(found.withColumnRenamed("node", "item_id"), "item_id", "left")
              .select("item_id", F.coalesce("component", "item_id").alias("component")))
    items = labels.groupBy("component").agg(F.count(F.lit(1)).alias("items"))
    listings = (first.join(labels, F.col("first_item") == F.col("item_id"))
                .groupBy("component").agg(F.count(F.lit(1)).alias("listings")))
    return (labels.join(items, "component").join(listings, "component")
            .select("item_id", "component", "items", "listings"))
