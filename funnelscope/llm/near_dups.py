"""Near-duplicate documents by an LSH forest over MinHash signatures.

1. Every text becomes the set of its word shingles and a MinHash signature.
   Texts with equal sets share one class, so copies cost one row each.
2. The forest orders the classes by several disjoint runs of the signature.
   Classes that share the first hashes of an order are neighbours there.
   Components of neighbours are regions; only their texts are read again.
3. Links are confirmed on the full sets.  A region that fits a task is
   compared as a whole.  A larger one is first taken apart along the orders:
   each class stays in the longest-prefix groups that fit, one for each order.
   That joins most of it.  Sets that are still apart and share one of their
   rarest shingles then meet in pairs of blocks, so that no link is lost.
4. Components of the confirmed links are the near-duplicate groups.

Two sets at similarity s share the first four hashes in one of twenty orders
with a chance of 1 - (1 - s^4)^20: 99.997 % at 0.8 and more above it.  Within
a region of any size, all sets linked at the threshold end in one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import materialize
from .words import mix, run_hashes, words_of

#: Orders in the forest, and hashes of the shallowest and each deeper prefix.
ORDERS = 20
DEPTHS = (4, 8, 12, 16)
#: Shingles of all sets that one task compares at once (8 bytes each).
GROUP_SHINGLES = 4_000_000
#: Bits of a shingle that choose the counter of its frequency.
COUNTER_BITS = 18

_HASHES = ORDERS * DEPTHS[0]
_SEEDS = mix(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64))
_FACTORS, _OFFSETS = _SEEDS[:_HASHES] | np.uint64(1), _SEEDS[_HASHES:]


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    lowest = np.full(_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at:at + 2048, None] * _FACTORS + _OFFSETS
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return lowest


def prefixes(signature: np.ndarray, depth: int) -> np.ndarray:
    """The key of each order's first ``depth`` hashes; orders start at
    different hashes and go round."""
    ring = np.concatenate([signature, signature[:depth]])
    first = np.arange(0, _HASHES, DEPTHS[0])
    return run_hashes(ring, first, first + depth).view(np.int64)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, keys = [], [], [], []
            for text in words_of(batch.column("text").to_pylist()):
                shingles = np.unique(text.sequences(words))
                sizes.append(len(shingles))
                low.append(int(shingles.sum().view(np.int64)) if len(shingles) else 0)
                high.append(int(mix(shingles).sum().view(np.int64)) if len(shingles) else 0)
                keys.append(prefixes(minhashes(shingles), DEPTHS[0]) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()),
                 pa.array(high, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_low", "set_high", "keys"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, deeper = [], []
            for text, large in zip(words_of(batch.column("text").to_pylist()),
                                   batch.column("large").to_pylist()):
                shingles = np.unique(text.sequences(words))
                sets.append(shingles.tobytes())
                signature = minhashes(shingles) if large else None
                deeper.append([prefixes(signature, d) for d in DEPTHS] if large else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("region"), batch.column("large"),
                 pa.array(sets, pa.binary()), pa.array(deeper, pa.list_(pa.list_(pa.int64())))],
                ["doc_id", "region", "large", "shingles", "prefixes"])
    return run


def _lead(size: int, percent: int) -> int:
    """How many of its first shingles, in any order common to all sets, a set
    needs to share one with every set that is linked to it."""
    return size - -(-percent * size // 100) + 1


def links_within(ids: list[int], sets: list[np.ndarray], percent: int,
                 joined: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that join all sets connected at ``percent`` similarity or more.

    Sets are compared if they share one of their rarest shingles, which any
    linked pair does, and only while they are not yet connected.  Sets with the
    same value in ``joined`` are connected from the start.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    tokens, flat, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rare = np.argsort(np.argsort(counts, kind="stable"))[flat]
    ends = np.cumsum(sizes)
    ranked = [np.sort(rare[e - n:e]) for e, n in zip(ends, sizes)]
    holders: dict[int, list[int]] = {}
    member = np.zeros(len(tokens), bool)
    component = np.unique(ids if joined is None else joined, return_inverse=True)[1]
    members: dict[int, list[int]] = {}
    for i, c in enumerate(component.tolist()):
        members.setdefault(c, []).append(i)
    found = []
    for x in order:
        own = ranked[x]
        lead = own[:_lead(len(own), percent)].tolist()
        near = [holders[t] for t in lead if t in holders]
        rest = np.concatenate(near) if near else np.array([], int)
        rest = np.unique(rest[component[rest] != component[x]])
        rest = rest[100 * sizes[rest] >= percent * sizes[x]]
        member[own] = True
        while len(rest := rest[component[rest] != component[x]]):
            some, rest = rest[:64], rest[64:]
            shared = np.array([np.count_nonzero(member[ranked[y]]) for y in some])
            for y in some[100 * shared >= percent * (sizes[some] + sizes[x] - shared)]:
                small, large = sorted((component[x], component[y]), key=lambda c: len(members[c]))
                if small != large:
                    found.append((ids[x], ids[y]))
                    component[members[small]] = large
                    members[large] += members.pop(small)
        member[own] = False
        for t in lead:
            holders.setdefault(t, []).append(x)
    return found


def _confirmed(percent: int):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        pairs = links_within(ids, sets, percent, group.column("joined").to_pylist())
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()),
                         "b": pa.array([p[1] for p in pairs], pa.int64())})
    return run


def _split_regions(sets: DataFrame, group_shingles: int) -> DataFrame:
    """(doc_id, part) for the members of regions too large for one task."""
    keys = (sets.where("large").select("doc_id", (F.length("shingles") / 8).alias("size"),
                                       F.posexplode("prefixes").alias("level", "keys"))
            .select("doc_id", "size", "level", F.posexplode("keys").alias("tree", "key")))
    groups = keys.groupBy("level", "tree", "key").agg(
        F.sum("size").alias("total"), F.min("doc_id").alias("first"), F.count("*").alias("n"))
    last = len(DEPTHS) - 1
    fits = groups.where((F.col("total") <= group_shingles) | (F.col("level") == last))
    # The shallowest group that fits; beyond the last prefix, parts that all hold the first member.
    chosen = (keys.join(fits, ["level", "tree", "key"])
              .groupBy("doc_id", "tree").agg(F.min(F.struct(
                  "level", "key", "total", "first", "n")).alias("g"))
              .where("g.n > 1").select("doc_id", "tree", "g.*"))
    parts = F.ceil(F.col("total") / group_shingles)
    part = F.pmod(F.xxhash64("doc_id"), parts)
    placed = chosen.select("doc_id", "first", F.xxhash64("level", "tree", "key", part).alias("part"))
    return (placed.select("doc_id", "part")
            .union(placed.select(F.col("first"), "part")).distinct())


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task fall on each counter."""
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        shingles = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
        counts += np.bincount(_counter(shingles), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _still_apart(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, region) for the sets that may be linked to one they are not joined with.

    Linked sets share one of their first shingles in any common order.  Here the
    rare ones come first, as far as counters shared by many shingles can tell.
    """
    often = np.zeros(1 << COUNTER_BITS, np.int64)
    for r in (sets.select("shingles").mapInArrow(_frequencies, "counter long, n long")
              .groupBy("counter").agg(F.sum("n").alias("n")).collect()):
        often[r.counter] = r.n
    shared = sets.sparkSession.sparkContext.broadcast(often)

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for held in batch.column("shingles").to_pylist():
                shingles = np.frombuffer(held, np.uint64)
                order = np.lexsort((shingles, shared.value[_counter(shingles)]))
                found.append(shingles[order[:_lead(len(order), percent)]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("joined"), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "joined", "lead"])

    held = materialize(sets.select("doc_id", "joined", "shingles").mapInArrow(
        leads, "doc_id long, joined long, lead array<long>"), "leads").select(
        "doc_id", "joined", F.explode("lead").alias("shingle"))
    meet = (held.groupBy("shingle").agg(F.min("doc_id").alias("low"), F.min("joined").alias("a"),
                                        F.max("joined").alias("b")).where("a < b").select("shingle", "low"))
    return connected_components(held.join(meet, "shingle").select("doc_id", "low")).toDF("doc_id", "region")


def _block_pairs(members: DataFrame, group_shingles: int) -> DataFrame:
    """(doc_id, part): every two members of a region that are not joined share a part.

    Members (doc_id, region, joined, size) are dealt into blocks of a quarter of
    what a task compares.  Large joined groups have blocks of their own, which
    need not meet each other.
    """
    sizes = members.groupBy("region", "joined").agg(F.sum("size").alias("total"))
    alone = F.col("total") > group_shingles / 4
    homes = (members.join(sizes, ["region", "joined"]).withColumn("alone", alone)
             .withColumn("home", F.when(alone, F.col("joined")).otherwise(F.col("region"))))
    counts = homes.groupBy("region", "alone", "home").agg(
        F.ceil(4 * F.sum("size") / group_shingles).alias("blocks"))
    blocks = counts.select("region", "alone", "home", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    one, two = (blocks.select("region", F.struct("alone", "home", "block").alias(side)) for side in "ab")
    pairs = (one.join(two, "region").where("a <= b AND NOT (a.alone AND b.alone AND a.home = b.home)")
             .withColumn("part", F.xxhash64("region", "a", "b"))
             .select("region", "part", F.explode(F.array_distinct(F.array("a", "b"))).alias("at"))
             .select("region", "part", "at.*"))
    return (homes.join(counts, ["region", "alone", "home"])
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
            .join(pairs, ["region", "alone", "home", "block"]).select("doc_id", "part"))


def _links_in_large(sets: DataFrame, percent: int, group_shingles: int) -> DataFrame:
    """Links that join all connected sets of regions too large for one task."""
    def confirmed(parts: DataFrame, sets: DataFrame) -> DataFrame:
        return (parts.join(sets, "doc_id").select("doc_id", "joined", "shingles", "part")
                .groupBy("part").applyInArrow(_confirmed(percent), "a long, b long"))

    first = connected_components(confirmed(
        _split_regions(sets, group_shingles), sets.withColumn("joined", F.col("doc_id"))))
    sets = materialize(sets.select("doc_id", "shingles").dropDuplicates(["doc_id"])
                       .join(first.toDF("doc_id", "joined"), "doc_id", "left")
                       .withColumn("joined", F.coalesce("joined", "doc_id")), "joined-sets")
    members = materialize(_still_apart(sets, percent).join(
        sets.select("doc_id", "joined", (F.length("shingles") / 8).alias("size")), "doc_id"), "still-apart")
    return first.union(confirmed(_block_pairs(members, group_shingles), sets))


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80,
                    group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs``.

    Documents are linked when their sets of ``shingle_words`` consecutive
    words overlap by ``percent`` or more of their union; a text with fewer
    words is one shingle.  component_id is the smallest doc_id reachable over
    links, and kept marks the document that has it.  Empty and NULL texts have
    no shingle and no link.  Rows that repeat a doc_id count as one document;
    a row without doc_id is linked with nothing, has no component and is kept.
    Only doc_id and text are read, so other columns may have any name.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = materialize(docs.mapInArrow(
        _signatures(shingle_words), "doc_id long, n_shingles long, set_low long, set_high long, "
        "keys array<long>"), "signatures")
    known = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = known.groupBy("set_low", "set_high").agg(
        F.min("doc_id").alias("first"), F.any_value("keys").alias("keys"),
        F.max("n_shingles").alias("size"))
    copies = (known.join(classes.select("set_low", "set_high", "first"), ["set_low", "set_high"])
              .where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))

    keys = classes.select("first", F.posexplode("keys").alias("tree", "key"))
    shared = (keys.groupBy("tree", "key").agg(F.min("first").alias("low"), F.max("first").alias("high"))
              .where("low < high").select("tree", "key", "low"))
    near = keys.join(shared, ["tree", "key"]).where("first != low").select("first", "low")
    regions = connected_components(near)
    regions = materialize(regions.join(classes.select(F.col("first").alias("node"), "size"), "node"),
                          "regions")
    large = (regions.groupBy("component").agg(F.sum("size").alias("total"))
             .select("component", (F.col("total") > group_shingles).alias("large")))
    members = regions.join(large, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("region"), "large")
    # Lists of ids grow with the corpus, so they are never sent to every task.
    sets = materialize(docs.join(members.hint("merge"), "doc_id").mapInArrow(
        _sets(shingle_words), "doc_id long, region long, large boolean, shingles binary, "
        "prefixes array<array<long>>"), "shingle-sets")

    groups = sets.where("NOT large").select(
        "doc_id", F.col("doc_id").alias("joined"), "shingles", F.col("region").alias("part"))
    links = groups.groupBy("part").applyInArrow(_confirmed(percent), "a long, b long")
    if not sets.where("large").isEmpty():
        links = links.union(_links_in_large(sets.where("large"), percent, group_shingles))
    found = connected_components(links.union(copies)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return (signed.join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    dropped = near_duplicates(docs, **settings).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
