"""Approximate nearest neighbours by cosine, over a graph built by NN-descent.

1. Equal vectors become one node, so copies cannot crowd a neighbour list.
2. Every node is put with the nodes nearest to the same pivot vectors and takes
   its first neighbours from among them.
3. NN-descent: in each round the neighbours of a node, in either direction, meet
   each other, and every node keeps the nearest it has met.  Rounds end when
   few lists still change.
4. A query starts from its own node and follows the graph greedily: the nearest
   nodes found are expanded until no nearer one turns up.

All rankings compare the full numbers in double precision, so vectors that
hardly differ are told apart as well as others.

Every list has a fixed length and is cut by a ranking that Spark also applies
before the shuffle, so neither a hub nor a vector with very many copies gathers
in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Neighbours of a node, nodes kept while searching, pivots at most, nodes that meet at first.
LINKS, BREADTH, PIVOTS, CELL = 24, 320, 1024, 200
#: NN-descent ends when fewer links than this share are new, or after so many rounds.
STILL, ROUNDS = 0.02, 4


def _top(rows: DataFrame, by: str, count: int, *order: Column) -> DataFrame:
    """The first ``count`` rows of each ``by``."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("__rank", rank).where(F.col("__rank") <= count).drop("__rank")


def _nearest(rows: DataFrame, count: int) -> DataFrame:
    return _top(rows, "node", count, F.desc("near"), F.col("other"))


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """(node, ids, vector, unit): each distinct usable vector, its ``copies``
    smallest ids, the smallest of which names it, and its numbers as narrow as they came."""
    unit = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    usable = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                            F.col("embedding").cast("array<double>").alias("vector")).where("""
        vec_id IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))""")
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (lengths.n if lengths else 0)).distinct()

    return (_top(usable, "vector", copies, F.col("vec_id")).groupBy("vector")
            .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
            .select(F.col("ids")[0].alias("node"), "ids", "vector", F.col("vector").cast(unit).alias("unit")))


def _matrix(units: pa.ListArray) -> np.ndarray:
    """Directions as rows of length one."""
    values = units.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = values.reshape(len(units), len(values) // max(1, len(units)))
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _links(nodes: np.ndarray, others: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(others, pa.int64()),
                                       pa.array(near, pa.float64())], ["node", "other", "near"])


LINK = "node long, other long, near double"


def _first_links(nodes: DataFrame, links: int) -> DataFrame:
    """Each node's nearest among those that share one of its two nearest pivots."""
    wanted = min(PIVOTS, nodes.count() * 2 // CELL + 1)
    chosen = nodes.orderBy(F.xxhash64("node"), "node").limit(wanted).select("unit").collect()
    pivots = _matrix(pa.array([r.unit for r in chosen], pa.list_(pa.float64())))
    unit = dict(nodes.dtypes)["unit"]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            near = _matrix(batch.column("unit")) @ pivots.T
            nearest = np.argsort(-near, axis=1, kind="stable")[:, :2]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.tolist(), pa.list_(pa.int32()))],
                                             ["node", "unit", "cells"])

    placed = materialize(nodes.select("node", "unit").mapInArrow(cells, f"node long, unit {unit}, cells array<int>")
                         .select("node", "unit", F.explode("cells").alias("cell")), "cells")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("parts"))

    def meet(group: pa.Table) -> pa.Table:
        ids = group.column("node").to_numpy()
        matrix = _matrix(group.column("unit").combine_chunks())
        near = matrix @ matrix.T
        np.fill_diagonal(near, -2)
        best = np.argsort(-near, axis=1, kind="stable")[:, :min(links, len(ids) - 1)]
        return pa.Table.from_batches([_links(np.repeat(ids, best.shape[1]), ids[best].ravel(),
                                             np.take_along_axis(near, best, 1).ravel())])

    return (placed.join(F.broadcast(sizes), "cell")  # one row for each of at most PIVOTS cells
            .withColumn("part", F.pmod(F.xxhash64("node", "cell"), F.col("parts")))
            .groupBy("cell", "part").applyInArrow(meet, LINK).distinct())


def neighbour_graph(nodes: DataFrame, links: int = LINKS) -> DataFrame:
    """(node, other, near): about the ``links`` nearest nodes of each node."""
    graph = materialize(_nearest(_first_links(nodes, links), links), "graph")

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for met in batch.column("met"):
                ids, least = (met.values.field(f).to_numpy() for f in ("other", "least"))
                matrix = _matrix(met.values.field("unit"))
                near = matrix @ matrix.T
                np.fill_diagonal(near, -2)
                a, b = np.nonzero(near > least[:, None])
                found.append((ids[a], ids[b], near[a, b]))
            if found:
                yield _links(*map(np.concatenate, zip(*found)))

    for _ in range(ROUNDS):
        back = _nearest(graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "near"), links)
        # A node only hears of others nearer than the farthest it knows.
        least = graph.groupBy("node").agg(F.min("near").alias("least"))
        known = nodes.select("node", "unit").join(least, "node").withColumnRenamed("node", "other")
        met = (graph.select("node", "other").union(back.select("node", "other")).distinct()
               .join(known, "other").groupBy("node")
               .agg(F.collect_list(F.struct("other", "unit", "least")).alias("met")))
        heard = met.select("met").mapInArrow(introduce, LINK)
        better = (graph.withColumn("new", F.lit(0)).union(heard.withColumn("new", F.lit(1)))
                  .groupBy("node", "other").agg(F.max("near").alias("near"), F.min("new").alias("new")))
        graph = materialize(_nearest(better, links), "graph")
        total, new = graph.agg(F.count(F.lit(1)), F.sum("new")).first()
        graph = graph.drop("new")
        if not total or new < STILL * total:
            break
    return graph


def _cosine(a: str, b: str) -> Column:
    dot = lambda x, y: f"aggregate(zip_with({x}, {y}, (p, q) -> p * q), 0D, (s, p) -> s + p)"
    return F.expr(f"{dot(a, b)} / (sqrt({dot(a, a)}) * sqrt({dot(b, b)}))")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, *, breadth: int = BREADTH) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of each query row.

    ``vectors`` has vec_id and embedding, and ``is_query`` is a condition on
    vec_id.  score is the cosine of the two vectors in double precision; equal
    scores go by vec_id.  A query is no neighbour of itself.  Vectors that are
    NULL, empty, all zero or hold a NULL or non-finite number take no part, nor
    do those of another length than most.  Repeated rows count once.
    """
    nodes = materialize(distinct_vectors(vectors, k + 1), "vectors")
    graph = neighbour_graph(nodes)
    back = _nearest(graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "near"), LINKS)
    paths = materialize(graph.union(back).select("node", "other").distinct(), "paths")
    usable = vectors.where(is_query).select(F.col("vec_id").cast("bigint").alias("query_id"),
                                            F.col("embedding").cast("array<double>").alias("vector")).distinct()
    queries = materialize(usable.join(nodes.select("vector", F.col("node").alias("start"), F.col("unit").alias("own")), "vector")
                          .select("query_id", "vector", "start", "own"), "queries")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            a, b = (_matrix(batch.column(c)) for c in ("own", "unit"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("query_id"), batch.column("node"), pa.array(np.einsum("ij,ij->i", a, b))],
                ["query_id", "node", "near"])

    pool = queries.select("query_id", F.col("start").alias("node"), F.lit(2.0).alias("near"),
                          F.lit(False).alias("expanded"))
    while True:
        ahead = (pool.where("NOT expanded").join(paths, "node").select("query_id", F.col("other").alias("node"))
                 .distinct().join(pool.select("query_id", "node"), ["query_id", "node"], "left_anti"))
        scored = (ahead.join(nodes.select("node", "unit"), "node").join(queries.select("query_id", "own"), "query_id")
                  .mapInArrow(compare, "query_id long, node long, near double").withColumn("expanded", F.lit(False)))
        pool = materialize(_top(pool.withColumn("expanded", F.lit(True)).union(scored), "query_id", breadth,
                                F.desc("near"), F.col("node")), "pool")
        if pool.where("NOT expanded").isEmpty():
            break
    score = _cosine("vector", "target")
    found = (pool.join(nodes.select("node", "ids", F.col("vector").alias("target")), "node")
             .join(queries.select("query_id", "vector"), "query_id")
             .select("query_id", F.explode("ids").alias("vec_id"), score.alias("score")).where("vec_id != query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
