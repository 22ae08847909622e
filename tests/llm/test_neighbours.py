"""Approximate neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from funnelscope.llm import neighbours


def _brute_force(rows, chosen, k):
    ids = np.array([r.vec_id for r in rows])
    matrix = np.array([r.embedding for r in rows], np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    found = {}
    for i in np.flatnonzero([chosen(v) for v in ids]):
        near = matrix @ matrix[i]
        order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-round(near[j], 12), ids[j]))[:k]
        found[int(ids[i])] = [(int(ids[j]), near[j]) for j in order]
    return found


def test_recall(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    expected = _brute_force(vectors.collect(), lambda v: v % 20 == 0, 5)
    rows = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.keys() == expected.keys() and all(len(f) == 5 for f in found.values())
    hits = sum(len({v for v, _ in found[q]} & {v for v, _ in near}) for q, near in expected.items())
    assert hits >= 0.95 * 5 * len(expected)


def test_recall_among_slight_variations(spark):
    """A third of these made-up vectors differ from one by less than a thousandth."""
    made = np.random.default_rng(3)
    matrix = made.normal(size=(4500, 24))
    matrix[::3] = matrix[0] + 2e-4 * matrix[::3]
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(matrix.tolist())], "vec_id long, embedding array<float>")
    expected = _brute_force(vectors.collect(), lambda v: v % 30 == 0, 5)
    rows = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 30 == 0).collect()
    hits = sum(r.vec_id in {v for v, _ in expected[r.query_id]} for r in rows)
    assert len(rows) == 5 * len(expected) and hits >= 0.95 * len(rows)


def test_copies_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(10, 40)] + [(1, [1.0, 2.0, 3.1]), (2, [-1.0, 0.0, 0.0]), (2, [-1.0, 0.0, 0.0])]
    rows += [(3, None), (4, []), (5, [0.0, 0.0, 0.0]), (6, [1.0, None, 1.0]), (7, [nan, 1.0, 1.0]), (8, [inf, 1.0, 1.0]), (9, [1.0]), (None, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") < 12, k=3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {1: [10, 11, 12], 2: [1, 10, 11], 10: [11, 12, 13], 11: [10, 12, 13]}
    assert neighbours.nearest_neighbours(vectors.where("vec_id = 99"), F.lit(True)).collect() == []
    few = neighbours.nearest_neighbours(vectors.where("vec_id IN (1, 2, 10)"), F.col("vec_id") == 1).collect()
    assert [r.vec_id for r in sorted(few, key=lambda r: r["rank"])] == [10, 2]
