"""Exact packed products and mined negatives against plain Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelscope.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


@pytest.mark.parametrize("size,dims", [(3, 5), (300, 64), (10**6, 64), (2**40, 3), (2**29, 2), (0, 4), (7, 0)])
def test_products_are_exact(size, dims):
    rng = random.Random(size)
    a, c = ([[rng.randint(-size, size) for _ in range(dims)] for _ in range(n)] for n in (4, 23))
    want = [[max(-2**63, min(2**63 - 1, sum(x * y for x, y in zip(p, q)))) for q in c] for p in a]
    got = hn.exact_products(np.array(a, np.int64).reshape(4, dims), np.array(c, np.int64).reshape(23, dims))
    assert got.tolist() == want


def _plain(rows, step):
    usable = [(i, [math.floor(256 * x) for x in v], l) for i, v, l, _ in rows
              if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, va, la in usable:
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, l) for i, v, l in usable)
        for p, pid, _ in [s for s in scored if s[2] == la and s[1] != a][:5]:
            fit = [s for s in scored if s[2] != la and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            found |= {(a, pid, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit, 1)}
    return found


def test_negatives_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hn, "CANDIDATES", 90)
    monkeypatch.setattr(hn, "ANCHORS", 7)
    rng = random.Random(5)
    dyadic = lambda: rng.randint(-64, 64) / 64  # exact as a float
    rows = [(i, [dyadic() for _ in range(6)], rng.randint(0, 3), "x") for i in range(300)]
    rows += [(i, [0.5, 0.25, 0.0, 0.125, 0.5, 1.0], i % 2, None) for i in range(300, 420)]  # many equal vectors
    rows += [(500, None, 1, None), (510, [1.0, None], 1, None), (520, [math.nan, 1.0], 1, None), (530, [math.inf], 1, None),
             (540, [1.0, 1.0], None, None), (None, [1.0], 1, None), (550, [], 1, None), (560, [1.0, 0.5], 2, None), (570, [0.0] * 6, 1, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in hn.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, 10)
    assert hn.hard_negatives(frame.where("vec_id = -1"), F.col("vec_id") % 10 == 0).count() == 0
    assert hn.hard_negatives(frame.where("vec_id < 50"), F.lit(None).cast("boolean")).count() == 0
