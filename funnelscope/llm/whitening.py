"""Whitening of vectors: uncorrelated components of variance one.

Rows are centred and reduced by QR, block by block and then block with block,
to one small triangle with the covariance of all of them.  Its singular values
and right singular vectors (see ``singular``) give variances and directions.
No product of the rows with themselves is formed, which would lose half of
the digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .singular import right_singular

#: Triangles that one task merges.
MERGE = 16
#: Rows that are reduced at a time.
ROWS = 4096


class Whitening(NamedTuple):
    """What was learned from ``count`` vectors: their sums, the total variance, and
    the variances and directions of the components, largest first."""

    count: int
    sums: np.ndarray
    total: float
    variances: np.ndarray
    directions: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean; for whole numbers, the difference is exact before it is divided."""
        return (self.count * rows - self.sums) / self.count

    def __call__(self, vector: Column | str) -> Column:
        """The components of a vector column, as an array of doubles.

        NULL for a vector that :func:`usable` would not pass.
        """
        def whiten(vectors: pd.Series) -> pd.Series:
            out = np.full(len(vectors), None, object)
            fits = [i for i, v in enumerate(vectors) if v is not None and len(v) == len(self.sums)]
            if fits:
                rows = self.centred(np.stack([np.asarray(vectors.iloc[i]) for i in fits]))
                for i, row in zip(fits, rows @ self.directions / np.sqrt(self.variances)):
                    out[i] = row
            return pd.Series(out)

        column = F.col(vector) if isinstance(vector, str) else vector
        return F.pandas_udf(whiten, "array<double>")(F.when(_finite(column), column))


def _finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def usable(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """Rows whose vector is there, has only finite components, and is as long as most."""
    rows = vectors.where(_finite(F.col(vector)) & (F.size(vector) > 0))
    lengths = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(vector) == (lengths.n if lengths else 0))


def _triangle(rows: np.ndarray) -> np.ndarray:
    """R of the QR decomposition, with as many rows as columns."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 32) -> Whitening:
    """Learn up to ``components`` components from all usable rows of ``vectors``.

    ``vector`` is an array of numbers; whole numbers are summed exactly.  There
    are fewer components where the rows vary in fewer directions, and none
    without rows.
    """
    rows = usable(vectors, vector)
    sums = {r.pos: (r.total, r.n) for r in rows.select(F.posexplode(vector)).groupBy("pos").agg(
        F.sum("col").alias("total"), F.count(F.lit(1)).alias("n")).collect()}
    size = len(sums)
    if not size:
        return Whitening(0, np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)))
    known = Whitening(sums[0][1], np.array([sums[i][0] for i in range(size)]), 0.0, np.zeros(0), np.zeros(0))

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((size, size))
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                values = batch.column(0).slice(at, ROWS).flatten().to_numpy()
                r = _triangle(np.vstack([r, known.centred(values.reshape(-1, size))]))
        yield pa.RecordBatch.from_arrays([pa.array([r.ravel()])], ["triangle"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((size, size))
        for batch in batches:
            for values in batch.column(0):
                r = _triangle(np.vstack([r, values.values.to_numpy().reshape(size, size)]))
        yield pa.RecordBatch.from_arrays([pa.array([r.ravel()])], ["triangle"])

    triangles = rows.select(vector).mapInArrow(reduce_rows, "triangle array<double>")
    tasks = rows.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // MERGE)
        triangles = triangles.repartition(tasks).mapInArrow(merge, "triangle array<double>")
    last = np.array(triangles.first().triangle).reshape(size, size) / np.sqrt(known.count)
    variances, directions = right_singular(last, components)
    return known._replace(total=float((last**2).sum()), variances=variances, directions=directions)


def identity_error(whitened: DataFrame, column: str, components: int) -> float:
    """The largest absolute entry of the covariance of an array column, less the
    identity: how far the components are from uncorrelated with variance one."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            rows = batch.column(0).drop_null().flatten().to_numpy().reshape(-1, components)
            rows = np.column_stack([rows, np.ones(len(rows))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "part"])

    sums = whitened.select(column).mapInArrow(moments, "at long, part double").groupBy("at").agg(F.sum("part"))
    total = np.zeros((components + 1) ** 2)
    for at, value in sums.collect():
        total[at] = value
    total = total.reshape(components + 1, -1)
    count = total[-1, -1]
    if not components or not count:
        return 0.0
    mean = total[-1, :-1] / count
    return float(np.abs(total[:-1, :-1] / count - np.outer(mean, mean) - np.eye(components)).max())
