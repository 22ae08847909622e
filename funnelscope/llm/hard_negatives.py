"""Hard negatives by exact inner products of whole numbers.

Vectors become whole numbers.  To score many candidates against an anchor, the
components of several candidates are made non-negative by a bias and put into
separated fields of one wide integer; one multiplication per anchor component
then serves all of them, and their exact scores are read from the fields of the
sum.  Integers that a double holds exactly go through matrix products; wider
ones are Python integers, which have no limit.

Anchors meet all rows in blocks: a task holds one block of each at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from ..session import materialize

#: Anchors and candidates in a block.
ANCHORS, CANDIDATES = 512, 4096
#: Bits of a double that hold whole numbers exactly, and candidates that share a wider integer.
EXACT_BITS, WIDE_FIELDS = 53, 8


def exact_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every candidate, as longs.

    Both are matrices of longs with a vector in each row; the shorter vectors
    count as filled up with zeros.  Products beyond a long become the nearest one.
    """
    width = min(anchors.shape[1], candidates.shape[1])
    anchors, candidates = anchors[:, :width], candidates[:, :width]
    count = len(candidates)
    bias = max([1, *(int(side(m)) * sign for m in (anchors, candidates) if m.size
                     for side, sign in ((np.max, 1), (np.min, -1)))])
    bits = (max(width, 1) * (2 * bias) ** 2).bit_length()
    fields = EXACT_BITS // bits
    kind = np.int64 if fields else object
    fields = fields or WIDE_FIELDS

    raised = np.zeros((-(-count // fields) * fields, width), kind)
    raised[:count] = candidates.astype(kind) + bias
    packed = sum(raised[at::fields] << at * bits for at in range(fields))
    left = anchors.astype(kind) + bias
    if kind is object:
        sums = left @ packed.T
    else:
        sums = (left.astype(np.float64) @ packed.T.astype(np.float64)).astype(np.int64)
    scores = np.stack([sums >> at * bits & (1 << bits) - 1 for at in range(fields)], axis=2)
    scores = scores.reshape(len(anchors), -1)[:, :count]
    scores = scores - bias * (left.sum(axis=1)[:, None] + raised[:count].sum(axis=1)[None, :]) + width * bias**2
    limits = np.iinfo(np.int64)
    return scores if kind is np.int64 else np.clip(scores, limits.min, limits.max).astype(np.int64)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _blocks(rows: DataFrame, count: int, size: int) -> DataFrame:
    """``rows`` in blocks of about ``size``: one row each, with a list for every column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(part)], pa.concat_arrays([c])) for c in part.columns],
                    part.schema.names)

    schema = StructType([StructField(f.name, ArrayType(f.dataType)) for f in rows.schema.fields])
    return materialize(rows.repartition(max(1, -(-count // size))).mapInArrow(run, schema), "vector-blocks")


def _scored(anchors: DataFrame, candidates: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """What ``pick`` finds for every anchor in every block of candidates.

    ``pick(anchor, ids, same_label, scores)`` gets an anchor's row and the
    candidates by falling score, ties by id, and yields tuples.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: column[row].values for name, column in zip(batch.schema.names, batch.columns)}
                ids = block["vec_id"].to_numpy()
                labels = np.array(block["label"].to_pylist())
                scores = exact_products(_matrix(block["a_vector"]), _matrix(block["vector"]))
                by_id = np.argsort(ids, kind="stable")
                found = []
                own = {n: v for n, v in block.items() if n.startswith("a_") and n != "a_vector"}
                for anchor, score in zip(pa.table(own).to_pylist(), scores[:, by_id]):
                    order = np.argsort(-score, kind="stable")
                    at = by_id[order]
                    found += pick(anchor, ids[at], labels[at] == anchor["a_label"], score[order])
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                     [f.split()[0] for f in schema.split(", ")])

    # Blocks of the stated anchors against blocks of all rows.
    return anchors.crossJoin(candidates).mapInArrow(run, schema)


def _first(rows: DataFrame, count: int, by: list[str], score: str, other: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, *, scale: float = 256, positives: int = 5,
                   negatives: int = 10, percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label; ``anchors`` says which of its
    rows are anchors.  A component x counts as floor(scale * x).  An anchor's
    positives are the ``positives`` rows of its label that score highest with
    it; for each, the ``negatives`` highest rows of other labels are returned
    whose score lies within ``percent`` of the positive's, ends included.
    Equal scores go by the smaller vec_id, and a row is never its own positive.

    Rows without vec_id, label or vector, or with a missing or non-finite
    component, take no part.  Vectors of different lengths count as filled up
    with zeros.  An anchor without positives or fitting negatives has no rows.
    """
    low, high = percent
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("bigint"))
    rows = materialize(vectors.where("""vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))""").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
        whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")), "whole-vectors")
    count, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    candidates = _blocks(rows.drop("is_anchor"), count, CANDIDATES)
    queries = rows.where("is_anchor").select(
        F.col("vec_id").alias("a_id"), F.col("label").alias("a_label"), F.col("vector").alias("a_vector"))

    def nearest(anchor, ids, same, scores):
        at = np.flatnonzero(same & (ids != anchor["a_id"]))[:positives]
        return [(anchor["a_id"], int(ids[i]), int(scores[i])) for i in at]

    near = _first(_scored(_blocks(queries, asked, ANCHORS), candidates, nearest,
                          "a_id long, positive_id long, positive_score long"),
                  positives, ["a_id"], "positive_score", "positive_id")
    goals = near.groupBy("a_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("a_goals"))

    def fitting(anchor, ids, same, scores):
        ids, scores = ids[~same].tolist(), scores[~same]
        for goal in anchor["a_goals"]:
            positive = goal["positive_score"]
            # 100 * score <= high * positive, and the same for the lower end, in whole numbers.
            start = np.searchsorted(-scores, -(high * positive // 100), side="left")
            end = np.searchsorted(-scores, low * -positive // 100, side="right")
            for i in range(start, min(end, start + negatives)):
                yield anchor["a_id"], goal["positive_id"], positive, ids[i], int(scores[i])

    found = _scored(_blocks(queries.join(goals, "a_id"), asked, ANCHORS), candidates, fitting,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
