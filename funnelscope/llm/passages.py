"""Passages that repeat across or within documents, by a sparse suffix array.

1. Of all suffixes (a text from one of its words on), only those at
   content-selected positions are kept: every run of ``min_words`` words picks
   the one in it whose first words have the smallest hash.  Equal runs pick the
   same suffix, wherever they stand.
2. The suffixes are sorted by their first words, then by the whole stretch of the
   runs that picked them, then by place, and each is compared with its neighbour.
   Where the stretches agree, the later one is a copy from end to end.
3. Of each different stretch, only the first is left.  Where its first words have
   other neighbours, the match is extended to the left and right: its runs are
   compared one by one, which finds how far it agrees with any of them.

Sorting deals the suffixes to tasks by range and place, so a passage that very
many documents share is split over tasks, and most copies end at step 2.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import materialize
from .words import Words, run_hashes, words_of

MIN_WORDS = 50


def _suffixes(text: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each selected suffix's first words, and the first and the end
    word of the stretch of all runs that picked it."""
    length = max(1, min_words * 3 // 5)
    if len(text.hashes) < min_words:
        return np.array([], np.uint64), np.array([], np.int64), np.array([], np.int64)
    heads = text.sequences(length)
    around = np.lib.stride_tricks.sliding_window_view(heads, min_words - length + 1)
    picked = np.arange(len(around)) + around.argmin(axis=1)
    first = np.flatnonzero(np.diff(picked, prepend=-1))
    return heads[picked[first]], first, np.append(first[1:], len(picked)) - 1 + min_words


def _selected(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = words_of(batch.column("text").to_pylist())
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                heads, first, end = _suffixes(text, min_words)
                stretch = run_hashes(text.hashes, first, end)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), doc_id)), pa.array(heads.view(np.int64)), pa.array(stretch.view(np.int64)),
                     pa.array(text.starts[first]), pa.array(text.ends[end - 1])],
                    ["doc_id", "head", "stretch", "start", "end"])
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies with the stretch before them, which is equal; and, without one, the
    first of every stretch whose head may stand in another stretch too.

    What lies beyond the rows at hand is unknown, so those at either end stay.
    """
    names = ["doc_id", "start", "end", "first_doc_id", "first_start"]
    for batch in filter(len, batches):
        doc_id, head, stretch, start, end = (c.to_numpy() for c in batch.columns)
        same = np.append(False, stretch[1:] == stretch[:-1])
        again = np.append(False, (doc_id[1:] == doc_id[:-1]) & (start[1:] == start[:-1])) & same  # a repeated row
        lead = np.flatnonzero(~same)
        other = np.append(True, head[lead][1:] == head[lead][:-1])
        kept = lead[other | np.append(other[1:], True)]
        copies = np.flatnonzero(same & ~again)
        origin = lead[np.searchsorted(lead, copies, side="right") - 1]
        moved = (doc_id[origin] != doc_id[copies]) | (start[origin] != start[copies])
        copies, origin = copies[moved], origin[moved]
        at, missing = np.append(kept, copies), np.append(np.ones(len(kept), bool), np.zeros(len(copies), bool))
        origin = np.append(kept, origin)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_id[at]), pa.array(start[at]), pa.array(end[at]), pa.array(doc_id[origin], mask=missing),
             pa.array(start[origin], mask=missing)], names)


def _runs(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = words_of(batch.column("text").to_pylist())
            for doc_id, wanted, text in zip(batch.column("doc_id").to_pylist(), batch.column("starts"), texts):
                _, first, end = _suffixes(text, min_words)
                own = np.isin(text.starts[first], wanted.values.to_numpy())
                counts = end[own] - min_words + 1 - first[own]
                runs = np.repeat(first[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                hashes = run_hashes(text.hashes, runs, runs + min_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(runs), doc_id)), pa.array(hashes.view(np.int64)),
                     pa.array(text.starts[runs]), pa.array(text.ends[runs + min_words - 1])],
                    ["doc_id", "run", "start", "end"])
    return run


def repeated_passages(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, start, end, first_doc_id, first_start): later copies of passages.

    A passage is a maximal stretch in which every ``min_words`` consecutive
    words also stand earlier: in a document with a smaller doc_id, or further
    up in the same one.  Letter case (A-Z) and white space do not matter.
    start and end are code points, end exclusive.  first_doc_id and first_start
    say where an earlier copy of its first ``min_words`` words begins.  Empty,
    NULL and shorter texts have no passages, and rows without doc_id are left
    out.  Rows that repeat a doc_id should hold the same text; they count once.
    """
    docs = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"))
    suffixes = materialize(docs.mapInArrow(
        _selected(min_words), "doc_id long, head long, stretch long, start long, end long"), "suffixes")
    order = ["head", "stretch", "doc_id", "start"]
    compared = materialize(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _compare, "doc_id long, start long, end long, first_doc_id long, first_start long"), "neighbours")
    copies = compared.where("first_doc_id IS NOT NULL")
    open_ = compared.where("first_doc_id IS NULL").groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    # The list of open stretches grows with the corpus, so it is never sent to every task.
    runs = materialize(docs.join(open_.hint("merge"), "doc_id").mapInArrow(
        _runs(min_words), "doc_id long, run long, start long, end long"), "runs")
    place = F.struct("doc_id", "start")
    earliest = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .where("first != last").select("run", "first")
    later = runs.join(earliest, "run").where(place > F.col("first")).select(
        "doc_id", "start", "end", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
    in_order = Window.partitionBy("doc_id").orderBy("start")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= before, 0).otherwise(1)
    return (copies.unionByName(later).withColumn("opens", opens)
            .withColumn("passage", F.sum("opens").over(in_order))
            .groupBy("doc_id", "passage").agg(
                F.min("start").alias("start"), F.max("end").alias("end"),
                F.min_by(F.struct("first_doc_id", "first_start"), "start").alias("first"))
            .select("doc_id", "start", "end", "first.first_doc_id", "first.first_start"))


@F.udf(returnType=StringType())
def _without(text, spans):
    """The text without the given stretches."""
    if not spans or text is None:
        return text
    starts = [0] + [s.end for s in spans]
    ends = [s.start for s in spans] + [len(text)]
    return "".join(text[a:b] for a, b in zip(starts, ends))


def cut_repeated_passages(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with only the first copy of each passage left in the texts.

    No row is dropped, a text may become empty, and n_chars follows the text
    where ``docs`` has that column.
    """
    spans = (repeated_passages(docs, min_words=min_words)
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
             .select(F.col("doc_id").alias("__id"), F.col("spans").alias("__spans")))
    cut = docs.join(spans.hint("merge"), F.col("doc_id") == F.col("__id"), "left")
    cut = cut.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text"))
                         .otherwise(_without("text", "__spans")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)
