"""Token sequences of a fixed length from documents, with little padding.

Each document's ids end with a separator.  Whole sequences are cut from its
front; what remains is shorter than a sequence and shares one with others.
Remainders are dealt by a hash to groups of a bounded size, and each group is
packed by differencing into near-equal windows (see ``differencing``).  One
remainder in sixteen is cut into small pieces, which even the windows out.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .bpe import Vocabulary, WordTable, default_vocabulary
from .differencing import pack

#: Remainders that one group holds on average.
GROUP = 256
#: One remainder in so many is cut into pieces of about so many ids.
CUT_EVERY, CUT_TO = 16, 32


def _pieces(ids: np.ndarray, capacity: int, cut: bool) -> list[tuple[int, int, int]]:
    """(start, length, CRC-32) of the pieces that a document is cut into."""
    whole = len(ids) // capacity * capacity
    rest = len(ids) - whole
    count = -(-rest // CUT_TO) if cut else min(rest, 1)
    edges = [*range(0, whole, capacity), *(whole + rest * i // count for i in range(count)), len(ids)]
    return [(a, b - a, zlib.crc32(ids[a:b].astype("<u4").tobytes())) for a, b in zip(edges, edges[1:])]


def pack_documents(docs: DataFrame, *, capacity: int = 1024, separator: int = 0,
                   vocabulary: str | None = None) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    One row for each piece of a document: which of its ids (``start``,
    ``length``) lie at which ``offset`` of which sequence.  doc_tokens counts
    the document's ids with the separator that ends it, ids_crc32 is the CRC-32
    of the piece's ids as little-endian 32-bit numbers.  A sequence holds at
    most ``capacity`` ids without gaps.  An empty or NULL text is a separator
    alone.  Every row counts, also those that repeat a doc_id or have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary or default_vocabulary()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(shared.value)
        for batch in filter(len, batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(table.ids(text or ""), separator).astype(np.uint32)
                digest = hashlib.blake2b(f"{doc_id}:".encode() + ids.tobytes(), digest_size=8).digest()
                place = int.from_bytes(digest) >> 2
                rows += [(doc_id, *piece, len(ids), place) for piece in
                         _pieces(ids, capacity, place % CUT_EVERY == 0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "place"])

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        whole = group["length"].to_numpy() == capacity
        rest = np.flatnonzero(~whole)
        window, offset = np.empty(len(group), np.int64), np.zeros(len(group), np.int64)
        packed = pack(group["length"].to_numpy()[rest].tolist(), capacity) if len(rest) else []
        for number, items in enumerate(packed):
            lengths = group["length"].to_numpy()[rest[items]]
            window[rest[items]] = number
            offset[rest[items]] = np.cumsum(lengths) - lengths
        window[whole] = len(packed) + np.arange(whole.sum())
        return group.drop(columns="group").assign(
            sequence_id=group["group"] * 2**32 + window, offset=offset)

    pieces = materialize(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, place long"),
        "pieces")
    groups = max(1, round(pieces.where("start = 0").count() / GROUP))
    return (pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                          F.expr(f"place div {CUT_EVERY} % {groups}").alias("group"))
            .groupBy("group").applyInPandas(
                fill, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                      "sequence_id long, offset long"))
