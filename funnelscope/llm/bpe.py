"""Byte-level BPE: texts to token ids and back.

Encoding splits a text into words and looks each one up in a table of
distinct words, where every word's ids are worked out once; the ids then stand
where the word stood.  The table belongs to a task, because joining every word
of a corpus with one table for all of it would shuffle each position twice,
several times the size of the texts.  Decoding looks the piece of bytes of
every id up in the vocabulary and joins the pieces in order.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: How byte-level BPE of this family splits a text into words.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words a task keeps before it starts its table anew.
TABLE_WORDS = 400_000


def default_vocabulary() -> str:
    """The 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Vocabulary:
    """Pieces of bytes by id, and the special tokens, of a tokenizer's JSON file.

    The file must order its ids as its merges, as byte-level BPE files do.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        # In these files bytes without a visible character stand as U+0100 and up.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(visible)]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ranks = {bytes(byte[c] for c in piece): i for piece, i in content["model"]["vocab"].items()
                      if piece not in self.special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        merged = [content["model"]["vocab"]["".join(m)] for m in merges]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of the merges")

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte_bpe", pat_str=WORD, mergeable_ranks=self.ranks,
                                 special_tokens=self.special)

    def pieces(self) -> list[bytes]:
        known = {i: p for p, i in self.ranks.items()} | {i: t.encode() for t, i in self.special.items()}
        return [known.get(i, b"") for i in range(max(known) + 1)]


class WordTable(dict):
    """Ids by word; a word that is missing is encoded and kept.

    Words are encoded as they are: splitting them once more would fail on a
    word of very many characters, such as a long run of spaces.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._encode = vocabulary.encoding()._encode_single_piece
        self._special = vocabulary.special
        self._words = regex.compile(WORD).findall
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")").split \
            if self._special else lambda text: [text]

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self[word] = tuple(self._encode(word))
        return ids

    def ids(self, text: str) -> np.ndarray:
        if len(self) > TABLE_WORDS:
            self.clear()
        parts = self._cut(text)
        found = [chain.from_iterable(map(self.__getitem__, self._words(part))) if i % 2 == 0
                 else (self._special[part],) for i, part in enumerate(parts)]
        return np.fromiter(chain.from_iterable(found), np.int32)


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids) for every row: the ids of the whole text, special tokens
    in it included and none added.  An empty or NULL text has no ids.

    ``vocabulary`` is a tokenizer's JSON file, read where the job starts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary or default_vocabulary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [table.ids(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the text of its ids as a further column, ``decoded``.

    Bytes that are not valid UTF-8 become U+FFFD; NULL ids become NULL.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(
        Vocabulary(vocabulary or default_vocabulary()).pieces())

    def text_of(pieces: list[bytes], ids: pa.Scalar) -> str | None:
        if not ids.is_valid:
            return None
        return b"".join(map(pieces.__getitem__, ids.values.to_numpy().tolist())).decode("utf-8", "replace")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [text_of(pieces, ids) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    kept = [f for f in encoded.schema.fields if f.name != "decoded"]
    return encoded.select(*[f.name for f in kept]).mapInArrow(
        run, StructType([*kept, StructField("decoded", StringType())]))
