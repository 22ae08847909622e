"""Encoding against the tokenizers library, exact round trips, and packing."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from funnelscope.llm import bpe, differencing, packing

SCHEMA = "doc_id long, text string, ids string, decoded int"
#: Made-up texts with white space, contractions, marks, emoji and a special token's string.
TEXTS = [None, "", " ", "a  b\n\n c\t", "it's we'll 'tis they've\"'s", "naïve Ünïcode 漢字 ١٢ ½ ² 👩‍👩‍👧 é",
         "x<|endoftext|> y<|endoftext|><|endof", "tail   ", "\r\n  z\x00\x7f", "word " * 4000, "the same", "the same",
         "a" + " " * 1_000_000 + "b", "\n" * 300_000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    own = spark.createDataFrame([(-i, t, None, None) for i, t in enumerate(TEXTS, 1)], SCHEMA)
    more = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id", "text", "lang", "1")
    return own.union(more)


def test_ids_and_texts_equal_those_of_the_tokenizers_library(docs, tokenizer):
    rows = bpe.decode(bpe.encode(docs)).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False) == (r.text or "")


def test_sequences_hold_every_id_once(docs, tokenizer):
    rows = packing.pack_documents(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end and length > 0
            end += length
        assert end <= 1024
    assert sum(r.length for r in rows) > 0.97 * 1024 * len(sequences)


def test_packing_twice_gives_the_same_sequences(docs):
    first, second = (sorted(map(tuple, packing.pack_documents(docs).collect())) for _ in range(2))
    assert first == second


def test_rows_without_or_with_repeated_ids(spark):
    frame = spark.createDataFrame([(None, "a", None, None), (3, "b", None, None), (3, "b", None, None)], SCHEMA)
    assert packing.pack_documents(frame).count() == 3 == bpe.encode(frame).count()
    assert packing.pack_documents(frame.where("doc_id = 9")).count() == 0


def test_differencing_merges_opposing_imbalances():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(sum(sizes[i] for i in w) for w in differencing.spread(sizes, 2)) == [14, 16]
    assert len(differencing.pack([6, 6, 6], 10)) == 3
    assert differencing.spread([], 3) == []
