"""Repeated passages against a search of every run of words."""

import random
import re

from funnelscope.llm import passages

SCHEMA = "doc_id long, text string, start string, n_chars long"


def _brute_force(docs, size):
    """Code points of each document that lie in a run with an earlier copy."""
    first, covered = {}, {}
    for doc_id, text, *_ in sorted(docs, key=lambda d: d[0]):
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        for i in range(len(words) - size + 1):
            run = tuple(w[0].lower() for w in words[i:i + size])
            if run in first:
                covered.setdefault(doc_id, set()).update(range(words[i].start(), words[i + size - 1].end()))
            first.setdefault(run, (doc_id, words[i].start()))
    return covered


def _corpus():
    """Made-up texts that share passages just under, at and over the shortest length."""
    pick = random.Random(3)
    fresh = lambda n: " ".join(f"x{pick.randrange(10**6)}" for _ in range(n))
    shared = [fresh(n) for n in (11, 12, 13, 20, 60)]
    docs = []
    for _ in range(150):
        parts = []
        for _ in range(pick.randrange(5)):
            parts += [fresh(pick.randrange(15)), pick.choice(shared)]
        docs.append("\n".join(parts))
    docs += [shared[4][:200], shared[4].upper(), "la " * 400, "", None, docs[3]]
    return [(i, t, "x", 1) for i, t in enumerate(docs)]


def test_passages_cover_every_repeated_run(spark):
    docs = _corpus()
    found = {}
    for r in passages.repeated_passages(spark.createDataFrame(docs, SCHEMA), min_words=12).collect():
        own = found.setdefault(r.doc_id, set())
        assert own.isdisjoint(range(r.start, r.end)) and (r.first_doc_id, r.first_start) < (r.doc_id, r.start)
        own.update(range(r.start, r.end))
    assert found == _brute_force(docs, 12)


def test_cutting_leaves_the_first_copy(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = [(1, f"A {passage} z", None, 0), (2, f"b c\n{passage}\nd é", None, 0), (3, passage, None, 0), (4, None, None, 0), (None, passage, None, 0)]
    frame = spark.createDataFrame(docs, SCHEMA)
    cut = passages.cut_repeated_passages(frame)
    assert cut.columns == frame.columns
    assert {(r.doc_id, r.text, r.n_chars) for r in cut.collect()} == {
        (1, docs[0][1], len(docs[0][1])), (2, "b c\n\nd é", 8), (3, "", 0), (4, None, None), (None, passage, len(passage))}
    assert passages.repeated_passages(frame.where("doc_id = 9")).collect() == []


def test_a_passage_in_very_many_places_is_found_everywhere(spark):
    """More copies than a batch of rows holds, some whole and some in new surroundings,
    with repeated rows in between."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        passage = " ".join(f"w{i}" for i in range(90))
        docs = [(i, passage if i % 3 else f"a{i} b{i} {passage} c{i}", "x", 1) for i in range(400)]
        frame = spark.createDataFrame(docs + docs[5:9], SCHEMA)
        got = {r.doc_id: (r.start, r.end) for r in passages.repeated_passages(frame).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {i: (t.index("w0 "), t.index("w89") + 3) for i, t, *_ in docs[1:]}
