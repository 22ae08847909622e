"""Toxicity scores: held-out accuracy, and exact neighbours."""

import numpy as np
from pyspark.sql import functions as F

from funnelscope.llm import toxicity


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.toxicity_scores(docs, labels.where(~held))
    rows = scores.join(labels.where(held), "doc_id").collect()
    right = sum((r.score >= 0.5) == bool(r.toxic) for r in rows)
    caught = [r.score >= 0.5 for r in rows if r.toxic]
    assert right >= 0.98 * len(rows) and sum(caught) >= 0.9 * len(caught)
    assert scores.count() == docs.count()


def test_nearest_examples_are_exact():
    pick = np.random.default_rng(4)
    vectors = [(i, i % 2, np.sort(pick.choice(40, pick.integers(0, 6), replace=False)), None) for i in range(700)]
    vectors = [(i, y, t, pick.integers(1, 5, len(t))) for i, y, t, _ in vectors]
    index = toxicity.Examples(vectors, pick.uniform(1, 5, 40))
    dense = np.zeros((len(index.ids), 40))
    for row, doc_id in enumerate(index.ids):
        dense[row, vectors[doc_id][2]] = index.weights(*vectors[doc_id][2:])
    for doc_id, _, terms, counts in vectors[:200]:
        if len(terms):
            query = np.zeros(40)
            query[terms] = index.weights(terms, counts)
            cosines = np.where(index.ids == doc_id, 0, dense @ query)
            near = index.nearest(terms, counts, 10, doc_id)
            assert np.allclose([s for s, _ in near], [c for c in np.sort(cosines)[::-1][:10] if c > 0])
            assert np.allclose([cosines[i] for _, i in near], [s for s, _ in near])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (2, "", 1.0), (None, "scum " * 9999, 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0), (2, None), (9, 1), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(docs, labels).collect()
    assert len(rows) == 4 and all(0 <= r.score < 0.5 and r.evidence == [] for r in rows)
    rows = toxicity.toxicity_scores(docs, labels.limit(0)).collect()
    assert [r.score for r in rows] == [0.5] * 4
    assert toxicity.toxicity_scores(docs.limit(0), labels).collect() == []


def test_a_rare_insult_counts(spark):
    """Made-up texts: each of ten insults stands in only three of the labelled ones."""
    pick = np.random.default_rng(2)
    plain = lambda: [f"word{chr(97 + a)}{chr(97 + b)}" for a, b in pick.integers(0, 26, (60, 2))]
    rude = lambda i: [*plain(), f"insult{chr(97 + i % 10)}"]
    docs = [(i, " ".join(rude(i) if i < 40 else plain()), int(i < 40)) for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    learnt = frame.where("doc_id >= 10 AND doc_id < 350").select("doc_id", "toxic")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(frame, learnt).collect()}
    unseen = [i for i in range(400) if i < 10 or i >= 350]
    assert min(scores[i] for i in unseen if i < 10) > max(scores[i] for i in unseen if i >= 350)


def test_exact_when_few_words_hold_the_weight(monkeypatch):
    """Most words are looked up only in the examples that can still be among the nearest."""
    monkeypatch.setattr(toxicity, "FEW", 12)
    pick = np.random.default_rng(6)
    often = 1 / np.arange(1, 1001)
    vectors = [(i, i % 2, np.unique(pick.choice(1000, pick.integers(1, 200), p=often / often.sum()))) for i in range(2000)]
    vectors = [(i, y, terms, pick.integers(1, 5, len(terms))) for i, y, terms in vectors]
    index = toxicity.Examples(vectors, pick.lognormal(0, 3, 1000))
    dense = np.zeros((2000, 1000))
    for i, _, terms, counts in vectors:
        dense[i, terms] = index.weights(terms, counts)
    for i, _, terms, counts in vectors[:200]:
        near = index.nearest(terms, counts, 10)
        assert np.allclose([score for score, _ in near], np.sort(dense @ dense[i])[::-1][:10], atol=1e-6)


def test_words_of_plain_and_accented_texts():
    plain = "".join(map(chr, range(128))) + " The cat's CAT_cat 3dogs dogs ox"
    words = {"abcdefghijklmnopqrstuvwxyz": 2, "the": 1, "cat": 3, "dogs": 2}
    assert toxicity.terms_of(plain) == words
    assert toxicity.terms_of(plain + " \u00c9t\u00e9") == words | {"\u00e9t\u00e9": 1}
    assert toxicity.terms_of(None) == {}
