"""Quality counts against plain Python, and verdicts by host."""

import re
from collections import Counter

from funnelscope.llm import quality

SCHEMA = "doc_id long, text string, source string, n_words string, host int"
TEXTS = [None, "", " \n\x0b", "a b", "a b c a b c", "x " * 70, "a\n b\na\n\n\n b\n", "# * $5 <p> & | é漢     x",
         "one two three four one two three five two three four", "w\x1fx \x1c y", "la la la la"]


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}))


def test_counts_equal_plain_python(spark, sf0001):
    own = spark.createDataFrame([(-i, t, "h", "x", 1) for i, t in enumerate(TEXTS, 1)], SCHEMA)
    docs = own.union(spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id", "text", "source", "lang", "1"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality.quality_verdicts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = _counts(texts[r.doc_id])
        assert tuple(r)[1:6] == counts, texts[r.doc_id]
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r.kept == (not r.base_failed)


def test_a_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(60))
    docs = [(i, good, f"good{i % 30}", None, None) for i in range(300)]
    docs += [(1000 + i, "short" if i else good, "bad", None, None) for i in range(100)]
    docs += [(2000, good, None, None, None), (2001, None, "new", None, None), (2002, good, "new", None, None), (None, good, "good1", None, None)]
    frame = spark.createDataFrame(docs, SCHEMA)
    kept = quality.keep_good_documents(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {*range(300), 2000, 2002, None}
    assert quality.quality_verdicts(frame.where("doc_id = -1")).collect() == []
