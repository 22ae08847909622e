"""Licence phrases against plain Python, and notices of known wording."""

import re

from funnelscope.llm import licences

SCHEMA = "doc_id long, text string, word string, labels int"
TEXTS = {
    "Licensed under the Apache License, Version 2.0.": "apache",
    "x\nReleased under the MIT License. All rights reserved": "mit,reserved",
    "Licensed under CC BY-NC 4.0. cc by cc by": "cc-by,cc-by-nc",
    "GNU General Public License general public license": "gnu,gpl",
    "apache wrote a license for mit": "",
    "Permission is hereby granted, free of charge, to any": "mit",
    "ALL RIGHTS-RESERVED é all rights reservedé": "reserved",
    "": "", " .,": "", "word " * 3000 + "mit license": "mit",
}


def _phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = sorted((i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words))
                   if words[i:i + len(phrase.split())] == phrase.split())
    ends = (found[0][0], found[-1][0]) if found else (None, None)
    return (len(words), len(found), *ends, ",".join(sorted({label for _, label in found})))


def test_phrases_and_notices(spark, sf0001):
    own = spark.createDataFrame([(-i, t, "x", 1) for i, t in enumerate([None, *TEXTS], 1)], SCHEMA)
    docs = own.union(spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id", "text", "lang", "1"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = licences.licence_notices(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert tuple(r)[1:6] == _phrases(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")
        if text in TEXTS:
            assert r.labels == TEXTS[text], text


def test_rows_without_or_with_repeated_ids(spark):
    frame = spark.createDataFrame([(None, "mit license", "", 0), (1, "cc by", "", 0), (1, "cc by", "", 0)], SCHEMA)
    assert sorted(r.labels for r in licences.licence_notices(frame).collect()) == ["cc-by", "cc-by", "mit"]
    assert licences.licence_notices(frame.where("doc_id = 9")).collect() == []
