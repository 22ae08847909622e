"""Licence notices in texts, in DataFrame functions only.

A small positional index holds, for each notice template, its rarest words by
document frequency in the corpus and where they stand in it.  The same words
are located in every text; a template is a candidate where two or more of them
stand as far apart as in the template.  A candidate counts if the text also has
the template's key phrase.

Words are runs of a-z, digits and characters beyond ASCII, with A-Z read as a-z.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Phrases that give a label wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, wording of the notice, and the phrase that must be in the text.
TEMPLATES = [
    ("apache", "Licensed under the Apache License Version 2.0", "apache license"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
     "permission is hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
     "source and binary forms"),
    ("cc-by-nc", "Licensed under CC BY-NC", "cc by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA", "cc by sa"),
    ("gnu", "licensed under the GNU General Public License", "gnu general public license"),
    ("lgpl", "GNU Lesser General Public License", "lesser general public license"),
    ("mozilla", "subject to the terms of the Mozilla Public License", "mozilla public license"),
    ("public-domain", "dedicated to the public domain", "public domain"),
]
#: Words too common in any text to point to a template.
COMMON = {"a", "and", "any", "are", "by", "in", "is", "of", "or", "the", "this", "to", "under", "use", "with", "without"}
#: Rarest words of a template that are looked up.
ANCHORS = 3


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" ")))).cast("bigint")


def _cut_before(text: Column, phrases: list[str]) -> Column:
    """The text in parts, each but the first beginning with one of the phrases."""
    return F.split(text, f" (?=(?:{'|'.join(phrases)}) )")


def _postings() -> tuple[list[tuple], str]:
    rows = [(number, word, at) for number, (_, text, _) in enumerate(TEMPLATES)
            for at, word in enumerate(_words(text)) if word not in COMMON]
    return rows, "template int, word string, at int"


def licence_notices(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_base, first_word,
    last_word, base_labels, labels, score.

    n_base counts the places of PHRASES, first_word and last_word are the
    smallest and largest word number (from 0) at which one starts, or NULL.
    base_labels has their labels, labels also those of the templates found, each
    distinct, sorted and joined by commas.  score is the largest share of a
    template's looked-up words found in place, and 1 with any phrase.  An empty
    or NULL text has no words and no labels.
    """
    spark = docs.sparkSession
    rows, schema = _postings()
    vocabulary = sorted({word for _, word, _ in rows})
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate(F.coalesce("text", F.lit("")), capitals, capitals.lower())
    # Every word between single spaces, with one at either end.
    plain = F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    found = docs.select("doc_id", plain.alias("plain")).select(
        "doc_id", "plain", (_spaces(F.col("plain")) - 1).alias("n_words"),
        _cut_before(F.col("plain"), list(PHRASES)).alias("places"),
        F.transform(_cut_before(F.col("plain"), vocabulary), lambda part: F.struct(
            F.substring_index(part, " ", 1).alias("word"), _spaces(F.concat(part, F.lit(" "))).alias("words"),
        )).alias("parts"))
    has = lambda phrase: F.contains("plain", F.lit(f" {phrase} "))
    labels = F.array(*[F.when(has(p), F.lit(label)) for p, label in PHRASES.items()])
    keys = F.array(*[F.when(has(key), F.lit(n)) for n, (_, _, key) in enumerate(TEMPLATES)])
    some = F.size("places") > 1
    base = materialize(found.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words",
        (F.size("places") - 1).cast("bigint").alias("n_base"),
        F.when(some, _spaces(F.element_at("places", 1))).alias("first_word"),
        F.when(some, F.col("n_words") - _spaces(F.element_at("places", -1))).alias("last_word"),
        F.when(some, F.array_compact(labels)).otherwise(F.array()).alias("base_labels"),
        F.when(F.size("parts") > 1, F.array_compact(keys)).alias("keys"), "parts"), "licence-words")

    in_text = Window.partitionBy("row").orderBy("part")
    words = (base.where("size(keys) > 0").select("row", "keys", F.posexplode("parts").alias("part", "p"))
             .select("row", "keys", "part", "p.word",
                     (F.sum("p.words").over(in_text) - F.col("p.words")).alias("at"))
             .where("part > 0"))
    frequency = (base.where("size(parts) > 1").select(F.explode(F.array_distinct(
        F.transform(F.slice("parts", 2, 2**31 - 1), lambda p: p["word"]))).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("documents")))
    rarest = Window.partitionBy("template").orderBy(F.coalesce("documents", F.lit(0)), "word", "at")
    anchors = (spark.createDataFrame(rows, schema).join(frequency, "word", "left")
               .withColumn("rank", F.row_number().over(rarest)).where(f"rank <= {ANCHORS}")
               .withColumn("anchors", F.count(F.lit(1)).over(Window.partitionBy("template")))
               .select("template", "word", "anchors", F.col("at").alias("template_at")))
    names = F.array(*[F.lit(label) for label, _, _ in TEMPLATES])
    matched = (words.join(anchors, "word").where(F.array_contains("keys", F.col("template")))
               .groupBy("row", "template", "anchors", (F.col("at") - F.col("template_at")).alias("shift"))
               .agg(F.count(F.lit(1)).alias("in_place"))
               .where("in_place >= least(2, anchors)")
               .groupBy("row").agg(F.collect_set(F.get(names, F.col("template"))).alias("more"),
                                   F.max(F.col("in_place") / F.col("anchors")).alias("share")))
    every = F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>")))
    return base.drop("parts", "keys").join(matched, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
