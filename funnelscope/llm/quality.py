"""Quality rules with verdicts by host, in DataFrame functions only.

Every document gets its counts and rule failures.  The share of failing
documents of each host is shrunk towards that of all hosts with a beta prior
fitted to the hosts' rates, so a host with few documents is not condemned by
chance.  Documents of a host whose shrunk rate is too high are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: ASCII white space and the marks counted as symbols.
SPACE, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
#: A host is rejected from this shrunk share of failing documents on.
HOST_FAILS = 0.8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of COUNTS; a NULL text counts as empty.

    n_repeat_words counts the words in three-word windows that occur twice or
    more in the text.  Windows are compared by a 64-bit hash.
    """
    own = docs.columns
    content = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumns({
        "__words": F.split(F.trim(F.regexp_replace(content, r"[\x20\x09-\x0D]+", " ")), " "),
        "__lines": F.filter(F.split(content, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != ""),
        "word_chars": F.length(F.translate(content, SPACE, "")).cast("bigint"),
        "n_symbols": (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("bigint"),
    })
    docs = docs.withColumns({
        "n_words": F.when(F.col("word_chars") == 0, 0).otherwise(F.size("__words")).cast("bigint"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
        # Hash and position of every window, sorted: equal windows are neighbours.
        "__windows": F.expr("""
            IF(size(__words) < 3, array(), array_sort(transform(slice(__words, 1, size(__words) - 2),
               (word, i) -> struct(xxhash64(word, __words[i + 1], __words[i + 2]) AS hash, i AS at))))"""
                            ).cast("array<struct<hash:bigint,at:int>>"),
    })
    docs = docs.withColumn("__starts", F.expr("""
        array_sort(transform(filter(__windows, (w, i) ->
            coalesce(w.hash = get(__windows, i - 1).hash, false)
            OR coalesce(w.hash = get(__windows, i + 1).hash, false)), w -> w.at))"""))
    docs = docs.withColumn("n_repeat_words", F.expr("""
        aggregate(transform(__starts, (at, i) -> least(3, coalesce(get(__starts, i + 1) - at, 3))),
                  0L, (total, words) -> total + words)"""))
    return docs.select(*[F.col(f"`{c}`") for c in own], *COUNTS)


def host_verdicts(checked: DataFrame, most: float = HOST_FAILS) -> DataFrame:
    """(host, documents, failed, fail_rate, rejected) from rows of (host, failed).

    fail_rate is the mean of the host's beta posterior.  The prior has the
    mean and variance of the hosts' own rates.  Rows without host are left out.
    """
    hosts = checked.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("failed").alias("failed"))
    rate = F.col("failed") / F.col("documents")
    mean, variance = hosts.agg(F.avg(rate), F.var_samp(rate)).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    # Equal rates, or a single host, mean a strong prior; spread-out rates a weak one.
    weight = min(max(mean * (1 - mean) / max(variance or 0.0, 1e-9) - 1, 1.0), 1e6)
    shrunk = (F.col("failed") + weight * mean) / (F.col("documents") + weight)
    return hosts.withColumn("fail_rate", shrunk).withColumn("rejected", F.col("fail_rate") >= most)


def quality_verdicts(docs: DataFrame, *, host: str = "source", most: float = HOST_FAILS) -> DataFrame:
    """(doc_id, the counts, base_failed, kept), one row per row of ``docs``.

    base_failed: fewer than 50 words, or more than half of them in repeated
    windows.  A host is judged by these and by the share of symbols and of
    repeated lines.  kept is false for documents that failed themselves and
    for all of a rejected host; a document without host has no host verdict.
    """
    counted = with_counts(docs.select("doc_id", F.col(host).alias("host"), "text")).drop("text")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    failed = base | (5 * F.col("n_symbols") > F.col("n_words")) | (5 * F.col("n_dup_lines") > F.col("n_words"))
    checked = materialize(counted.withColumns({"base_failed": base, "failed": failed}), "quality")
    rejected = host_verdicts(checked, most).where("rejected").select("host", "rejected")
    return checked.join(rejected, "host", "left").select(
        "doc_id", *COUNTS, "base_failed",
        (~F.col("base_failed") & F.col("rejected").isNull()).alias("kept"))


def keep_good_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` without the documents that the rules reject.

    Rows that repeat a doc_id stay or go together; rows without one stay.
    """
    rejected = quality_verdicts(docs, **settings).where("NOT kept").select("doc_id").distinct()
    return docs.join(rejected.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
