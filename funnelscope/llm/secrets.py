"""Credentials in texts, found through a trigram index.

Each rule's expression gives a Boolean query over the trigrams that a match
must contain.  Every batch of texts gets an inverted index of those trigrams;
its postings are intersected for each rule, and the expression runs only over
the texts left.  A rule without such trigrams scans every text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .trigrams import TrigramIndex, candidates, trigram_query


class Rule(NamedTuple):
    """A kind of secret; matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=8, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("code_host", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

SPANS = "array<struct<kind string, start long, end long>>"


class Scanner:
    """Finds the matches of all rules in lists of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self._rules = [(r, re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)),
                        trigram_query(r.pattern)) for r in rules]
        self._index = TrigramIndex({t for _, _, query in self._rules for need in query for t in need})

    def __call__(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) by start, then in the order of the rules."""
        found: list[list] = [[] for _ in texts]
        postings = self._index.postings(texts)
        for order, (rule, pattern, query) in enumerate(self._rules):
            for i in candidates(query, postings, len(texts)):
                found[i] += [(m.start(), order, m.end(), rule.kind) for m in pattern.finditer(texts[i])
                             if len(m[rule.group]) >= rule.least]
        return [[(kind, start, end) for start, _, end, kind in sorted(spans)] for spans in found]


def _scanned(texts: pd.Series, scan: Scanner, size: int = 1_000_000):
    """Every text with its spans, scanned in batches of about ``size`` characters."""
    batch, chars = [], 0
    for text in texts:
        batch.append(text or "")
        chars += len(batch[-1])
        if chars >= size:
            yield from zip(batch, scan(batch))
            batch, chars = [], 0
    if batch:
        yield from zip(batch, scan(batch))


def secret_spans(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets in a text column: kind, start and end in code points, end
    exclusive, by start and then in the order of the rules.  Matches of one
    rule never overlap, those of two may.  NULL and empty texts have none."""
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in found]
                          for _, found in _scanned(texts, Scanner(rules))], dtype=object)

    return F.pandas_udf(spans, SPANS)(text)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in the texts replaced by its kind in brackets.

    Overlapping secrets become one, named after the first.  n_chars follows
    the text where ``docs`` has that column; NULL texts stay NULL.
    """
    def redact(texts: pd.Series) -> pd.Series:
        clean = []
        for text, spans in _scanned(texts, Scanner(rules)):
            parts, at = [], 0
            for kind, start, end in spans:
                if start >= at:
                    parts += [text[at:start], f"[{kind}]"]
                at = max(at, end)
            clean.append("".join([*parts, text[at:]]))
        return pd.Series(clean, dtype=object).where(texts.notna().to_numpy(), None)

    clean = docs.withColumn("text", F.pandas_udf(redact, "string")("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean
