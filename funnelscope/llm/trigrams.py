"""Trigrams that any match of a regular expression must contain, and an index
that finds the texts with them."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np

#: Alternatives, each a set of trigrams that must all occur.
Query = frozenset
ANYTHING: Query = frozenset([frozenset()])
_MOST = 64


def _any_of(queries: list[Query]) -> Query:
    found = frozenset().union(*queries)
    return ANYTHING if frozenset() in found or len(found) > _MOST else found


def _all_of(a: Query, b: Query) -> Query:
    if len(a) * len(b) > _MOST:
        return min(a, b, key=len)
    return frozenset(x | y for x, y in product(a, b))


def _containing(strings: set[str]) -> Query:
    return _any_of([frozenset([frozenset(s[i:i + 3] for i in range(len(s) - 2))]) for s in strings])


def _required(items) -> tuple[set[str] | None, Query]:
    """The few strings that ``items`` can match, if so, and the query otherwise."""
    whole, run, query = True, {""}, ANYTHING
    for kind, value in items:
        exact, inner = None, ANYTHING
        if kind is op.LITERAL:
            exact = {chr(value).lower()}
        elif kind is op.IN and len(value) <= 4 and all(k is op.LITERAL for k, _ in value):
            exact = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            exact, inner = _required(value[-1])
        elif kind is op.BRANCH:
            parts = [_required(part) for part in value[1]]
            if all(e is not None for e, _ in parts):
                exact = set().union(*(e for e, _ in parts))
            inner = _any_of([_containing(e) if e is not None else q for e, q in parts])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, part = value
            strings, part_query = _required(part)
            if strings is not None and most == 1:
                exact = strings | ({""} if least == 0 else set())
            elif strings is not None and least == most and len(strings) == 1:
                exact = {next(iter(strings)) * least}
            elif least:
                inner = _containing(strings) if strings is not None else part_query
        elif kind is op.AT:
            exact = {""}
        if exact is not None and len(exact) * len(run) <= _MOST:
            run = {a + b for a, b in product(run, exact)}
            continue
        if exact is not None:
            inner = _containing(exact)
        query = _all_of(_all_of(query, _containing(run)), inner)
        whole, run = False, {""}
    return (run, ANYTHING) if whole else (None, _all_of(query, _containing(run)))


def trigram_query(pattern: str) -> Query:
    """The query for an expression over ASCII letters; ``ANYTHING`` if a match
    need not contain any certain trigram.  Letter case does not matter."""
    strings, query = _required(parser.parse(pattern))
    return _containing(strings) if strings is not None else query


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class TrigramIndex:
    """Which texts hold which of the given trigrams, in any letter case."""

    def __init__(self, trigrams: set[str]):
        codes = sorted((int.from_bytes(t.encode("latin-1"), "little"), t) for t in trigrams)
        self._names = [t for _, t in codes]
        self._number = np.zeros(1 << 24, np.uint16)
        self._number[[c for c, _ in codes]] = np.arange(1, len(codes) + 1)

    def postings(self, texts: list[str]) -> dict[str, set[int]]:
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"\0\0".join([*encoded, b""]).translate(_LOWER), np.uint8).astype(np.uint32)
        numbers = self._number[data[:-2] | data[1:-1] << 8 | data[2:] << 16]
        at = np.flatnonzero(numbers)
        ends = np.cumsum([len(e) + 2 for e in encoded])
        found: dict[str, set[int]] = defaultdict(set)
        pairs = np.unique(numbers[at].astype(np.int64) * len(texts) + np.searchsorted(ends, at, "right"))
        for number, text in zip(*divmod(pairs, len(texts))):
            found[self._names[number - 1]].add(int(text))
        return found


def candidates(query: Query, postings: dict[str, set[int]], count: int) -> set[int]:
    """The texts, numbered from 0, that may match."""
    every = set(range(count)) if frozenset() in query else set()
    return every.union(*(set.intersection(*(postings.get(t, set()) for t in need))
                         for need in query if need))
