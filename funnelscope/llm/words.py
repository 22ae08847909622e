"""Words of many texts as arrays: where each word lies and a hash of it.

Words are runs of characters other than ASCII white space, with A-Z read as
a-z.  Hashes are 64 bits wide; two different words or word sequences of one
corpus are taken to be equal with a chance below one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for every start and end."""
    global _powers
    if _powers.shape[1] <= len(values):
        size = 2 * len(values) + 1
        _powers = np.array([np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, by)]))
                            for by in (_STEP, _BACK)])
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values.astype(np.uint64) + _STEP) * _powers[0, :len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts]
               + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """The words of one text: code point offsets and hashes."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def sequences(self, length: int) -> np.ndarray:
        """Hashes of every ``length`` consecutive words; of the whole text if
        it has fewer words, of nothing if it has none."""
        count = len(self.hashes)
        first = np.arange(min(count, max(1, count - length + 1)))
        return run_hashes(self.hashes, first, np.minimum(first + length, count))


def words_of(texts: list[str | None], batch_chars: int = 500_000) -> Iterator[Words]:
    """The words of every text in turn; a NULL text has none."""
    batch: list[str] = []
    size = 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1]) + 1
        if size >= batch_chars:
            yield from _split(batch)
            batch, size = [], 0
    if batch:
        yield from _split(batch)


def _split(texts: list[str]) -> Iterator[Words]:
    points = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (points == 32) | ((points >= 9) & (points <= 13))
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    lower = points + 32 * ((points >= 65) & (points <= 90))
    hashes = run_hashes(lower, starts, ends)
    origin = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    cuts = np.searchsorted(starts, origin)
    for base, a, b in zip(origin, cuts, cuts[1:]):
        yield Words(starts[a:b] - base, ends[a:b] - base, hashes[a:b])
