"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal, the dqds algorithm finds
its singular values to high relative accuracy, and a twisted factorisation for
each value gives its vector without solving for the others.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Neighbouring squared singular values closer than this, relative to their size,
#: get their vectors together.
CLOSE = 1e-7


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, upper diagonal, V) with matrix = U B V^T for some orthogonal U."""
    a, n = matrix.astype(float).copy(), matrix.shape[1]
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection maps x onto the first axis."""
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(w)
        return w / length if length else w

    for k in range(n):
        w = reflector(a[k:, k])
        a[k:] -= 2 * np.outer(w, w @ a[k:])
        if k < n - 2:
            w = reflector(a[k, k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds transform; None if the shift exceeds the smallest eigenvalue."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        if not new_q[i] > 0 or d < 0:
            return None
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def _below_smallest(q: np.ndarray, e: np.ndarray) -> float:
    """Laguerre's lower bound of the smallest eigenvalue.

    It takes the traces of the inverse and of its square, which follow from
    differentiating a transform by its shift; all terms have the same sign.
    """
    n, d, first, second, trace, square = len(q), q[0], 1.0, 0.0, 0.0, 0.0
    for i in range(n):
        total = d + (e[i] if i < n - 1 else 0.0)
        trace += first / total
        square += (first / total) ** 2 + second / total
        if i < n - 1:
            slope = q[i + 1] * e[i] / total**2
            second = slope * (second + 2 * first**2 / total)
            first = slope * first + 1
            d = d * q[i + 1] / total
    return n / (trace + np.sqrt(max(0.0, (n - 1) * (n * square - trace**2))))


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """By dqds, the largest first."""
    q, e = diagonal**2, upper**2
    scale = max(q.max(initial=0), e.max(initial=0))
    if not scale:
        return np.zeros(len(q))
    q, e, moved, found = np.maximum(q / scale, 1e-60), e / scale, 0.0, []
    while len(q):
        if len(q) == 1 or e[-1] <= EPS / 8 * (moved + q[-1]):
            found.append(moved + q[-1])
            q, e = q[:-1], e[:-1]
            continue
        shift = _below_smallest(q, e) * (1 - 64 * EPS)
        while (new := _step(q, e, shift)) is None:
            shift = shift / 2 if shift > 1e-70 else 0.0
        q, e = np.maximum(new[0], 1e-60), new[1]
        moved += shift
    return np.sort(found)[::-1] * scale


def _twisted_vector(d: np.ndarray, lower: np.ndarray, value: float) -> np.ndarray:
    """The eigenvector of L diag(d) L^T for ``value``, by a factorisation from both
    ends that meets where the remainder is smallest."""
    n, tiny = len(d), EPS**4 * (d.max() + value)
    down, up, s, p = np.zeros(n - 1), np.zeros(n - 1), np.empty(n), np.empty(n)
    safe = lambda x: x if abs(x) > tiny else tiny
    s[0] = -value
    for i in range(n - 1):
        down[i] = d[i] * lower[i] / safe(s[i] + d[i])
        s[i + 1] = down[i] * lower[i] * s[i] - value
    p[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        ratio = d[i] / safe(d[i] * lower[i] ** 2 + p[i + 1])
        up[i] = lower[i] * ratio
        p[i] = p[i + 1] * ratio - value
    z, k = np.zeros(n), int(np.argmin(np.abs(s + p + value)))
    z[k] = 1
    for i in range(k - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(k, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values and their right singular
    vectors, one per column.  Values that are zero to working precision are left
    out, and equal ones get some orthonormal basis of their space."""
    diagonal, upper, v = bidiagonal(matrix)
    values = squared_singular_values(diagonal, upper)
    values = values[values > (len(values) * EPS) ** 2 * values.max(initial=0)][:count + 1]
    diagonal = np.where(diagonal == 0, EPS**2 * np.abs(diagonal).max(initial=0), diagonal)
    d, lower = diagonal**2, upper / diagonal[:-1]
    vectors = np.empty((len(d), len(values)))
    full = np.diag(diagonal) + np.diag(upper, 1)
    full = full.T @ full
    start = 0
    while start < len(values):
        end = start + 1
        while end < len(values) and values[end - 1] - values[end] < CLOSE * values[end - 1]:
            end += 1
        if end == start + 1:
            vectors[:, start] = _twisted_vector(d, lower, values[start])
        else:  # inverse iteration on the whole group
            near = full - values[start] * (1 + CLOSE / 1e3) * np.eye(len(d))
            block = np.random.default_rng(0).normal(size=(len(d), end - start))
            for _ in range(4):
                block = np.linalg.qr(np.linalg.solve(near, block))[0]
            vectors[:, start:end] = block
        start = end
    return values[:count], (v @ vectors)[:, :count]
