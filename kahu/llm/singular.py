"""Singular values and right singular vectors of a small triangular matrix.

Householder reflections make the matrix bidiagonal. The squares of its singular values come
from the quotient-difference algorithm with shifts, in its differential form (dqds), which
never subtracts and so keeps small values accurate. Each vector comes from a twisted
factorization: the matrix less the squared value is factored from both ends, and the two meet
where the remainder is smallest.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Vectors whose values differ by less than this share need to be made orthogonal.
CLOSE = 1e-3


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, upper diagonal, w) with r = u b w' for an orthogonal w; u isn't kept."""
    b, n = np.array(r, float), len(r)
    w = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        size = np.linalg.norm(x)
        if size == 0:
            return None
        v = x.copy()
        v[0] += np.copysign(size, x[0])
        return v / np.linalg.norm(v)

    for k in range(n):
        v = reflector(b[k:, k])
        if v is not None:
            b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k + 1 < n:
            v = reflector(b[k, k + 1 :])
            if v is not None:
                b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
                w[:, k + 1 :] -= 2 * np.outer(w[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), w


def sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds step: the shifted quotients and differences, and the values of d on the way."""
    d, ds, new_q, new_e = q[0] - shift, [], [], []
    for i in range(len(e)):
        ds.append(d)
        total = d + e[i]
        ratio = q[i + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift if e[i] else q[i + 1] - shift
    return [*new_q, d], new_e, [*ds, d]


def squared_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """The squared singular values, falling, from the squares of a bidiagonal matrix's entries."""
    found, open_blocks = [], [(q.tolist(), e.tolist(), 0.0)]
    while open_blocks:
        q, e, moved = open_blocks.pop()
        while True:
            if len(q) == 1:
                found.append(moved + q[0])
                break
            cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS * EPS * (moved + min(q[i], q[i + 1]))), None)
            if cut is not None:
                open_blocks += [(q[: cut + 1], e[:cut], moved), (q[cut + 1 :], e[cut + 1 :], moved)]
                break
            q, e, d = sweep(q, e, 0.0)
            if min(d) <= 0:
                continue
            # The inverse's trace bounds the smallest value from below: a shift that is always safe.
            shift = (1 - 64 * len(q) * EPS) / sum(1 / x for x in d)
            while shift > EPS * (moved + shift) / 4:
                shifted, rest, d = sweep(q, e, shift)
                if min(d) >= 0:
                    q, e, moved = shifted, rest, moved + shift
                    break
                shift /= 2
            else:
                # What is left of the smallest value is below rounding.
                q, e, _ = sweep(q, e, 0.0)
                if e[-1] <= EPS * (moved + q[-1]):
                    e[-1] = 0.0
    return np.sort(found)[::-1]


class Twisted:
    """Factorizations of b'b less a value, for a bidiagonal b, from the top and from the bottom."""

    def __init__(self, a: np.ndarray, b: np.ndarray, value: float):
        q, e, g, n = a * a, b * b, a[:-1] * b, len(a)
        tiny = EPS * EPS * (q.max() + value) or 1.0
        s, p = np.empty(n), np.empty(n)
        self.down, self.up = np.empty(n - 1), np.empty(n - 1)
        s[0], p[-1] = -value, q[-1] - value
        for i in range(n - 1):
            pivot = s[i] + q[i] or tiny
            self.down[i], s[i + 1] = g[i] / pivot, e[i] / pivot * s[i] - value
        for i in reversed(range(n - 1)):
            pivot = e[i] + p[i + 1] or tiny
            self.up[i], p[i] = g[i] / pivot, p[i + 1] * (q[i] / pivot) - value
        self.remainders = np.abs(s + p + value)

    def vector(self, twist: int) -> np.ndarray:
        """The unit vector that solves all rows but one."""
        z = np.zeros(len(self.remainders))
        z[twist] = 1
        for i in reversed(range(twist)):
            z[i] = -self.down[i] * z[i + 1]
        for i in range(twist, len(z) - 1):
            z[i + 1] = -self.up[i] * z[i]
        return z / np.linalg.norm(z)


def right_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A row of each squared value's vector. Those of equal or close values are made orthogonal."""
    rows: list[np.ndarray] = []
    for k, value in enumerate(values):
        near = [rows[i] for i in range(k) if values[i] - value <= CLOSE * values[i]]
        factors = Twisted(a, b, value)
        # With close values, another twist gives another vector of the same space.
        for twist in np.argsort(factors.remainders, kind="stable"):
            z = factors.vector(int(twist))
            for _ in range(2):
                for other in near:
                    z = z - (z @ other) * other
            size = np.linalg.norm(z)
            if size > 0.1 or not near:
                break
        rows.append(z / size)
    return np.array(rows)


def singular_vectors(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` squared singular values, and their right vectors as rows."""
    scale = np.abs(r).max()
    if not scale:
        return np.zeros(0), np.zeros((0, len(r)))
    a, b, w = bidiagonal(r / scale)
    # Entries below rounding split the matrix; left in, they would couple equal values.
    b[np.abs(b) <= EPS * (np.abs(a[:-1]) + np.abs(a[1:]))] = 0
    values = squared_values(a * a, b * b)
    rank = int((values > (len(r) * EPS) ** 2 * values[0]).sum())
    largest = values[: min(count, rank)]
    return largest * scale * scale, right_vectors(a, b, largest) @ w.T
