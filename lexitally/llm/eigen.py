"""Leading eigenvectors of a symmetric matrix that fits in memory.

The matrix is made tridiagonal by Householder reflections. Counting sign changes of its Sturm sequence
tells how many eigenvalues lie above a number, so bisection finds the leading ones. Inverse iteration gives
their vectors; vectors of close eigenvalues are made orthogonal to each other, which iteration alone leaves
undecided.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues nearer than this share of the matrix's norm belong to one cluster.
CLUSTER = 1e-3


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections; reflection k leaves the first k + 1 rows."""
    a, n = np.array(matrix, float), len(matrix)
    mirrors = []
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        scale = np.abs(v).max()
        if scale > 0:
            v /= scale  # keeps tiny numbers from vanishing when squared
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            v /= np.linalg.norm(v)
            rest = a[k + 1 :, k + 1 :]
            p = rest @ v
            w = 2 * (p - (v @ p) * v)
            rest -= np.outer(v, w) + np.outer(w, v)
            a[k + 1 :, k] -= 2 * (v @ a[k + 1 :, k]) * v
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each number."""
    squares = np.append(0.0, off**2)
    least = max(squares.max(), 1.0) * np.finfo(float).tiny
    pivot, below = np.ones(len(at)), np.zeros(len(at), int)
    for d, s in zip(diagonal, squares):
        pivot = d - at - s / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, largest first, each by bisection down to neighbouring numbers."""
    reach = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    margin = 2 * EPS * max(abs(low[0]), abs(high[0])) + np.finfo(float).tiny
    low, high = low - margin, high + margin
    rank = len(diagonal) - np.arange(count)  # the largest has all others and itself below any greater number
    while True:
        middle = (low + high) / 2
        moving = (middle > low) & (middle < high)
        if not moving.any():
            return middle
        above = count_below(diagonal, off, middle) >= rank
        high = np.where(moving & above, middle, high)
        low = np.where(moving & ~above, middle, low)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solves ``(T - shift) x = right`` by elimination with row exchanges; a pivot of zero becomes ``least``."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # each row of the triangle has its pivot and two entries after it
    x = right.copy()
    now = np.array([diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0])
    for k in range(n - 1):
        below = np.array([off[k], diagonal[k + 1] - shift, off[k + 1] if k + 2 < n else 0.0])
        if abs(below[0]) > abs(now[0]):
            now, below = below, now
            x[k], x[k + 1] = x[k + 1], x[k]
        if abs(now[0]) < least:
            now[0] = least
        factor = below[0] / now[0]
        x[k + 1] -= factor * x[k]
        rows[k] = now
        now = np.append((below - factor * now)[1:], 0.0)
    rows[-1] = now
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    for k in range(n - 1, -1, -1):
        after = rows[k, 1 : 1 + min(2, n - 1 - k)] @ x[k + 1 : k + 3]
        x[k] = (x[k] - after) / rows[k, 0]
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, largest first, and their unit vectors as columns."""
    n = len(matrix)
    diagonal, off, mirrors = tridiagonalise(matrix)
    values = leading_values(diagonal, off, count)
    norm = max(np.abs(diagonal).max() + 2 * np.abs(np.append(off, 0)).max(), np.finfo(float).tiny)
    vectors, rng, cluster = np.zeros((n, count)), np.random.default_rng(seed), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * norm:
            cluster = k
        near = vectors[:, cluster:k]
        x = rng.normal(size=n)
        for _ in range(5):
            x = _solve(diagonal, off, value, x / np.linalg.norm(x), EPS * norm)
            x /= np.abs(x).max()
            for _ in range(2):  # once more removes what rounding left
                x -= near @ (near.T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    for k in range(n - 3, -1, -1):
        v = mirrors[k]
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    return values, vectors
