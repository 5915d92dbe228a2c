"""Singular values and right singular vectors of a small square matrix, by way of a bidiagonal one."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal, the upper diagonal and ``right`` with ``matrix = left @ B @ right.T``.

    Householder reflections clear a column below the diagonal, then a row right of its neighbour, in turn.
    """
    b, size = np.array(matrix, dtype=float), len(matrix)
    right = np.eye(size)
    for k in range(size):
        v = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k < size - 2:
            v = _reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection turns ``x`` onto its first axis (zero if ``x`` is)."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference step: the new ``q`` and ``e``, and the values between them."""
    new_q, new_e, d = [], [], q[0] - shift
    between = [d]
    for below, side in zip(q[1:], e):
        total = d + side
        ratio = below / total if total else 0.0
        new_q.append(total)
        new_e.append(side * ratio)
        d = d * ratio - shift if total else below - shift
        between.append(d)
    return [*new_q, d], new_e, between


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, each to high relative accuracy.

    Steps are shifted by a lower bound of the smallest square left: the inverse of the sum of 1/d over
    a step without shift. So nothing turns negative and no digits cancel. Zeros on the diagonal count
    as numbers too small to matter.
    """
    top = max(np.max(diagonal**2, initial=0), np.max(upper**2, initial=0))
    if not top:
        return np.zeros(len(diagonal))
    q, e = np.maximum(diagonal**2, top * EPS**2).tolist(), (upper**2).tolist()
    found, shifted = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS * EPS * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e = e[:-1]
            continue
        plain = _dqds(q, e, 0.0)
        bound = (1 - 1e-12) / sum(1 / d for d in plain[2]) if min(plain[2]) > 0 else 0.0
        step = _dqds(q, e, bound) if bound > EPS * shifted else plain
        if min(step[2]) < 0:
            step, bound = plain, 0.0
        shifted += bound if step is not plain else 0.0
        q, e = step[0], step[1]
    return np.sort(found)[::-1]


@np.errstate(all="ignore")
def _twisted_vector(diagonal: np.ndarray, upper: np.ndarray, square: float) -> np.ndarray:
    """Unit eigenvector of ``B.T @ B`` for the eigenvalue ``square``.

    Factors the shifted matrix from both ends and joins the factors where they fit best, so that the
    vector follows from products alone. It isn't finite if pivots vanish on the way.
    """
    size, tiny = len(diagonal), np.finfo(float).tiny
    pivots, sides = diagonal**2, upper / diagonal[:-1]
    down, up = np.empty(size), np.empty(size)
    from_top, from_bottom = np.empty(size - 1), np.empty(size - 1)
    down[0], up[-1] = -square, pivots[-1] - square
    for i in range(size - 1):
        from_top[i] = pivots[i] * sides[i] / (down[i] + pivots[i] or tiny)
        down[i + 1] = from_top[i] * sides[i] * down[i] - square
    for i in range(size - 2, -1, -1):
        ratio = pivots[i] / (pivots[i] * sides[i] ** 2 + up[i + 1] or tiny)
        from_bottom[i] = sides[i] * ratio
        up[i] = up[i + 1] * ratio - square
    twist = int(np.argmin(np.abs(down + up + square)))
    z = np.zeros(size)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -from_top[i] * z[i + 1]
    for i in range(twist, size - 1):
        z[i + 1] = -from_bottom[i] * z[i]
    return z / np.linalg.norm(z)


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the ``count`` largest singular values of a square matrix, and its right singular
    vectors for them as columns. Those that are zero but for rounding are left out.

    Vectors of values that almost agree are made orthogonal by a few steps of inverse iteration.
    """
    diagonal, upper, right = bidiagonalise(matrix)
    squares = squared_singular_values(diagonal, upper)
    squares = squares[: min(count, int(np.sum(squares > ((16 + len(squares)) * EPS) ** 2 * squares[:1].sum())))]
    scale = np.sqrt(squares[:1].sum())
    diagonal = np.where(np.abs(diagonal) > EPS * scale, diagonal, EPS * scale)
    vectors = np.zeros((len(diagonal), len(squares)))
    tridiagonal = None
    for k, square in enumerate(squares):
        vector, before = _twisted_vector(diagonal, upper, square), vectors[:, :k]
        if k and np.abs(before.T @ vector).max() > 1e-12 or not np.isfinite(vector).all():
            if tridiagonal is None:
                b = np.diag(diagonal) + np.diag(upper, 1)
                tridiagonal = b.T @ b
            vector = np.random.default_rng(k).normal(size=len(diagonal)) if not np.isfinite(vector).all() or np.abs(before.T @ vector).max() > 0.5 else vector
            for _ in range(4):
                vector = np.linalg.solve(tridiagonal - square * (1 + 4 * EPS * (k + 1)) * np.eye(len(diagonal)), vector)
                vector /= np.linalg.norm(vector)
                vector -= before @ (before.T @ vector)
                vector /= np.linalg.norm(vector)
        vectors[:, k] = vector
    return squares, right @ vectors
