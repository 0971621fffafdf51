"""Singular values and right singular vectors of a small square matrix.

The matrix is brought to bidiagonal form by Householder reflections. The
differential qd algorithm with shifts (dqds; Fernando and Parlett, 1994) finds
the singular values to high relative accuracy, small ones included. Vectors come
from twisted factorisations (Dhillon and Parlett, 2004): two factorisations from
both ends meet where the vector is large. Vectors of values that lie close
together are made orthogonal, each started anew in the rest of their space.
"""

from __future__ import annotations

import numpy as np

from tenantkit.functions.shipping import ship_by_value

ship_by_value(__name__)

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny
_CLOSE = 1e-3  # relative gap below which vectors are made orthogonal to each other


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection sends ``x`` to its first axis; zero when it is there already."""
    v = x.copy()
    if np.abs(x[1:]).max(initial=0) > 0:
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        return v / np.linalg.norm(v)
    return np.zeros_like(x)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, v) with matrix = u b v' for some orthogonal u; b is upper bidiagonal."""
    a, n = matrix.astype(float).copy(), len(matrix)
    v = np.eye(n)
    for k in range(n):
        h = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(h, h @ a[k:, k:])
        if k < n - 2:
            h = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ h, h)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ h, h)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One dqds transform of the squares q and e; also returns the differences d, which say if the shift was right."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d[0] = q[0] - shift
    for k in range(len(e)):
        new_q[k] = d[k] + e[k]
        ratio = q[k + 1] / new_q[k] if new_q[k] else np.inf
        new_e[k] = e[k] * ratio if e[k] else 0.0
        d[k + 1] = d[k] * ratio - shift if d[k] else -shift
    new_q[-1] = d[-1]
    return new_q, new_e, d


def singular_squares(diagonal: np.ndarray, superdiagonal: np.ndarray) -> np.ndarray:
    """The squares of the singular values of a bidiagonal matrix, largest first."""
    found = []
    blocks = [(diagonal.astype(float) ** 2, superdiagonal.astype(float) ** 2, 0.0)]
    while blocks:
        q, e, total = blocks.pop()
        guess, tries = 0.0, 0
        while len(q) > 1:
            small = np.flatnonzero(e <= _EPS**2 * (total + np.minimum(q[:-1], q[1:])))
            if len(small):  # the block falls apart
                at = small[-1]
                blocks.append((q[: at + 1], e[:at], total))
                q, e, guess = q[at + 1 :], e[at + 1 :], 0.0
                continue
            new_q, new_e, d = _step(q, e, guess)
            if guess and not (np.isfinite(d).all() and (d >= 0).all()):  # the shift was above the smallest value
                tries += 1
                guess = 0.0 if tries > 3 else guess / 4
                continue
            q, e, total, tries = new_q, new_e, total + guess, 0
            # The smallest square is at least the smallest of these (Gershgorin) and at most the smallest d.
            beside = np.append(0, np.sqrt(q[:-1] * e)) + np.append(np.sqrt(q[:-1] * e), 0)
            lower = (q + np.append(0, e) - beside).min()
            last = q[-1] * (1 - np.sqrt(min(1.0, e[-1] / q[-2]))) ** 2 if q[-2] > 0 else 0.0
            guess = max(0.0, lower, min(last, 0.98 * d.min()) if e[-1] < 0.05 * q[-2] else 0.25 * d.min() / len(q))
        found.extend(total + q)
    return np.sort(np.maximum(found, 0))[::-1]


def _twisted_vector(q: np.ndarray, e: np.ndarray, square: float, start: np.ndarray | None) -> np.ndarray:
    """A unit vector for an eigenvalue of the tridiagonal matrix with diagonal ``q`` and off-diagonal ``e``.

    The factorisations from the top and from the bottom meet at the twist, where
    their remainder is smallest. With ``start``, solves for that right-hand side.
    """
    n, floor = len(q), _EPS * max(np.abs(q).max(), np.abs(e).max(initial=0), _TINY / _EPS**2)
    guard = lambda x: x if abs(x) > floor * _EPS else floor * _EPS
    top, bottom = np.empty(n), np.empty(n)
    top[0], bottom[-1] = guard(q[0] - square), guard(q[-1] - square)
    for k in range(1, n):
        top[k] = guard(q[k] - square - e[k - 1] ** 2 / top[k - 1])
        j = n - 1 - k
        bottom[j] = guard(q[j] - square - e[j] ** 2 / bottom[j + 1])
    remainder = top + bottom - (q - square)
    twist = int(np.argmin(np.abs(remainder)))
    if start is None:
        x = np.zeros(n)
        x[twist] = 1.0
    else:
        right = start.copy()
        for k in range(1, twist + 1):
            right[k] -= right[k - 1] * e[k - 1] / top[k - 1]
        for k in range(n - 2, twist - 1, -1):
            right[k] -= right[k + 1] * e[k] / bottom[k + 1]
        x = right / np.where(np.arange(n) < twist, top, bottom)
        x[twist] = right[twist] / guard(remainder[twist])
    for k in range(twist - 1, -1, -1):
        x[k] -= e[k] * x[k + 1] / top[k]
    for k in range(twist + 1, n):
        x[k] -= e[k - 1] * x[k - 1] / bottom[k]
    x /= np.abs(x).max()
    return x / np.linalg.norm(x)


def right_singular_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(squares, vectors): all squared singular values, largest first, and a column for each of the first ``count``."""
    n = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1.0
    diagonal, above, v = bidiagonalise(matrix / scale)
    squares = singular_squares(diagonal, above)
    # b'b is tridiagonal, and splits where a row of it is zero beside the diagonal.
    q, e = diagonal**2 + np.append(0, above**2), diagonal[:-1] * above
    random, vectors = np.random.default_rng(0), np.empty((n, min(count, n)))
    for k in range(vectors.shape[1]):
        near = [j for j in range(k) if squares[j] - squares[k] <= _CLOSE * squares[0]]
        x = _twisted_vector(q, e, squares[k], None)
        for _ in range(3 if near else 2):
            x = _twisted_vector(q, e, squares[k], x)
            for _ in range(2):
                x -= vectors[:, near] @ (vectors[:, near].T @ x)
            if np.linalg.norm(x) < 1e-4:  # the same vector again: go on from elsewhere
                x = random.normal(size=n)
                x -= vectors[:, near] @ (vectors[:, near].T @ x)
            x /= np.linalg.norm(x)
        vectors[:, k] = x
    return squares * scale**2, v @ vectors
