"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The number of negative pivots in the LDL' factors of a shifted matrix is the
number of eigenvalues below the shift.  Such counts put every wanted eigenvalue
into an interval of its own.  Rayleigh quotient iteration then converges to it
cubically, and the result is taken only if it lies in that interval, so its
number in the order is certain.
"""

from __future__ import annotations

import numpy as np


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size:
            a[k + 1 :] -= np.outer(2 / size * v, v @ a[k + 1 :])
            a[:, k + 1 :] -= np.outer(a[:, k + 1 :] @ v, 2 / size * v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_below(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For every shift, how many eigenvalues of the tridiagonal matrix lie below it."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - shifts
    below = (pivot < 0).astype(np.int64)
    for d, b in zip(diagonal[1:], beside):
        pivot = d - shifts - b * b / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def _converge(matrix: np.ndarray, found: np.ndarray, shift: float, noise: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, at right angles to the vectors found before."""
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    value, eye = shift, np.eye(len(matrix))
    for step in range(12):
        for _ in range(2):
            vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step > 1:  # two steps with the given shift bring the vector near
            value = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - value * vector) <= noise:
                break
        try:
            vector = np.linalg.solve(matrix - value * eye, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + noise) * eye, vector)
    for _ in range(2):
        vector -= found.T @ (found @ vector)
    vector /= np.linalg.norm(vector)
    return float(vector @ matrix @ vector), vector


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues, falling, and their unit vectors as rows.

    Eigenvalues that rounding cannot tell apart share an interval; their vectors
    are at right angles to each other.
    """
    size = len(matrix)
    if not matrix.any():
        return np.zeros(min(most, size)), np.eye(size)[:most]
    diagonal, beside = tridiagonal(matrix)
    radius = np.abs(diagonal) + np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    noise = 4 * np.finfo(float).eps * max(radius.max(), np.finfo(float).tiny) * max(size, 8) ** 0.5
    number = size - 1 - np.arange(min(most, size))  # eigenvalues below the wanted one
    low = np.full(len(number), -radius.max() - 4 * noise)
    high = -low
    below_low, below_high = np.zeros(len(number), dtype=np.int64), np.full(len(number), size)

    def halve(which: np.ndarray) -> None:
        middle = (low[which] + high[which]) / 2
        below = count_below(diagonal, beside, middle)
        up = below <= number[which]
        low[which[up]], below_low[which[up]] = middle[up], below[up]
        high[which[~up]], below_high[which[~up]] = middle[~up], below[~up]

    while len(shared := np.flatnonzero((below_high - below_low > 1) & (high - low > noise))):
        halve(shared)
    values, vectors = np.zeros(len(number)), np.zeros((0, size))
    for k in range(len(number)):
        while True:
            value, vector = _converge(matrix, vectors, (low[k] + high[k]) / 2, noise)
            if low[k] - noise <= value <= high[k] + noise:
                break
            if high[k] - low[k] <= noise:
                value = (low[k] + high[k]) / 2
                break
            for _ in range(6):
                halve(np.array([k]))
        values[k], vectors = value, np.vstack([vectors, vector])
    return values, vectors
