"""Leading eigenvectors of a symmetric matrix by contour integration.

The resolvent, integrated around an interval of the real axis, projects onto the eigenvectors whose
eigenvalues lie inside. The integral is a short sum over complex shifted solves. A Rayleigh-Ritz step
inside the projected space gives the eigenpairs, and the signs of the pivots of a shifted factorisation
(its inertia) tell how many there must be, so that none is missed.
"""

from __future__ import annotations

import numpy as np

#: Points of the quadrature on the upper half of the contour; the lower half mirrors it.
_POINTS = 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``shift``: its positive pivots after the shift.

    Pivots are single entries or blocks of two, whichever is larger, so the elimination stays stable.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        i = j = int(diagonal.argmax())
        apart = np.abs(rest - np.diag(np.diag(rest)))
        if diagonal[i] < 0.64 * apart.max():
            i, j = np.unravel_index(apart.argmax(), apart.shape)
        chosen = np.unique([i, j])
        block = rest[np.ix_(chosen, chosen)]
        if not block.any():
            return above
        # A block of two is chosen only where its determinant is negative: one pivot of either sign.
        above += 1 if len(chosen) == 2 else int(block[0, 0] > 0)
        others = np.delete(np.arange(len(rest)), chosen)
        side = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        rest = (rest + rest.T) / 2
    return above


def _interval(matrix: np.ndarray, wanted: int, top: float) -> tuple[float, int]:
    """A bound with at least ``wanted`` eigenvalues above it, and their number: few more, unless eigenvalues tie."""
    low, high = -top, top
    while high - low > 1e-6 * top:
        middle = (low + high) / 2
        count = count_above(matrix, middle)
        if wanted <= count <= wanted + 4:
            return middle, count
        low, high = (middle, high) if count > wanted else (low, middle)
    return low, count_above(matrix, low)


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues in falling order, and their unit eigenvectors as columns."""
    size, scale = len(matrix), float(np.abs(matrix).sum(1).max(initial=0))
    if not scale or not wanted:
        return np.zeros(0), np.zeros((size, 0))
    scaled = matrix / scale
    low, inside = _interval(scaled, min(wanted, size), 1.01)
    centre, radius = (low + 1.01) / 2, (1.01 - low) / 2
    at, weight = np.polynomial.legendre.leggauss(_POINTS)
    turns = np.exp(0.5j * np.pi * (at + 1))
    space = np.random.default_rng(0).normal(size=(size, min(size, 2 * inside + 8)))
    for _ in range(40):
        moved = sum(w / 2 * (radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - scaled, space)).real
                    for w, turn in zip(weight, turns))
        basis = np.linalg.qr(moved)[0]
        values, inner = np.linalg.eigh(basis.T @ scaled @ basis)
        space = basis @ inner
        best = np.argsort(-values)[:wanted]
        error = np.abs(scaled @ space[:, best] - space[:, best] * values[best]).max()
        if error < 1e-14 + 1e-16 * size and (values > low).sum() == inside:
            break
    if (values > low).sum() != inside:
        raise ArithmeticError(f"{inside} eigenvalues lie above the bound, {(values > low).sum()} were found")
    return values[best] * scale, space[:, best]
