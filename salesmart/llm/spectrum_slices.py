"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration (FEAST).

The number of eigenvalues above any shift follows from the inertia of the
shifted matrix: the signs of the pivots when it is factored.  Counting cuts
the wanted part of the spectrum into intervals of a few eigenvalues each.  For
an interval, a circle is drawn around it in the complex plane; solving the
matrix, shifted by points on the circle, against some vectors and adding up
the solutions projects the vectors onto the interval's eigenvectors.
Rayleigh-Ritz then takes the eigenvectors out of that small space, and the
counts tell whether any is missing.

The work depends on the number of dimensions only.
"""

from __future__ import annotations

import numpy as np

EACH = 12  # eigenvalues an interval should hold at most
POINTS = 8  # on the upper half of each circle; the lower half mirrors it
ROUNDS = 60


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: positive pivots of the shifted matrix, of one or two rows each."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        first = int(np.abs(np.diag(rest)).argmax())
        column = np.abs(rest[first])
        column[first] = 0
        second, pivot = int(column.argmax()), rest[first, first]
        if abs(pivot) >= 0.64 * column[second]:
            if pivot == 0 and not rest.any():
                break  # the others equal the shift
            rows = [first] if pivot else [int(i) for i in np.unravel_index(np.abs(rest).argmax(), rest.shape)]
        else:
            rows = [first, second]
        left = len(rest) - len(rows)
        for place, row in enumerate(sorted(rows, reverse=True), 1):  # to the end, where they can be cut off
            last = len(rest) - place
            rest[[row, last]] = rest[[last, row]]
            rest[:, [row, last]] = rest[:, [last, row]]
        corner, side = rest[left:, left:], rest[:left, left:]
        above += int((np.linalg.eigvalsh(corner) > 0).sum())
        rest[:left, :left] -= side @ np.linalg.solve(corner, side.T)
        rest = rest[:left, :left]
    return above


def slices(matrix: np.ndarray, wanted: int, floor: float) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) that hold at least the ``wanted`` largest eigenvalues above ``floor``.

    Eigenvalues that lie too close together to be told apart share an interval, whatever their number.
    """
    top = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    todo, out, found = [(floor, top, count_above(matrix, floor), 0)], [], 0
    while todo and found < wanted:  # the highest interval first
        low, high, above_low, above_high = todo.pop()
        inside = above_low - above_high
        middle = (low + high) / 2
        if inside == 0:
            continue
        if inside <= EACH or high - low < 1e-9 * top:
            out.append((low, high, inside))
            found += inside
            continue
        above = count_above(matrix, middle)
        todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return out


def _inside(matrix: np.ndarray, low: float, high: float, count: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their vectors as columns."""
    size = len(matrix)
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angles = np.pi / 2 * (1 - nodes)
    shifted = [(radius * np.exp(1j * a), np.linalg.inv((middle + radius * np.exp(1j * a)) * np.eye(size) - matrix)) for a in angles]
    space = np.random.default_rng(size).normal(size=(size, min(size, 2 * count + 8)))
    for _ in range(ROUNDS):
        projected = sum(w / 2 * (step * (solve @ space)).real for w, (step, solve) in zip(weights, shifted))
        basis = np.linalg.qr(projected)[0]
        values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ turns
        own = (values > low) & (values <= high)
        error = np.abs(matrix @ space[:, own] - space[:, own] * values[own]).max(initial=0)
        if own.sum() == count and error <= 1e-13 * scale * np.sqrt(size):
            return values[own], space[:, own]
    raise ArithmeticError(f"{own.sum()} of {count} eigenvalues found between {low} and {high}, error {error}")


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` eigenvalues, largest first, and their unit vectors as columns.

    Those that are zero but for rounding are left out, so there may be fewer.
    """
    scale = float(np.abs(matrix).max(initial=0))
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    unit = matrix / scale
    parts = [_inside(unit, *each, 1.0) for each in slices(unit, wanted, 1e-12 * len(matrix))]
    if not parts:
        return np.zeros(0), np.zeros((len(matrix), 0))
    # Vectors of neighbouring intervals are made orthogonal to the last digit together.
    basis = np.linalg.qr(np.hstack([vectors for _, vectors in parts]))[0]
    values, turns = np.linalg.eigh(basis.T @ unit @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order] * scale, (basis @ turns)[:, order]
