"""Singular values and right singular vectors of a small square matrix, computed by bidiagonalization.

The bidiagonal matrix ``B`` is stored as its ``diagonal`` and superdiagonal (``upper``), whose squares are ``q`` and
``e``. ``B'B`` is never formed, so small singular values keep their relative accuracy. See Fernando and Parlett,
"Accurate singular values and differential qd algorithms" (1994), and Dhillon and Parlett, "Orthogonal eigenvectors
and relative gaps" (2004).
"""

from typing import NamedTuple

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)

# Squared singular values within this relative tolerance are treated as one repeated value.
_TIE_TOLERANCE = 1e-12
_INVERSE_ITERATIONS = 3


class Bidiagonal(NamedTuple):
    """The factorization ``matrix = left @ B @ right.T``. The orthogonal factor ``left`` is not stored."""

    diagonal: np.ndarray
    upper: np.ndarray
    right: np.ndarray


def bidiagonalize(matrix: np.ndarray) -> Bidiagonal:
    """Reduce a matrix to upper bidiagonal form with alternating left and right Householder reflections."""
    work = matrix.astype(np.float64)
    right = np.eye(len(matrix))
    for step in range(len(work) - 1):
        reflector = _householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(reflector, reflector @ work[step:, step:])
        reflector = _householder_vector(work[step, step + 1 :])
        for columns in (work[step:, step + 1 :], right[:, step + 1 :]):
            columns -= np.outer(columns @ reflector, reflector)
    return Bidiagonal(work.diagonal().copy(), work.diagonal(1).copy(), right)


def squared_singular_values(bidiagonal: Bidiagonal) -> np.ndarray:
    """Return all squared singular values in descending order.

    Uses the differential quotient-difference algorithm with shifts (dqds).
    """
    values = []
    blocks = [((bidiagonal.diagonal**2).tolist(), (bidiagonal.upper**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        if not e:
            values.append(total_shift + q[0])
            continue
        split, shift = _find_split_or_shift(q, e, total_shift)
        if split:
            blocks += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
        elif shifted_block := _dqds_step(q, e, shift):
            blocks.append((*shifted_block, total_shift + shift))
        else:
            blocks.append((*_dqds_step(q, e, 0.0), total_shift))
    return np.sort(values)[::-1]


def right_singular_vectors(bidiagonal: Bidiagonal, values: np.ndarray) -> np.ndarray:
    """Return orthonormal right singular vectors, as columns, for the leading squared singular ``values``.

    The values must be positive. Each vector comes from one twisted factorization. A repeated value would yield the
    same vector again, so that case uses inverse iteration, reorthogonalizing against the previous vectors.
    """
    basis = np.zeros((len(bidiagonal.diagonal), len(values)))
    rng = np.random.default_rng(0)

    def orthogonalize(vector: np.ndarray) -> np.ndarray:
        vector = vector / np.linalg.norm(vector)
        for _ in range(2):
            vector -= basis @ (vector @ basis)
        return vector

    for column, value in enumerate(values):
        vector = orthogonalize(_TwistedFactorization(bidiagonal, value).null_vector())
        if np.linalg.norm(vector) < 0.5:
            perturbed, vector = _TwistedFactorization(
                bidiagonal, value * (1 + _TIE_TOLERANCE)
            ), orthogonalize(rng.normal(size=len(basis)))
            for _ in range(_INVERSE_ITERATIONS):
                vector = orthogonalize(perturbed.solve(vector))
        basis[:, column] = vector / np.linalg.norm(vector)
    return bidiagonal.right @ basis


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return ``w`` such that ``I - w w'`` reflects ``vector`` onto the first axis, or zeros if already aligned."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    reflector = vector / np.abs(vector).max()
    reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
    return reflector * (np.sqrt(2) / np.linalg.norm(reflector))


def _find_split_or_shift(
    q: list[float], e: list[float], total_shift: float
) -> tuple[int, float]:
    """Return ``(index, 0.0)`` if a negligible ``e`` splits the block at that index, otherwise ``(0, shift)``.

    The shift is Newton's lower bound on the block's smallest eigenvalue.
    """
    pivots = [q[0]]
    for index, off_diagonal in enumerate(e, 1):
        if off_diagonal <= EPSILON**2 * max(pivots[-1], total_shift):
            return index, 0.0
        pivots.append(q[index] * (pivots[-1] / (pivots[-1] + off_diagonal)))
    if min(pivots) == 0:
        return 0, 0.0
    return 0, (1 - 4 * len(q) * EPSILON) / sum(1 / pivot for pivot in pivots)


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Apply one dqds step, lowering every eigenvalue by ``shift``. Return None if it exceeds the smallest one."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for next_q, off_diagonal in zip(q[1:], e):
        if pivot < 0:
            return None
        new_q.append(pivot + off_diagonal)
        new_e.append(next_q * (off_diagonal / new_q[-1]))
        pivot = next_q * (pivot / new_q[-1]) - shift
    return ([*new_q, pivot], new_e) if pivot >= 0 else None


class _TwistedFactorization:
    """Twisted factorization of ``B'B - shift``.

    Elimination runs from the top and the bottom towards the twist index, the row where the matrix is closest to
    singular.
    """

    def __init__(self, bidiagonal: Bidiagonal, shift: float):
        q = bidiagonal.diagonal**2
        e = bidiagonal.upper**2
        size = len(bidiagonal.diagonal)
        fallback_pivot = EPSILON**2 * shift
        top = np.full(size, -shift)
        bottom = np.full(size, q[-1] - shift)
        top_pivots = np.empty(size - 1)
        bottom_pivots = np.empty(size - 1)
        for row in range(size - 1):
            top_pivots[row] = (q[row] + top[row]) or fallback_pivot
            top[row + 1] = top[row] / top_pivots[row] * e[row] - shift
        for row in reversed(range(size - 1)):
            bottom_pivots[row] = (e[row] + bottom[row + 1]) or fallback_pivot
            bottom[row] = bottom[row + 1] / bottom_pivots[row] * q[row] - shift
        twist_pivots = top + bottom + shift
        self.twist = twist = int(np.abs(twist_pivots).argmin())
        self.pivots = np.r_[
            top_pivots[:twist],
            twist_pivots[twist] or fallback_pivot,
            bottom_pivots[twist:],
        ]
        multipliers = (
            bidiagonal.diagonal[:-1] * bidiagonal.upper / np.delete(self.pivots, twist)
        )
        # Each elimination step is (outer row, inner row it is subtracted from, multiplier).
        self.steps = [(row, row + 1, multipliers[row]) for row in range(twist)]
        self.steps += [
            (row + 1, row, multipliers[row]) for row in reversed(range(twist, size - 1))
        ]

    def null_vector(self) -> np.ndarray:
        """Return the approximate null vector, which is 1 at the twist index and satisfies all other rows' equations."""
        return self._outwards(np.eye(1, len(self.pivots), self.twist)[0])

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(B'B - shift) x = rhs`` for ``x``."""
        vector = rhs.copy()
        for outer, inner, multiplier in self.steps:
            vector[inner] -= multiplier * vector[outer]
        return self._outwards(vector / self.pivots)

    def _outwards(self, vector: np.ndarray) -> np.ndarray:
        for outer, inner, multiplier in reversed(self.steps):
            vector[outer] -= multiplier * vector[inner]
        return vector
