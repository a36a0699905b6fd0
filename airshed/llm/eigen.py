"""Leading eigenvalues and eigenvectors of a symmetric matrix by slicing its spectrum.

By Sylvester's law of inertia, the signs in an LDLᵀ factorization of
``A - s I`` tell how many eigenvalues lie below ``s``. Bisection with these
counts isolates each leading eigenvalue, Rayleigh quotient iteration then
converges to it cubically, and counts on both sides of the result prove that
it is the eigenvalue of that number.
"""

from __future__ import annotations

import numpy as np

# A diagonal pivot is taken if it is at least this share of the largest entry; it keeps the factors small.
PIVOT_SHARE = (1 + 17**0.5) / 8
MAX_STEPS = 200


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``, from the pivots of an LDLᵀ factorization."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        largest = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        best = int(np.abs(rest.diagonal()).argmax())
        if rest[largest] == 0:
            break
        single = abs(rest[best, best]) >= PIVOT_SHARE * abs(rest[largest])
        chosen = [best] if single else list(largest)
        others = np.delete(np.arange(len(rest)), chosen)
        pivot, below = rest[np.ix_(chosen, chosen)], rest[np.ix_(others, chosen)]
        # A pair is only chosen where its determinant is negative: one eigenvalue lies on either side.
        above += int(pivot[0, 0] > 0) if single else 1
        rest = rest[np.ix_(others, others)] - below @ np.linalg.solve(pivot, below.T)
    return above


def _iterate(matrix: np.ndarray, found: np.ndarray, shift: float, tolerance: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, kept orthogonal to the vectors found before."""
    size = len(matrix)
    vector = np.random.default_rng(size).standard_normal(size)
    value = shift
    for step in range(MAX_STEPS):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:
            shift += tolerance  # exactly an eigenvalue
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        image = matrix @ vector
        value = float(vector @ image)
        if np.linalg.norm(image - value * vector) <= tolerance:
            break
        if step >= 2:  # the first steps only turn towards the eigenvalue closest to the given shift
            shift = value
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` greatest positive eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues that cannot be told from zero at double precision are left
    out, so the result may be shorter. Equal eigenvalues get orthogonal vectors.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is greater
    tolerance = 4 * size * np.finfo(float).eps * bound
    values, vectors = [], np.zeros((0, size))
    counts = {bound + tolerance: 0, tolerance: count_above(matrix, tolerance) if bound else 0}
    for number in range(1, min(count, counts[tolerance]) + 1):
        while True:
            low = max(s for s, above in counts.items() if above >= number)
            high = min(s for s, above in counts.items() if above < number)
            isolated = counts[low] == number and counts[high] == number - 1
            if isolated or high - low <= tolerance:
                value, vector = _iterate(matrix, vectors, (low + high) / 2, tolerance)
                near = value - 2 * tolerance, value + 2 * tolerance
                if count_above(matrix, near[0]) >= number > count_above(matrix, near[1]):
                    break
                if high - low <= tolerance:
                    raise ArithmeticError(f"no eigenvector found for eigenvalue {number}")
            middle = (low + high) / 2
            counts[middle] = count_above(matrix, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors
