"""The leading eigenpairs of a covariance matrix (Golub and Van Loan, sections 8.3 and 8.4).

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then finds
only the requested eigenvalues, and inverse iteration finds their eigenvectors. The cost depends
only on the number of dimensions, not on the number of rows used to compute the covariance.
"""

import numpy as np

EPSILON = np.finfo(float).eps
BISECTIONS = 100
INVERSE_ITERATIONS = 4

# Eigenvalues closer than this fraction of the norm form a cluster. Their eigenvectors would lose
# orthogonality if computed independently.
CLUSTER_GAP = 1e-3


def tridiagonalise(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce to tridiagonal form; return the diagonal, off-diagonal and unit Householder vectors."""
    matrix, reflectors = matrix.astype(float), []
    for column in range(len(matrix) - 2):
        subcolumn = matrix[column + 1 :, column]
        submatrix = matrix[column + 1 :, column + 1 :]
        reflector = np.zeros_like(subcolumn)
        if subcolumn.any():
            reflector = subcolumn / np.abs(subcolumn).max()
            reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
            reflector /= np.linalg.norm(reflector)
        update = submatrix @ reflector
        update -= (reflector @ update) * reflector
        submatrix -= 2 * (np.outer(reflector, update) + np.outer(update, reflector))
        subcolumn -= 2 * (reflector @ subcolumn) * reflector
        reflectors.append(reflector)
    return matrix.diagonal().copy(), matrix.diagonal(-1).copy(), reflectors


def sturm_counts(
    diagonal: np.ndarray, off_diagonal: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each shift, using the negative pivots of the shifted matrix."""
    counts = np.zeros(len(shifts), int)
    pivots = np.ones(len(shifts))
    for entry, square in zip(diagonal, np.append(0, off_diagonal**2)):
        pivots = entry - shifts - square / pivots
        pivots[np.abs(pivots) < EPSILON**4] = -(EPSILON**4)
        counts += pivots < 0
    return counts


def _bisect_leading_eigenvalues(
    diagonal: np.ndarray, off_diagonal: np.ndarray, k: int
) -> np.ndarray:
    """Find the ``k`` largest eigenvalues by bisection. All eigenvalues must lie in [-1, 1]."""
    low, high = np.full(k, -2.0), np.full(k, 2.0)
    num_smaller = len(diagonal) - 1 - np.arange(k)
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        too_high = sturm_counts(diagonal, off_diagonal, middle) > num_smaller
        low = np.where(too_high, low, middle)
        high = np.where(too_high, middle, high)
    return (low + high) / 2


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a nearly singular tridiagonal system by Gaussian elimination with partial pivoting."""
    rows = np.column_stack(
        [np.append(0, off_diagonal), diagonal, np.append(off_diagonal, 0), rhs]
    ).tolist()
    pivot_row, upper = [*rows[0][1:3], 0.0, rows[0][3]], []
    for next_row in [*rows[1:], [0.0] * 4]:
        if abs(next_row[0]) > abs(pivot_row[0]):
            pivot_row, next_row = next_row, pivot_row
        pivot_row[0] = np.copysign(max(abs(pivot_row[0]), EPSILON), pivot_row[0])
        upper.append(pivot_row)
        factor = next_row[0] / pivot_row[0]
        _, first, second, value = (x - factor * y for x, y in zip(next_row, pivot_row))
        pivot_row = [first, second, 0.0, value]
    reversed_solution = [0.0, 0.0]
    for pivot, first, second, value in reversed(upper):
        reversed_solution.append(
            (value - first * reversed_solution[-1] - second * reversed_solution[-2])
            / pivot
        )
    return np.array(reversed_solution[:1:-1])


def _compute_eigenvectors(
    diagonal: np.ndarray, off_diagonal: np.ndarray, values: np.ndarray
) -> np.ndarray:
    vectors = np.random.default_rng(0).standard_normal((len(values), len(diagonal)))
    cluster_start, shift = 0, np.inf
    for index, (value, vector) in enumerate(zip(values, vectors)):
        if shift - value > CLUSTER_GAP:
            cluster_start = index
        # Keep shifts distinct: equal ones would amplify the same direction until it dominates.
        shift = min(value, shift - 8 * EPSILON)
        cluster = vectors[cluster_start:index]
        for _ in range(INVERSE_ITERATIONS):
            vector[:] = _solve_tridiagonal(diagonal - shift, off_diagonal, vector)
            for _ in range(2):
                vector -= cluster.T @ (cluster @ vector)
            vector /= np.linalg.norm(vector)
    return vectors


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's ``k`` largest eigenvalues, descending, and their eigenvectors.

    The eigenvectors are unit-length rows, signed so that the largest-magnitude entry is positive.
    """
    norm = np.abs(matrix).sum(axis=1).max() or 1.0
    diagonal, off_diagonal, reflectors = tridiagonalise(matrix / norm)
    values = _bisect_leading_eigenvalues(diagonal, off_diagonal, min(k, len(matrix)))
    vectors = _compute_eigenvectors(diagonal, off_diagonal, values)
    for reflector in reversed(reflectors):
        reflected = vectors[:, -len(reflector) :]
        reflected -= 2 * np.outer(reflected @ reflector, reflector)
    dominant_entries = vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)]
    return values * norm, vectors * np.sign(dominant_entries)[:, None]
