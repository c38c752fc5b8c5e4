"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing.

By Sylvester's law of inertia, the number of positive pivots in V - shift * I = LDL^T equals the
number of eigenvalues above the shift. Bisection on this count isolates the target eigenvalue,
Rayleigh quotient iteration converges to it cubically, and two more counts verify its rank in the
spectrum (Parlett, The Symmetric Eigenvalue Problem, chapters 3 and 4).
"""

import numpy as np

# Tolerance relative to the trace: smaller eigenvalues and gaps are indistinguishable from zero.
RESOLUTION = 1e-13

_EPSILON = np.finfo(float).eps
_MAX_ITERATIONS = 100


def tridiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return tridiagonal T and orthogonal Q with matrix = Q T Q^T, using Householder reflections.

    T has the same inertia as `matrix` at every shift, and its LDL^T is stable without pivoting.
    """
    reduced = matrix.astype(float)
    basis = np.eye(len(matrix))
    for k in range(1, len(matrix) - 1):
        normal = reduced[k:, k - 1].copy()
        if np.linalg.norm(normal[1:]) <= _EPSILON**2:
            continue
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        normal *= np.sqrt(2) / np.linalg.norm(normal)
        reduced[k:, k - 1 :] -= np.outer(normal, normal @ reduced[k:, k - 1 :])
        reduced[k - 1 :, k:] -= np.outer(reduced[k - 1 :, k:] @ normal, normal)
        basis[:, k:] -= np.outer(basis[:, k:] @ normal, normal)
    off_diagonal = np.diag(reduced, -1)
    return (
        np.diag(np.diag(reduced))
        + np.diag(off_diagonal, 1)
        + np.diag(off_diagonal, -1),
        basis,
    )


def count_eigenvalues_above(tridiagonal: np.ndarray, shift: float) -> int:
    """Count the eigenvalues above `shift` from the positive LDL^T pivots of the shifted matrix."""
    count, pivot = 0, 1.0
    couplings = [0.0, *(np.diag(tridiagonal, -1) ** 2).tolist()]
    for diagonal, coupling in zip(np.diag(tridiagonal).tolist(), couplings):
        pivot = (diagonal - shift - coupling / pivot) or -(_EPSILON**2)
        count += pivot > 0
    return count


def _bisect_interval(
    tridiagonal: np.ndarray, k: int, low: float, high: float
) -> tuple[float, float]:
    """Return the half of the interval that contains the `k`-th largest eigenvalue."""
    middle = (low + high) / 2
    return (
        (middle, high)
        if count_eigenvalues_above(tridiagonal, middle) >= k
        else (low, middle)
    )


def _isolate_eigenvalue(tridiagonal: np.ndarray, k: int) -> tuple[float, float]:
    """Return an interval containing only the `k`-th largest eigenvalue and any equal to it."""
    low, high = 0.0, 2.0
    while high - low > _EPSILON:
        if (
            count_eigenvalues_above(tridiagonal, low)
            - count_eigenvalues_above(tridiagonal, high)
            == 1
        ):
            break
        low, high = _bisect_interval(tridiagonal, k, low, high)
    return low, high


def _inverse_iteration_step(
    tridiagonal: np.ndarray, shift: float, vector: np.ndarray
) -> np.ndarray:
    try:
        return np.linalg.solve(tridiagonal - shift * np.eye(len(vector)), vector)
    except np.linalg.LinAlgError:
        return _inverse_iteration_step(tridiagonal, shift + _EPSILON, vector)


def _find_next_eigenpair(
    tridiagonal: np.ndarray, prev_vectors: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the next largest eigenpair, given the previous eigenvectors as rows."""
    k = len(prev_vectors) + 1
    low, high = _isolate_eigenvalue(tridiagonal, k)
    initial_vector = np.random.default_rng(k).standard_normal(len(tridiagonal))
    value, vector, was_converged = np.inf, initial_vector, False
    for iteration in range(_MAX_ITERATIONS):
        low, high = _bisect_interval(tridiagonal, k, low, high)
        # Rounding error in the previous vectors limits accuracy, so relax the tolerance gradually.
        tol = RESOLUTION * (iteration + 1) / _MAX_ITERATIONS
        # A Rayleigh quotient outside the interval would converge to a neighbouring eigenvalue,
        # so restart from the midpoint.
        if not low - tol <= value <= high + tol:
            value, vector = (low + high) / 2, initial_vector
        vector = _inverse_iteration_step(tridiagonal, value, vector)
        # Projecting twice keeps the vectors of equal eigenvalues orthogonal to working precision.
        for _ in range(2):
            vector -= prev_vectors @ vector @ prev_vectors
            vector /= np.linalg.norm(vector)
        value = vector @ tridiagonal @ vector
        residual = np.linalg.norm(tridiagonal @ vector - value * vector)
        n_above, n_at_or_above = (
            count_eigenvalues_above(tridiagonal, value + margin)
            for margin in (tol, -tol)
        )
        is_converged = residual <= tol and n_above < k <= n_at_or_above
        if is_converged and was_converged:
            return value, vector
        was_converged = is_converged
    raise ArithmeticError(f"eigenvalue {k} could not be certified")


def leading_eigenpairs(
    covariance: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `n_components` positive eigenvalues, largest first, and their eigenvectors.

    The eigenvectors are unit-norm rows whose largest-magnitude entry is positive. Repeated
    eigenvalues get orthogonal eigenvectors.
    """
    trace = np.trace(covariance)
    dimension = len(covariance)
    values, vectors = [], np.zeros((0, dimension))
    if trace <= 0:
        return np.zeros(0), vectors
    tridiagonal, basis = tridiagonalize(covariance / trace)
    for _ in range(min(n_components, count_eigenvalues_above(tridiagonal, RESOLUTION))):
        value, vector = _find_next_eigenpair(tridiagonal, vectors)
        values = [*values, value]
        vectors = np.vstack([vectors, vector])
    components = vectors @ basis.T
    signs = np.sign(
        components[np.arange(len(components)), np.abs(components).argmax(axis=1)]
    )
    return np.minimum.accumulate(values) * trace, components * signs[:, None]
