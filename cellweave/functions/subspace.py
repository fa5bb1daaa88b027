"""A matrix-free solver for a covariance's leading eigenvectors. Each matrix product is one pass over the cells."""

from collections.abc import Callable

import numpy as np

# Extra vectors, so that the last requested eigenvectors converge as fast as the others.
OVERSAMPLING = 20
# The number of blocks of leading Ritz vectors retained between passes.
MAX_RETAINED_BLOCKS = 3
MAX_PASSES = 500


def leading_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    n_dims: int,
    n_components: int,
    rtol: float,
    atol: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run randomised subspace iteration (Halko et al. 2011) until each residual is within ``rtol`` times its eigenvalue.

    Earlier blocks stay in the subspace (Musco and Musco 2015), which saves most passes when eigenvalues are
    clustered. The returned vectors are orthonormal, and the matrix projected onto them is diagonal. Residuals below
    ``atol`` are treated as rounding error.
    """
    block_size = min(n_dims, n_components + OVERSAMPLING)
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((n_dims, block_size))
    )[0]
    product = matmul(basis)
    for _ in range(MAX_PASSES):
        eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
        eigenvalues = eigenvalues[::-1]
        rotation = rotation[:, ::-1][:, : MAX_RETAINED_BLOCKS * block_size]
        basis = basis @ rotation
        product = product @ rotation
        residuals = (
            product[:, :block_size] - basis[:, :block_size] * eigenvalues[:block_size]
        )
        norms = np.linalg.norm(residuals, axis=0)
        if (norms <= np.maximum(rtol * eigenvalues[:block_size], atol))[
            :n_components
        ].all():
            return eigenvalues[:n_components], basis[:, :n_components]
        block = _orthonormalize_against(
            basis,
            _orthonormalize_against(
                basis, residuals[:, norms > atol] / norms[norms > atol]
            ),
        )
        basis = np.hstack([basis, block])
        product = np.hstack([product, matmul(block)])
    raise RuntimeError(f"the principal axes did not converge in {MAX_PASSES} passes")


def _orthonormalize_against(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Orthonormalise unit vectors against ``basis``, dropping dependent directions. Apply twice for full precision."""
    block = block - basis @ (basis.T @ block)
    eigenvalues, rotation = np.linalg.eigh(block.T @ block)
    return block @ (
        rotation[:, eigenvalues > 1e-12] / np.sqrt(eigenvalues[eigenvalues > 1e-12])
    )
