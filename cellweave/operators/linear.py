"""Linear transforms of a matrix: scaling, regressing out covariates, and PCA.

Each is fitted from sums aggregated in distributed passes. Their size depends only on the number of columns.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, try_divide

from cellweave.functions.arrays import from_matrix
from cellweave.functions.subspace import leading_eigenpairs
from cellweave.operators.dense import DenseMatrix, squares
from cellweave.operators.reduction import Summary, add, tree_reduce
from cellweave.operators.sparse import CellBlock, SparseMatrix

CLIP = 10.0
N_COMPONENTS = 50

# Up to this many columns, one pass collects the covariance (288 MB). Above it, the same axes are found iteratively.
COVARIANCE_COLUMNS = 6000

# Residual tolerances, relative to the eigenvalues. The relative error of a variance is about the tolerance squared.
EXACT_TOLERANCE, GOOD_TOLERANCE = 1e-8, 0.02

# A component of log expression with less variance than this is treated as having zero variance.
MIN_VARIANCE = 1e-9

# Variation below this fraction of a quantity's magnitude is treated as rounding error.
RELATIVE_EPSILON = 1e-11


@dataclass(frozen=True)
class Scaling:
    """Each column's mean and population standard deviation; a constant column has deviation 1."""

    mean: np.ndarray
    deviation: np.ndarray

    def apply(self, matrix: DenseMatrix, clip: float = CLIP) -> DenseMatrix:
        mean, std = self.mean, self.deviation

        def standardize(block: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
            scaled = block - mean
            scaled /= std
            return np.clip(scaled, -clip, clip, out=scaled)

        return matrix.then(standardize)


def fit_scaling(matrix: DenseMatrix) -> Scaling:
    count, mean, scatter = matrix.moments(squares)
    std = np.sqrt(scatter / max(count, 1))
    return Scaling(
        mean, np.where(std > RELATIVE_EPSILON * np.maximum(np.abs(mean), 1), std, 1.0)
    )


def scale(matrix: DenseMatrix, clip: float = CLIP) -> DenseMatrix:
    """Standardise every column and clip it to ``[-clip, clip]``."""
    return fit_scaling(matrix).apply(matrix, clip)


def regress_out(matrix: DenseMatrix, covariates: Sequence[str]) -> DenseMatrix:
    """Replace every column with its residual from a least-squares fit on an intercept and per-cell ``covariates``.

    All columns share one design matrix, so a single pass fits them all. Covariates may be constant or collinear.
    """
    names, k = list(covariates), len(covariates)

    def build_design_matrix(rows: pa.RecordBatch) -> np.ndarray:
        return np.column_stack(
            [rows[name].to_numpy(zero_copy_only=False) for name in names]
        ).astype(np.float64)

    augmented = matrix.then(
        lambda block, rows: np.hstack([build_design_matrix(rows), block]),
        k + matrix.width,
    )
    count, mean, scatter = augmented.moments(
        lambda deviations: deviations[:, :k].T @ deviations
    )
    if not np.isfinite(mean[:k]).all():
        raise ValueError(f"the covariates {names} must be finite for every cell")
    # Scale the covariates to unit norm before solving, so that different scales aren't mistaken for collinearity.
    norms = np.sqrt(np.diag(scatter[:, :k]))
    has_variance = norms > RELATIVE_EPSILON * np.sqrt(count) * np.maximum(
        np.abs(mean[:k]), 1
    )
    inv_norms = np.divide(1.0, norms, out=np.zeros(k), where=has_variance)[:, None]
    correlations = inv_norms * scatter[:, :k] * inv_norms.T
    slopes = (
        inv_norms
        * np.linalg.pinv(correlations, rcond=RELATIVE_EPSILON, hermitian=True)
        @ (inv_norms * scatter[:, k:])
    )
    return matrix.then(
        lambda block, rows: block
        - mean[k:]
        - (build_design_matrix(rows) - mean[:k]) @ slopes
    )


@dataclass(frozen=True)
class PrincipalAxes:
    """The leading eigenvectors of a sample covariance as columns, each with its largest loading positive."""

    mean: np.ndarray
    axes: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    def project(self, matrix: DenseMatrix, whiten: bool = False) -> DenseMatrix:
        """Project the centred rows onto the axes. ``whiten`` scales each non-constant component to unit variance."""
        mean, axes = self.mean, self.axes * (self.eigenvalues > 0)
        if whiten:
            axes = np.divide(
                axes,
                np.sqrt(self.eigenvalues),
                out=np.zeros_like(axes),
                where=self.eigenvalues > 0,
            )
        return matrix.then(lambda block, _: (block - mean) @ axes, axes.shape[1])

    def loadings(self, matrix: DenseMatrix) -> DataFrame:
        """Return the loadings, with one row per component (1-based) and gene of the fitted ``matrix``."""
        eigenvalue = get(lit(self.eigenvalues), col("place"))
        return (
            matrix.gene_table(loadings=from_matrix(self.axes))
            .selectExpr("gene_id", "posexplode(loadings) AS (place, loading)")
            .select(
                expr("place + 1 AS component"),
                "gene_id",
                "loading",
                eigenvalue.alias("eigenvalue"),
            )
            .withColumn(
                "variance_share", try_divide("eigenvalue", lit(self.total_variance))
            )
        )


def fit_pca(matrix: DenseMatrix, n_components: int = N_COMPONENTS) -> PrincipalAxes:
    """Fit an exact PCA with ``n_components`` axes, capped at ``cells - 1`` and at the number of columns."""
    if matrix.width > COVARIANCE_COLUMNS:
        (count, mean, scatter), iter_blocks = matrix.moments(squares), matrix.blocks()

        def multiply_scatter(block: np.ndarray) -> np.ndarray:
            def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
                return (
                    ((rows - mean).T @ ((rows - mean) @ block),)
                    for rows, _ in iter_blocks(batches)
                )

            return tree_reduce(matrix.rows, summarize, add, block.nbytes)[0]

        return _fit_axes_iteratively(
            multiply_scatter, count, mean, scatter, n_components, EXACT_TOLERANCE
        )
    count, mean, scatter = matrix.moments()
    covariance = scatter / max(count - 1, 1)
    n_axes = max(0, min(n_components, count - 1, matrix.width))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return _normalize_axis_signs(
        mean,
        eigenvalues[::-1][:n_axes],
        eigenvectors[:, ::-1][:, :n_axes],
        np.trace(covariance),
    )


def fit_sparse_pca(
    matrix: SparseMatrix,
    n_components: int = N_COMPONENTS,
    tolerance: float = GOOD_TOLERANCE,
) -> PrincipalAxes:
    """Fit PCA on any number of unscaled genes without forming the covariance. A pass is linear in the non-zeros."""
    mean, scatter = matrix.moments()

    def multiply_scatter(block: np.ndarray) -> np.ndarray:
        def summarize(cells: CellBlock) -> Summary:
            return (
                cells.values.transposed_times(cells.values.times(block, mean), mean),
            )

        return matrix.summed(summarize, block.size)[0]

    return _fit_axes_iteratively(
        multiply_scatter, matrix.n_cells, mean, scatter, n_components, tolerance
    )


def _fit_axes_iteratively(
    multiply_scatter: Callable,
    count: int,
    mean: np.ndarray,
    scatter: np.ndarray,
    n_components: int,
    tolerance: float,
) -> PrincipalAxes:
    n_axes = max(0, min(n_components, count - 1, len(mean)))
    degrees_of_freedom = max(count - 1, 1)
    eigenvalues = np.zeros(0)
    axes = np.zeros((len(mean), 0))
    if n_axes:
        noise_floor = RELATIVE_EPSILON / 100 * (scatter.sum() + count * mean @ mean)
        eigenvalues, axes = leading_eigenpairs(
            multiply_scatter, len(mean), n_axes, tolerance, noise_floor
        )
    return _normalize_axis_signs(
        mean, eigenvalues / degrees_of_freedom, axes, scatter.sum() / degrees_of_freedom
    )


def _normalize_axis_signs(
    mean: np.ndarray, eigenvalues: np.ndarray, axes: np.ndarray, total_variance: float
) -> PrincipalAxes:
    if len(eigenvalues):
        axes = axes * np.sign(
            axes[np.abs(axes).argmax(axis=0), np.arange(len(eigenvalues))]
        )
        eigenvalues = np.where(
            eigenvalues > RELATIVE_EPSILON * max(eigenvalues[0], RELATIVE_EPSILON),
            eigenvalues,
            0.0,
        )
    return PrincipalAxes(
        mean, np.ascontiguousarray(axes), eigenvalues, float(total_variance)
    )
