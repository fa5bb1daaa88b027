"""Tests for PCA with many genes and marker detection with many groups, against NumPy references."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from cellweave.analysis import Analysis
from cellweave.functions.sparse import SparseBlock
from cellweave.functions.subspace import leading_eigenpairs
from cellweave.operators import linear
from cellweave.operators.dense import DenseMatrix
from cellweave.plans import expression
from cellweave.plans.quality_sql import QC_FILTER_CELLS_FIRST_SQL
from cellweave.plans.screens_sql import CALL_TAGS_BY_MARGIN_SQL
from tests import brute_force, made_up


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("wide")


def _make_analysis(spark, x, classes=None):
    """Build an Analysis with matrix ``x`` as its layer and ``classes``, if given, as the ``kind`` column."""
    cells, genes = np.nonzero(x)
    counts = spark.createDataFrame(
        pa.table({"cell_id": cells, "gene_id": genes, "umis": x[cells, genes]})
    )
    labels = (
        None
        if classes is None
        else spark.createDataFrame(
            pa.table({"cell_id": range(len(x)), "kind": classes})
        )
    )
    return Analysis(counts, labels).normalize(None)


@pytest.mark.parametrize("shape", [(50, 70_000), (300, 40), (3, 1)])
def test_sparse_matrix_products_match_dense(shape):
    rng = np.random.default_rng(0)
    x = rng.normal(size=shape) * (rng.random(shape) < rng.random((shape[0], 1)) ** 4)
    (cells, genes), mean = np.nonzero(x), x.mean(axis=0)
    block = SparseBlock.of(
        np.count_nonzero(x, axis=1), genes, x[cells, genes], shape[1]
    )
    gene_matrix = rng.normal(size=(shape[1], 5))
    cell_matrix = rng.normal(size=(shape[0], 5))
    assert_allclose(block.times(gene_matrix, mean), (x - mean) @ gene_matrix, atol=1e-9)
    assert_allclose(
        block.transposed_times(cell_matrix, mean), (x - mean).T @ cell_matrix, atol=1e-9
    )


@pytest.mark.parametrize(
    "spectrum", [np.linspace(2, 1, 3000), np.r_[9, 9, 4, np.zeros(60)], np.zeros(40)]
)
def test_subspace_iteration_converges_quickly_with_clustered_or_zero_eigenvalues(
    spectrum,
):
    matmul_calls = []

    def matmul(block):
        matmul_calls.append(block.shape)
        return spectrum[:, None] * block

    eigenvalues, eigenvectors = leading_eigenpairs(
        matmul, len(spectrum), 10, linear.GOOD_TOLERANCE, 1e-12
    )
    assert_allclose(eigenvalues, spectrum[:10], rtol=0.03, atol=1e-12)
    assert_allclose(eigenvectors.T @ eigenvectors, np.eye(10), atol=1e-12)
    assert_allclose(
        eigenvectors.T @ matmul(eigenvectors), np.diag(eigenvalues), atol=1e-12
    )
    assert len(matmul_calls) < 12


def test_iterative_pca_matches_exact_pca(spark, monkeypatch):
    monkeypatch.setattr(linear, "COVARIANCE_COLUMNS", 10)
    points = 1000 + np.random.default_rng(2).normal(size=(200, 90)) * np.geomspace(
        9, 0.1, 90
    )
    matrix = DenseMatrix.from_vectors(made_up.make_vector_df(spark, points))
    actual = brute_force.vectors(
        linear.fit_pca(matrix, 5).project(matrix).to_vectors()
    )[1]
    assert_allclose(actual, brute_force.pca(points, 5)[0], atol=1e-5)
