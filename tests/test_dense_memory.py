"""Tests for peak task memory when densifying a wide matrix."""

import tracemalloc

import numpy as np
import pyarrow as pa
from numpy.testing import assert_allclose

from cellweave.operators.dense import DenseMatrix
from cellweave.operators.linear import PrincipalAxes


def test_wide_matrix_projection_has_bounded_peak_memory():
    n_cells, n_columns = 3000, 5000
    wide_matrix = DenseMatrix(
        None,
        n_cells,
        n_columns,
        lambda batch: np.outer(batch["cell_id"].to_numpy(), np.ones(n_columns)),
    )
    iter_blocks = (
        PrincipalAxes(np.ones(n_columns), np.eye(n_columns, 2), np.ones(2), 2.0)
        .project(wide_matrix)
        .blocks()
    )
    cell_batch = pa.record_batch({"cell_id": np.arange(n_cells)})
    tracemalloc.start()
    try:
        scores = np.vstack([block for block, _ in iter_blocks(iter([cell_batch]))])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert_allclose(scores, np.outer(np.arange(n_cells) - 1, [1, 1]))
    assert peak_bytes < 10e6
