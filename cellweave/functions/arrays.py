"""Conversions between Arrow list columns and numpy arrays that avoid per-row Python objects."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row lengths and flattened values of a list column. Null lists are treated as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.value_lengths().fill_null(0).to_numpy(), column.flatten().to_numpy(
        zero_copy_only=False
    )


def to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build a list column from row lengths and flattened values. Inverse of :func:`flatten_list_array`."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    lengths, values = flatten_list_array(column)
    return values.astype(np.float64, copy=False).reshape(
        len(lengths), lengths.max(initial=0)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def with_columns(
    table: pa.Table | pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.Table | pa.RecordBatch:
    """Return ``table`` with ``columns`` added, replacing any existing columns of the same name."""
    return type(table).from_pydict(
        {**dict(zip(table.column_names, table.columns)), **columns}
    )


def affine_transform(
    vector: Column | str,
    matrix: np.ndarray,
    before: np.ndarray | float = 0.0,
    after: np.ndarray | float = 0.0,
) -> Column:
    """Compute ``(vector + before) @ matrix + after`` for each row of an array column."""

    @arrow_udf("array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        return from_matrix((to_matrix(vectors) + before) @ matrix + after)

    return apply(vector)
