"""Sparse-dense matrix products for a bounded block. Cost scales with the number of nonzeros rather than the width."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from cellweave.functions.batches import changes

# Values gathered per batch, small enough to stay in the CPU cache until they are summed.
GATHER_VALUES = 1 << 16
# Rows are bucketed into slices whose lengths differ by at most this factor, which bounds the padding.
_LENGTH_GROWTH_FACTOR = 1.2
# Above this density, a column is faster to multiply in dense form than by gathering.
COMMON_COLUMN_DENSITY = 0.04


@dataclass(frozen=True)
class SlicedRows:
    """A sparse matrix in the sliced ELLPACK format (Monakov et al. 2010).

    Rows of similar length are zero-padded to equal length. Each slice holds row indices, a matrix of column indices
    and a matrix of values, so a product takes one gather and one batched multiplication for many rows.
    """

    n_rows: int
    slices: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Self:
        """Build the matrix from row ``lengths`` and the concatenated entries of all rows."""
        starts = np.cumsum(lengths) - lengths
        row_order = np.argsort(lengths, kind="stable")
        row_order = row_order[lengths[row_order] > 0]
        slices = []
        buckets = np.floor(np.log(lengths[row_order]) / np.log(_LENGTH_GROWTH_FACTOR))
        columns = np.append(columns, 0).astype(
            np.min_scalar_type(columns.max(initial=0))
        )
        values = np.append(values, 0.0)
        for rows in np.split(row_order, np.flatnonzero(changes(buckets)))[1:]:
            offsets = np.arange(lengths[rows[-1]])
            entry_indices = np.where(
                offsets < lengths[rows, None], starts[rows, None] + offsets, -1
            )
            slices.append((rows, columns[entry_indices], values[entry_indices]))
        return cls(len(lengths), slices)

    def times(self, dense: np.ndarray) -> np.ndarray:
        dense, product = np.ascontiguousarray(dense), np.zeros(
            (self.n_rows, dense.shape[1])
        )
        for rows, columns, values in self.slices:
            batch_size = max(
                1, GATHER_VALUES // max(1, columns.shape[1] * dense.shape[1])
            )
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(rows), batch_size)
            ):
                product[rows[batch]] = (
                    values[batch, None, :] @ dense.take(columns[batch], axis=0)
                )[:, 0]
        return product

    def squared(self) -> Self:
        return type(self)(
            self.n_rows,
            [(rows, columns, values**2) for rows, columns, values in self.slices],
        )


@dataclass(frozen=True)
class SparseBlock:
    """A row block of a sparse matrix. Most columns are stored both row- and column-major, so both products only gather.

    The ``common`` columns are stored as flat indices (``places``) and ``values``, and densified when a task multiplies
    the block.
    """

    by_row: SlicedRows
    by_column: SlicedRows
    common: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls,
        lengths: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        n_columns: int,
    ) -> Self:
        """Build a block from concatenated row entries. The entry order within a row does not affect any sum."""
        n_rows = len(lengths)
        counts = np.bincount(columns, minlength=n_columns)
        rows = np.repeat(np.arange(n_rows), lengths)
        is_common = counts > COMMON_COLUMN_DENSITY * n_rows
        common = np.flatnonzero(is_common)
        in_common = is_common[columns]
        flat_indices = (
            rows[in_common] * len(common)
            + (np.cumsum(is_common) - 1)[columns[in_common]]
        )
        common_fields = (
            common,
            flat_indices.astype(np.min_scalar_type(n_rows * len(common))),
            values[in_common],
        )

        rows = rows[~in_common]
        columns = columns[~in_common]
        values = values[~in_common]
        col_order = np.argsort(
            columns.astype(np.min_scalar_type(n_columns)), kind="stable"
        )
        row_order = col_order[
            np.argsort(
                rows[col_order].astype(np.min_scalar_type(n_rows)), kind="stable"
            )
        ]
        by_row = SlicedRows.of(
            np.bincount(rows, minlength=n_rows), columns[row_order], values[row_order]
        )
        return cls(
            by_row,
            SlicedRows.of(counts * ~is_common, rows[col_order], values[col_order]),
            *common_fields
        )

    @cached_property
    def filled(self) -> np.ndarray:
        shape = self.by_row.n_rows, len(self.common)
        return np.bincount(self.places, self.values, shape[0] * shape[1]).reshape(shape)

    def times(self, dense: np.ndarray, mean: np.ndarray) -> np.ndarray:
        """Compute ``(block - mean) @ dense``."""
        return (
            self.by_row.times(dense) + self.filled @ dense[self.common] - mean @ dense
        )

    def transposed_times(self, dense: np.ndarray, mean: np.ndarray) -> np.ndarray:
        """Compute ``(block - mean).T @ dense``."""
        product = self.by_column.times(dense)
        product[self.common] = self.filled.T @ dense
        product -= np.outer(mean, dense.sum(axis=0))
        return product

    def weighted_squares(self, weights: np.ndarray) -> np.ndarray:
        """Return each column's sum of squares, weighted by row."""
        rows, columns = np.divmod(self.places, max(len(self.common), 1))
        sums = self.by_column.squared().times(weights[:, None])[:, 0]
        sums[self.common] = np.bincount(
            columns, weights[rows] * self.values**2, len(self.common)
        )
        return sums

    def power_sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each column's sum and sum of squares."""
        ones = np.ones(self.by_row.n_rows)
        return self.transposed_times(ones[:, None], np.zeros(self.by_column.n_rows))[
            :, 0
        ], self.weighted_squares(ones)
