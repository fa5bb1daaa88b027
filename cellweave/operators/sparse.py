"""Sparse block storage of a normalised layer, for models that multiply it repeatedly. Zeros are never materialised."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from cellweave.functions.arrays import flatten_list_array, from_matrix
from cellweave.functions.batches import iter_rows, slices
from cellweave.functions.sparse import SparseBlock
from cellweave.operators.dense import build_cell_rows, repartition_evenly
from cellweave.operators.normalization import Expression
from cellweave.operators.reduction import Summary, add, tree_reduce
from cellweave.runtime import checkpoint

# About 400,000 entries.
BLOCK_BYTES = 5 << 20


class CellBlock(NamedTuple):
    """Matrix rows for a batch of cells, with ``cell_id`` and any extra per-cell data in ``columns``."""

    values: SparseBlock
    columns: dict[str, np.ndarray]


@dataclass(frozen=True)
class SparseMatrix:
    """A distributed sparse matrix. ``rows`` is checkpointed and holds a pickled :class:`CellBlock` per ``(task, block)``."""

    rows: DataFrame
    n_cells: int
    gene_ids: np.ndarray

    @classmethod
    def from_expression(
        cls, expression: Expression, per_cell: DataFrame | None = None
    ) -> Self:
        """Pack a layer into sparse blocks, with genes in ascending order. ``per_cell`` adds numeric columns."""
        cell_rows, gene_ids = build_cell_rows(expression)
        pack_partition = partial(_pack_cell_blocks, len(gene_ids))
        blocks = repartition_evenly(cell_rows, expression.n_cells, per_cell).mapInArrow(
            pack_partition, "task int, block int, cells binary"
        )
        return cls(checkpoint(blocks), expression.n_cells, gene_ids)

    @property
    def width(self) -> int:
        return len(self.gene_ids)

    def summed(
        self, summarize: Callable[[CellBlock], Summary], n_values: int
    ) -> Summary | None:
        """Sum per-block summaries, each of about ``n_values`` numbers, in a single pass."""

        def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
            return (summarize(pickle.loads(row["cells"])) for row in iter_rows(batches))

        return tree_reduce(self.rows, summarize_blocks, add, 8 * n_values)

    def moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each gene's mean and sum of squared deviations from the mean."""
        power_sums = self.summed(
            lambda block: block.values.power_sums(), 2 * self.width
        )
        sums, sums_of_squares = power_sums or np.zeros((2, self.width))
        mean = sums / max(self.n_cells, 1)
        return mean, np.maximum(sums_of_squares - sums * mean, 0)

    def projected(self, axes: np.ndarray, mean: np.ndarray) -> DataFrame:
        """Return each cell's projection ``(row - mean) @ axes`` in the ``vec`` column."""

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                values, columns = pickle.loads(row["cells"])
                yield pa.record_batch(
                    {
                        "cell_id": columns["cell_id"],
                        "vec": from_matrix(values.times(axes, mean)),
                    }
                )

        return self.rows.mapInArrow(project, "cell_id bigint, vec array<double>")


def _pack_cell_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, cells in enumerate(slices(batches, BLOCK_BYTES)):
        values = SparseBlock.of(
            *flatten_list_array(cells["columns"]),
            flatten_list_array(cells["values"])[1],
            width
        )
        metadata_cols = set(cells.column_names) - {"columns", "values"}
        payload = cloudpickle.dumps(
            CellBlock(values, {name: cells[name].to_numpy() for name in metadata_cols})
        )
        block_key = {
            "task": np.int32([TaskContext.get().partitionId()]),
            "block": np.int32([block_id]),
        }
        yield pa.record_batch(block_key | {"cells": [payload]})
