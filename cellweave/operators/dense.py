"""A lazily evaluated dense cell-by-column matrix that is never fully materialised.

Centring or regressing a sparse matrix makes it dense. Rows are therefore stored sparse, and each task
densifies a few thousand at a time, applies the fitted transforms and immediately reduces the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, flatten, xxhash64

from cellweave.functions.arrays import (
    flatten_list_array,
    from_matrix,
    to_list_array,
    to_matrix,
)
from cellweave.functions.batches import changes, numbers
from cellweave.operators.normalization import MAX_GENES, Expression
from cellweave.operators.reduction import Summary, tree_reduce
from cellweave.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    collect_bounded,
    limit_arrow_batch_size,
    task_count,
)

# Values per reduction block: 32 MB of doubles.
BLOCK_VALUES = 1 << 22
# Values per transform chunk: small enough that intermediate copies fit in the CPU cache.
STEP_VALUES = 1 << 17
FEWEST_CELLS_PER_TASK = 256
MOST_CELLS_PER_TASK = 100_000

BatchTransform = Callable[[np.ndarray, pa.RecordBatch], np.ndarray]
BatchExpander = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, pa.RecordBatch]]
]


class Moments(NamedTuple):
    """Row count, column means, and summed products of the deviations from those means."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray


def all_products(deviations: np.ndarray) -> np.ndarray:
    return deviations.T @ deviations


def squares(deviations: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", deviations, deviations)


@dataclass(frozen=True)
class DenseMatrix:
    """A matrix backed by checkpointed ``rows``, one per cell, and a function that densifies each batch.

    ``earlier_width`` is the maximum column count at any earlier point in the transform chain.
    """

    rows: DataFrame
    n_cells: int
    width: int
    expand: Callable[[pa.RecordBatch], np.ndarray]
    gene_ids: np.ndarray | None = None
    earlier_width: int = 0

    @classmethod
    def from_vectors(cls, vectors: DataFrame, column: str = "vec") -> Self:
        """Create a matrix from a DataFrame of equal-length vectors."""
        rows, metrics = checkpoint_with_metrics(
            vectors,
            n="count(*)",
            shortest=f"min(size({column}))",
            longest=f"max(size({column}))",
        )
        if metrics["shortest"] != metrics["longest"]:
            raise ValueError(f"the vectors in {column} differ in length")
        return cls(
            rows,
            metrics["n"],
            metrics["longest"] or 0,
            lambda batch: to_matrix(batch[column]),
        )

    @classmethod
    def from_expression(
        cls, expression: Expression, value: str = "x", per_cell: DataFrame | None = None
    ) -> Self:
        """Create a matrix from a layer, with columns in gene ID order. ``per_cell`` adds inputs for transforms."""
        rows, gene_ids = build_cell_rows(expression, value)
        width = len(gene_ids)

        def densify(batch: pa.RecordBatch) -> np.ndarray:
            lengths, col_indices = flatten_list_array(batch["columns"])
            block = np.zeros(batch.num_rows * width)
            block[
                np.repeat(np.arange(batch.num_rows) * width, lengths) + col_indices
            ] = flatten_list_array(batch["values"])[1]
            return block.reshape(batch.num_rows, width)

        return cls(
            checkpoint(repartition_evenly(rows, expression.n_cells, per_cell)),
            expression.n_cells,
            width,
            densify,
            gene_ids,
        )

    @property
    def n_tasks(self) -> int:
        return self.rows.rdd.getNumPartitions()

    def rows_for_summary(self, n_values: int) -> DataFrame:
        """Coalesce the rows to avoid tasks whose summary of ``n_values`` values is larger than their input."""
        max_partitions = 1 + self.n_cells * self.width // max(n_values, 1)
        return (
            self.rows.coalesce(max_partitions)
            if max_partitions < self.n_tasks
            else self.rows
        )

    def with_cell_columns(self, per_cell: DataFrame) -> Self:
        """Return a copy with the ``per_cell`` columns added or replaced, for use by later transforms."""
        new_cols = [name for name in per_cell.columns if name != "cell_id"]
        return replace(
            self,
            rows=checkpoint(
                repartition_evenly(self.rows.drop(*new_cols), self.n_cells, per_cell)
            ),
        )

    def then(self, transform: BatchTransform, width: int | None = None) -> Self:
        """Return a copy with ``transform`` appended. Pass the new ``width`` if it changes the columns."""
        expand = self.expand
        transformed = replace(
            self, expand=lambda batch: transform(expand(batch), batch)
        )
        if width is None:
            return transformed
        return replace(
            transformed,
            width=width,
            gene_ids=None,
            earlier_width=max(self.width, self.earlier_width),
        )

    def blocks(self, block_values: int = BLOCK_VALUES) -> BatchExpander:
        """Return a function that iterates over a partition, yielding dense blocks with their source rows."""
        expand = self.expand
        width = self.width
        block_rows = min(4096, max(1, block_values // max(self.width, 1)))
        chunk_rows = max(1, STEP_VALUES // max(width, self.earlier_width, 1))

        def iter_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
            for batch in batches:
                for start in range(0, batch.num_rows, block_rows):
                    batch_slice = batch.slice(start, block_rows)
                    block = np.empty((batch_slice.num_rows, width))
                    for offset in range(0, batch_slice.num_rows, chunk_rows):
                        block[offset : offset + chunk_rows] = expand(
                            batch_slice.slice(offset, chunk_rows)
                        )
                    yield block, batch_slice

        return iter_blocks

    def moments(
        self, scatter_fn: Callable[[np.ndarray], np.ndarray] = all_products
    ) -> Moments:
        """Compute the means and scatter in one pass, using ``scatter_fn`` to sum products of deviations.

        Blocks are centred on their own means and merged pairwise (Chan et al. 1983), which avoids
        precision loss when the data has a large offset.
        """
        iter_blocks = self.blocks()

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
            for block, _ in iter_blocks(batches):
                mean = block.mean(axis=0)
                block -= mean
                yield len(block), mean, scatter_fn(block)

        def merge(left: Summary, right: Summary) -> Summary:
            count = left[0] + right[0]
            mean_delta = right[1] - left[1]
            scatter = scatter_fn(
                mean_delta[None, :] * np.sqrt(left[0] * right[0] / count)
            )
            scatter += left[2]
            scatter += right[2]
            return count, left[1] + mean_delta * (right[0] / count), scatter

        empty = Moments(0, np.zeros(self.width), scatter_fn(np.zeros((0, self.width))))
        rows = self.rows_for_summary(empty.scatter.size)
        return Moments(
            *(
                tree_reduce(
                    rows, summarize, merge, empty.scatter.nbytes + empty.mean.nbytes
                )
                or empty
            )
        )

    def to_vectors(self, column: str = "vec") -> DataFrame:
        """Convert the matrix to a DataFrame with one array per cell."""
        iter_blocks = self.blocks()

        def to_vector_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, rows in iter_blocks(batches):
                yield pa.record_batch(
                    {"cell_id": rows["cell_id"], column: from_matrix(block)}
                )

        return self.rows.mapInArrow(
            to_vector_batches, f"cell_id bigint, {column} array<double>"
        )

    def gene_table(self, **per_gene: np.ndarray) -> DataFrame:
        """Return the mapping from column index to gene ID, with any fitted ``per_gene`` values."""
        gene_index = {
            "column_no": np.arange(self.width, dtype=np.int32),
            "gene_id": self.gene_ids,
        }
        return self.rows.sparkSession.createDataFrame(
            pa.table({**gene_index, **per_gene})
        ).coalesce(1)


def build_cell_rows(
    expression: Expression, value: str = "x"
) -> tuple[DataFrame, np.ndarray]:
    """Return one sparse row (``columns``, ``values``) per cell and the sorted gene IDs that the columns index."""
    genes = (
        expression.entries.select("gene_id").distinct()
        if expression.genes is None
        else expression.genes.frame
    )
    gene_ids = np.sort(collect_bounded(genes, MAX_GENES, "genes")["gene_id"].to_numpy())
    gene_index = pa.table(
        {"gene_id": gene_ids, "column_no": np.arange(len(gene_ids), dtype=np.int32)}
    )
    # MAX_GENES bounds both the broadcast and the per-cell arrays. The null-padded union keeps cells without entries.
    id_type = expression.entries.schema["cell_id"].dataType.simpleString()
    rows = (
        expression.entries.join(
            broadcast(genes.sparkSession.createDataFrame(gene_index)), "gene_id"
        )
        .selectExpr("cell_id", "column_no", f"double({value}) AS value")
        .mapInArrow(
            _group_entries_by_cell,
            f"cell_id {id_type}, columns array<int>, values array<double>",
        )
        .unionByName(expression.cells.frame.select("cell_id"), allowMissingColumns=True)
        .groupBy("cell_id")
        .agg(
            *(flatten(collect_list(name)).alias(name) for name in ("columns", "values"))
        )
    )
    return rows, gene_ids


def _group_entries_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to one row per cell, so Spark sorts far fewer rows for ``collect_list``."""
    for batch in filter(len, batches):
        cell_ids, columns, values = numbers(batch, "cell_id", "column_no", "value")
        order = np.argsort(cell_ids, kind="stable")
        starts = np.flatnonzero(changes(cell_ids[order]))
        list_arrays = (
            to_list_array(np.diff(starts, append=len(order)), array[order])
            for array in (columns, values)
        )
        yield pa.record_batch(
            [batch["cell_id"].take(order[starts]), *list_arrays],
            ["cell_id", "columns", "values"],
        )


def repartition_evenly(
    rows: DataFrame, n_cells: int, per_cell: DataFrame | None
) -> DataFrame:
    """Left-join any ``per_cell`` columns and hash-partition the rows evenly by ``cell_id``."""
    limit_arrow_batch_size(rows.sparkSession)
    if per_cell is not None:
        rows = rows.join(per_cell, "cell_id", "left")
    n_partitions = task_count(
        rows.sparkSession, n_cells, FEWEST_CELLS_PER_TASK, MOST_CELLS_PER_TASK
    )
    # Sorting by hash is deterministic across runs and mixes the samples for minibatch training.
    return rows.repartition(n_partitions, "cell_id").sortWithinPartitions(
        xxhash64("cell_id")
    )
