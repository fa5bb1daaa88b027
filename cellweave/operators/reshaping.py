"""Sampling, splitting and concatenating containers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    when,
    xxhash64,
)

from cellweave.operators.ranking import with_position
from cellweave.runtime import checkpoint, broadcast_if_small, checkpoint_with_size
from cellweave.sources.container import Container


def sample_cells_by_group(
    cells: DataFrame,
    group_col: str,
    amounts: Mapping[str, float],
    unit: str,
    seed: int = 0,
) -> DataFrame:
    """Flag a uniform sample of each group in ``amounts`` as ``kept``, along with all cells in other groups.

    ``unit`` specifies whether ``amounts`` holds cell counts (``count``) or fractions of the group size
    (``fraction``, rounded half to even). Cells are selected in order of a hash of their id and the
    seed, so the sample is independent of partitioning and row order.
    """
    if unit not in ("count", "fraction"):
        raise ValueError(f"unit must be 'count' or 'fraction', not {unit!r}")
    if any(amount < 0 for amount in amounts.values()):
        raise ValueError("amounts must not be negative")
    amount = coalesce(
        *(
            when(col(group_col) == group, float(size))
            for group, size in amounts.items()
        ),
        lit(None),
    )
    sample_size = amount if unit == "count" else bround(amount * col("group_size"))
    return (
        with_position(cells, [group_col], [xxhash64(lit(seed), "cell_id"), "cell_id"])
        .withColumn("group_kept", least("group_size", sample_size.cast("bigint")))
        .withColumn("kept", expr("position < group_kept"))
        .drop("position")
    )


def split(container: Container, n_splits: int) -> Container:
    """Add ``split_no`` to cells and matrix entries, using equal-sized splits in cell id order. The last may be smaller."""
    if n_splits < 1:
        raise ValueError("n_splits must be at least 1")
    cells = checkpoint_with_size(
        with_position(container.cells, [], ["cell_id"])
        .withColumn(
            "split_no",
            expr(
                f"int(position DIV ((group_size + {int(n_splits)} - 1) DIV {int(n_splits)}))"
            ),
        )
        .withColumnRenamed("position", "row_no")
        .drop("group_size")
    )
    return Container(
        container.matrix.join(cells.for_join("cell_id", "split_no"), "cell_id"),
        cells.frame,
        container.genes,
    )


def concatenate(containers: Sequence[Container]) -> Container:
    """Concatenate containers with disjoint cells, keeping every gene and every metadata column."""

    def union_all(dfs: list[DataFrame]) -> DataFrame:
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    genes = [
        part.genes.withColumn("part_no", lit(part_no))
        for part_no, part in enumerate(containers)
    ]
    combined = Container(
        union_all([part.matrix for part in containers]),
        union_all([part.cells for part in containers]),
        union_all(genes),
    )
    return concatenate_stack(combined, "part_no")


def concatenate_stack(combined: Container, source_col: str) -> Container:
    """Concatenate containers that were read together, where ``source_col`` identifies each gene row's source.

    Genes are deduplicated by id, keeping the metadata and ``source_col`` value of the first source that has them.
    ``column_no`` orders genes by that source and then by id, and ``n_containers`` counts each gene's sources.
    """
    metadata_cols = [
        column
        for column in combined.genes.columns
        if column not in ("gene_id", "column_no", "n_containers")
    ]
    gene_sources = combined.genes.groupBy("gene_id").agg(
        F.min(source_col).alias(source_col), count("*").alias("n_containers")
    )
    unique_genes = checkpoint(
        combined.genes.select("gene_id", *metadata_cols).join(
            broadcast_if_small(gene_sources), ["gene_id", source_col]
        )
    )
    indexed_genes = with_position(unique_genes, [], [source_col, "gene_id"])
    return Container(
        combined.matrix,
        combined.cells,
        indexed_genes.select(*unique_genes.columns, expr("int(position) AS column_no")),
    )
