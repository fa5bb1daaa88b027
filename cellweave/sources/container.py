"""Container for a sparse count matrix and its cell and gene metadata tables."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellweave.runtime import checkpoint_with_size, run_concurrently
from cellweave.sources.buckets import BucketSpec
from cellweave.sources.folders import exists
from cellweave.sources.sinks import write_tables
from cellweave.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Container:
    """A sparse ``matrix`` (one row per entry, missing pairs are 0) with ``cells`` and ``genes`` (one row per ID).

    If ``n_buckets`` is set, the matrix and cells are co-bucketed by ``cell_id`` into that many buckets. Per-cell
    operations then avoid shuffling the matrix, and derived containers inherit the bucketing.
    """

    matrix: DataFrame
    cells: DataFrame
    genes: DataFrame | None
    n_buckets: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str, need_genes: bool = True) -> Self:
        """Open a container, reading only its schemas. Jobs that only pass genes through can disable ``need_genes``."""
        load_genes = need_genes or exists(spark, table_path(folder, "genes"))
        matrix = read_table(spark, folder, "gene_counts")
        cells = read_table(spark, folder, "cells")
        bucket_spec = BucketSpec.at(spark, table_path(folder, "gene_counts"))
        return cls(
            matrix,
            cells,
            read_table(spark, folder, "genes") if load_genes else None,
            bucket_spec and bucket_spec.count,
        )

    @classmethod
    def open_piece(cls, spark: SparkSession, folder: str, split_no: int) -> Self:
        """Open one split written by :meth:`write_pieces`, using partition pruning to skip the others."""
        container = cls.open(spark, folder, need_genes=False)
        split_filter = col("split_no") == split_no
        matrix, cells = (
            df.where(split_filter).drop("split_no")
            for df in (container.matrix, container.cells)
        )
        return cls(matrix, cells, container.genes)

    def write(self, folder: str, **extra_tables: DataFrame) -> None:
        """Write the container and any extra tables to ``folder``."""
        if not self.n_buckets:
            write_tables(
                folder,
                gene_counts=self.matrix,
                cells=self.cells,
                genes=self.genes,
                **extra_tables
            )
            return
        bucket_spec = BucketSpec(self.n_buckets, ["cell_id"])
        run_concurrently(
            self.matrix.sparkSession,
            lambda: replace(bucket_spec, order=["gene_id"]).write(
                self.matrix, table_path(folder, "gene_counts")
            ),
            lambda: bucket_spec.write(self.cells, table_path(folder, "cells")),
            lambda: write_tables(folder, genes=self.genes, **extra_tables),
        )

    def write_pieces(self, folder: str) -> None:
        """Write the matrix and cells partitioned by ``split_no`` in a single pass. All splits share one gene table."""
        run_concurrently(
            self.matrix.sparkSession,
            lambda: self.matrix.write.partitionBy("split_no").parquet(
                table_path(folder, "gene_counts")
            ),
            lambda: self.cells.write.partitionBy("split_no").parquet(
                table_path(folder, "cells")
            ),
            lambda: write_tables(folder, genes=self.genes),
        )

    def with_cells(self, cells: DataFrame) -> Self:
        """Return a container with ``cells`` as its cell table and the matrix filtered to those cells."""
        selected = checkpoint_with_size(cells)
        return replace(
            self,
            cells=selected.frame,
            matrix=self.matrix.join(selected.for_join("cell_id"), "cell_id", "semi"),
        )

    def with_genes(self, gene_ids: DataFrame) -> Self:
        """Return a container filtered to ``gene_ids``. IDs missing from the gene table get null metadata."""
        selected = checkpoint_with_size(gene_ids.select("gene_id"))
        return replace(
            self,
            genes=selected.frame.join(self.genes, "gene_id", "left"),
            matrix=self.matrix.join(selected.for_join(), "gene_id", "semi").select(
                *self.matrix.columns
            ),
        )
