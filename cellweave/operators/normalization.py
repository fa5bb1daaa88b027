"""Depth normalisation: each cell is scaled to the same total, then log-transformed. Zeros stay implicit."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cellweave.operators.matrix import (
    compute_cell_margins,
    compute_gene_margins,
    has_gene_count_between,
    join_cells,
    drop_stored_zeros,
)
from cellweave.runtime import Measured, broadcast_if_small, checkpoint_with_size

TARGET_SUM = 1e4

# Exceeds the feature count of any genome. Above this limit, per-gene tables can't be assumed to be small.
MAX_GENES = 1_000_000


@dataclass(frozen=True)
class Expression:
    """A normalised expression layer that preserves the raw counts.

    ``entries`` has ``cell_id, gene_id, umis, normalized`` and ``x = ln(1 + normalized)``. ``cells`` lists
    every cell in the layer, so that statistics can account for implicit zeros. ``genes`` lists the genes,
    or is ``None`` to mean all genes with at least one entry.
    """

    entries: DataFrame
    cells: Measured
    genes: Measured | None = None

    @property
    def n_cells(self) -> int:
        return self.cells.n_rows

    def with_genes(self, genes: DataFrame) -> Self:
        """Subset the layer to ``genes`` without renormalising."""
        gene_ids = checkpoint_with_size(genes.select("gene_id"))
        entries = self.entries.join(gene_ids.for_join(), "gene_id", "semi").select(
            *self.entries.columns
        )
        return replace(self, entries=entries, genes=gene_ids)

    def with_cells(self, cells: DataFrame) -> Self:
        """Subset the layer to ``cells``, all of which must already be in the layer."""
        cell_ids = checkpoint_with_size(cells.select("cell_id"))
        return replace(
            self,
            entries=self.entries.join(cell_ids.for_join(), "cell_id", "semi"),
            cells=cell_ids,
        )

    def gene_moments(self, value_expr: str) -> DataFrame:
        """Compute each gene's ``mean`` and sample ``variance`` of ``value_expr`` over all cells, including zeros.

        The result is checkpointed and checked against ``MAX_GENES``, so it is safe to rank globally.
        """
        n = self.n_cells
        sums = self.entries.groupBy("gene_id").agg(
            expr(f"sum({value_expr}) AS total"),
            expr(f"sum({value_expr} * {value_expr}) AS squares"),
            expr(
                f"count(*) = {n} AND min({value_expr}) = max({value_expr}) AS constant"
            ),
        )
        if self.genes is not None:
            sums = self.genes.frame.join(sums, "gene_id", "left").fillna(
                0.0, ["total", "squares"]
            )
        sum_squared_deviations = (
            f"if(constant, 0, greatest(squares - try_divide(total * total, {n}), 0))"
        )
        moments = checkpoint_with_size(
            sums.selectExpr(
                "gene_id",
                f"try_divide(total, {n}) AS mean",
                f"try_divide({sum_squared_deviations}, {n} - 1) AS variance",
            )
        )
        if moments.n_rows > MAX_GENES:
            raise ValueError(
                f"the matrix has {moments.n_rows} genes; at most {MAX_GENES} are supported"
            )
        return moments.frame


def normalize(matrix: DataFrame, target_sum: float | None = TARGET_SUM) -> Expression:
    """Normalise every cell that has a positive entry. If ``target_sum`` is ``None``, use the counts unchanged."""
    entries = drop_stored_zeros(matrix).select("cell_id", "gene_id", "umis")
    cells = checkpoint_with_size(compute_cell_margins(entries))
    return Expression(
        _normalize_entries(join_cells(entries, cells, "total"), "total", target_sum),
        cells,
    )


def filter_and_normalize(
    matrix: DataFrame,
    min_genes: int = 500,
    max_genes: int | None = None,
    min_cells: int = 3,
    target_sum: float | None = TARGET_SUM,
) -> Expression:
    """Filter cells by detected gene count, keep genes detected in at least ``min_cells`` of them, and normalise."""
    counts = drop_stored_zeros(matrix).select("cell_id", "gene_id", "umis")
    cells = checkpoint_with_size(
        compute_cell_margins(counts).where(has_gene_count_between(min_genes, max_genes))
    )
    counts = join_cells(counts, cells, "total")
    margins = checkpoint_with_size(compute_gene_margins(counts).drop("total"))
    is_rare = col("n_cells") < min_cells
    genes = checkpoint_with_size(margins.frame.where(~is_rare).select("gene_id"))
    if genes.n_rows == margins.n_rows:
        return Expression(_normalize_entries(counts, "total", target_sum), cells, genes)
    # A rare gene has fewer than min_cells entries, so the table of corrections to the totals stays small
    # regardless of cell count. This avoids a second join between the matrix and the cell table.
    rare_genes = margins.narrowed(margins.frame.where(is_rare)).for_join("gene_id")
    dropped_totals = (
        counts.join(rare_genes, "gene_id", "semi")
        .groupBy("cell_id")
        .agg(F.sum("umis").alias("lost"))
    )
    filtered = counts.join(rare_genes, "gene_id", "anti").join(
        broadcast_if_small(dropped_totals), "cell_id", "left"
    )
    return Expression(
        _normalize_entries(filtered, "total - coalesce(lost, 0)", target_sum),
        cells,
        genes,
    )


def _normalize_entries(
    entries: DataFrame, total_expr: str, target_sum: float | None
) -> DataFrame:
    if target_sum is None:
        return entries.selectExpr(
            "cell_id",
            "gene_id",
            "umis",
            "double(umis) AS normalized",
            "double(umis) AS x",
        )
    scaled = entries.selectExpr(
        "cell_id",
        "gene_id",
        "umis",
        f"{float(target_sum)}D * umis / ({total_expr}) AS normalized",
    )
    return scaled.withColumn("x", expr("ln(1 + normalized)"))
