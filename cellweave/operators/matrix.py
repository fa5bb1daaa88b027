"""Marginal totals and filters for the sparse count matrix ``(cell_id, gene_id, umis)``.

Each filter aggregates the matrix to a table of ids, which is cheap thanks to partial aggregation, and
then joins that table back. The matrix itself is shuffled only if the id table is too large to broadcast
and the matrix isn't bucketed by cell.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cellweave.operators.ranking import with_position
from cellweave.runtime import Measured, broadcast_if_small, checkpoint_with_size, stage
from cellweave.sources.buckets import is_bucketed_by


def drop_stored_zeros(matrix: DataFrame) -> DataFrame:
    """Drop explicitly stored zeros from the matrix."""
    return matrix.where("umis > 0")


def compute_cell_margins(matrix: DataFrame) -> DataFrame:
    """Compute the row count (``n_genes``) and UMI sum (``total``) for each cell."""
    return matrix.groupBy("cell_id").agg(
        count("*").alias("n_genes"), F.sum("umis").alias("total")
    )


def compute_gene_margins(matrix: DataFrame) -> DataFrame:
    """Compute the row count (``n_cells``) and UMI sum (``total``) for each gene."""
    return matrix.groupBy("gene_id").agg(
        count("*").alias("n_cells"), F.sum("umis").alias("total")
    )


def compute_margin_sums(matrix: DataFrame) -> DataFrame:
    """Compute the positive entry count, sum and sum of squares per gene and per cell."""
    aggregations = [
        expr("count_if(umis > 0) AS n_positive"),
        expr("sum(umis) AS total"),
        expr("sum(bigint(umis) * umis) AS total_squares"),
    ]
    by_gene, by_cell = (
        matrix.groupBy(lit(axis).alias("axis"), col(f"{axis}_id").alias("item_id")).agg(
            *aggregations
        )
        for axis in ("gene", "cell")
    )
    return by_gene.union(by_cell)


def has_gene_count_between(min_genes: int, max_genes: int | None = None) -> Column:
    """Return a predicate that checks whether ``n_genes`` is within the inclusive bounds."""
    return (
        col("n_genes") >= min_genes
        if max_genes is None
        else col("n_genes").between(min_genes, max_genes)
    )


def join_cells(matrix: DataFrame, cells: Measured, *columns: str) -> DataFrame:
    """Inner join the matrix to ``cells`` and add their ``columns``. The result is suitable for repeated reads.

    If ``cells`` is too large to broadcast, the result is staged so that the shuffle runs only once. A matrix
    bucketed by cell needs no shuffle.
    """
    cell_lookup = cells.narrowed(cells.frame.select("cell_id", *columns))
    joined = matrix.join(cell_lookup.for_join(), "cell_id")
    return (
        joined
        if cell_lookup.broadcastable or is_bucketed_by(matrix, "cell_id")
        else stage(joined)
    )


def filter_cells(
    matrix: DataFrame,
    min_genes: int,
    max_genes: int | None = None,
    max_cells: int | None = None,
) -> tuple[DataFrame, Measured]:
    """Keep cells whose row count is within the bounds, and return their entries and margins.

    If ``max_cells`` is set, only the first ``max_cells`` cells by id are considered.
    """
    margins = (
        compute_cell_margins(matrix)
        if max_cells is None
        else first_cells(compute_cell_margins(matrix), max_cells)
    )
    cells = checkpoint_with_size(
        margins.where(has_gene_count_between(min_genes, max_genes))
    )
    return join_cells(matrix, cells), cells


def filter_genes(
    matrix: DataFrame, condition: Column | str
) -> tuple[DataFrame, Measured]:
    """Return the entries and margins of genes whose margins satisfy ``condition``, e.g. ``"n_cells >= 3"``."""
    genes = checkpoint_with_size(compute_gene_margins(matrix).where(condition))
    return (
        matrix.join(genes.for_join("gene_id"), "gene_id", "semi").select(
            *matrix.columns
        ),
        genes,
    )


def first_cells(cells: DataFrame, max_cells: int) -> DataFrame:
    """Return the ``max_cells`` cells with the smallest ids."""
    return (
        with_position(cells, [], ["cell_id"])
        .where(col("position") < max_cells)
        .select(*cells.columns)
    )


def compute_filtered_margins(matrix: DataFrame, genes: Measured) -> DataFrame:
    """Compute cell margins overall (``n_genes``, ``total``) and over ``genes`` (``kept_genes``, ``kept_total``)."""
    flagged = matrix.join(genes.for_join("gene_id", "true AS kept"), "gene_id", "left")
    return flagged.groupBy("cell_id").agg(
        count("*").alias("n_genes"),
        F.sum("umis").alias("total"),
        count("kept").alias("kept_genes"),
        expr("sum(if(kept, umis, 0)) AS kept_total"),
    )


def with_entry_status(
    matrix: DataFrame, cells: DataFrame, genes: DataFrame
) -> DataFrame:
    """Add ``status``: the first match among ``unknown_cell``, ``unknown_gene``, ``stored_zero`` and ``loaded``."""
    status_expr = """CASE WHEN known_cell IS NULL THEN 'unknown_cell'
                     WHEN known_gene IS NULL THEN 'unknown_gene'
                     WHEN umis > 0 THEN 'loaded' ELSE 'stored_zero' END AS status"""
    return (
        matrix.join(
            broadcast_if_small(cells.selectExpr("cell_id", "true AS known_cell")),
            "cell_id",
            "left",
        )
        .join(
            broadcast_if_small(genes.selectExpr("gene_id", "true AS known_gene")),
            "gene_id",
            "left",
        )
        .select(*matrix.columns, expr(status_expr))
    )


def build_load_report(entries: DataFrame) -> DataFrame:
    """Report entry counts by status, plus the loaded cell, gene and UMI counts, for each source sample."""
    statuses = ["unknown_cell", "unknown_gene", "stored_zero", "loaded"]
    per_cell = entries.groupBy("cell_id", "sample_id").agg(
        count("*").alias("entries"),
        *(expr(f"count_if(status = '{status}') AS {status}") for status in statuses),
        expr("sum(if(status = 'loaded', umis, 0)) AS total"),
    )
    per_sample = per_cell.groupBy("sample_id").agg(
        *(F.sum(name).alias(name) for name in ("entries", *statuses, "total")),
        expr("count_if(loaded > 0) AS n_cells"),
    )
    # collect_set is bounded by the number of genes in the genome, and shuffles one row instead of one per gene.
    loaded = entries.where("status = 'loaded'")
    gene_counts = loaded.groupBy("sample_id").agg(
        expr("bigint(size(collect_set(gene_id))) AS n_genes")
    )
    report = per_sample.join(gene_counts, "sample_id", "left").fillna(0, ["n_genes"])
    return report.select(
        "sample_id", "entries", *statuses, "n_cells", "n_genes", "total"
    )
