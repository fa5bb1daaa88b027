"""Jobs that load, filter, sample, split and concatenate containers of matrix, cells and genes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from cellweave.operators import matrix, normalization, qc, reshaping
from cellweave.operators.ranking import with_position
from cellweave.runtime import checkpoint, run_concurrently
from cellweave.sources.buckets import estimate_bucket_count
from cellweave.sources.container import Container
from cellweave.sources.sinks import resolve_output_folder, write_tables
from cellweave.sources.tables import read_table

__all__ = [
    "load_cell_container",
    "bucket_cell_container",
    "read_matrix_with_filter",
    "first_cells_trial",
    "select_cells",
    "filter_genes_by_total",
    "subsample_targets_by_count",
    "subsample_targets_by_fraction",
    "split_cells",
    "concat_containers",
]

SAMPLED_GENE_COLUMNS = ("gene_id", "accession", "symbol", "gene_type")


def load_cell_container(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the matrix's referential integrity, write a cleaned container, and return a per-sample load report.

    Entries that reference unknown cells or genes are written to ``quarantine``, and explicit zeros are dropped.
    """
    container = Container.open(spark, source)
    entries = matrix.with_entry_status(
        container.matrix, container.cells, container.genes
    )
    cleaned = replace(
        container, matrix=entries.where("status = 'loaded'").drop("status")
    )
    quarantine = entries.where("status IN ('unknown_cell', 'unknown_gene')")
    report, _ = run_concurrently(
        spark,
        lambda: checkpoint(matrix.build_load_report(entries)),
        lambda: cleaned.write(
            resolve_output_folder(spark, output), quarantine=quarantine
        ),
    )
    return report


def bucket_cell_container(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_buckets: int | None = None,
    organism: str = "human",
) -> DataFrame:
    """Write a container bucketed by cell, so downstream jobs avoid shuffling the matrix, and return per-cell metrics.

    Defaults to one bucket per input split of the matrix. The metrics are computed from the written container: the
    QC metrics, plus the mean and maximum log-normalised expression of the genes detected in each cell.
    """
    folder = resolve_output_folder(spark, output)
    container = Container.open(spark, source)
    replace(
        container, n_buckets=n_buckets or estimate_bucket_count(container.matrix)
    ).write(folder)
    bucketed = Container.open(spark, folder)
    expression_by_cell = normalization.normalize(bucketed.matrix).entries.groupBy(
        "cell_id"
    )
    metrics = qc.cell_metrics(bucketed, organism).select("cell_id", *qc.METRICS)
    return metrics.join(
        expression_by_cell.agg(
            avg("x").alias("mean_level"), F.max("x").alias("top_level")
        ),
        "cell_id",
        "left",
    )


def read_matrix_with_filter(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_genes: int = 200,
    max_genes: int | None = 6000,
    total_above: int = 1,
    max_cells: int | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Filter cells by number of entries and genes by total count, and write the resulting matrix.

    Explicit zeros count as entries here. ``max_cells`` limits a trial run to the first cells. ``transform`` can
    modify the retained cells' rows before gene filtering, for example with ``mapInPandas``. Returns the
    retained genes with their new column indices.
    """
    entries, _ = matrix.filter_cells(
        read_table(spark, source, "gene_counts"), min_genes, max_genes, max_cells
    )
    entries, genes = matrix.filter_genes(
        transform(entries) if transform else entries, col("total") > total_above
    )
    indexed_genes = with_position(genes.frame, [], ["gene_id"]).selectExpr(
        "gene_id", "int(position) AS column_no", "n_cells AS entries", "total"
    )
    write_tables(
        resolve_output_folder(spark, output),
        gene_counts=entries,
        kept_genes=indexed_genes,
    )
    return indexed_genes


def first_cells_trial(
    spark: SparkSession,
    source: str,
    max_cells: int = 300,
    min_genes: int = 200,
    max_genes: int | None = 6000,
) -> DataFrame:
    """Run the cell filter on the first ``max_cells`` cells, and count the retained cells that express each gene."""
    container = Container.open(spark, source)
    subset = container.with_cells(
        matrix.first_cells(container.cells.select("cell_id"), max_cells)
    )
    entries, retained_cells = matrix.filter_cells(
        checkpoint(matrix.drop_stored_zeros(subset.matrix).drop("sample_id")),
        min_genes,
        max_genes,
    )
    return container.genes.join(
        matrix.compute_gene_margins(entries), "gene_id", "left"
    ).selectExpr(
        "gene_id",
        "coalesce(n_cells, 0) AS n_cells",
        f"{retained_cells.n_rows}L AS kept_cells",
    )


def select_cells(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    samples: Sequence[str] | None = None,
    condition: Column | str | None = None,
) -> DataFrame:
    """Write a container of the cells in ``samples`` that match a SQL condition. ``None`` disables either filter."""
    container = Container.open(spark, source, need_genes=False)
    cells = (
        container.cells
        if samples is None
        else container.cells.where(col("sample_id").isin(*samples))
    )
    subset = container.with_cells(
        cells if condition is None else cells.where(condition)
    )
    folder = resolve_output_folder(spark, output)
    subset.write(folder)
    margins = matrix.compute_cell_margins(
        matrix.drop_stored_zeros(read_table(spark, folder, "gene_counts"))
    )
    cell_metadata = subset.cells.select("cell_id", "cell_name", "sample_id", "guide")
    return cell_metadata.join(margins, "cell_id", "left").fillna(
        0, ["n_genes", "total"]
    )


def filter_genes_by_total(
    spark: SparkSession, source: str, output: str | None = None, min_total: int = 3
) -> DataFrame:
    """Write the matrix without genes whose total is below ``min_total``; return per-cell counts before and after."""
    entries = matrix.drop_stored_zeros(read_table(spark, source, "gene_counts"))
    filtered, genes = matrix.filter_genes(entries, col("total") >= min_total)
    margins, _ = run_concurrently(
        spark,
        lambda: checkpoint(matrix.compute_filtered_margins(entries, genes)),
        lambda: write_tables(
            resolve_output_folder(spark, output),
            gene_counts=filtered,
            kept_genes=genes.frame,
        ),
    )
    return margins


def _subsample(
    spark: SparkSession,
    source: str,
    output: str | None,
    amounts: Mapping[str, float],
    unit: str,
    seed: int,
) -> DataFrame:
    container = Container.open(spark, source)
    flagged_cells = reshaping.sample_cells_by_group(
        container.cells, "target_gene", amounts, unit, seed
    )
    genes = container.genes.select(
        *(
            column
            for column in SAMPLED_GENE_COLUMNS
            if column in container.genes.columns
        )
    )
    replace(container, genes=genes).with_cells(
        flagged_cells.where("kept").select(*container.cells.columns)
    ).write(resolve_output_folder(spark, output))
    return flagged_cells.select(
        "cell_id", "target_gene", "group_size", "group_kept", "kept"
    )


def subsample_targets_by_count(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    sizes: Mapping[str, int],
    seed: int = 0,
) -> DataFrame:
    """Write a container with the listed perturbations downsampled to fixed cell counts and all others unchanged."""
    return _subsample(spark, source, output, sizes, "count", seed)


def subsample_targets_by_fraction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    fractions: Mapping[str, float],
    seed: int = 0,
) -> DataFrame:
    """Write a container with the listed perturbations downsampled to the given fractions and all others unchanged."""
    return _subsample(spark, source, output, fractions, "fraction", seed)


def split_cells(
    spark: SparkSession, source: str, output: str | None = None, n_splits: int = 8
) -> DataFrame:
    """Split a container into contiguous, equal-sized shards that can be read with ``Container.open_piece``."""
    shards = reshaping.split(Container.open(spark, source, need_genes=False), n_splits)
    entry_counts = shards.matrix.groupBy("cell_id").agg(count("*").alias("entries"))
    report = (
        shards.cells.select("cell_id", "row_no", "split_no")
        .join(entry_counts, "cell_id", "left")
        .fillna(0, ["entries"])
    )
    return run_concurrently(
        spark,
        lambda: checkpoint(report),
        lambda: shards.write_pieces(resolve_output_folder(spark, output)),
    )[0]


def concat_containers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    others: Sequence[str] = (),
) -> DataFrame:
    """Concatenate the containers in ``source`` and ``others``, keeping the union of their genes."""
    return write_concatenated_container(
        reshaping.concatenate(
            [Container.open(spark, folder) for folder in (source, *others)]
        ),
        output,
    )


def write_concatenated_container(
    container: Container, output: str | None = None
) -> DataFrame:
    """Write a concatenated container, and return its genes with ``entries`` and ``total`` from the written matrix."""
    spark = container.matrix.sparkSession
    folder = resolve_output_folder(spark, output)
    container.write(folder)
    margins = matrix.compute_gene_margins(
        read_table(spark, folder, "gene_counts")
    ).withColumnRenamed("n_cells", "entries")
    return container.genes.join(margins, "gene_id", "left").fillna(
        0, ["entries", "total"]
    )
