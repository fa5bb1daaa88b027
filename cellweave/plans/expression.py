"""Jobs that normalise the count matrix, select variable genes and reduce them to principal components.

``**preprocessing`` arguments are forwarded to ``Analysis.preprocess``. By default it keeps cells with at least
500 genes and genes detected in at least 3 cells, normalises to 10,000 per cell and selects 2,000 variable genes.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cellweave.analysis import Analysis
from cellweave.operators import (
    groups,
    linear,
    matrix,
    normalization,
    qc,
    variable_genes,
)
from cellweave.operators.cell_cycle import PHASE_SCORES, cycle_scores
from cellweave.operators.linear import CLIP, N_COMPONENTS
from cellweave.operators.normalization import TARGET_SUM
from cellweave.operators.variable_genes import N_VARIABLE_GENES
from cellweave.sources.sinks import resolve_output_folder, write_tables
from cellweave.sources.tables import read_gene_sets, read_table, table_path

__all__ = [
    "normalize_log_counts",
    "matrix_margin_sums",
    "mean_expression_by_type",
    "pseudobulk_counts",
    "variable_genes_robust",
    "variable_genes_cutoffs",
    "variable_genes_top_z",
    "preprocess_counts",
    "dense_variable_genes",
    "scale_variable_genes",
    "regress_out_depth",
    "cell_cycle_scores",
    "regress_out_cell_cycle",
    "pca_scores",
    "pca_whitened",
    "pca_axes",
    "pca_all_genes",
]


def preprocessed(spark: SparkSession, source: str, **preprocessing) -> Analysis:
    """Return an ``Analysis`` of the counts in ``source``, filtered, normalised and subset to the variable genes."""
    return Analysis(read_table(spark, source, "gene_counts")).preprocess(
        **preprocessing
    )


def _load_normalized_expression(
    spark: SparkSession, source: str, target_sum: float = TARGET_SUM
) -> normalization.Expression:
    return normalization.normalize(read_table(spark, source, "gene_counts"), target_sum)


def read_cycle_gene_sets(
    spark: SparkSession, source: str, gene_sets: str | None
) -> DataFrame:
    """Read cell cycle genes from the ``gene_sets`` CSV file if given, otherwise from the ``cycle_genes`` table."""
    return (
        read_gene_sets(spark, gene_sets)
        if gene_sets
        else read_table(spark, source, "cycle_genes")
    )


def normalize_log_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    target_sum: float = TARGET_SUM,
) -> DataFrame:
    """Normalise every cell to the same total, log-transform, and write the result as the ``normalized`` layer."""
    layer = _load_normalized_expression(spark, source, target_sum).entries.drop("umis")
    write_tables(resolve_output_folder(spark, output), normalized=layer)
    return layer


def matrix_margin_sums(spark: SparkSession, source: str) -> DataFrame:
    """Sum the counts and their squares along both axes, for use in computing means and variances."""
    return matrix.compute_margin_sums(read_table(spark, source, "gene_counts"))


def mean_expression_by_type(
    spark: SparkSession, source: str, label: str = "cell_type"
) -> DataFrame:
    """Compute the mean normalised expression of every gene in every cell type."""
    cells, genes = (read_table(spark, source, name) for name in ("cells", "genes"))
    return groups.compute_mean_expression(
        _load_normalized_expression(spark, source), cells, genes, label
    )


def pseudobulk_counts(
    spark: SparkSession,
    source: str,
    keys: Sequence[str] = ("sample_id", "cell_type"),
    min_cells: int = 5,
) -> DataFrame:
    """Sum raw counts per sample and cell type, for statistical tests that treat samples, not cells, as replicates."""
    counts, cells = (
        read_table(spark, source, name) for name in ("gene_counts", "cells")
    )
    return groups.pseudobulk(counts, cells, keys, min_cells)


def variable_genes_robust(
    spark: SparkSession,
    source: str,
    n_top: int | None = None,
    min_genes: int = 500,
    min_cells: int = 3,
) -> DataFrame:
    """Score genes by dispersion relative to the median of similarly expressed genes; select the top 10% by default."""
    layer = normalization.filter_and_normalize(
        read_table(spark, source, "gene_counts"), min_genes, min_cells=min_cells
    )
    return variable_genes.compute_robust_dispersion(layer, n_top)


def variable_genes_cutoffs(
    spark: SparkSession, source: str, **cutoffs: float
) -> DataFrame:
    """Select variable genes by cut-offs (``min_mean``, ``max_mean``, ``min_z``) on mean and standardised dispersion."""
    return variable_genes.select_by_cutoffs(
        variable_genes.compute_standardized_dispersion(
            _load_normalized_expression(spark, source)
        ),
        **cutoffs,
    )


def variable_genes_top_z(
    spark: SparkSession, source: str, n_top: int = N_VARIABLE_GENES
) -> DataFrame:
    """Select the genes with the highest standardised dispersion."""
    return variable_genes.select_top_z(
        variable_genes.compute_standardized_dispersion(
            _load_normalized_expression(spark, source)
        ),
        n_top,
    )


def preprocess_counts(
    spark: SparkSession, source: str, output: str | None = None, **preprocessing
) -> DataFrame:
    """Filter and normalise the matrix, and subset it to the variable genes.

    Writes the ``preprocessed``, ``kept_cells`` and ``kept_genes`` tables.
    """
    folder = resolve_output_folder(spark, output)
    layer = preprocessed(spark, source, **preprocessing).expression
    entries = layer.entries.select("cell_id", "gene_id", "x")
    write_tables(
        folder,
        preprocessed=entries,
        kept_cells=layer.cells.frame,
        kept_genes=layer.genes.frame,
    )
    return spark.read.schema(entries.schema).parquet(table_path(folder, "preprocessed"))


def dense_variable_genes(
    spark: SparkSession, source: str, output: str | None = None, **preprocessing
) -> DataFrame:
    """Return one dense vector of variable gene expression per cell, and write the ordering to ``gene_order``."""
    dense = preprocessed(spark, source, **preprocessing).dense_matrix()
    write_tables(resolve_output_folder(spark, output), gene_order=dense.gene_table())
    return dense.to_vectors()


def scale_variable_genes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clip: float = CLIP,
    **preprocessing,
) -> DataFrame:
    """Return standardised, clipped variable genes as dense cell vectors; write scaling parameters to ``gene_order``."""
    dense = preprocessed(spark, source, **preprocessing).dense_matrix()
    scaling = linear.fit_scaling(dense)
    write_tables(
        resolve_output_folder(spark, output),
        gene_order=dense.gene_table(mean=scaling.mean, deviation=scaling.deviation),
    )
    return scaling.apply(dense, clip).to_vectors()


def regress_out_depth(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    organism: str = "human",
    **preprocessing,
) -> DataFrame:
    """Regress out sequencing depth and mitochondrial percentage from every variable gene."""
    analysis = preprocessed(spark, source, **preprocessing)
    metrics = qc.entry_metrics(
        analysis.matrix, read_table(spark, source, "genes"), organism
    )
    residuals = (
        replace(analysis, cells=metrics).regress_out(["total", "pct_mt"]).dense_matrix()
    )
    write_tables(
        resolve_output_folder(spark, output), gene_order=residuals.gene_table()
    )
    return residuals.to_vectors("residuals")


def cell_cycle_scores(
    spark: SparkSession, source: str, gene_sets: str | None = None
) -> DataFrame:
    """Compute S and G2/M scores for every cell and assign its phase. ``gene_sets`` is a CSV of phase and symbol."""
    return cycle_scores(
        _load_normalized_expression(spark, source),
        read_table(spark, source, "genes"),
        read_cycle_gene_sets(spark, source, gene_sets),
    )


def regress_out_cell_cycle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    gene_sets: str | None = None,
    n_top: int = N_VARIABLE_GENES,
    min_genes: int = 500,
    min_cells: int = 3,
) -> DataFrame:
    """Regress out cell cycle scores from every variable gene, and write ``gene_order`` and ``cycle_scores``."""
    analysis = Analysis(
        read_table(spark, source, "gene_counts"),
        genes=read_table(spark, source, "genes"),
    )
    filtered = analysis.filter_depth(min_genes, min_cells=min_cells)
    scored = filtered.score_cell_cycle(read_cycle_gene_sets(spark, source, gene_sets))
    residuals = (
        scored.select_variable_genes(n_top)
        .regress_out(list(PHASE_SCORES.values()))
        .dense_matrix()
    )
    write_tables(
        resolve_output_folder(spark, output),
        gene_order=residuals.gene_table(),
        cycle_scores=scored.cells,
    )
    return residuals.to_vectors("residuals")


def pca_scores(
    spark: SparkSession, source: str, n_components: int = N_COMPONENTS, **preprocessing
) -> DataFrame:
    """Project the cells onto the leading principal components of the scaled variable genes."""
    return (
        preprocessed(spark, source, **preprocessing)
        .scale()
        .pca(n_components)
        .embedding("pca")
    )


def pca_whitened(
    spark: SparkSession, source: str, n_components: int = N_COMPONENTS, **preprocessing
) -> DataFrame:
    """Compute principal components of the unscaled variable genes, each rescaled to unit variance."""
    return (
        preprocessed(spark, source, **preprocessing)
        .pca(n_components, whiten=True)
        .embedding("pca_whitened")
    )


def pca_axes(
    spark: SparkSession, source: str, n_components: int = N_COMPONENTS, **preprocessing
) -> DataFrame:
    """Report the gene loadings and explained variance of the principal components."""
    scaled = preprocessed(spark, source, **preprocessing).scale().dense_matrix()
    return linear.fit_pca(scaled, n_components).loadings(scaled)


def pca_all_genes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    n_components: int = N_COMPONENTS,
    name: str = "pca",
    tolerance: float = linear.GOOD_TOLERANCE,
    **filtering,
) -> DataFrame:
    """Compute principal components of the whole normalised matrix, without selecting or scaling genes.

    Supports any number of genes. ``filtering`` is forwarded to ``Analysis.filter_depth``, and the components are
    written as the embedding ``name``. The error in each variance is approximately ``tolerance`` squared.
    """
    normalized = Analysis(read_table(spark, source, "gene_counts")).filter_depth(
        **filtering
    )
    components = normalized.sparse_pca(n_components, tolerance).embedding("pca")
    write_tables(resolve_output_folder(spark, output), **{name: components})
    return components
