"""Jobs that compute cell and gene QC metrics, apply QC filters and report on the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellweave.operators import groups, qc
from cellweave.operators.qc import QcRules
from cellweave.runtime import checkpoint
from cellweave.sources.container import Container
from cellweave.sources.sinks import resolve_output_folder
from cellweave.sources.tables import read_table

__all__ = [
    "cell_qc_metrics",
    "gene_qc_metrics",
    "qc_outlier_fences",
    "approx_qc_fences",
    "qc_filter_cells_first",
    "qc_filter_genes_first",
    "qc_filter_fixed_limits",
    "qc_funnel",
    "qc_cells_left",
    "qc_distributions",
    "group_composition",
    "group_composition_pivot",
]

_FILTERED_CELL_COLUMNS = (
    "cell_id",
    "sample_id",
    "n_genes",
    "total",
    "kept_genes",
    "kept_total",
)


def cell_qc_metrics(
    spark: SparkSession, source: str, organism: str = "human"
) -> DataFrame:
    """Compute each cell's detected gene count, depth, and mitochondrial and ribosomal percentages."""
    metrics = qc.cell_metrics(Container.open(spark, source), organism)
    return metrics.select(
        "cell_id", "n_genes", "total", "total_mt", "total_ribo", "pct_mt", "pct_ribo"
    )


def gene_qc_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each gene's detection count, mean and dropout rate, with its mitochondrial and ribosomal flags."""
    return qc.compute_gene_metrics(Container.open(spark, source))


def qc_outlier_fences(
    spark: SparkSession,
    source: str,
    group_by: str = "sample_id",
    organism: str = "human",
) -> DataFrame:
    """Compute per-sample outlier fences for the four cell metrics from their exact quartiles."""
    metrics = qc.cell_metrics(Container.open(spark, source), organism).select(
        group_by, *qc.METRICS
    )
    return qc.compute_outlier_fences(checkpoint(metrics), group_by)


def approx_qc_fences(
    spark: SparkSession,
    source: str,
    group_by: str = "sample_id",
    organism: str = "human",
) -> DataFrame:
    """Estimate per-sample outlier fences from quantile sketches, without sorting the cells."""
    return qc.approximate_outlier_fences(
        qc.cell_metrics(Container.open(spark, source), organism), group_by
    )


def _filter_and_write(
    spark: SparkSession, source: str, output: str | None, rules: QcRules
) -> tuple[Container, qc.QcResults]:
    filtered, qc_results = qc.filter_container(Container.open(spark, source), rules)
    filtered.write(
        resolve_output_folder(spark, output), qc_funnel=qc.build_qc_funnel(qc_results)
    )
    return filtered, qc_results


def qc_filter_cells_first(
    spark: SparkSession, source: str, output: str | None = None, **rules
) -> DataFrame:
    """Filter a container by depth, gene support, per-sample outlier fences and both singlet calls.

    ``rules`` are fields of ``QcRules``, such as ``group_by``, ``organism`` or ``max_pct_mt``. Writes the
    filtered container and its ``qc_funnel``, and returns the passing cells.
    """
    return _filter_and_write(spark, source, output, QcRules(**rules))[0].cells.select(
        *_FILTERED_CELL_COLUMNS
    )


def qc_filter_genes_first(
    spark: SparkSession, source: str, output: str | None = None, **rules
) -> DataFrame:
    """Filter out rarely detected genes, then cells with too few genes, then outliers. Doublets are retained."""
    return qc_filter_cells_first(
        spark, source, output, **{"genes_first": True, "singlet_calls": (), **rules}
    )


def qc_filter_fixed_limits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_genes: int = 200,
    min_cells: int = 3,
    max_genes: int = 6000,
    max_pct_mt: float = 10,
    max_total: int = 2500,
    organism: str = "human",
) -> DataFrame:
    """Filter a container by fixed thresholds instead of outlier fences, and return every cell's QC status."""
    rules = QcRules(
        organism=organism,
        min_genes=min_genes,
        min_cells=min_cells,
        max_genes=max_genes,
        max_pct_mt=max_pct_mt,
        max_total=max_total,
        ribo_fences=False,
        singlet_calls=("hashing_type",),
        genes_first=True,
    )
    _, qc_results = _filter_and_write(spark, source, output, rules)
    return qc_results.cells.select(
        "cell_id", "n_genes", "total", "pct_mt", "verdict"
    ).replace("hashing", "not_singlet", "verdict")


def _evaluate_qc_rules(spark: SparkSession, source: str, **rules) -> qc.QcResults:
    return qc.evaluate_cell_qc(Container.open(spark, source), QcRules(**rules))


def qc_funnel(spark: SparkSession, source: str, **rules) -> DataFrame:
    """Report how many cells remain after each QC filtering step."""
    return qc.build_qc_funnel(_evaluate_qc_rules(spark, source, **rules))


def qc_cells_left(
    spark: SparkSession, source: str, group_by: str = "sample_id", **rules
) -> DataFrame:
    """Compare each sample's cell count before and after QC filtering."""
    qc_results = _evaluate_qc_rules(spark, source, group_by=group_by, **rules)
    return groups.cells_left(qc_results.cells, qc_results.passing, group_by)


def qc_distributions(
    spark: SparkSession, source: str, group_by: str = "sample_id", **rules
) -> DataFrame:
    """Summarise each metric per sample before and after QC filtering, for use in violin plots."""
    return qc.summarize_metric_distributions(
        _evaluate_qc_rules(spark, source, group_by=group_by, **rules), group_by
    )


def group_composition(
    spark: SparkSession,
    source: str,
    keys: Sequence[str] = ("sample_id", "cell_type"),
    min_size: int = 4,
) -> DataFrame:
    """Compute each sample's cell type composition, excluding groups smaller than ``min_size``."""
    return groups.compute_composition(
        read_table(spark, source, "cells"), keys, min_size
    )


def group_composition_pivot(
    spark: SparkSession,
    source: str,
    index: str = "sample_id",
    label: str = "crispr_type",
    labels: Sequence[str] = ("singlet", "doublet", "unknown"),
) -> DataFrame:
    """Pivot each sample's percentages of guide singlets, doublets and unknown cells, for use in stacked bar charts."""
    return groups.pivot_by_label(
        group_composition(spark, source, (index, label)), index, label, labels, "pct"
    )
