"""Jobs that require study-specific samples, targets or features, configured for the example study.

The generic jobs have no defaults for these values. Copy this module to keep your study's configuration in one place.
"""

from pyspark.sql import DataFrame, SparkSession

from cellweave.operators.controls import IS_CONTROL
from cellweave.plans import containers, graphs, replicates, workflows

__all__ = [
    "select_cells",
    "subsample_targets_by_count",
    "subsample_targets_by_fraction",
    "annotate_cells_with_features",
    "explore_te_on_cell_map",
    "marker_genes_two_groups",
]

SAMPLES = (
    "DQ00000_rep1",
    "DQ00000_rep2",
    "DQ00001_rep1",
    "DQ00001_rep2",
    "DQ00001_rep3",
)
MAIN_TARGET = "KOQ1"
TARGET_SIZES = {"NTC": 50, "KOQ1": 25, "KOQ2": 3}
TARGET_FRACTIONS = {"NTC": 0.5, "KOQ1": 0.25}

# Transposable elements and genes used to annotate cells, keyed by output column name.
TE_FEATURES = {"te_a": "ValkA", "te_b": "ValkB"}
FEATURES = {**TE_FEATURES, "gene_a": "RPLQ1", "gene_b": "RPSQ1"}


def select_cells(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a container of the control cells from the study's first five replicates."""
    return containers.select_cells(spark, source, output, SAMPLES, IS_CONTROL)


def subsample_targets_by_count(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a container with the controls and two knockouts downsampled to fixed cell counts."""
    return containers.subsample_targets_by_count(
        spark, source, output, sizes=TARGET_SIZES
    )


def subsample_targets_by_fraction(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a container with the controls downsampled to 50% and the main knockout to 25%."""
    return containers.subsample_targets_by_fraction(
        spark, source, output, fractions=TARGET_FRACTIONS
    )


def annotate_cells_with_features(spark: SparkSession, source: str) -> DataFrame:
    """Join the counts of two transposable elements and two ribosomal genes to the cell metadata."""
    return replicates.annotate_cells_with_features(spark, source, FEATURES)


def explore_te_on_cell_map(spark: SparkSession, source: str) -> DataFrame:
    """Build the cell map table with two transposable elements to colour the cells by."""
    return graphs.explore_te_on_cell_map(spark, source, TE_FEATURES)


def marker_genes_two_groups(spark: SparkSession, source: str) -> DataFrame:
    """Rank genes by differential expression between the main knockout and the controls."""
    return workflows.marker_genes_two_groups(spark, source, MAIN_TARGET)
