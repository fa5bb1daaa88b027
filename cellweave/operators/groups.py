"""Aggregations over groups of cells: composition, retention, expression and label voting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, try_divide

from cellweave.functions.numeric import percent_to_one_decimal
from cellweave.operators.matrix import drop_stored_zeros
from cellweave.operators.normalization import Expression
from cellweave.operators.ranking import with_position
from cellweave.operators.skew import salted_join
from cellweave.runtime import checkpoint, broadcast_if_small, checkpoint_with_size


def compute_composition(
    cells: DataFrame, keys: Sequence[str], min_size: int = 4
) -> DataFrame:
    """Count cells per group, drop groups below ``min_size``, and compute percentages within the first key."""
    group_counts = (
        cells.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("n_cells"))
    )
    total_cells = F.sum("n_cells").over(Window.partitionBy(keys[0]))
    filtered_counts = group_counts.where(col("n_cells") >= min_size).withColumn(
        "whole", total_cells
    )
    return filtered_counts.select(
        *keys, "n_cells", percent_to_one_decimal("n_cells", "whole").alias("pct")
    )


def pivot_by_label(
    groups: DataFrame, index: str, label: str, labels: Sequence[str], value: str
) -> DataFrame:
    """Pivot to one row per ``index``, with the mean ``value`` of each listed label as ``<value>_<label>``."""
    pivoted_df = groups.groupBy(index).pivot(label, list(labels)).agg(avg(value))
    return pivoted_df.toDF(index, *(f"{value}_{name}" for name in labels))


def cells_left(before_df: DataFrame, after_df: DataFrame, group_by: str) -> DataFrame:
    """Return each group's cell count in both tables and the percentage of cells retained."""
    combined_df = before_df.select(group_by, lit(False).alias("after")).union(
        after_df.select(group_by, lit(True))
    )
    counts = (
        combined_df.dropna()
        .groupBy(group_by)
        .agg(
            expr("count_if(NOT after) AS n_before"), expr("count_if(after) AS n_after")
        )
    )
    return counts.withColumn("pct_left", percent_to_one_decimal("n_after", "n_before"))


def compute_mean_expression(
    expression: Expression, cells: DataFrame, genes: DataFrame, label: str
) -> DataFrame:
    """Compute the mean of ``x`` for every label and gene, including zeros and cells without entries."""
    labelled_cells = checkpoint_with_size(cells.select("cell_id", label).dropna())
    entries = expression.entries.join(labelled_cells.for_join(), "cell_id")
    sums = entries.groupBy(label, "gene_id").agg(F.sum("x").alias("total"))
    gene_positions = checkpoint_with_size(
        with_position(genes.select("gene_id"), [], ["gene_id"]).drop("group_size")
    )
    return (
        labelled_cells.frame.groupBy(label)
        .agg(count("*").alias("n_cells"))
        .withColumn(
            "position", expr(f"explode(sequence(0L, {gene_positions.n_rows} - 1))")
        )
        .join(gene_positions.for_join(), "position")
        .join(sums, [label, "gene_id"], "left")
        .select(
            label, "gene_id", "n_cells", expr("coalesce(total, 0) / n_cells AS mean_x")
        )
    )


def pseudobulk(
    matrix: DataFrame, cells: DataFrame, keys: Sequence[str], min_cells: int
) -> DataFrame:
    """Compute each gene's total count and counts per million (CPM) in every group of at least ``min_cells`` cells."""
    keys = list(keys)
    cell_groups = checkpoint_with_size(cells.select("cell_id", *keys).dropna())
    sums = checkpoint(
        drop_stored_zeros(matrix)
        .select("cell_id", "gene_id", "umis")
        .join(cell_groups.for_join(), "cell_id")
        .groupBy(*keys, "gene_id")
        .agg(count("*").alias("n_expressing"), F.sum("umis").alias("umis"))
    )
    group_sizes = (
        cell_groups.frame.groupBy(*keys)
        .agg(count("*").alias("n_cells"))
        .where(col("n_cells") >= min_cells)
    )
    library_sizes = (
        sums.groupBy(*keys)
        .agg(F.sum("umis").alias("library_size"))
        .join(group_sizes, keys)
    )
    cpm = expr("1e6 * umis / library_size AS cpm")
    return sums.join(broadcast_if_small(library_sizes), keys).select(
        *keys, "gene_id", "n_cells", "n_expressing", "umis", cpm
    )


def vote_neighbor_labels(
    links: DataFrame, cells: DataFrame, label: str, n_links: int
) -> DataFrame:
    """Return each cell's own ``label`` and the most common one among its neighbours. Ties go to the smallest label.

    ``share`` is the winning label's fraction of ``n_votes``; unlabelled neighbours don't vote. A cell is
    flagged as ``suspect`` if a single label other than its own receives more than half of the votes.
    """
    labels = cells.select("cell_id", label)
    votes = salted_join(
        links, labels.toDF("neighbor_id", "vote"), "neighbor_id", n_links, "left"
    )
    vote_counts = votes.groupBy("cell_id", "vote").agg(count("vote").alias("votes"))
    top_labels = vote_counts.groupBy("cell_id").agg(
        expr("min((-votes, vote)).vote AS voted"),
        F.sum("votes").alias("n_votes"),
        try_divide(F.max("votes"), F.sum("votes")).alias("share"),
    )
    is_suspect = (
        ((col(label) != col("voted")) & (col("share") > 0.5))
        .eqNullSafe(True)
        .alias("suspect")
    )
    return top_labels.join(labels, "cell_id", "left").select(
        "cell_id", label, "voted", "n_votes", "share", is_suspect
    )
