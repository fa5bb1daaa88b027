"""Score cell-cycle phases by comparing marker genes with controls of similar expression (Tirosh et al. 2016)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, collect_set, count, expr

from cellweave.operators.normalization import Expression
from cellweave.runtime import checkpoint_with_size

# Maps each phase label in the gene sets to its score column.
PHASE_SCORES = {"S": "s_score", "G2/M": "g2m_score"}


def cycle_scores(
    expression: Expression, genes: DataFrame, gene_sets: DataFrame, n_bins: int = 25
) -> DataFrame:
    """Compute each cell's S and G2/M scores and assign its ``phase``.

    A score is the mean expression of the phase's marker genes minus that of its controls: all other genes in
    the expression bins that contain a marker. This is a weighted sum of the cell's entries, so it takes one
    more scan of the matrix with two weights per gene. The score is null if there are no markers or no controls.
    """
    weights = checkpoint_with_size(
        _compute_gene_weights(expression, genes, gene_sets, n_bins)
    )
    score_columns = PHASE_SCORES.values()
    weight_counts = weights.frame.agg(
        *(count(column).alias(column) for column in score_columns)
    ).first()
    weighted_sums = (
        expression.entries.join(weights.for_join(), "gene_id")
        .groupBy("cell_id")
        .agg(*(expr(f"sum(x * {column}) AS {column}") for column in score_columns))
    )
    phase_expr = """CASE WHEN s_score IS NULL OR g2m_score IS NULL THEN NULL
                    WHEN s_score < 0 AND g2m_score < 0 THEN 'G1'
                    WHEN g2m_score > s_score THEN 'G2M' ELSE 'S' END"""
    return (
        expression.cells.frame.join(weighted_sums, "cell_id", "left")
        .selectExpr(
            "cell_id",
            *(
                (
                    f"coalesce({column}, 0) AS {column}"
                    if weight_counts[column]
                    else column
                )
                for column in score_columns
            ),
        )
        .withColumn("phase", expr(phase_expr))
    )


def _compute_gene_weights(
    expression: Expression, genes: DataFrame, gene_sets: DataFrame, n_bins: int
) -> DataFrame:
    """Compute a weight per gene and phase: ``1/n_members`` for markers, ``-1/n_controls`` for controls, else null."""
    gene_phases = (
        genes.join(gene_sets, "symbol")
        .groupBy("gene_id")
        .agg(collect_set("phase").alias("phases"))
    )
    weights = (
        expression.gene_moments("x")
        .join(gene_phases, "gene_id", "left")
        .selectExpr(
            "*",
            f"{int(n_bins)} * (row_number() OVER (ORDER BY mean, gene_id) - 1L) DIV count(*) OVER () AS tier",
        )
    )
    for phase, score_column in PHASE_SCORES.items():
        weight_expr = """CASE WHEN member AND n_controls > 0 THEN 1 / n_members
                         WHEN control THEN -1 / n_controls END"""
        weights = (
            weights.withColumn(
                "member", array_contains("phases", phase).eqNullSafe(True)
            )
            .withColumn(
                "control",
                expr("NOT member AND bool_or(member) OVER (PARTITION BY tier)"),
            )
            .withColumns(
                {
                    "n_members": expr("count_if(member) OVER ()"),
                    "n_controls": expr("count_if(control) OVER ()"),
                }
            )
            .withColumn(score_column, expr(weight_expr))
        )
    return weights.select("gene_id", *PHASE_SCORES.values()).dropna(
        how="all", subset=list(PHASE_SCORES.values())
    )
