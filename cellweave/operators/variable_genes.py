"""Select highly variable genes: those that vary more than others with similar mean expression.

One pass aggregates the matrix to two moments per gene. All window functions here run over that table, whose
size is bounded by the number of genes in the genome and checked by ``Expression.gene_moments``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cellweave.operators.normalization import Expression

N_VARIABLE_GENES = 2000

# The percentiles of mean expression that the robust method uses as bin edges.
BIN_PERCENTILES = range(10, 101, 5)

# The median absolute deviation of a standard normal variable.
NORMAL_MAD = 0.6744897501960817


def compute_robust_dispersion(
    expression: Expression, n_top: int | None = None
) -> DataFrame:
    """Score genes by dispersion relative to their bin's median (Zheng et al. 2017) and select the ``n_top`` highest.

    ``n_top`` defaults to a tenth of the genes. Ties at the cut-off are all selected, a null
    score is compared as 0, and with fewer than ``n_top`` scores every gene is selected.
    """
    # An interpolated percentile is below a gene's mean if and only if its index in the sorted means
    # is below the number of smaller means. Comparing ranks avoids floating-point error in bin assignment.
    edges_below = " + ".join(
        f"int({percentile} * (n_genes - 1) < 100 * n_smaller)"
        for percentile in BIN_PERCENTILES
    )
    binned = (
        expression.gene_moments("x")
        .coalesce(1)
        .selectExpr(
            "gene_id",
            "mean AS mean_x",
            "coalesce(try_divide(variance, mean), 0) AS dispersion",
            "rank() OVER (ORDER BY mean) - 1L AS n_smaller",
            "count(*) OVER () AS n_genes",
        )
        .selectExpr("*", f"{edges_below} AS bin_no")
    )
    score = f"""CASE WHEN spread > 0 THEN {NORMAL_MAD}D * (excess / spread)
                     WHEN excess != 0 THEN sign(excess) * double('inf') END"""
    scored = (
        binned.selectExpr(
            "*", "dispersion - median(dispersion) OVER (PARTITION BY bin_no) AS excess"
        )
        .selectExpr("*", "median(abs(excess)) OVER (PARTITION BY bin_no) AS spread")
        .selectExpr("*", f"{score} AS score")
        .selectExpr("*", "row_number() OVER (ORDER BY score DESC NULLS LAST) AS place")
    )
    cutoff = f"max(if(place = {'n_genes DIV 10' if n_top is None else int(n_top)}, score, NULL)) OVER ()"
    return scored.selectExpr(
        "gene_id",
        "mean_x",
        "bin_no",
        "score",
        f"coalesce(coalesce(score, 0) >= {cutoff}, true) AS selected",
    )


def compute_standardized_dispersion(
    expression: Expression, n_bins: int = 20
) -> DataFrame:
    """Compute the z-score of each gene's log dispersion within equal-width bins of log mean (Satija et al. 2015)."""
    edge = f"lowest + edge_no * ((highest - lowest) / {int(n_bins)})"
    bin_window = "OVER (PARTITION BY bin_no)"
    z = f"""CASE WHEN log_dispersion IS NULL THEN NULL
                 WHEN count(log_dispersion) {bin_window} = 1 THEN 1
                 ELSE try_divide(log_dispersion - avg(log_dispersion) {bin_window},
                                 stddev_samp(log_dispersion) {bin_window}) END"""
    return (
        expression.gene_moments("normalized")
        .coalesce(1)
        .selectExpr(
            "gene_id",
            "log1p(mean) AS log_mean",
            "ln(try_divide(variance, mean)) AS log_dispersion",
        )
        .selectExpr(
            "*", "min(log_mean) OVER () AS lowest", "max(log_mean) OVER () AS highest"
        )
        .selectExpr(
            "*",
            f"size(filter(sequence(0, {int(n_bins)} - 1), edge_no -> edge_no > 0 AND {edge} < log_mean)) AS bin_no",
        )
        .selectExpr("gene_id", "log_mean", "log_dispersion", f"{z} AS z")
    )


def select_by_cutoffs(
    scores: DataFrame,
    min_mean: float = 0.0125,
    max_mean: float = 3.0,
    min_z: float = 0.5,
) -> DataFrame:
    """Flag genes whose log mean and standardised dispersion are strictly within the cut-offs."""
    within_cutoffs = (
        (col("log_mean") > min_mean) & (col("log_mean") < max_mean) & (col("z") > min_z)
    )
    return scores.withColumn("selected", within_cutoffs.eqNullSafe(True))


def select_top_z(scores: DataFrame, n_top: int = N_VARIABLE_GENES) -> DataFrame:
    """Flag the ``n_top`` genes with the highest standardised dispersion, including ties at the cut-off."""
    return scores.withColumn(
        "selected",
        expr(
            f"z IS NOT NULL AND rank() OVER (ORDER BY z DESC NULLS LAST) <= {int(n_top)}"
        ),
    )


def keep_variable_genes(
    expression: Expression, n_top: int | None = N_VARIABLE_GENES, method: str = "robust"
) -> Expression:
    """Filter an expression layer to its variable genes, using the ``robust``, ``top_z`` or ``cutoffs`` method."""
    if method == "robust":
        scores = compute_robust_dispersion(expression, n_top)
    elif method == "top_z":
        scores = select_top_z(compute_standardized_dispersion(expression), n_top)
    elif method == "cutoffs":
        scores = select_by_cutoffs(compute_standardized_dispersion(expression))
    else:
        raise ValueError(
            f"method must be 'robust', 'top_z' or 'cutoffs', not {method!r}"
        )
    return expression.with_genes(scores.where("selected"))
