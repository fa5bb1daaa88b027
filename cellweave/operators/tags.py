"""Demultiplexing: assign a hashtag or guide to each cell using the margin between its top two tag counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from cellweave.operators.controls import CONTROL_TARGET
from cellweave.operators.matrix import compute_cell_margins, drop_stored_zeros
from cellweave.runtime import (
    checkpoint,
    collect_bounded,
    broadcast_if_small,
    checkpoint_with_size,
)

MIN_UMIS = 5
MIN_MARGIN = 2.0
MAX_ASSAYS = 100

# For each assay, the cell columns that hold the upstream call and the upstream tag.
UPSTREAM_COLUMNS = {
    "hashing": ("hashing_type", "hashtag"),
    "crispr": ("crispr_type", "guide"),
}


def get_top_tags(tag_counts: DataFrame, library: DataFrame) -> DataFrame:
    """Return the top tag and the top two counts for each cell and assay with a positive count.

    Ties are broken by the smaller tag id.
    """
    # A cell has at most one row per tag in the library.
    rank_window = "OVER (PARTITION BY cell_id, assay ORDER BY umis DESC, tag_id)"
    ranked = (
        drop_stored_zeros(tag_counts)
        .join(library, "tag_id")
        .selectExpr(
            "*",
            f"row_number() {rank_window} AS place",
            f"lead(umis, 1, 0) {rank_window} AS runner_up",
        )
    )
    return ranked.where("place = 1").selectExpr(
        "cell_id",
        "assay",
        "tag_id",
        "tag_name",
        "target_gene",
        "bigint(umis) AS best_umis",
        "bigint(runner_up) AS second_umis",
    )


def with_top_two_counts(
    tag_counts: DataFrame, library: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return one row per cell and assay, adding ``best_tag``, ``best_umis`` and ``second_umis``.

    In a cell without counts all tags tie at 0, so it gets the assay's first tag.
    """
    first_tags = library.groupBy("assay").agg(
        min_by("tag_name", "tag_id").alias("first_tag")
    )
    assays = [
        struct(lit(row["assay"]), lit(row["first_tag"]))
        for row in collect_bounded(first_tags, MAX_ASSAYS, "assays").to_pylist()
    ]
    per_assay = cells.select(
        "*",
        inline(array(*assays).cast("array<struct<assay: string, first_tag: string>>")),
    )
    return per_assay.join(
        get_top_tags(tag_counts, library).drop("target_gene"),
        ["cell_id", "assay"],
        "left",
    ).select(
        *cells.columns,
        "assay",
        expr("coalesce(tag_name, first_tag) AS best_tag"),
        expr("coalesce(best_umis, 0) AS best_umis"),
        expr("coalesce(second_umis, 0) AS second_umis"),
    )


def call_by_margin(
    top_counts: DataFrame, min_umis: int = MIN_UMIS, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Call a ``singlet`` where the top count exceeds ``min_margin`` times the second, regardless of ``min_umis``.

    Other cells are ``doublet`` if the top count exceeds ``min_umis``, and ``unknown`` otherwise.
    """
    return top_counts.selectExpr(
        "*",
        """CASE WHEN second_umis > 0 THEN log2(best_umis / second_umis)
                WHEN best_umis > 0 THEN double('inf') END AS log2_margin""",
        f"""CASE WHEN best_umis > {float(min_margin)}D * second_umis THEN 'singlet'
                 WHEN best_umis > {int(min_umis)} THEN 'doublet' ELSE 'unknown' END AS margin_call""",
    )


def with_margin_calls(
    cells: DataFrame,
    tag_counts: DataFrame,
    library: DataFrame,
    min_umis: int,
    min_margin: float,
) -> DataFrame:
    """Replace the cell table's upstream calls, tags and ``target_gene`` with values derived from the tag counts.

    A cell without counts in an assay gets the call ``unknown`` and a null tag for that assay.
    """
    sources = {"target_gene": ("crispr", "target_gene")}
    for assay, (call_col, tag_col) in UPSTREAM_COLUMNS.items():
        sources |= {call_col: (assay, "margin_call"), tag_col: (assay, "tag_name")}
    pivot_exprs = (
        f"max(if(assay = '{assay}', {value}, NULL)) AS {name}"
        for name, (assay, value) in sources.items()
    )
    calls = call_by_margin(get_top_tags(tag_counts, library), min_umis, min_margin)
    joined = cells.drop(*sources).join(
        calls.groupBy("cell_id").agg(*map(expr, pivot_exprs)), "cell_id", "left"
    )
    return joined.fillna(
        "unknown", [call_col for call_col, _ in UPSTREAM_COLUMNS.values()]
    )


def crosstab_calls(
    calls: DataFrame, upstream: Mapping[str, tuple[str, str]] = UPSTREAM_COLUMNS
) -> DataFrame:
    """Cross-tabulate margin calls with the upstream calls in the cell columns, per assay."""
    upstream_call, upstream_tag = (
        coalesce(
            *(
                when(col("assay") == assay, col(columns[index]))
                for assay, columns in upstream.items()
            )
        )
        for index in (0, 1)
    )
    return (
        calls.where(col("assay").isin(*upstream))
        .groupBy(
            "assay",
            coalesce(upstream_call, lit("missing")).alias("upstream_call"),
            "margin_call",
        )
        .agg(
            count("*").alias("n_cells"),
            count_if(col("best_tag") == upstream_tag).alias("same_tag"),
        )
    )


def compute_knockdown(
    guides: DataFrame, matrix: DataFrame, genes: DataFrame, target_sum: float = 1e4
) -> DataFrame:
    """Compute the mean expression of each guide's target gene in cells with that guide and in control cells.

    ``guides`` has ``cell_id, tag_id, tag_name, target_gene``, with at most one row per cell.
    """
    guide_cols = ["tag_id", "tag_name", "target_gene"]
    totals = compute_cell_margins(drop_stored_zeros(matrix)).select("cell_id", "total")
    guide_cells = checkpoint_with_size(
        guides.select("cell_id", *guide_cols)
        .dropna(subset=["target_gene"])
        .join(totals, "cell_id")
    )
    is_control = col("target_gene") == CONTROL_TARGET
    n_controls = guide_cells.frame.where(is_control).count()
    cell_counts = checkpoint(
        guide_cells.frame.where(~is_control)
        .groupBy(*guide_cols)
        .agg(count("*").alias("n_cells"))
    )

    # Filter the matrix to the target genes before joining it to the cell table.
    target_genes = genes.join(
        cell_counts, col("symbol") == col("target_gene"), "semi"
    ).select("gene_id", "symbol")
    expression_sums = checkpoint(
        drop_stored_zeros(matrix)
        .join(broadcast_if_small(target_genes), "gene_id")
        .join(guide_cells.for_join(), "cell_id")
        .where(is_control | (col("symbol") == col("target_gene")))
        .groupBy(when(~is_control, col("tag_id")).alias("tag_id"), "symbol")
        .agg(expr(f"sum({float(target_sum)}D * umis / total) AS level"))
    )
    control_sums = expression_sums.where("tag_id IS NULL").selectExpr(
        "symbol AS target_gene", "level AS control_sum"
    )
    return (
        cell_counts.join(expression_sums.select("tag_id", "level"), "tag_id", "left")
        .join(control_sums, "target_gene", "left")
        .selectExpr(
            *guide_cols,
            "n_cells",
            "coalesce(level, 0) / n_cells AS mean_level",
            f"try_divide(coalesce(control_sum, 0), {n_controls}) AS control_level",
        )
        .withColumn("remaining", try_divide("mean_level", "control_level"))
    )
