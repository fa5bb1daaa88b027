"""Cell and gene quality metrics, per-group outlier fences, and QC filtering."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from cellweave.functions.genomics import GENE_CLASS_PREFIXES, in_gene_class
from cellweave.functions.numeric import percent
from cellweave.operators.matrix import (
    compute_cell_margins,
    compute_gene_margins,
    has_gene_count_between,
    compute_filtered_margins,
    drop_stored_zeros,
)
from cellweave.operators.ranking import compute_exact_quantiles
from cellweave.runtime import (
    Measured,
    checkpoint,
    broadcast_if_small,
    checkpoint_with_size,
    run_concurrently,
)
from cellweave.sources.container import Container

METRICS = ("n_genes", "total", "pct_mt", "pct_ribo")
IQR_MULTIPLIER = 1.5
KEPT = "kept"


@dataclass(frozen=True)
class QcRules:
    """QC criteria for cells. A threshold of ``None`` falls back to the upper fence of the cell's group.

    With ``genes_first``, rare genes are dropped before ``min_genes`` is checked; otherwise genes are
    filtered using the cells that pass it. Metrics and fences always come from the unfiltered matrix.
    All ``singlet_calls`` columns present in the cell table are checked, or only the first with
    ``first_call_only``. A table with none of them raises an error, since doublets would pass undetected.
    """

    group_by: str = "sample_id"
    organism: str = "human"
    min_genes: int = 500
    min_cells: int = 3
    max_genes: int | None = None
    max_pct_mt: float | None = None
    max_total: int | None = None
    ribo_fences: bool = True
    singlet_calls: tuple[str, ...] = ("hashing_type", "crispr_type")
    first_call_only: bool = False
    genes_first: bool = False

    @property
    def fenced_metrics(self) -> list[str]:
        limits = {
            "n_genes": self.max_genes,
            "total": self.max_total,
            "pct_mt": self.max_pct_mt,
        }
        return [metric for metric, limit in limits.items() if limit is None] + [
            "pct_ribo"
        ] * self.ribo_fences


@dataclass(frozen=True)
class QcResults:
    """All cells with their metrics and a ``verdict``: the first failed check in ``steps``, or ``kept``."""

    cells: DataFrame
    steps: list[str]

    @property
    def passing(self) -> DataFrame:
        return self.cells.where(col("verdict") == KEPT).drop("verdict")


def entry_metrics(
    matrix: DataFrame, genes: DataFrame, organism: str = "human"
) -> DataFrame:
    """Compute gene count, depth, and mitochondrial and ribosomal percentages for each cell with a positive entry.

    ``matrix`` may be a streaming DataFrame.
    """
    gene_classes = genes.select(
        "gene_id",
        *(
            in_gene_class("symbol", organism, name).alias(name)
            for name in ("mt", "ribo")
        ),
    )
    return (
        drop_stored_zeros(matrix)
        .join(gene_classes.where("mt OR ribo"), "gene_id", "left")
        .groupBy("cell_id")
        .agg(
            count("*").alias("n_genes"),
            F.sum("umis").alias("total"),
            expr("sum(if(mt, umis, 0)) AS total_mt"),
            expr("sum(if(ribo, umis, 0)) AS total_ribo"),
        )
        .withColumns(
            {
                "pct_mt": percent("total_mt", "total"),
                "pct_ribo": percent("total_ribo", "total"),
            }
        )
    )


def cell_metrics(data: Container, organism: str = "human") -> DataFrame:
    """Return the cell table with recomputed metrics. Cells without entries get zero counts and null percentages."""
    metrics = entry_metrics(data.matrix, data.genes, organism)
    joined = data.cells.drop(*metrics.columns[1:]).join(metrics, "cell_id", "left")
    return joined.fillna(0, ["n_genes", "total", "total_mt", "total_ribo"])


def compute_gene_metrics(data: Container) -> DataFrame:
    """Compute each gene's detection count, mean and dropout over the cell table, with class flags per organism."""
    cells = checkpoint_with_size(data.cells.select("cell_id"))
    margins = compute_gene_margins(
        drop_stored_zeros(data.matrix).join(cells.for_join(), "cell_id", "semi")
    )
    flags = [
        in_gene_class("symbol", organism, name).alias(f"{organism}_{name}")
        for organism, classes in GENE_CLASS_PREFIXES.items()
        for name in classes
    ]
    return (
        data.genes.select("gene_id", "symbol")
        .join(margins, "gene_id", "left")
        .fillna(0, ["n_cells", "total"])
        .select(
            "*",
            expr(f"try_divide(total, {cells.n_rows}) AS mean_umis"),
            percent(f"({cells.n_rows} - n_cells)", str(cells.n_rows)).alias(
                "pct_dropout"
            ),
            *flags,
        )
    )


def melt_metrics(
    cells: DataFrame, keys: list[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot to one ``metric, value`` row per cell and metric, dropping cells with null ``keys``."""
    return cells.dropna(subset=keys).unpivot(keys, list(metrics), "metric", "value")


def compute_outlier_fences(
    cells: DataFrame, group_by: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute exact quartiles and Tukey fences (1.5 * IQR beyond the quartiles) per group and metric."""
    melted = melt_metrics(cells, [group_by], metrics)
    return _with_fences(
        compute_exact_quantiles(
            melted, [group_by, "metric"], "value", {"q1": 0.25, "q3": 0.75}
        )
    )


def approximate_outlier_fences(
    cells: DataFrame, group_by: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate :func:`compute_outlier_fences` in one pass and bounded memory, with rank error <= ``1/accuracy``."""
    quartiles = (
        melt_metrics(cells, [group_by])
        .where("NOT isnan(value) AND value IS NOT NULL")
        .groupBy(group_by, "metric")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", [0.25, 0.75], accuracy).alias("quartiles"),
        )
    )
    return _with_fences(
        quartiles.withColumns(
            {"q1": expr("quartiles[0]"), "q3": expr("quartiles[1]")}
        ).drop("quartiles")
    )


def _with_fences(quartiles: DataFrame) -> DataFrame:
    scaled_iqr = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    return quartiles.selectExpr(
        "*", f"q1 - {scaled_iqr} AS lower_fence", f"q3 + {scaled_iqr} AS upper_fence"
    )


def evaluate_cell_qc(
    data: Container, rules: QcRules, fences: DataFrame | None = None
) -> QcResults:
    """Assign a QC verdict to each cell. Pass precomputed or approximate ``fences`` to replace the exact ones."""
    return _apply_qc_rules(_compute_rule_metrics(data, rules)[0], rules, fences)


def _compute_rule_metrics(
    data: Container, rules: QcRules
) -> tuple[DataFrame, Measured | None]:
    """Return the cells with every metric the rules need, and the retained genes if ``genes_first`` is set."""
    cells = cell_metrics(data, rules.organism)
    if not rules.genes_first:
        return checkpoint(cells), None
    genes = find_supported_genes(data.matrix, data.cells, rules.min_cells)
    return checkpoint(_with_filtered_margins(cells, data.matrix, genes)), genes


def _apply_qc_rules(
    cells: DataFrame, rules: QcRules, fences: DataFrame | None
) -> QcResults:
    cells_with_fences = cells
    if rules.fenced_metrics:
        if fences is None:
            fences = compute_outlier_fences(cells, rules.group_by, rules.fenced_metrics)
        pivoted_fences = fences.groupBy(rules.group_by).agg(
            *(
                expr(
                    f"max(if(metric = '{metric}', {bound}_fence, NULL)) AS {metric}_{bound}"
                )
                for metric in rules.fenced_metrics
                for bound in ("lower", "upper")
            )
        )
        cells_with_fences = cells.join(
            broadcast_if_small(pivoted_fences), rules.group_by, "left"
        )
    failure_conditions = _build_failure_conditions(rules, cells.columns)
    verdict = coalesce(
        *(when(condition, step) for step, condition in failure_conditions.items()),
        lit(KEPT),
    )
    return QcResults(
        cells_with_fences.select(*cells.columns, verdict.alias("verdict")),
        list(failure_conditions),
    )


def _build_failure_conditions(
    rules: QcRules, cell_columns: list[str]
) -> dict[str, Column]:
    """Map each QC step, in order, to its failure condition. Nulls pass fences but fail a threshold or singlet check."""

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    steps = {
        "min_genes": col("kept_genes" if rules.genes_first else "n_genes")
        < rules.min_genes
    }
    if rules.max_genes is None:
        steps["n_genes"] = expr("n_genes > n_genes_upper")
    else:
        steps["max_genes"] = col("n_genes") > rules.max_genes
    steps["pct_mt"] = (
        expr("pct_mt > pct_mt_upper")
        if rules.max_pct_mt is None
        else is_false_or_null(col("pct_mt") < rules.max_pct_mt)
    )
    steps["total"] = (
        expr("total > total_upper")
        if rules.max_total is None
        else col("total") > rules.max_total
    )
    if rules.ribo_fences:
        steps["pct_ribo"] = expr(
            "pct_ribo > pct_ribo_upper OR pct_ribo < pct_ribo_lower"
        )
    call_cols = [
        call_col for call_col in rules.singlet_calls if call_col in cell_columns
    ]
    if rules.singlet_calls and not call_cols:
        raise ValueError(
            f"the cell table has none of the singlet calls {list(rules.singlet_calls)}"
        )
    for call_col in call_cols[:1] if rules.first_call_only else call_cols:
        steps[call_col.removesuffix("_type")] = is_false_or_null(
            col(call_col) == "singlet"
        )
    return steps


def find_supported_genes(
    matrix: DataFrame, cells: DataFrame, min_cells: int
) -> Measured:
    """Return the ids of genes detected in at least ``min_cells`` of ``cells``."""
    return checkpoint_with_size(
        _count_cells_per_gene(matrix, cells)
        .where(col("n_cells") >= min_cells)
        .select("gene_id")
    )


def _count_cells_per_gene(matrix: DataFrame, cells: DataFrame) -> DataFrame:
    entries = drop_stored_zeros(matrix).join(
        broadcast_if_small(cells.select("cell_id")), "cell_id", "semi"
    )
    return compute_gene_margins(entries).select("gene_id", "n_cells")


def _with_filtered_margins(
    cells: DataFrame, matrix: DataFrame, genes: Measured
) -> DataFrame:
    columns = ["kept_genes", "kept_total"]
    margins = compute_filtered_margins(drop_stored_zeros(matrix), genes).select(
        "cell_id", *columns
    )
    return cells.drop(*columns).join(margins, "cell_id", "left").fillna(0, columns)


def _subtract_dropped_entries(cells: DataFrame, dropped: DataFrame) -> DataFrame:
    """Add the filtered margins by subtracting ``dropped`` entries, which are far fewer than the retained ones."""
    dropped_margins = compute_cell_margins(dropped).toDF(
        "cell_id", "_lost_genes", "_lost_total"
    )
    margin_exprs = {
        "kept_genes": expr("n_genes - coalesce(_lost_genes, 0)"),
        "kept_total": expr("total - coalesce(_lost_total, 0)"),
    }
    return (
        cells.drop(*margin_exprs)
        .join(dropped_margins, "cell_id", "left")
        .withColumns(margin_exprs)
        .drop(*dropped_margins.columns[1:])
    )


def filter_container(
    data: Container, rules: QcRules, fences: DataFrame | None = None
) -> tuple[Container, QcResults]:
    """Filter the container to passing cells and supported genes, and return it with the QC results.

    The returned cells have their unfiltered metrics, plus ``kept_genes`` and ``kept_total`` over the retained genes.
    """
    cells, genes = _compute_rule_metrics(data, rules)
    if genes is None:
        eligible_cells = cells.where(
            has_gene_count_between(rules.min_genes, rules.max_genes)
        )
        qc_results, gene_support, has_unique_gene_ids = run_concurrently(
            cells.sparkSession,
            lambda: _apply_qc_rules(cells, rules, fences),
            lambda: checkpoint_with_size(
                _count_cells_per_gene(data.matrix, eligible_cells)
            ),
            lambda: data.genes.groupBy("gene_id").count().where("count > 1").isEmpty(),
        )
        is_supported = col("n_cells") >= rules.min_cells
        genes = gene_support.narrowed(
            gene_support.frame.where(is_supported).select("gene_id")
        )
        if has_unique_gene_ids:
            dropped = drop_stored_zeros(data.matrix).join(
                genes.for_join(), "gene_id", "anti"
            )
            all_supported = gene_support.frame.where(
                ~is_supported | isnull("gene_id")
            ).isEmpty()
            passing = _subtract_dropped_entries(
                qc_results.passing, dropped.limit(0) if all_supported else dropped
            )
        else:
            # Duplicate gene ids can fan out the join and inflate the metrics, so recompute the margins.
            passing = _with_filtered_margins(qc_results.passing, data.matrix, genes)
    else:
        qc_results = _apply_qc_rules(cells, rules, fences)
        passing = qc_results.passing
    return (
        replace(data, matrix=drop_stored_zeros(data.matrix))
        .with_cells(passing)
        .with_genes(genes.frame),
        qc_results,
    )


def build_qc_funnel(qc_results: QcResults) -> DataFrame:
    """Count the cells removed by each QC step and the cells remaining after it."""
    removed = [
        lit(0).cast("bigint"),
        *(count_if(col("verdict") == step) for step in qc_results.steps),
    ]
    rows, cells_left = [], count("*")
    for step_no, step in enumerate(["start", *qc_results.steps]):
        cells_left = cells_left - removed[step_no]
        fields = {
            "step_no": lit(step_no),
            "step": lit(step),
            "cells_left": cells_left,
            "removed": removed[step_no],
        }
        rows.append(struct(*(value.alias(name) for name, value in fields.items())))
    return qc_results.cells.agg(array(*rows).alias("steps")).select(inline("steps"))


def summarize_metric_distributions(qc_results: QcResults, group_by: str) -> DataFrame:
    """Compute the five-number summary of each metric per group, ``before`` and ``after`` filtering."""
    steps = expr(
        f"explode(if(verdict = '{KEPT}', array('before', 'after'), array('before')))"
    )
    melted = melt_metrics(
        qc_results.cells.withColumn("step", steps), [group_by, "step"]
    ).where("value IS NOT NULL")
    probabilities = {"lowest": 0.0, "q1": 0.25, "q2": 0.5, "q3": 0.75, "highest": 1.0}
    return compute_exact_quantiles(
        melted, [group_by, "step", "metric"], "value", probabilities
    )
