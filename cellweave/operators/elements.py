"""Summaries of transposable element (TE) expression per cell and per group of cells."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from cellweave.functions.numeric import percent
from cellweave.operators.assembly import match_lines_to_cells
from cellweave.operators.count_files import HAS_POSITIVE_VALUE, CountFiles
from cellweave.operators.normalization import TARGET_SUM
from cellweave.runtime import (
    checkpoint,
    broadcast_if_small,
    checkpoint_with_size,
    run_concurrently,
)


@dataclass(frozen=True)
class ElementCounts:
    """The ``cells`` matched to a retained count line and their count ``entries``, both with cell labels.

    Each cell has one entry with ``te_name`` and ``molecules`` per expressed TE. All other counts have a
    null ``te_name``, so every cell has at least one entry and its entries sum to its total count.
    """

    cells: DataFrame
    entries: DataFrame

    @classmethod
    def of(
        cls,
        files: CountFiles,
        cells: DataFrame,
        te_names: DataFrame,
        labels: Sequence[str] = (),
    ) -> Self:
        cell_cols = ["cell_id", *labels]
        line_sql = f"if({HAS_POSITIVE_VALUE}, line, NULL) AS line"
        lines, te_lookup = run_concurrently(
            cells.sparkSession,
            lambda: checkpoint(
                match_lines_to_cells(files, cells).selectExpr(
                    *cell_cols, "file_id", "alone", line_sql
                )
            ),
            lambda: broadcast_if_small(te_names),
        )
        entries = (
            files.entries(lines)
            .join(te_lookup, col("feature") == col("te_name"), "left")
            .selectExpr(
                *cell_cols, "alone", "te_name", "coalesce(molecules, 0) AS molecules"
            )
        )
        # Limit the shuffle by aggregating only the few cells that may have multiple lines.
        aggregated = (
            entries.where("NOT alone")
            .groupBy(*cell_cols, "te_name")
            .agg(F.sum("molecules").alias("molecules"))
        )
        return cls(
            lines.select(*cell_cols).distinct(),
            entries.where("alone").drop("alone").unionByName(aggregated),
        )

    def dominant(self) -> DataFrame:
        """Return each cell's most expressed TE and the number tied for first, breaking ties by ascending name."""
        rank = expr("rank() OVER (PARTITION BY cell_id ORDER BY molecules DESC)")
        top_entries = (
            self.entries.where("te_name IS NOT NULL")
            .withColumn("level", rank)
            .where("level = 1")
        )
        return top_entries.groupBy("cell_id").agg(
            F.min("te_name").alias("te_name"),
            F.max("molecules").alias("molecules"),
            count("*").alias("n_tied"),
        )

    def shares(self) -> DataFrame:
        """Return each cell's total molecule count, with the count and percentage from TEs."""
        totals = self.entries.groupBy(*self.cells.columns).agg(
            F.sum("molecules").alias("molecules"),
            expr("sum(if(te_name IS NULL, 0, molecules)) AS te_molecules"),
            count("te_name").alias("n_tes"),
        )
        return totals.withColumn("pct_te", percent("te_molecules", "molecules"))

    def means_by(self, label: str) -> DataFrame:
        """Compute the mean count and percentage of expressing cells per label and expressed TE."""
        return _compute_label_means(
            self.entries, self.cells, label, "molecules"
        ).select(
            label,
            "te_name",
            "n_cells",
            col("mean").alias("mean_molecules"),
            percent("n_expressing", "n_cells").alias("pct_expressing"),
        )

    def response(
        self, label: str, control: str, target_sum: float = TARGET_SUM
    ) -> DataFrame:
        """Compare mean depth-normalised expression with the control group, per label and expressed TE."""
        totals = checkpoint_with_size(
            self.shares()
            .where("molecules > 0")
            .select("cell_id", label, expr("molecules AS total"))
        )
        entries = self.entries.join(totals.for_join("cell_id", "total"), "cell_id")
        label_means = checkpoint(
            _compute_label_means(
                entries,
                totals.frame,
                label,
                f"{float(target_sum)}D * molecules / total",
            )
        )
        is_control = col(label) == control
        default_control_level = lit(
            None if totals.frame.where(is_control).isEmpty() else 0.0
        )
        return (
            label_means.where(~is_control)
            .select(label, "te_name", "n_cells", col("mean").alias("mean_level"))
            .join(
                label_means.where(is_control).selectExpr(
                    "te_name", "mean AS control_level"
                ),
                "te_name",
                "left",
            )
            .select(
                label,
                "te_name",
                "n_cells",
                "mean_level",
                coalesce("control_level", default_control_level).alias("control_level"),
            )
            .withColumn(
                "log2_ratio", expr("log2(try_divide(mean_level, control_level))")
            )
        )


def _compute_label_means(
    entries: DataFrame, cells: DataFrame, label: str, value_sql: str
) -> DataFrame:
    """Count total and expressing cells per label and TE, and average ``value_sql`` over all of the label's cells."""
    sums = (
        entries.where("te_name IS NOT NULL")
        .groupBy(label, "te_name")
        .agg(expr(f"sum({value_sql}) AS amount"), count("*").alias("n_expressing"))
    )
    group_sizes = cells.groupBy(label).agg(count("*").alias("n_cells"))
    return sums.join(group_sizes, label).withColumn("mean", expr("amount / n_cells"))
