"""Render counts as wide, unquoted CSV text: one numbered row per line, with the header as line 0."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cellweave.operators.assembly import with_lines
from cellweave.operators.count_files import CountFiles
from cellweave.operators.ranking import with_position
from cellweave.runtime import (
    Measured,
    checkpoint,
    broadcast_if_small,
    checkpoint_with_size,
)

# With tens of thousands of columns, this many lines make a partition of about 128 MB.
LINES_PER_PART = 2000


def build_sample_csv_lines(counts: DataFrame) -> DataFrame:
    """Pivot long-format molecule counts into CSV lines, one file per sample.

    Features and barcodes are sorted in ascending order, and missing counts are written as 0.
    """
    # Every array below has at most one element per feature in the genome.
    headers = checkpoint(
        counts.groupBy("sample_id").agg(
            expr("sort_array(collect_set(feature)) AS features")
        )
    )
    columns = headers.selectExpr(
        "sample_id",
        "size(features) AS width",
        "posexplode(features) AS (place, feature)",
    )
    sparse_rows = (
        counts.join(broadcast_if_small(columns), ["sample_id", "feature"])
        .groupBy("barcode", "sample_id", "width")
        .agg(expr("sort_array(collect_list(struct(place, molecules))) AS stored"))
    )
    zeros_before = (
        "repeat(',0', entry.place - coalesce(get(stored, i - 1).place, -1) - 1)"
    )
    zeros_after = "repeat(',0', width - element_at(stored, -1).place - 1)"
    fields = f"array_join(transform(stored, (entry, i) -> concat({zeros_before}, ',', entry.molecules)), '')"
    rows = with_position(sparse_rows, ["sample_id"], ["barcode"]).selectExpr(
        "sample_id",
        "position + 1 AS line_no",
        f"concat(barcode, {fields}, {zeros_after}) AS line",
    )
    return headers.selectExpr(
        "sample_id", "0L AS line_no", "concat_ws(',', 'barcodes', features) AS line"
    ).union(rows)


def build_dataset_csv_lines(
    files: CountFiles, assembled: Measured, columns: DataFrame
) -> DataFrame:
    """Render assembled cells as CSV lines, one file per dataset, indexed by cell name with missing values left empty.

    Rows are numbered before the wide counts are joined, which fixes each line's position. The text is therefore
    shuffled only once, into ordered partitions.
    """
    n_partitions = max(
        columns.sparkSession.sparkContext.defaultParallelism,
        math.ceil(assembled.n_rows / LINES_PER_PART),
    )
    partition_expr = (
        f"int({{}} * {n_partitions} DIV {max(assembled.n_rows, 1)}) AS part".format
    )
    numbered = with_position(
        assembled.frame, [], ["dataset", "cell_id", "file_id", "line_no"]
    )
    headers = checkpoint_with_size(
        columns.groupBy("dataset")
        .agg(
            expr(
                "sort_array(collect_list(struct(column_no, feature))).feature AS features"
            )
        )
        .join(files.samples().select("dataset").distinct(), "dataset", "right")
        .selectExpr(
            "dataset",
            "concat_ws(',', '', features) AS line",
            "coalesce(array_size(features), 0) AS width",
        )
        .join(
            numbered.groupBy("dataset").agg(F.min("position").alias("first")),
            "dataset",
            "left",
        )
    )
    fields = "if(counts IS NULL OR width = 0, repeat(',', width), ',' || array_join(counts, ',', ''))"
    rows = (
        files.aligned_counts(with_lines(files, assembled.narrowed(numbered)), columns)
        .join(headers.for_join("dataset", "width", "first"), "dataset")
        .withColumn("counts", col("counts").cast("array<string>"))
        .selectExpr(
            "dataset",
            "position - first + 1 AS line_no",
            f"cell_name || {fields} AS line",
            partition_expr("position"),
        )
    )
    lines = headers.frame.selectExpr(
        "dataset", "0L AS line_no", "line", partition_expr("coalesce(first, 0)")
    ).union(rows)
    return lines.repartitionById(n_partitions, "part").drop("part")
