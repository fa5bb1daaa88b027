"""Join barcode counts to the QC-filtered cells of each replicate."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, row_number

from cellweave.functions.genomics import cell_name
from cellweave.operators.annotation import mark_te
from cellweave.operators.count_files import HAS_POSITIVE_VALUE, CountFiles
from cellweave.operators.ranking import with_position
from cellweave.runtime import (
    Measured,
    checkpoint,
    broadcast_if_small,
    checkpoint_with_size,
)

CELL_KEY = ["sample_id", "cell_name"]


def get_valid_lines(files: CountFiles, dedup_scope: str = "dataset") -> DataFrame:
    """Return valid, deduplicated lines with the ``cell_name`` used to join them to the cell table."""
    cell_name_col = cell_name("sample_id", "barcode").alias("cell_name")
    return files.distinct_lines(dedup_scope).select(
        "sample_id", cell_name_col, "file_id", "line_no", "line", "alone"
    )


def match_lines_to_cells(files: CountFiles, cells: DataFrame) -> DataFrame:
    """Inner-join the valid, deduplicated lines to the cell table."""
    return get_valid_lines(files).join(cells, CELL_KEY)


def counted_cells(files: CountFiles, cells: DataFrame) -> DataFrame:
    """Return the cells whose sample has a count file, with that sample's ``dataset``."""
    return cells.drop("dataset").join(broadcast_if_small(files.samples()), "sample_id")


def assemble(
    files: CountFiles, cells: DataFrame, dedup_scope: str = "dataset"
) -> Measured:
    """Left-join :func:`counted_cells` to valid lines: one row per line, or one with nulls for an unmatched cell.

    Rows omit the line text and reference it by ``file_id`` and ``line_no``; use :func:`with_lines` to fetch it.
    """
    cell_keys = cells.select("cell_id", "dataset", *CELL_KEY)
    lines = (
        get_valid_lines(files, dedup_scope)
        .withColumn("has_counts", expr(HAS_POSITIVE_VALUE))
        .drop("line")
    )
    return checkpoint_with_size(cell_keys.join(lines, CELL_KEY, "left"))


def with_lines(files: CountFiles, assembled: Measured) -> DataFrame:
    """Add the ``line`` column to assembled rows. It is null for cells with no matching line."""
    unmatched_cells = assembled.frame.where("file_id IS NULL")
    return _join_lines(files, assembled).unionByName(
        unmatched_cells, allowMissingColumns=True
    )


def _join_lines(files: CountFiles, assembled: Measured) -> DataFrame:
    return files.lines.select("file_id", "line_no", "line").join(
        assembled.for_join(), ["file_id", "line_no"]
    )


def parse_assembled_entries(files: CountFiles, assembled: Measured) -> DataFrame:
    """Parse the positive values of assembled lines into sparse matrix entries. A cell may have multiple lines."""
    return files.entries(
        _join_lines(files, assembled).select(
            "cell_id", "sample_id", "alone", "file_id", "line_no", "line"
        )
    )


def find_cells_without_counts(assembled: Measured) -> DataFrame:
    """Return the IDs of assembled cells that have no line with a positive value."""
    line_counts = assembled.frame.groupBy("cell_id").agg(
        count_if("has_counts").alias("lines")
    )
    return line_counts.where("lines = 0").select("cell_id")


def build_gene_table(features: DataFrame, te_names: DataFrame) -> DataFrame:
    """Build a container's gene table from the distinct ``features``, with IDs in name order and an ``is_te`` flag."""
    indexed_features = with_position(
        features.select("feature").distinct(), [], ["feature"]
    )
    return checkpoint(
        mark_te(indexed_features, te_names).selectExpr(
            "position AS gene_id", "feature AS symbol", "is_te"
        )
    )


def sum_molecules_per_cell(entries: DataFrame) -> DataFrame:
    return entries.groupBy("cell_id", "sample_id", "feature").agg(
        F.sum("molecules").alias("molecules")
    )


def with_gene_ids(entries: DataFrame, genes: DataFrame) -> DataFrame:
    """Build a container's matrix with IDs from :func:`build_gene_table`. Entries must be unique by cell and feature."""
    joined = entries.join(
        broadcast_if_small(genes.selectExpr("symbol AS feature", "gene_id")), "feature"
    )
    return joined.selectExpr("cell_id", "gene_id", "molecules AS umis", "sample_id")


def build_count_matrix(entries: DataFrame, genes: DataFrame) -> DataFrame:
    """Build a container's count matrix from :func:`parse_assembled_entries`.

    Only cells that may have multiple lines are shuffled.
    """
    aggregated = sum_molecules_per_cell(entries.where("NOT alone"))
    return with_gene_ids(
        entries.where("alone").select(*aggregated.columns).union(aggregated), genes
    )


def get_known_gene_columns(files: CountFiles, genes: DataFrame) -> DataFrame:
    """Return the features in each dataset's first file that match a gene symbol, numbered in header order."""
    first_files = files.headers.frame.groupBy("dataset").agg(
        F.min("file_id").alias("file_id")
    )
    return (
        files.header_entries()
        .join(first_files, ["dataset", "file_id"], "semi")
        .join(genes, col("feature") == col("symbol"), "semi")
        .selectExpr(
            "dataset",
            "feature",
            "row_number() OVER (PARTITION BY dataset ORDER BY place) - 1 AS column_no",
        )
    )


def feature_totals(files: CountFiles, lines: DataFrame) -> DataFrame:
    """Sum the given valid lines by dataset and feature. Only positive totals are returned."""
    entries = files.entries(lines.select("file_id", "line"))
    file_totals = entries.groupBy("file_id", "feature").agg(
        F.sum("molecules").alias("total")
    )
    with_dataset = file_totals.join(
        files.headers.for_join("file_id", "dataset"), "file_id"
    )
    return with_dataset.groupBy("dataset", "feature").agg(F.sum("total").alias("total"))


def get_top_features(totals: DataFrame, n_features: int) -> DataFrame:
    """Return the ``n_features`` most abundant features per dataset, breaking ties by ascending name."""
    rank_window = Window.partitionBy("dataset").orderBy(desc("total"), "feature")
    ranked = totals.select(
        "dataset", row_number().over(rank_window).alias("rank_no"), "feature", "total"
    )
    return ranked.where(col("rank_no") <= n_features)


def with_feature_columns(
    files: CountFiles, cells: DataFrame, features: Mapping[str, str]
) -> DataFrame:
    """Return one row per cell and valid line, with a count column for each ``column name -> feature`` entry."""
    feature_counts = files.chosen_counts(get_valid_lines(files), features).drop(
        "line", "alone"
    )
    return cells.join(feature_counts, CELL_KEY, "left")


def with_indexed_counts(
    files: CountFiles, cells: DataFrame, features: Mapping[str, str]
) -> DataFrame:
    """Add a column for each ``column name -> feature`` entry, summed over lines whose barcode is the cell name."""
    counts_by_cell = files.chosen_counts(files.sound_lines(), features).groupBy(
        col("barcode").alias("cell_name")
    )
    return cells.drop(*features).join(
        counts_by_cell.agg(*(F.sum(name).alias(name) for name in features)),
        "cell_name",
        "left",
    )


def build_reconciliation_report(files: CountFiles, cells: DataFrame) -> DataFrame:
    """Report each sample's line counts by outcome and the number of cells with no line or multiple lines."""
    line_metrics = files.checked_lines().selectExpr(
        "sample_id", "1 AS data_lines", "int(reason IS NOT NULL) AS skipped"
    )
    valid_line_counts = (
        get_valid_lines(files).groupBy(*CELL_KEY).agg(count("*").alias("kept"))
    )
    cell_counts = (
        counted_cells(files, cells).groupBy(*CELL_KEY).agg(count("*").alias("n_cells"))
    )
    match_metrics = valid_line_counts.join(cell_counts, CELL_KEY, "full").selectExpr(
        "sample_id",
        "if(n_cells IS NULL, kept, 0) AS unmatched",
        "if(n_cells IS NULL, 0, kept) AS matched",
        "n_cells",
        "if(kept IS NULL, n_cells, 0) AS cells_without_line",
        "if(kept > 1, n_cells, 0) AS cells_with_several",
    )
    all_metrics = files.samples().select("sample_id")
    for metrics in (line_metrics, match_metrics):
        all_metrics = all_metrics.unionByName(metrics, allowMissingColumns=True)
    totals = all_metrics.groupBy("sample_id").agg(
        *(
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in all_metrics.columns[1:]
        )
    )
    duplicates_expr = "data_lines - skipped - unmatched - matched AS repeated"
    return totals.selectExpr(
        *line_metrics.columns, duplicates_expr, *match_metrics.columns[1:]
    )


def cell_matrix(counts: DataFrame, cells: DataFrame) -> DataFrame:
    """Join long-format molecule counts to their cells.

    A cell's barcodes with identical count profiles are deduplicated, keeping the smallest barcode.
    """
    # The collected list is bounded: a barcode has at most one count per genomic feature.
    profiles = counts.groupBy("barcode", "sample_id").agg(
        expr("sort_array(collect_list(struct(feature, molecules))) AS profile")
    )
    keyed_profiles = profiles.withColumn("cell_name", cell_name("sample_id", "barcode"))
    dedup_window = Window.partitionBy("cell_id", "profile").orderBy("barcode")
    return (
        keyed_profiles.join(cells.select("cell_id", *CELL_KEY), CELL_KEY)
        .withColumn("copy_no", row_number().over(dedup_window))
        .where("copy_no = 1")
        .selectExpr("cell_id", "sample_id", "barcode", "inline(profile)")
    )
