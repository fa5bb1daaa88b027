"""Jobs that process the wide count files of a dataset's replicates.

All jobs skip malformed lines. Jobs that involve cells also deduplicate lines and join each line to
the cell named ``<sample_id>-<barcode without suffix>``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellweave.operators import annotation, assembly
from cellweave.operators.controls import CONTROL_TARGET
from cellweave.operators.count_files import CountFiles
from cellweave.operators.elements import ElementCounts
from cellweave.operators.wide_csv import build_dataset_csv_lines
from cellweave.runtime import Measured, checkpoint, broadcast_if_small, run_concurrently
from cellweave.sources.container import Container
from cellweave.sources.folders import exists
from cellweave.sources.sinks import (
    resolve_output_folder,
    write_tables,
    write_text_files,
)
from cellweave.sources.stores import ReplicateStore, open_quarantine_table
from cellweave.sources.tables import read_table, table_path
from cellweave.sources.text import SampleFiles, read_count_files

__all__ = [
    "read_count_csv",
    "assemble_replicates",
    "export_assembled_csv",
    "attach_counts_to_cells",
    "top_ten_features",
    "annotate_cells_with_features",
    "mark_te_features",
    "reconcile_replicates",
    "upsert_replicate_counts",
    "dominant_te_per_cell",
    "te_share_per_cell",
    "mean_te_by_cell_type",
    "te_response_to_targets",
]


def count_files(
    spark: SparkSession, source: str, replicates: SampleFiles | None = None
) -> CountFiles:
    """Load the ``count_csv`` table or, if given, the ``replicates`` CSV files as one dataset named after ``source``."""
    if not replicates:
        return CountFiles.from_lines(read_table(spark, source, "count_csv"))
    return read_count_files(
        spark, replicates, dataset=str(source).rstrip("/").rpartition("/")[2]
    )


def _load_te_names(spark: SparkSession, source: str) -> DataFrame:
    """Load the TE names that ``extract_te_names`` wrote to ``source``, falling back to its repeat annotation."""
    if exists(spark, table_path(source, "te_names")):
        return read_table(spark, source, "te_names").distinct()
    return annotation.te_names(read_table(spark, source, "repeat_bed"))


def _assemble_counts(
    spark: SparkSession, source: str, files: CountFiles, repeats_within: str = "dataset"
) -> tuple[DataFrame, Measured]:
    cells = assembly.counted_cells(files, read_table(spark, source, "cells"))
    return cells, assembly.assemble(files, cells, repeats_within)


def _write_assembled_csv(
    files: CountFiles, assembled: Measured, features: DataFrame, output_folder: str
) -> DataFrame:
    lines = checkpoint(build_dataset_csv_lines(files, assembled, features))
    write_text_files(lines, f"{output_folder}/assembled_csv", "dataset")
    return lines


def build_assembled_container(
    spark: SparkSession, source: str, files: CountFiles, repeats_within: str = "dataset"
) -> tuple[Container, Measured]:
    """Build a container of the counted cells, with one gene per feature, and return it with the assembled rows."""
    (cells, assembled), genes = run_concurrently(
        spark,
        lambda: _assemble_counts(spark, source, files, repeats_within),
        lambda: assembly.build_gene_table(
            files.header_entries(), _load_te_names(spark, source)
        ),
    )
    matrix = assembly.build_count_matrix(
        assembly.parse_assembled_entries(files, assembled), genes
    )
    return Container(matrix, cells, genes), assembled


def read_count_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    replicates: SampleFiles | None = None,
) -> DataFrame:
    """Read wide count files with differing headers into one sparse table.

    Writes ``sparse_counts``, each file's ``file_features``, and a ``quarantine`` table of malformed lines.
    """
    output_folder = resolve_output_folder(spark, output)
    files = count_files(spark, source, replicates)
    entries = files.entries(
        files.sound_lines().select("file_id", "line_no", "sample_id", "barcode", "line")
    )
    write_tables(
        output_folder,
        sparse_counts=entries,
        file_features=files.header_entries(),
        quarantine=files.damaged_lines(),
    )
    return spark.read.schema(entries.schema).parquet(
        table_path(output_folder, "sparse_counts")
    )


def assemble_replicates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    replicates: SampleFiles | None = None,
    repeats_within: str = "dataset",
) -> DataFrame:
    """Merge replicate count files, keep the cells that passed QC and flag transposable elements.

    ``replicates`` maps any number of samples to their CSV files; by default the ``count_csv`` table is
    read. With ``repeats_within="sample_id"``, lines are only deduplicated within each replicate. Writes a
    container that the quality and analysis jobs can open: its genes are the features, with an ``is_te`` flag,
    and counts are summed per cell. Also writes ``quarantine`` and ``assembled_csv``. Returns the counts per
    input line, with a row of nulls for each cell that has no counts.
    """
    output_folder = resolve_output_folder(spark, output)
    files = count_files(spark, source, replicates)
    (container, assembled), features = run_concurrently(
        spark,
        lambda: build_assembled_container(spark, source, files, repeats_within),
        lambda: checkpoint(files.dataset_features()),
    )
    run_concurrently(
        spark,
        lambda: container.write(output_folder, quarantine=files.damaged_lines()),
        lambda: _write_assembled_csv(files, assembled, features, output_folder),
    )
    te_flags = broadcast_if_small(
        container.genes.selectExpr("symbol AS feature", "is_te")
    )
    flagged_entries = assembly.parse_assembled_entries(files, assembled).join(
        te_flags, "feature"
    )
    return flagged_entries.select(
        "cell_id", "file_id", "line_no", "feature", "molecules", "is_te"
    ).unionByName(
        assembly.find_cells_without_counts(assembled), allowMissingColumns=True
    )


def export_assembled_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    replicates: SampleFiles | None = None,
) -> DataFrame:
    """Write each dataset's assembled counts as a wide CSV indexed by cell name, distinguishing nulls from zeros."""
    files = count_files(spark, source, replicates)
    (_, assembled), features = run_concurrently(
        spark,
        lambda: _assemble_counts(spark, source, files),
        lambda: checkpoint(files.dataset_features()),
    )
    return _write_assembled_csv(
        files, assembled, features, resolve_output_folder(spark, output)
    )


def attach_counts_to_cells(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    replicates: SampleFiles | None = None,
) -> DataFrame:
    """Join the replicate counts of known genes to the cells, and write ``side_counts`` and ``side_columns``."""
    files = count_files(spark, source, replicates)
    (cells, assembled), gene_columns = run_concurrently(
        spark,
        lambda: _assemble_counts(spark, source, files),
        lambda: checkpoint(
            assembly.get_known_gene_columns(files, read_table(spark, source, "genes"))
        ),
    )
    aligned = files.aligned_counts(assembly.with_lines(files, assembled), gene_columns)
    side_counts = checkpoint(aligned.select("cell_id", "file_id", "line_no", "counts"))
    write_tables(
        resolve_output_folder(spark, output),
        cells=cells,
        side_counts=side_counts,
        side_columns=gene_columns,
    )
    return side_counts


def top_ten_features(
    spark: SparkSession, source: str, output: str | None = None, n_features: int = 10
) -> DataFrame:
    """Return each dataset's most abundant features, and write the totals for all features to ``feature_totals``."""
    files = count_files(spark, source)
    cells = read_table(spark, source, "cells")
    totals = checkpoint(
        assembly.feature_totals(files, assembly.match_lines_to_cells(files, cells))
    )
    write_tables(resolve_output_folder(spark, output), feature_totals=totals)
    return assembly.get_top_features(totals, n_features)


def annotate_cells_with_features(
    spark: SparkSession,
    source: str,
    features: Mapping[str, str],
    metadata: tuple[str, ...] = ("hashtag", "target_gene"),
) -> DataFrame:
    """Join the counts of the selected features (``column name -> feature``) to the cell metadata."""
    annotated = assembly.with_feature_columns(
        count_files(spark, source), read_table(spark, source, "cells"), features
    )
    return annotated.select("cell_id", "file_id", "line_no", *metadata, *features)


def mark_te_features(spark: SparkSession, source: str) -> DataFrame:
    """Build each dataset's feature table across its replicates, flagging transposable elements and genes."""
    features = annotation.mark_te(
        count_files(spark, source).dataset_features(), _load_te_names(spark, source)
    )
    symbols = read_table(spark, source, "genes").select("symbol").distinct()
    joined = features.join(symbols, col("feature") == col("symbol"), "left")
    return joined.selectExpr(*features.columns, "symbol IS NOT NULL AS is_gene")


def reconcile_replicates(spark: SparkSession, source: str) -> DataFrame:
    """Report per-sample counts of malformed, duplicate and unmatched lines, and cells with zero or multiple lines."""
    return assembly.build_reconciliation_report(
        count_files(spark, source), read_table(spark, source, "cells")
    )


def upsert_replicate_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert count files into the store under ``output``, keeping the latest counts for each sample and barcode.

    Each sample's first file is loaded, then the later ones are upserted. The job is idempotent and
    safe to rerun after an interruption.
    """
    output_folder = resolve_output_folder(spark, output)
    files = count_files(spark, source)
    store = ReplicateStore(spark, f"{output_folder}/replicate_counts")
    open_quarantine_table(spark, output_folder).upsert(files.damaged_lines())
    first_files = broadcast_if_small(
        files.headers.frame.groupBy("sample_id")
        .agg(F.min("file_id").alias("file_id"))
        .drop("sample_id")
    )
    for join_type in ("semi", "anti"):
        store.load(
            CountFiles(
                files.headers, files.lines.join(first_files, "file_id", join_type)
            )
        )
    return store.summary()


def _load_element_counts(
    spark: SparkSession, source: str, *labels: str
) -> ElementCounts:
    cells = read_table(spark, source, "cells")
    return ElementCounts.of(
        count_files(spark, source), cells, _load_te_names(spark, source), labels
    )


def dominant_te_per_cell(spark: SparkSession, source: str) -> DataFrame:
    """Return the most highly expressed transposable element in each cell."""
    return _load_element_counts(spark, source).dominant()


def te_share_per_cell(spark: SparkSession, source: str) -> DataFrame:
    """Compute the percentage of each cell's molecules that come from transposable elements."""
    return _load_element_counts(spark, source).shares()


def mean_te_by_cell_type(
    spark: SparkSession, source: str, label: str = "cell_type"
) -> DataFrame:
    """Compute each transposable element's mean count and percentage of expressing cells per cell type."""
    return _load_element_counts(spark, source, label).means_by(label)


def te_response_to_targets(
    spark: SparkSession,
    source: str,
    label: str = "target_gene",
    control: str = CONTROL_TARGET,
) -> DataFrame:
    """Compare each transposable element's mean expression under every perturbation with that in control cells."""
    return _load_element_counts(spark, source, label).response(label, control)
