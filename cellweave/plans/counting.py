"""Jobs that count molecules in genes and transposable elements from aligned reads.

``index`` is the output folder of ``build_feature_index``. Without it, reads are counted against the
annotation tables in ``source``, with the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cellweave.operators import assembly, barcodes, counting, sam
from cellweave.operators.annotation import FeatureBins
from cellweave.operators.barcodes import EXPECTED_CELLS
from cellweave.operators.wide_csv import build_sample_csv_lines
from cellweave.plans.alignments import (
    read_feature_intervals,
    build_feature_index,
    clean_and_index_alignments,
    extract_te_names,
)
from cellweave.runtime import (
    checkpoint,
    broadcast_if_small,
    checkpoint_with_size,
    new_temp_path,
    run_concurrently,
    spread,
)
from cellweave.sources.container import Container
from cellweave.sources.folders import run_stage_if_needed
from cellweave.sources.genome_buckets import GenomeBuckets
from cellweave.sources.sinks import (
    resolve_output_folder,
    read_records,
    read_sample_counts,
    write_sample_counts,
    write_tables,
    write_text_files,
)
from cellweave.sources.stores import MoleculeStore, open_quarantine_table
from cellweave.sources.tables import read_table, table_path

__all__ = [
    "count_molecules",
    "count_molecules_from_buckets",
    "export_count_csv",
    "reads_to_marked_matrix",
    "merge_topup_reads",
    "assign_reads_to_features",
    "read_fate_summary",
    "count_te_loci",
    "rank_barcodes",
    "approx_library_saturation",
]


def load_feature_bins(
    spark: SparkSession, source: str, index: str | None = None
) -> FeatureBins:
    """Load features from ``index`` if given, otherwise from the ``source`` annotation, binned for joining to reads."""
    return FeatureBins.of(
        read_table(spark, index, "feature_index")
        if index
        else read_feature_intervals(spark, source)
    )


def _records(spark: SparkSession, source: str, **stored_as: str) -> DataFrame:
    return counting.normalize_contig_names(
        read_table(spark, source, "alignments", **stored_as)
    )


def _count_top_barcode_molecules(
    records: DataFrame, source: str, index: str | None, expected_cells: int
) -> tuple[DataFrame, DataFrame]:
    """Return counts for each sample's top barcodes by depth, and all sample IDs. Other reads skip assignment."""
    spark = records.sparkSession
    bins, depths = run_concurrently(
        spark,
        lambda: load_feature_bins(spark, source, index),
        lambda: checkpoint_with_size(barcodes.barcode_depths(records)),
    )
    cell_records = spread(records).join(
        barcodes.get_top_barcodes(depths, expected_cells),
        ["sample_id", "barcode"],
        "semi",
    )
    counts = checkpoint(
        counting.molecule_counts(counting.get_feature_molecules(cell_records, bins))
    )
    return counts, depths.frame.select("sample_id").distinct()


def count_molecules(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    index: str | None = None,
    expected_cells: int = EXPECTED_CELLS,
    barcode_field: str = "barcode",
    umi_field: str = "umi",
) -> DataFrame:
    """Count molecules per feature for each sample's top barcodes by depth. Genes take precedence over TEs.

    The counts are written to ``molecule_counts``, partitioned by sample; a rerun overwrites every sample in its input.
    """
    records = _records(spark, source, barcode=barcode_field, umi=umi_field)
    counts, samples = _count_top_barcode_molecules(
        records, source, index, expected_cells
    )
    write_sample_counts(counts, samples, resolve_output_folder(spark, output))
    return counts


def count_molecules_from_buckets(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    index: str | None = None,
    expected_cells: int = EXPECTED_CELLS,
    n_buckets: int | None = None,
) -> DataFrame:
    """Compute the same counts as ``count_molecules`` with a bucketed join, for annotations too large to broadcast.

    The first run writes the ``source`` reads to ``store``, bucketed by genomic region. Every run buckets its annotation
    to match, so recounting (e.g. after a repeat library update) doesn't shuffle short reads before feature assignment.
    """

    def write_bucketed_reads(path: str) -> None:
        GenomeBuckets.write(_records(spark, source), path, n_buckets)

    reads = GenomeBuckets(
        spark,
        run_stage_if_needed(
            spark,
            f"{resolve_output_folder(spark, store)}/genome_buckets",
            write_bucketed_reads,
        ),
    )
    intervals = (
        read_table(spark, index, "feature_index")
        if index
        else read_feature_intervals(spark, source)
    )
    bucketed_index_path = new_temp_path(spark, "index")
    reads.write_index(intervals, bucketed_index_path)
    top_barcodes = barcodes.get_top_barcodes(
        checkpoint_with_size(reads.table("barcode_depths")), expected_cells
    )
    assigned = DataFrame.union(*reads.assignments(bucketed_index_path)).join(
        top_barcodes, ["sample_id", "barcode"], "semi"
    )
    return counting.molecule_counts(
        assigned.select(*counting.COUNT_KEY, "umi").distinct()
    )


def export_count_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    index: str | None = None,
    expected_cells: int = EXPECTED_CELLS,
) -> DataFrame:
    """Count molecules and write one wide-format CSV file per sample to ``count_csv/sample_id=<sample>``."""
    counts, _ = _count_top_barcode_molecules(
        _records(spark, source), source, index, expected_cells
    )
    lines = checkpoint(build_sample_csv_lines(counts))
    write_text_files(
        lines, f"{resolve_output_folder(spark, output)}/count_csv", "sample_id"
    )
    return lines


def reads_to_marked_matrix(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    expected_cells: int = EXPECTED_CELLS,
) -> DataFrame:
    """Run the end-to-end pipeline from reads to a count matrix with transposable elements flagged.

    The stages ``index``, ``te_names``, ``records``, ``counts`` and ``container`` each write to a folder under
    ``output``, and a restart skips completed stages. The last writes a container whose genes have an ``is_te``
    column, and the underlying ``barcode_counts``. Returns feature and molecule totals per cell and barcode.
    """
    folder = resolve_output_folder(spark, output)
    index_path, te_names_path, records_path = run_concurrently(
        spark,
        lambda: run_stage_if_needed(
            spark,
            f"{folder}/index",
            lambda path: build_feature_index(spark, source, path),
        ),
        lambda: run_stage_if_needed(
            spark,
            f"{folder}/te_names",
            lambda path: extract_te_names(spark, source, path),
        ),
        lambda: run_stage_if_needed(
            spark,
            f"{folder}/records",
            lambda path: clean_and_index_alignments(spark, source, path),
        ),
    )

    def write_counts(path: str) -> None:
        write_sample_counts(
            *_count_top_barcode_molecules(
                read_records(spark, records_path), source, index_path, expected_cells
            ),
            path,
        )

    counts_path = run_stage_if_needed(spark, f"{folder}/counts", write_counts)

    def write_container(path: str) -> None:
        counts = read_sample_counts(spark, counts_path)
        sequenced_samples = (
            read_table(spark, source, "alignments").select("sample_id").distinct()
        )
        cells = read_table(spark, source, "cells")
        write_tables(path, barcode_counts=assembly.cell_matrix(counts, cells))
        genes = assembly.build_gene_table(
            counts, read_table(spark, te_names_path, "te_names")
        )
        matrix = assembly.with_gene_ids(
            assembly.sum_molecules_per_cell(_read_barcode_counts(spark, path)), genes
        )
        Container(
            matrix, cells.join(sequenced_samples, "sample_id", "semi"), genes
        ).write(path)

    container_path = run_stage_if_needed(spark, f"{folder}/container", write_container)
    container = Container.open(spark, container_path)
    cells = container.cells
    features = broadcast_if_small(
        container.genes.selectExpr("symbol AS feature", "is_te")
    )
    barcode_totals = (
        _read_barcode_counts(spark, container_path)
        .join(features, "feature")
        .groupBy("cell_id", "barcode")
        .agg(
            count("*").alias("n_features"),
            F.sum("molecules").alias("molecules"),
            expr("sum(if(is_te, molecules, 0)) AS te_molecules"),
        )
    )
    return cells.select("cell_id").join(barcode_totals, "cell_id", "left")


def _read_barcode_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "barcode_counts"))


def merge_topup_reads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Merge the top-up runs in ``sam_lines`` into the stored counts of ``alignments``, deduplicating molecules.

    The first run on an ``output`` loads the counts of ``alignments``; later runs assign only top-up reads.
    The job is idempotent and safe to retry after an interruption. Returns the counts from the initial
    load alongside the current counts.
    """
    folder = resolve_output_folder(spark, output)
    bins = load_feature_bins(spark, source, index)
    store = MoleculeStore(spark, folder)
    lines = read_table(spark, source, "sam_lines")
    if store.molecules.last_version() < 0:
        store.merge(counting.get_feature_molecules(_records(spark, source), bins))
    open_quarantine_table(spark, folder).upsert(sam.damaged_lines(lines))
    store.merge(
        counting.get_feature_molecules(
            counting.normalize_contig_names(checkpoint(sam.parse_records(lines))), bins
        )
    )
    initial_counts = store.counts.changes(0).withColumnRenamed("molecules", "before")
    return (
        store.counts.read()
        .join(initial_counts, list(counting.COUNT_KEY), "left")
        .selectExpr(
            *counting.COUNT_KEY,
            "coalesce(before, 0) AS molecules_before",
            "molecules AS molecules_after",
        )
    )


def assign_reads_to_features(
    spark: SparkSession, source: str, index: str | None = None
) -> DataFrame:
    """Assign each read to the genes it overlaps, falling back to transposable elements. Overlaps are splice-aware."""
    return counting.count_read_features(
        _records(spark, source), load_feature_bins(spark, source, index)
    )


def read_fate_summary(
    spark: SparkSession, source: str, index: str | None = None
) -> DataFrame:
    """Report per sample how many records are dropped at each stage and how many are assigned to genes or TEs."""
    return counting.count_record_outcomes(
        _records(spark, source), load_feature_bins(spark, source, index)
    )


def count_te_loci(spark: SparkSession, source: str) -> DataFrame:
    """Count molecules per transposable element locus, to identify which copies drive an element's expression."""
    return counting.count_by_locus(
        _records(spark, source), load_feature_bins(spark, source)
    )


def rank_barcodes(
    spark: SparkSession, source: str, expected_cells: int = EXPECTED_CELLS
) -> DataFrame:
    """Rank each sample's barcodes by molecule count, to distinguish cells from empty droplets."""
    return barcodes.barcode_ranks(
        read_table(spark, source, "alignments"), expected_cells
    )


def approx_library_saturation(spark: SparkSession, source: str) -> DataFrame:
    """Estimate barcode count, molecule count and saturation per sample, to assess the value of deeper sequencing."""
    return barcodes.estimate_library_saturation(read_table(spark, source, "alignments"))
