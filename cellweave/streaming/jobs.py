"""Streaming jobs. Each processes an input table's files as they arrive and returns its stored result.

Rerunning a job with the same ``output`` resumes from its checkpoint with exactly-once semantics.
Set ``every`` to a trigger interval to keep it running; see ``runner.run_streams``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellweave.functions.genomics import CONTIG_PREFIX
from cellweave.operators import counting, qc, sam
from cellweave.plans.counting import load_feature_bins
from cellweave.sources.keyed_table import KeyedTable
from cellweave.sources.sinks import resolve_output_folder
from cellweave.sources.stores import MoleculeStore
from cellweave.sources.tables import read_table, stream_table
from cellweave.streaming.daily_yield import DailyYield
from cellweave.streaming.runner import FILES_PER_BATCH, run_streams, build_upsert_writer

__all__ = [
    "stream_clean_sam",
    "stream_molecule_counts",
    "stream_daily_yield",
    "stream_cell_qc",
]


def stream_clean_sam(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    contig_prefix: str = CONTIG_PREFIX,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Clean incoming SAM lines, append them to ``cleaned_lines`` and maintain a per-file cleaning report."""
    folder = resolve_output_folder(spark, output)
    lines = stream_table(spark, source, "sam_lines", files_per_batch)
    report = sam.build_cleaning_report(lines, contig_prefix)
    report_table = KeyedTable(
        spark, f"{folder}/tally", report.schema.toDDL(), ("file_id",)
    )
    run_streams(
        folder,
        every,
        cleaned_lines=sam.clean_lines(lines, contig_prefix)
        .writeStream.format("parquet")
        .option("path", f"{folder}/cleaned_lines"),
        tally=build_upsert_writer(report, report_table),
    )
    return report_table.read()


def stream_molecule_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    index: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update the molecule counts per barcode and feature as sequencing runs arrive."""
    folder = resolve_output_folder(spark, output)
    bins = load_feature_bins(spark, source, index)
    store = MoleculeStore(spark, folder)
    records = counting.normalize_contig_names(
        stream_table(spark, source, "alignments", files_per_batch)
    )
    writer = records.writeStream.foreachBatch(
        lambda batch_df, _: store.merge(counting.get_feature_molecules(batch_df, bins))
    )
    run_streams(folder, every, molecule_counts=writer)
    return store.counts.read()


def stream_daily_yield(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Track each sample's daily yield of usable reads, handling late and duplicate runs."""
    folder = resolve_output_folder(spark, output)
    records = stream_table(spark, source, "alignments", files_per_batch)
    daily_yield = DailyYield(spark, folder)
    run_streams(
        folder, every, daily_yield=records.writeStream.foreachBatch(daily_yield.add)
    )
    return daily_yield.days.read()


def stream_cell_qc(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    organism: str = "human",
    min_genes: int = 500,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update per-cell QC metrics as blocks of the count matrix arrive.

    The streaming state is four sums per cell, and each batch upserts the cells that it changed.
    """
    folder = resolve_output_folder(spark, output)
    entries = stream_table(spark, source, "gene_counts", files_per_batch)
    metrics = qc.entry_metrics(
        entries, read_table(spark, source, "genes"), organism
    ).select("cell_id", *qc.METRICS, (col("n_genes") >= min_genes).alias("deep_enough"))
    metrics_table = KeyedTable(
        spark, f"{folder}/cell_metrics", metrics.schema.toDDL(), ("cell_id",)
    )
    run_streams(folder, every, cell_metrics=build_upsert_writer(metrics, metrics_table))
    return metrics_table.read()
