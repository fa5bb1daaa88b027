"""Jobs that prepare alignments and the genome annotation for counting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellweave.functions.genomics import CONTIG_PREFIX
from cellweave.operators import annotation, counting, sam
from cellweave.runtime import checkpoint, run_concurrently
from cellweave.sources.folders import run_stage_if_needed
from cellweave.sources.regions import REGION_COLUMNS, RegionStore
from cellweave.sources.sinks import (
    resolve_output_folder,
    write_records,
    write_tables,
    write_text_files,
)
from cellweave.sources.tables import read_bed, read_table
from cellweave.sources.text import SampleFiles, read_text_files

__all__ = [
    "clean_sam_files",
    "parse_sam_records",
    "check_sam_contigs",
    "clean_and_index_alignments",
    "fetch_region_reads",
    "build_feature_index",
    "extract_te_names",
]


def _read_sam_lines(
    spark: SparkSession, source: str, files: SampleFiles | None
) -> DataFrame:
    return (
        read_text_files(spark, files, line_end="\n")
        if files
        else read_table(spark, source, "sam_lines")
    )


def read_feature_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Read the exons and repeats from ``source`` as one table of feature intervals."""
    return annotation.build_feature_intervals(
        read_table(spark, source, "gene_exons"), read_table(spark, source, "repeat_bed")
    )


def clean_sam_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    contig_prefix: str = CONTIG_PREFIX,
    files: SampleFiles | None = None,
) -> DataFrame:
    """Clean SAM text for counting: keep headers and barcoded reads, and strip the contig prefix.

    Reads the ``sam_lines`` table, or the text ``files`` of each sample. Each input file is written to
    ``cleaned_sam/file_id=<n>`` under ``output``, in line order; a rerun overwrites this output.
    """
    cleaned = sam.clean_lines(_read_sam_lines(spark, source, files), contig_prefix)
    write_text_files(
        cleaned,
        f"{resolve_output_folder(spark, output)}/cleaned_sam",
        "file_id",
        replace=True,
    )
    return cleaned


def parse_sam_records(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    barcode_tag: str = "CB",
    umi_tag: str = "UB",
    files: SampleFiles | None = None,
) -> DataFrame:
    """Parse SAM text into typed records, and write the ``sam_records``, ``sam_headers`` and ``quarantine`` tables."""
    lines = _read_sam_lines(spark, source, files)
    records = checkpoint(sam.parse_records(lines, barcode_tag, umi_tag))
    write_tables(
        resolve_output_folder(spark, output),
        sam_records=records,
        sam_headers=sam.header_lines(lines),
        quarantine=sam.damaged_lines(lines),
    )
    return records


def check_sam_contigs(
    spark: SparkSession,
    source: str,
    contig_prefix: str = CONTIG_PREFIX,
    files: SampleFiles | None = None,
) -> DataFrame:
    """Check before counting that each read's contig is declared in its file header and present in the annotation."""
    exons, repeats = (
        read_table(spark, source, name).select("contig")
        for name in ("gene_exons", "repeat_bed")
    )
    return sam.build_contig_report(
        _read_sam_lines(spark, source, files), exons.union(repeats), contig_prefix
    )


def clean_and_index_alignments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    contig_prefix: str = CONTIG_PREFIX,
) -> DataFrame:
    """Write the barcoded records for lookup by region (``sinks.read_region``), and return their index."""
    folder = resolve_output_folder(spark, output)
    records = counting.clean_records(
        read_table(spark, source, "alignments"), contig_prefix
    )
    index, _ = run_concurrently(
        spark,
        lambda: checkpoint(counting.build_record_index(records)),
        lambda: write_records(records, folder),
    )
    write_tables(folder, alignment_index=index)
    return index


def fetch_region_reads(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    regions: DataFrame | Sequence[tuple[str, int, int]] | None = None,
    contig_prefix: str = CONTIG_PREFIX,
) -> DataFrame:
    """Look up the barcoded records that overlap genomic regions, including spliced reads that start far before them.

    The first run writes the cleaned records from ``source`` to ``store``; later runs only query it. ``regions``
    are given as contig, 0-based start and exclusive end, and default to the exons of the guides' target genes.
    Duplicate records are collapsed and counted in ``records``.
    """

    def write_region_store(path: str) -> None:
        barcoded = read_table(spark, source, "alignments").where("barcode IS NOT NULL")
        RegionStore.write(
            counting.normalize_contig_names(barcoded, contig_prefix), path
        )

    region_store = RegionStore(
        spark,
        run_stage_if_needed(
            spark,
            f"{resolve_output_folder(spark, store)}/region_store",
            write_region_store,
        ),
    )
    if regions is None:
        targets = read_table(spark, source, "tag_library").selectExpr(
            "target_gene AS symbol"
        )
        regions = read_table(spark, source, "gene_exons").join(
            targets, "symbol", "semi"
        )
    elif not isinstance(regions, DataFrame):
        regions = spark.createDataFrame(
            regions, "contig string, start_pos bigint, end_pos bigint"
        )
    record_cols = ["sample_id", "read_id", "flag", "pos", "cigar", "covered_bases"]
    return (
        region_store.overlapping(regions)
        .groupBy(*REGION_COLUMNS, *record_cols)
        .count()
        .withColumnRenamed("count", "records")
    )


def build_feature_index(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and write ``feature_index``: the merged exons and transposable element copies used to count reads."""
    index = checkpoint(annotation.feature_index(read_feature_intervals(spark, source)))
    write_tables(resolve_output_folder(spark, output), feature_index=index)
    return index


def extract_te_names(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bed_files: str | list[str] | None = None,
) -> DataFrame:
    """Extract transposable element names from the ``repeat_bed`` table or ``bed_files``, and write ``te_names``."""
    repeats = (
        read_bed(spark, bed_files)
        if bed_files
        else read_table(spark, source, "repeat_bed")
    )
    names = checkpoint(annotation.te_names(repeats))
    write_tables(resolve_output_folder(spark, output), te_names=names)
    return names
