"""Genome annotation: gene exons and copies of transposable elements (TEs).

Intervals are 0-based and half-open. Overlaps are found by equi-joins on fixed-width genome bins,
so each interval is only compared with nearby intervals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from cellweave.functions.genomics import te_name
from cellweave.runtime import Measured, broadcast_if_small, checkpoint_with_size

# 2,048 bases per bin: much longer than a read, and a few times the spacing of repeats in a mammalian genome.
BIN_BITS = 11

# An alignment of up to this many bases finds all overlapping intervals by joining on its start bin alone.
MAX_SHORT_READ_LENGTH = 160


def explode_genome_bins(start: str, end: str) -> Column:
    """Explode a non-empty interval into one row per bin it overlaps."""
    return expr(
        f"explode(sequence(shiftright({start}, {BIN_BITS}), shiftright({end} - 1, {BIN_BITS})))"
    )


def te_names(repeats: DataFrame) -> DataFrame:
    """Return the distinct non-null TE names in a repeat annotation."""
    return repeats.select(te_name("label").alias("te_name")).distinct().dropna()


def mark_te(features: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``is_te``: whether ``feature`` is in the distinct ``names``, or null if ``feature`` is null."""
    joined = features.join(
        broadcast_if_small(names), col("feature") == col("te_name"), "left"
    )
    return joined.withColumn(
        "is_te", expr("if(feature IS NULL, NULL, te_name IS NOT NULL)")
    ).drop("te_name")


def build_feature_intervals(exons: DataFrame, repeats: DataFrame) -> DataFrame:
    """Union exons and repeats as ``contig, kind, feature, start_pos, end_pos``, dropping empty or unnamed intervals."""
    genes = exons.selectExpr(
        "contig", "'gene' AS kind", "symbol AS feature", "start_pos", "end_pos"
    )
    elements = repeats.select(
        "contig", lit("te"), te_name("label"), "start_pos", "end_pos"
    )
    return genes.union(elements).where("end_pos > start_pos AND feature IS NOT NULL")


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals per key. Each window partition is bounded by one contig's annotation."""
    window = Window.partitionBy(*keys).orderBy("start_pos")
    prev_max_end = F.max("end_pos").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = when(prev_max_end >= col("start_pos"), None).otherwise(
        col("start_pos")
    )
    return (
        intervals.withColumn("opens_at", merged_start)
        .select(*keys, F.max("opens_at").over(window).alias("start_pos"), "end_pos")
        .groupBy(*keys, "start_pos")
        .agg(F.max("end_pos").alias("end_pos"))
    )


def feature_index(intervals: DataFrame) -> DataFrame:
    """Return each feature's merged intervals with ``exonic_bases``, the number of bases that overlap any exon."""
    exon_bins = (
        merge_intervals(intervals.where("kind = 'gene'"), ["contig"])
        .selectExpr("contig", "start_pos AS exon_start", "end_pos AS exon_end")
        .withColumn("bin", explode_genome_bins("exon_start", "exon_end"))
    )
    # Clip the overlap to the bin to avoid double-counting bases when two intervals share several bins.
    overlap_end = f"least(end_pos, exon_end, shiftleft(bin + 1, {BIN_BITS}))"
    overlap_start = f"greatest(start_pos, exon_start, shiftleft(bin, {BIN_BITS}))"
    return (
        merge_intervals(intervals, ["feature", "contig", "kind"])
        .withColumn("bin", explode_genome_bins("start_pos", "end_pos"))
        .join(broadcast_if_small(exon_bins), ["contig", "bin"], "left")
        .groupBy("contig", "kind", "feature", "start_pos", "end_pos")
        .agg(
            expr(
                f"sum(if(exon_start IS NULL, 0, greatest(0, {overlap_end} - {overlap_start}))) AS exonic_bases"
            )
        )
    )


def bin_intervals(intervals: DataFrame) -> DataFrame:
    """Deduplicate intervals and explode each to every ``bin`` in which an overlapping short read can start."""
    distinct = intervals.select(
        "contig", "kind", "feature", "start_pos", "end_pos"
    ).distinct()
    return distinct.withColumn(
        "bin", explode_genome_bins(f"start_pos - {MAX_SHORT_READ_LENGTH}", "end_pos")
    )


@dataclass(frozen=True)
class FeatureBins:
    """Binned exons and TE copies, with size statistics for joining them to reads."""

    exons: Measured
    elements: Measured

    @classmethod
    def of(cls, intervals: DataFrame) -> Self:
        """Build the bins from merged or unmerged feature intervals."""
        binned = checkpoint_with_size(bin_intervals(intervals))
        return cls(
            *(
                binned.narrowed(binned.frame.where(f"kind = '{kind}'"))
                for kind in ("gene", "te")
            )
        )
