"""Alignment storage indexed for genomic region overlap queries.

Uses hierarchical binning, where each level's bins are eight times as wide as the level below (Kent et al. 2002). Each
record is assigned to the smallest bin containing its whole span, so a spliced read gets a higher level than a short one.
A query only needs the bins that overlap its region, however far away their records start. Files are range-partitioned
and sorted by bin, and a directory of their bin ranges is used for file pruning.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif

from cellweave.functions.genomics import covered_blocks, reference_span_length
from cellweave.runtime import collect_bounded, broadcast_if_small, checkpoint_with_size
from cellweave.sources.sinks import in_sorted_ranges, write_tables
from cellweave.sources.tables import require_columns, table_path

# The smallest bins span 4,096 bases.
LOWEST_BITS, LEVEL_BITS = 12, 3
# A bin id stores its position on the contig in this many low bits, and its level in the bits above.
_POSITION_BITS = 56
# Limit on the file names collected to the driver per query. This allows for over 100 TB of data.
MAX_FILES = 1_000_000

REGION_COLUMNS = ["contig", "start_pos", "end_pos"]


@dataclass(frozen=True)
class RegionStore:
    """An alignment store backed by the ``binned_records`` table and its ``bin_directory`` file index."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(cls, records: DataFrame, folder: str) -> Self:
        """Bin and write records from a table scan. Records that span no bases are kept with a null bin."""
        with_span = records.withColumn(
            "span_end", col("pos") - 1 + nullif(reference_span_length("cigar"), lit(0))
        )
        differing_bits = "length(bin(greatest(pos - 1, 0) ^ greatest(span_end - 1, 0)))"
        level = (
            f"int(ceil(greatest({differing_bits} - {LOWEST_BITS}, 0) / {LEVEL_BITS}))"
        )
        binned = with_span.withColumn(
            "bin", expr(f"if(span_end IS NULL, NULL, {_bin_sql('pos - 1', level)})")
        )
        write_tables(
            folder, binned_records=in_sorted_ranges(binned, ["contig", "bin", "pos"])
        )

        store = cls(records.sparkSession, folder)
        stored = store._table("binned_records").where(
            "contig IS NOT NULL AND bin IS NOT NULL"
        )
        level = expr(f"int(shiftright(bin, {_POSITION_BITS})) AS level")
        file_groups = stored.groupBy(
            col("_metadata.file_name").alias("file_name"), "contig", level
        )
        write_tables(
            folder,
            bin_directory=file_groups.agg(
                F.min("bin").alias("first_bin"), F.max("bin").alias("last_bin")
            ),
        )
        return store

    def overlapping(self, regions: DataFrame) -> DataFrame:
        """Join each record to the ``start_pos`` and ``end_pos`` of every distinct region that overlaps its span.

        Accepts any number of 0-based, half-open regions. ``covered_bases`` is the number of bases in the region
        that the record covers, and is 0 if the overlap consists only of skipped bases.
        """
        require_columns(regions, REGION_COLUMNS, "the list of regions")
        directory = self._table("bin_directory")
        level_bounds = directory.groupBy("contig", "level").agg(
            F.min("first_bin").alias("low"), F.max("last_bin").alias("high")
        )
        first_bin = f"greatest(low, {_bin_sql('start_pos', 'level')})"
        last_bin = f"least(high, {_bin_sql('end_pos - 1', 'level')})"
        region_levels = (
            regions.select(*REGION_COLUMNS)
            .where("end_pos > start_pos")
            .distinct()
            .join(broadcast_if_small(level_bounds), "contig")
        )
        explode_bins_sql = f"explode(sequence({first_bin}, {last_bin})) AS bin"
        region_bins = checkpoint_with_size(
            region_levels.where(f"{first_bin} <= {last_bin}").selectExpr(
                *REGION_COLUMNS, explode_bins_sql
            )
        )

        bins = region_bins.narrowed(
            region_bins.frame.selectExpr("contig AS wanted_contig", "bin").distinct()
        ).for_join()
        matching_ranges = directory.join(
            bins,
            expr("contig = wanted_contig AND bin BETWEEN first_bin AND last_bin"),
            "semi",
        )
        files = collect_bounded(
            matching_ranges.select("file_name").distinct(), MAX_FILES, "files"
        )["file_name"].to_pylist()
        all_records = self._table("binned_records")
        path = table_path(self.folder, "binned_records")
        reader = self.spark.read.schema(all_records.schema)
        records = (
            reader.parquet(*(f"{path}/{name}" for name in files))
            if files
            else all_records.limit(0)
        )

        overlaps = records.join(region_bins.for_join(), ["contig", "bin"]).where(
            "start_pos < span_end AND pos - 1 < end_pos"
        )
        overlap_length = "greatest(least(block.block_end, end_pos) - greatest(block.block_start, start_pos), 0)"
        return (
            overlaps.withColumn("blocks", covered_blocks("pos", "cigar"))
            .withColumn(
                "covered_bases",
                expr(
                    f"aggregate(blocks, 0L, (bases, block) -> bases + {overlap_length})"
                ),
            )
            .drop("bin", "blocks")
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))


def _bin_sql(position: str, level: str) -> str:
    """Build the SQL for the id of the bin containing ``position`` at ``level``. Negative positions are clamped to 0."""
    bin_index = f"shiftright(bigint(greatest({position}, 0)), {LOWEST_BITS} + {LEVEL_BITS} * {level})"
    return f"(shiftleft(bigint({level}), {_POSITION_BITS}) + {bin_index})"
