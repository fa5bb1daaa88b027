"""Reads and annotations co-bucketed by genome bin, for counting without shuffling the reads.

Reads are bucketed once. An annotation of any size is then bucketed the same way, so each task merge-joins one bucket
of reads with the matching bucket of intervals using their stored sort order. Skewed bins are salted (the ``lane``
column) to distribute their reads across buckets, and their intervals are replicated for each salt value.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from cellweave.operators import counting
from cellweave.operators.annotation import bin_intervals
from cellweave.operators.barcodes import barcode_depths
from cellweave.operators.skew import SaltBuckets
from cellweave.runtime import release, run_concurrently, stage
from cellweave.sources.buckets import BucketSpec, estimate_bucket_count, read_parquet
from cellweave.sources.sinks import write_tables
from cellweave.sources.tables import table_path

_BUCKET_KEYS = (*counting.BIN_KEY, "lane")
_RECORD_COLUMNS = (*counting.ALIGNMENT_COLUMNS, *counting.MOLECULE_KEY)
_READ_TABLES = ("short_reads", "other_blocks")
_FEATURE_KINDS = {"exon": "gene", "element": "te"}


@dataclass(frozen=True)
class GenomeBuckets:
    """Bucketed storage for reads whose tags identify a molecule."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls, records: DataFrame, folder: str, n_buckets: int | None = None
    ) -> Self:
        """Write bucketed records plus ``lanes`` and ``barcode_depths``. Defaults to one bucket per input split."""
        spark = records.sparkSession
        bucket_spec = BucketSpec(
            n_buckets or estimate_bucket_count(records), _BUCKET_KEYS, ["block_start"]
        )
        short_reads, other_blocks = counting.split_alignment_blocks(
            counting.filter_tagged_records(records), _RECORD_COLUMNS
        )
        other_blocks = stage(other_blocks)
        salt_buckets = SaltBuckets.for_rows(
            short_reads.unionByName(other_blocks),
            counting.BIN_KEY,
            counting.LANE_RECORDS,
        )
        outputs = (
            (salt_buckets.deal(blocks), table_path(folder, name))
            for blocks, name in zip((short_reads, other_blocks), _READ_TABLES)
        )
        run_concurrently(
            spark,
            *(partial(bucket_spec.write, blocks, path) for blocks, path in outputs),
            lambda: write_tables(
                folder, lanes=salt_buckets.hot, barcode_depths=barcode_depths(records)
            ),
        )
        release(other_blocks)
        return cls(spark, folder)

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, table_path(self.folder, name))

    def write_index(self, intervals: DataFrame, index_folder: str) -> None:
        """Write merged or unmerged feature intervals to ``index_folder``, co-bucketed with the reads."""
        read_specs = (
            BucketSpec.at(self.spark, table_path(self.folder, name))
            for name in _READ_TABLES
        )
        bucket_spec = BucketSpec(
            max(spec.count if spec else 1 for spec in read_specs),
            _BUCKET_KEYS,
            ["start_pos"],
        )
        replicated = SaltBuckets(
            list(counting.BIN_KEY), broadcast(self.table("lanes"))
        ).copy(bin_intervals(intervals))
        outputs = (
            (replicated.where(col("kind") == kind), table_path(index_folder, name))
            for name, kind in _FEATURE_KINDS.items()
        )
        run_concurrently(
            self.spark,
            *(partial(bucket_spec.write, features, path) for features, path in outputs),
        )

    def assignments(self, index_folder: str) -> tuple[DataFrame, DataFrame]:
        """Return feature assignments for short reads (shuffle-free) and for other reads. See ``counting.assign``."""
        feature_tables = {
            name: read_parquet(self.spark, table_path(index_folder, name)).hint("merge")
            for name in _FEATURE_KINDS
        }
        short_matches, other_matches = (
            counting.join_blocks_to_features(
                self.table(name), feature_tables, _RECORD_COLUMNS
            )
            for name in _READ_TABLES
        )
        return short_matches, counting.genes_first(other_matches, _RECORD_COLUMNS)
