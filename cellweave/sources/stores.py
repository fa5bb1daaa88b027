"""Persistent count tables with idempotent incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cellweave.operators.count_files import CountFiles
from cellweave.operators.counting import COUNT_KEY, molecule_counts
from cellweave.operators.incremental import (
    BARCODE_KEY,
    add_up,
    keep_later_counts,
    get_latest_counts,
)
from cellweave.runtime import release, stage
from cellweave.sources.keyed_table import KeyedTable
from cellweave.sources.sinks import COUNTS_SCHEMA

SAMPLE_PARTITION_COLUMNS = ("sample_id",)


class MoleculeStore:
    """Molecule counts, backed by a table of previously seen molecules for deduplication across batches.

    A merge writes the new molecules and then the updated counts under the same version. If it is
    interrupted between the two writes, the next merge applies the pending count update first.
    """

    def __init__(self, spark: SparkSession, folder: str):
        molecule_schema = "sample_id string, barcode string, feature string, umi string"
        self.molecules = KeyedTable(
            spark,
            f"{folder}/molecules",
            molecule_schema,
            (*COUNT_KEY, "umi"),
            SAMPLE_PARTITION_COLUMNS,
        )
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            COUNTS_SCHEMA,
            COUNT_KEY,
            SAMPLE_PARTITION_COLUMNS,
        )

    def merge(self, molecules: DataFrame) -> None:
        """Merge distinct ``sample_id, barcode, feature, umi`` rows into the store and update the counts."""
        self._catch_up()
        molecules = stage(molecules)
        self.molecules.upsert(self.molecules.unknown(molecules))
        release(molecules)
        self._catch_up()

    def _catch_up(self) -> None:
        version = self.molecules.last_version()
        if self.counts.last_version() < version:
            self.counts.merge(
                molecule_counts(self.molecules.changes(version)), add_up, version
            )


class ReplicateStore:
    """The latest counts for each sample and barcode, taken from its last line across all count files."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "sample_id string, barcode string, file_id bigint, line_no bigint, "
            "counts array<struct<feature: string, molecules: bigint>>, file_ids array<bigint>"
        )
        self.table = KeyedTable(
            spark, folder, schema, BARCODE_KEY, SAMPLE_PARTITION_COLUMNS
        )

    def load(self, files: CountFiles) -> None:
        """Upsert count files, in any order. A later line replaces all earlier counts for its barcode."""
        self.table.merge(get_latest_counts(files), keep_later_counts)

    def summary(self) -> DataFrame:
        """Return each barcode's latest source line, feature and molecule totals, and number of source files."""
        return self.table.read().select(
            *BARCODE_KEY,
            "file_id",
            "line_no",
            expr("bigint(size(counts.molecules)) AS n_features"),
            expr(
                "aggregate(counts.molecules, 0L, (total, count) -> total + count) AS molecules"
            ),
            expr("bigint(size(file_ids)) AS n_files"),
        )


def open_quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of malformed lines from all loads into the store in ``folder``."""
    schema = (
        "file_id bigint, line_no bigint, sample_id string, reason string, line string"
    )
    return KeyedTable(
        spark,
        f"{folder}/quarantine",
        schema,
        ("sample_id", "file_id", "line_no"),
        SAMPLE_PARTITION_COLUMNS,
    )
