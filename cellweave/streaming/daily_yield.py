"""Exact daily read counts per sample, tolerating late and duplicate sequencing runs.

A row counts towards its event date however late it arrives, so no watermark could finalize a day. Previously
seen reads are therefore tracked in a stored table rather than in the executors' streaming state. The table is
partitioned by sample and day, so a batch scans only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cellweave.operators.incremental import add_up
from cellweave.runtime import release, stage
from cellweave.sources.keyed_table import KeyedTable

DAY_KEY = ("sample_id", "run_day")

# A read's grade is the maximum over its records. Each metric counts the reads at or above its minimum grade.
READ_GRADE_EXPR = """CASE WHEN barcode IS NULL THEN 1 WHEN umi IS NULL OR contig IS NULL THEN 2 ELSE 3 END"""
MIN_GRADE_BY_METRIC = {"n_reads": 1, "barcoded_reads": 2, "usable_reads": 3}


class DailyYield:
    """Maintains daily totals in ``days``, using the ``reads`` table to deduplicate reads across batches."""

    def __init__(self, spark: SparkSession, folder: str):
        counts_schema = ", ".join(
            f"{name} bigint" for name in ("records", *MIN_GRADE_BY_METRIC)
        )
        key_schema = "sample_id string, run_day date"
        self.days = KeyedTable(
            spark,
            f"{folder}/daily_yield",
            f"{key_schema}, {counts_schema}",
            DAY_KEY,
            ("sample_id",),
        )
        self.reads = KeyedTable(
            spark,
            f"{folder}/seen_reads",
            f"{key_schema}, read_id bigint, grade int",
            (*DAY_KEY, "read_id"),
            DAY_KEY,
        )

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the daily totals.

        Both table updates are derived from ``reads``, so it is written last. A batch replayed after a
        failure then sees the same state as before, and any version it already committed is skipped.
        """
        incoming = records.selectExpr(
            "sample_id",
            "to_date(run_ts) AS run_day",
            "read_id",
            f"{READ_GRADE_EXPR} AS grade",
        )
        existing = self.reads.read(
            among=incoming.select(*DAY_KEY).distinct()
        ).withColumnRenamed("grade", "old_grade")
        reads = stage(
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy("read_id", *DAY_KEY)
            .agg(
                count("grade").alias("records"),
                F.max("grade").alias("grade"),
                expr("coalesce(max(old_grade), 0) AS old_grade"),
            )
            .where("records > 0")
        )
        metric_deltas = [
            expr(
                f"count_if(old_grade < {min_grade} AND grade >= {min_grade}) AS {name}"
            )
            for name, min_grade in MIN_GRADE_BY_METRIC.items()
        ]
        self.days.merge(
            reads.groupBy(*DAY_KEY).agg(
                F.sum("records").alias("records"), *metric_deltas
            ),
            add_up,
            batch_id,
        )
        self.reads.upsert(
            reads.where("grade > old_grade").drop("records", "old_grade"), batch_id
        )
        release(reads)
