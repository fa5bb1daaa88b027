"""Writers for job output. Writing to an existing table fails unless the job specifies otherwise."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, spark_partition_id

from cellweave.runtime import new_temp_path, run_concurrently
from cellweave.sources.folders import list_names
from cellweave.sources.tables import SCHEMAS, table_path

COUNTS_SCHEMA = "sample_id string, barcode string, feature string, molecules bigint"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new path under the session's checkpoint folder."""
    return str(output).rstrip("/") if output else new_temp_path(spark, "output")


def write_tables(folder: str, **tables: DataFrame | None) -> None:
    """Write each given table to ``<folder>/<name>.parquet``, so that the folder can be another job's source."""
    outputs = [
        (table, table_path(folder, name))
        for name, table in tables.items()
        if table is not None
    ]
    if outputs:
        run_concurrently(
            outputs[0][0].sparkSession,
            *(partial(table.write.parquet, path) for table, path in outputs),
        )


def in_sorted_ranges(frame: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition a scanned or checkpointed table into sorted, evenly sized partitions for writing.

    A large sample or file spans many partitions, while small ones share one. The input partition id is
    the last partitioning key, so even rows with equal ``order`` values can be split across partitions.
    """
    n_partitions = max(
        frame.sparkSession.sparkContext.defaultParallelism, frame.rdd.getNumPartitions()
    )
    partitioned = frame.withColumn("_origin", spark_partition_id()).repartitionByRange(
        n_partitions, *order, "_origin"
    )
    return partitioned.drop("_origin").sortWithinPartitions(*order)


def write_text_files(
    lines: DataFrame, folder: str, by: str, replace: bool = False
) -> None:
    """Write scanned or checkpointed lines as text partitioned on ``by``, to ``<folder>/<by>=<value>/part-*``.

    Reading the part files in name order yields the lines in ``line_no`` order. The shuffle is skipped
    if the input partitions are already in that order, as file splits are.
    """
    lines = lines.select(by, "line_no", "line")
    order = [by, "line_no"]
    ordered = (
        lines.sortWithinPartitions(*order)
        if _are_partitions_ordered(lines, by)
        else in_sorted_ranges(lines, order)
    )
    writer = (
        ordered.drop("line_no")
        .write.partitionBy(by)
        .option("partitionOverwriteMode", "static")
    )
    writer.mode("overwrite" if replace else "errorifexists").text(folder)


def _are_partitions_ordered(lines: DataFrame, by: str) -> bool:
    by_partition = lines.withColumn("task", spark_partition_id()).groupBy(by, "task")
    line_ranges = by_partition.agg(
        F.min("line_no").alias("first"), F.max("line_no").alias("last")
    )
    is_ordered = col("first") > lag("last").over(Window.partitionBy(by).orderBy("task"))
    return line_ranges.withColumn("follows", is_ordered).where("NOT follows").isEmpty()


def list_text_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each partition value written by :func:`write_text_files` to its folder."""
    names = (name for name in list_names(spark, folder) if "=" in name)
    return {unquote(name.partition("=")[2]): f"{folder}/{name}" for name in names}


def write_sample_counts(counts: DataFrame, samples: DataFrame, folder: str) -> None:
    """Write molecule counts partitioned by sample, overwriting only the ``samples`` that were counted.

    A sample with no counts gets a placeholder row of nulls, so that its previous counts are still overwritten.
    """
    empty_samples = samples.join(
        counts.select("sample_id").distinct(), "sample_id", "anti"
    )
    ordered = in_sorted_ranges(counts, ["sample_id", "barcode"]).unionByName(
        empty_samples, allowMissingColumns=True
    )
    by_sample = ordered.withColumn("sample", col("sample_id")).sortWithinPartitions(
        "sample", "barcode"
    )
    writer = by_sample.write.partitionBy("sample").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(table_path(folder, "molecule_counts"))


def read_sample_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the counts written by :func:`write_sample_counts`."""
    reader = spark.read.schema(COUNTS_SCHEMA).option("recursiveFileLookup", True)
    return reader.parquet(table_path(folder, "molecule_counts")).where(
        "molecules IS NOT NULL"
    )


def write_records(records: DataFrame, folder: str) -> None:
    """Write alignment records partitioned by contig and sorted by sample and position."""
    ordered = in_sorted_ranges(records, ["contig", "sample_id", "pos"])
    ordered.write.partitionBy("contig").parquet(table_path(folder, "alignments"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by :func:`write_records`."""
    return spark.read.schema(SCHEMAS["alignments"]).parquet(
        table_path(folder, "alignments")
    )


def read_region(
    spark: SparkSession,
    folder: str,
    contig: str,
    first_pos: int,
    last_pos: int,
    sample_id: str | None = None,
) -> DataFrame:
    """Read the records that start within a region. Use ``RegionStore`` to find all records that overlap it.

    Partition pruning limits the scan to the contig, and Parquet statistics skip other samples and positions.
    """
    records = read_records(spark, folder).where(
        (col("contig") == contig) & col("pos").between(first_pos, last_pos)
    )
    return (
        records if sample_id is None else records.where(col("sample_id") == sample_id)
    )
