"""Read text files as tables of numbered lines, the input format for SAM and wide CSV processing."""

import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)

from cellweave.operators.count_files import CountFiles
from cellweave.runtime import collect_bounded, stage
from cellweave.sources.tables import SCHEMAS

SampleFiles = Mapping[str, str | Sequence[str]]

# One line count per split is collected to the driver. At 128 MB per split, this allows for 128 TB of text.
MAX_SPLITS = 1_000_000
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

LISTING_THREADS = 8
_PART_FILES_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "sample_id": pa.string(), "uri": pa.string()}
)


def read_text_files(
    spark: SparkSession, files: SampleFiles, line_end: str | None = None
) -> DataFrame:
    """Read each sample's text files as rows of ``file_id, line_no, sample_id, line``.

    Files are numbered in the order given. A folder is treated as one file, with its part files in name
    order. Large files are read in splits. A first pass counts the lines in each split, so that lines
    can be numbered without shuffling or persisting them. ``line_end`` defaults to
    any of ``\\n``, ``\\r\\n`` and ``\\r``.

    All files share one scan. With one scan per file, every task would include the plans of all the other scans.

    Both passes must use identical splits. By default, splits depend on the core count, which changes as executors are
    added or removed, so ``MIN_PARTITIONS_KEY`` is pinned to its current default if the session hasn't set it.
    """
    sample_paths = [
        (sample_id, path)
        for sample_id, paths in files.items()
        for path in ([paths] if isinstance(paths, str) else paths)
    ]
    if not sample_paths:
        raise ValueError("no text files were given")
    if spark.conf.get(MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    part_files = _list_part_files(spark, sample_paths)
    patterns = [_escape_glob(uri) for uri in part_files["uri"].unique().to_pylist()]
    lines = spark.read.text(
        patterns, lineSep=line_end, recursiveFileLookup=True
    ).select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_block_length").alias("split_length"),
        monotonically_increasing_id().alias("row_id"),
    )
    split_key = ["uri", "part", "split_start", "split_length"]
    cumulative_window = Window.partitionBy("file_id").orderBy(
        "part", "uri", "split_start"
    )
    # Normalize the join key: Spark reports URIs without a host as both file:/a and file:///a.
    location = regexp_replace("uri", "^([^:/]+):///", "$1:/")
    file_lookup = spark.createDataFrame(part_files).select(
        "file_id", "sample_id", location.alias("location")
    )
    splits = lines.groupBy(*split_key).agg(
        F.min("row_id").alias("first_row"), count("*").alias("n_lines")
    )
    splits = (
        splits.withColumn("location", location)
        .join(broadcast(file_lookup), "location")
        .drop("location")
    )
    splits = splits.withColumn(
        "first_line", F.sum("n_lines").over(cumulative_window) - col("n_lines")
    )
    split_offsets = spark.createDataFrame(
        collect_bounded(splits, MAX_SPLITS, "file splits")
    )
    line_no_sql = """if(row_id - first_row BETWEEN 0 AND n_lines - 1, first_line + row_id - first_row,
                    raise_error('the text files or their splits changed while they were read')) AS line_no"""
    return lines.join(broadcast(split_offsets), split_key, "left").selectExpr(
        "file_id", line_no_sql, "sample_id", "line"
    )


def _list_part_files(
    spark: SparkSession, sample_paths: Sequence[tuple[str, str]]
) -> pa.Table:
    """List the ``uri`` of every part file that Spark finds for each ``(sample_id, path)`` pair."""
    with ThreadPoolExecutor(LISTING_THREADS) as pool:
        uris_by_file = list(
            pool.map(lambda pair: spark.read.text(pair[1]).inputFiles(), sample_paths)
        )
    rows = [
        {"file_id": file_id, "sample_id": sample_id, "uri": uri}
        for file_id, (sample_id, _) in enumerate(sample_paths)
        for uri in sorted(uris_by_file[file_id])
    ]
    return pa.Table.from_pylist(rows, _PART_FILES_SCHEMA)


def _escape_glob(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def read_count_files(
    spark: SparkSession, replicates: SampleFiles, dataset: str
) -> CountFiles:
    """Read the wide CSV files of a dataset's replicates, parsing each with its own header."""
    return CountFiles.from_lines(
        stage(read_text_files(spark, replicates)).withColumn("dataset", lit(dataset))
    )


def read_indexed_csv(spark: SparkSession, paths: Mapping[str, str]) -> CountFiles:
    """Read wide CSV files whose first column is the cell name, parsing each with its own header.

    The cell name is stored in ``barcode``, and the file's key in ``paths`` in both ``dataset`` and ``sample_id``.
    """
    lines = (
        stage(read_text_files(spark, paths))
        if paths
        else spark.createDataFrame([], SCHEMAS["sam_lines"])
    )
    return CountFiles.from_lines(lines.withColumn("dataset", col("sample_id")))
