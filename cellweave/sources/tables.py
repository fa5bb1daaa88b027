"""Schemas and readers for the input tables. Table ``name`` is stored at ``<folder>/<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cellweave.sources.buckets import read_parquet

SCHEMAS = {
    "alignments": (
        "read_id bigint, sample_id string, flag int, contig string, pos bigint, mapq int, cigar string, "
        "barcode string, umi string, run_ts timestamp_ntz"
    ),
    "sam_lines": "file_id bigint, line_no bigint, sample_id string, line string",
    "repeat_bed": "contig string, start_pos bigint, end_pos bigint, label string, score int, strand string",
    "gene_exons": "contig string, start_pos bigint, end_pos bigint, strand string, symbol string, transcript string",
    "feature_index": (
        "contig string, kind string, feature string, start_pos bigint, end_pos bigint, exonic_bases bigint"
    ),
    "te_names": "te_name string",
    "count_csv": "file_id bigint, line_no bigint, dataset string, sample_id string, line string",
    "cells": "cell_id bigint, cell_name string, sample_id string",
    "genes": "gene_id bigint, symbol string",
    "gene_counts": "cell_id bigint, gene_id bigint, umis int, sample_id string",
    "cell_vectors": "cell_id bigint, vec array<float>",
    "tag_counts": "cell_id bigint, tag_id bigint, umis int",
    "tag_library": "tag_id bigint, assay string, tag_name string, target_gene string",
    "cycle_genes": "phase string, symbol string",
}

# The embedding that jobs use when none is specified.
DEFAULT_EMBEDDING = "cell_vectors"


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns``."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise ValueError(f"{description} lacks the columns {missing}")


def read_table(
    spark: SparkSession, folder: str, name: str, **column_mapping: str
) -> DataFrame:
    """Read an input table lazily and validate that it has every column in its declared schema.

    Extra columns and any bucketing are preserved. Passing ``barcode="CB"`` reads the schema column
    ``barcode`` from the source column ``CB``.
    """
    df = read_parquet(spark, table_path(folder, name))
    required_columns = StructType.fromDDL(SCHEMAS[name]).names
    require_columns(
        df,
        [column_mapping.get(column, column) for column in required_columns],
        f"table {name}",
    )
    aliases = {
        column: col(source_column)
        for column, source_column in column_mapping.items()
        if column != source_column
    }
    return df.withColumns(aliases) if aliases else df


def read_embedding(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored embedding, such as ``cell_vectors``, ``pca`` or ``latent``, as ``cell_id`` and ``vec``."""
    df = spark.read.parquet(table_path(folder, name))
    vector_columns = [
        column
        for column, dtype in df.dtypes
        if dtype in ("array<float>", "array<double>")
    ]
    df = (
        df.withColumnRenamed(vector_columns[0], "vec")
        if len(vector_columns) == 1
        else df
    )
    require_columns(df, ["cell_id", "vec"], f"embedding {name}")
    return df.select("cell_id", "vec")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The braces turn the path into a glob, which can match either a single file or a folder.
    pattern = table_path(folder, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def read_bed(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read headerless, tab-separated repeat annotation files with the ``repeat_bed`` schema."""
    return spark.read.csv(
        paths, schema=SCHEMAS["repeat_bed"], sep="\t", quote="", comment="#"
    )


def read_gene_sets(spark: SparkSession, path: str) -> DataFrame:
    """Read gene sets from a CSV file whose header includes ``phase`` and ``symbol``."""
    gene_sets = spark.read.csv(path, header=True)
    require_columns(gene_sets, ["phase", "symbol"], "the gene set file")
    return gene_sets.select("phase", "symbol")
