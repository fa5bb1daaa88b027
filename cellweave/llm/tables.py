"""The text tables and their required columns. Table ``name`` is stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cellweave.sources.tables import require_columns, table_path

REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text"],
    "labels": ["doc_id", "quality"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "url", "html"],
    "conversations": ["conv_id", "turn", "role", "text"],
}


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table lazily with all its columns, raising an error if a required column is missing."""
    table = spark.read.parquet(table_path(folder, name))
    require_columns(table, REQUIRED_COLUMNS[name], f"table {name}")
    return table
