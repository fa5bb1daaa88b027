"""Merge an incoming batch with existing rows by key. Results are independent of the order in which batches arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cellweave.operators.count_files import CountFiles, parse_count_sql

BARCODE_KEY = ("sample_id", "barcode")


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all non-key columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in rows.columns if column not in keys)
    )


def get_latest_counts(files: CountFiles) -> DataFrame:
    """Return the positive counts from the latest valid line per sample and barcode, with all its source file IDs."""
    latest_lines = (
        files.sound_lines()
        .groupBy("barcode", "sample_id")
        .agg(
            expr("max(struct(file_id, line_no, line)) AS last"),
            expr("sort_array(collect_set(file_id)) AS file_ids"),
        )
        .select(*BARCODE_KEY, "last.*", "file_ids")
    )
    positive_fields_sql = f"filter(arrays_zip(features, texts), field -> field.texts != '0' AND {parse_count_sql('field.texts')} > 0)"
    counts_sql = f"transform({positive_fields_sql}, field -> struct(field.features AS feature, bigint(field.texts) AS molecules))"
    return files.with_values(latest_lines).selectExpr(
        *BARCODE_KEY, "file_id", "line_no", f"{counts_sql} AS counts", "file_ids"
    )


def keep_later_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge existing and incoming :func:`get_latest_counts` rows by key, keeping the latest line and all file IDs."""
    return (
        rows.groupBy(*keys)
        .agg(
            expr(
                "max_by(struct(file_id, line_no, counts), struct(file_id, line_no)) AS last"
            ),
            expr(
                "sort_array(array_distinct(flatten(collect_list(file_ids)))) AS file_ids"
            ),
        )
        .select(*keys, "last.*", "file_ids")
    )
