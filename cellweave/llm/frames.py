"""Shared DataFrame helpers for the text operators: row keys, pass-through columns and sliced UDFs."""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cellweave.functions.batches import slices
from cellweave.runtime import checkpoint_with_size

ROW_KEY = ["id_hash", "text_hash"]

# Rows per salt bucket for a hot key. Kept small because each row may contain a full document.
LANE_ROWS = 256


def sanitize_text(column: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` join keys, which identify a document even if its id is null or not unique."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def seniority() -> Column:
    """Return the sort key that selects a group's canonical row: ascending id, nulls last, ties broken by text hash."""
    return struct(isnull("doc_id").alias("no_id"), "doc_id", *row_key_columns()).alias(
        "seniority"
    )


def hash_128(sha256_hex: Column) -> Column:
    """Return the first 128 bits of a SHA-256 digest as binary."""
    return unhex(substring(sha256_hex, 1, 32))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return struct("*").alias("row")


def unpack_row(packed_df: DataFrame, result: Column) -> DataFrame:
    """Flatten the ``row`` and ``result`` structs into columns. ``result`` comes last and wins on name collisions."""
    combined_df = packed_df.select("row", result.alias("result"))
    result_cols = combined_df.schema["result"].dataType.names
    passthrough_cols = [
        name
        for name in combined_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return combined_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "result.*"
    )


def annotate(
    df: DataFrame, annotate_fn: Callable[[Column], Column], column: str = "text"
) -> DataFrame:
    """Apply ``annotate_fn`` to each row's text and add the fields of the resulting struct as columns."""
    return unpack_row(
        df.select(pack_row()), annotate_fn(sanitize_text(f"row.{column}"))
    )


def sliced_udf(
    batch_fn: Callable[[pa.Array], pa.Array | list], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``batch_fn`` on slices of about 1 MB, bounding memory by bytes, not row count."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_slice in slices(batches):
            yield pa.array(batch_fn(batch_slice), arrow_type)

    return apply


def keep_canonical_rows(docs: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Filter ``docs`` to the canonical row of each group in ``groups_df``, where ``seniority`` equals ``senior``.

    Canonical rows with the same id and text are deduplicated, keeping the one whose JSON representation sorts first.
    """
    flagged_df = groups_df.selectExpr(
        "seniority.id_hash", "seniority.text_hash", "seniority = senior AS kept"
    )
    counts_df = flagged_df.groupBy(*ROW_KEY, "kept").agg(count("*").alias("n_rows"))
    duplicate_keys = checkpoint_with_size(
        counts_df.where("NOT kept OR n_rows > 1").drop("n_rows")
    )
    keyed_df = docs.select(*row_key_columns(), pack_row())
    unique_df = keyed_df.join(duplicate_keys.for_join(), ROW_KEY, "anti")
    tied_df = keyed_df.join(
        duplicate_keys.narrowed(duplicate_keys.frame.where("kept")).for_join(),
        ROW_KEY,
        "semi",
    )
    deduped_df = tied_df.groupBy(*ROW_KEY).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_df.unionByName(deduped_df).select("row.*")
