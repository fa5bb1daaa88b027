"""Encode a label column of the cell table, such as batch or cell type, as zero-based indices."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from cellweave.operators.ranking import with_position
from cellweave.runtime import Measured, collect_bounded, checkpoint_with_size
from cellweave.sources.tables import require_columns

# Batch-aware models send per-batch parameters to every task, so the number of batches must be bounded.
MAX_BATCHES = 4096


def attach_label(df: DataFrame, cells: DataFrame, column: str) -> DataFrame:
    """Left-join ``column`` from the cell table as ``label``. Unmatched rows get null."""
    require_columns(cells, [column], "the cell table")
    return df.join(
        cells.select("cell_id", cells[column].alias("label")), "cell_id", "left"
    )


def build_label_table(labelled_df: DataFrame) -> Measured:
    """Return each ``label`` with its ``n_cells`` and ascending index ``label_no``. Supports any number of labels."""
    label_counts = labelled_df.groupBy("label").agg(count("*").alias("n_cells"))
    return checkpoint_with_size(
        with_position(label_counts, [], ["label"]).selectExpr(
            "label", "position AS label_no", "n_cells"
        )
    )


def with_label_indices(labelled_df: DataFrame, labels: Measured) -> DataFrame:
    """Add ``label_no`` from the output of :func:`build_label_table`. Null is treated as its own label."""
    return labelled_df.join(
        labels.for_join("label AS name", "label_no"), expr("label <=> name")
    ).drop("name")


def index_batches(labelled_df: DataFrame) -> tuple[DataFrame, list]:
    """Replace ``label`` with ``label_no``, its index in the returned sorted list. Null is treated as its own label."""
    names = collect_bounded(
        labelled_df.select("label").distinct(), MAX_BATCHES, "batches"
    )["label"].sort()
    lookup_table = pa.table(
        {"name": names, "label_no": pa.array(range(len(names)), pa.int32())}
    )
    lookup_df = labelled_df.sparkSession.createDataFrame(lookup_table)
    return (
        labelled_df.join(
            lookup_df, labelled_df["label"].eqNullSafe(lookup_df["name"])
        ).drop("label", "name"),
        names.to_pylist(),
    )
