"""Deterministic, size-bounded text sampling for fitting small models."""

from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length

from cellweave.llm.frames import ROW_KEY, row_key_columns, sanitize_text
from cellweave.runtime import checkpoint


def build_sampling_frame(docs: DataFrame) -> DataFrame:
    """Return the rows to sample from: the ``doc_id``, row key and ``n_bytes`` of every non-empty document."""
    return docs.select(
        "doc_id", *row_key_columns(), octet_length(sanitize_text()).alias("n_bytes")
    ).where("n_bytes > 0")


def draw(sampling_frame: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample the row keys of distinct texts in hash order, up to ``max_rows`` and ``max_bytes``.

    The sample doesn't depend on partitioning, and duplicated texts are no more likely to be selected.
    Texts are never truncated, so any text larger than an eighth of ``max_bytes`` is skipped.
    """
    eligible = sampling_frame.where(col("n_bytes") <= max_bytes // 8)
    deduplicated = eligible.groupBy("text_hash").agg(
        F.min("id_hash").alias("id_hash"), F.max("n_bytes").alias("n_bytes")
    )
    candidates = deduplicated.orderBy("text_hash").limit(max_rows)
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy(lit(0)).orderBy("text_hash")
    )
    return checkpoint(
        candidates.withColumn("so_far", cumulative_bytes)
        .where(col("so_far") <= max_bytes)
        .select(*ROW_KEY)
    )


def collect_sampled_rows(docs: DataFrame, sampled_keys: DataFrame) -> list[dict]:
    """Collect the rows in ``sampled_keys`` to the driver with their ``text``, in hash order."""
    sampled_docs = docs.select(*row_key_columns(), sanitize_text().alias("text")).join(
        broadcast(sampled_keys), ROW_KEY
    )
    rows = sampled_docs.dropDuplicates(sampled_keys.columns).toArrow().to_pylist()
    return sorted(rows, key=itemgetter("text_hash", "id_hash"))
