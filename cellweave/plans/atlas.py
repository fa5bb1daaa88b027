"""Jobs that update and query an atlas: a persistent nearest-neighbour index built incrementally from studies.

``atlas`` is the index directory, which is created if it doesn't exist. All studies must share the same embedding
space, and cell IDs must be unique across studies. Cells already in the index are left unchanged, so reruns are safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellweave.operators.groups import vote_neighbor_labels
from cellweave.operators.labels import attach_label
from cellweave.operators.neighbors import DEFAULT_RECALL
from cellweave.runtime import checkpoint
from cellweave.sources.neighbor_index import NeighborIndex
from cellweave.sources.sinks import resolve_output_folder
from cellweave.sources.tables import DEFAULT_EMBEDDING, read_embedding, read_table

__all__ = ["add_cells_to_atlas", "label_cells_from_atlas"]


def add_cells_to_atlas(
    spark: SparkSession,
    source: str,
    atlas: str | None = None,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Add a study's cells to the atlas, and return the list assignment and quality metrics of every indexed cell.

    ``center_distance`` is high for outliers within their batch, and ``code_error`` is the quantisation error. Both,
    and ``list_no``, are null for a vector with so many earlier duplicates that no search can return it.
    """
    index = NeighborIndex(spark, resolve_output_folder(spark, atlas))
    index.add(read_embedding(spark, source, embedding))
    return (
        index.members()
        .select("cell_id", "segment")
        .join(index.entries().drop("vec"), "cell_id", "left")
    )


def label_cells_from_atlas(
    spark: SparkSession,
    source: str,
    atlas: str | None = None,
    label: str = "cell_type",
    k: int = 15,
    recall: float = DEFAULT_RECALL,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Add a study's labelled cells to the atlas, and label the remaining cells by k-nearest-neighbour vote.

    Returns one row per unlabelled cell with the most frequent label among its ``k`` neighbours and that label's
    ``share`` of ``n_votes``. Ties go to the smallest label. A high ``mean_distance`` to the neighbours indicates a
    population missing from the atlas. Neighbours indexed without this label don't vote; with no votes it is null.
    """
    vectors = read_embedding(spark, source, embedding)
    cells = checkpoint(attach_label(vectors, read_table(spark, source, "cells"), label))
    labeled = cells.where("label IS NOT NULL").withColumnRenamed("label", label)
    unlabeled = cells.where("label IS NULL")
    index = NeighborIndex(spark, resolve_output_folder(spark, atlas))
    index.add(labeled)
    graph = index.search(unlabeled, k, recall)
    reference_cells = index.members().unionByName(
        labeled.select("cell_id", label).limit(0), allowMissingColumns=True
    )
    votes = vote_neighbor_labels(
        graph.ranked(), reference_cells, label, graph.n_cells * k
    )
    mean_distance_sql = "try_divide(aggregate(distances, 0D, (total, one) -> total + one), size(distances))"
    predictions = graph.lists.selectExpr(
        "cell_id", f"{mean_distance_sql} AS mean_distance"
    ).join(votes, "cell_id")
    result = (
        unlabeled.select("cell_id")
        .join(predictions, "cell_id", "left")
        .fillna(0, ["n_votes"])
    )
    return result.select(
        "cell_id", col("voted").alias(label), "n_votes", "share", "mean_distance"
    )
