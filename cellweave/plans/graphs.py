"""Jobs that operate on a cell embedding: neighbour search, clustering, 2D layout and batch correction.

``n_neighbors`` includes the cell itself, and ``n_dims`` is the number of leading dimensions to use.
``embedding`` is the name of any embedding stored in ``source``, such as the ``pca`` written by an analysis job.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellweave.operators import assembly, groups
from cellweave.operators.batch_correction import correct_batches
from cellweave.operators.communities import find_clusters
from cellweave.operators.connectivity import compute_connectivities
from cellweave.operators.labels import (
    attach_label,
    build_label_table,
    with_label_indices,
)
from cellweave.operators.layout import lay_out
from cellweave.operators.neighbors import (
    DEFAULT_RECALL,
    RECALL_SAMPLE_CELLS,
    nearest_neighbors,
)
from cellweave.operators.spectral import compute_spectral_coordinates
from cellweave.operators.subclusters import (
    find_subclusters,
    find_neighbors_within_groups,
)
from cellweave.plans.replicates import count_files
from cellweave.runtime import checkpoint, run_concurrently
from cellweave.sources.sinks import resolve_output_folder, write_tables
from cellweave.sources.tables import (
    DEFAULT_EMBEDDING,
    read_embedding,
    read_table,
    table_path,
)

__all__ = [
    "nearest_cells_exact",
    "nearest_cells_approx",
    "neighbor_weights",
    "vote_labels_by_neighbors",
    "leiden_clusters",
    "louvain_clusters",
    "subcluster_cell_types",
    "spectral_cell_layout",
    "cell_map_2d",
    "explore_te_on_cell_map",
    "batch_correct_vectors",
]


def _read_truncated_embedding(
    spark: SparkSession, source: str, embedding: str, n_dims: int
) -> DataFrame:
    return read_embedding(spark, source, embedding).withColumn(
        "vec", F.slice("vec", 1, n_dims)
    )


def nearest_cells_exact(
    spark: SparkSession,
    source: str,
    n_neighbors: int = 10,
    n_dims: int = 30,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Find each cell's exact nearest neighbours."""
    return nearest_neighbors(
        _read_truncated_embedding(spark, source, embedding, n_dims), n_neighbors
    ).ranked()


def nearest_cells_approx(
    spark: SparkSession,
    source: str,
    n_neighbors: int = 15,
    n_dims: int = 50,
    recall: float = DEFAULT_RECALL,
    trial_cells: int = RECALL_SAMPLE_CELLS,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Find approximate nearest neighbours for millions of cells, trading some ``recall`` for speed."""
    return nearest_neighbors(
        _read_truncated_embedding(spark, source, embedding, n_dims),
        n_neighbors,
        recall,
        trial_cells,
    ).ranked()


def neighbor_weights(
    spark: SparkSession,
    source: str,
    n_neighbors: int = 10,
    n_dims: int = 30,
    recall: float = 1.0,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Build a symmetric, locally scaled connectivity graph from the nearest neighbours."""
    graph = nearest_neighbors(
        _read_truncated_embedding(spark, source, embedding, n_dims), n_neighbors, recall
    )
    return compute_connectivities(graph).select("cell_a", "cell_b", "weight")


def vote_labels_by_neighbors(
    spark: SparkSession,
    source: str,
    label: str = "cell_type",
    n_neighbors: int = 15,
    n_dims: int = 30,
    recall: float = 1.0,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Predict each cell's label by kNN vote, to suggest missing labels and detect mislabelled cells."""
    graph = nearest_neighbors(
        _read_truncated_embedding(spark, source, embedding, n_dims), n_neighbors, recall
    )
    return groups.vote_neighbor_labels(
        graph.ranked(),
        read_table(spark, source, "cells"),
        label,
        graph.n_cells * n_neighbors,
    )


def leiden_clusters(
    spark: SparkSession,
    source: str,
    resolution: float = 1.0,
    n_neighbors: int = 10,
    n_dims: int = 30,
    recall: float = 1.0,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Cluster cells into connected communities of the kNN graph; a higher ``resolution`` yields more clusters."""
    graph = nearest_neighbors(
        _read_truncated_embedding(spark, source, embedding, n_dims), n_neighbors, recall
    )
    return find_clusters(graph, resolution, connected=True)


def louvain_clusters(
    spark: SparkSession,
    source: str,
    resolution: float = 1.0,
    n_neighbors: int = 15,
    n_dims: int = 50,
    recall: float = 1.0,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Cluster cells into high-modularity communities, which are not guaranteed to be connected."""
    graph = nearest_neighbors(
        _read_truncated_embedding(spark, source, embedding, n_dims), n_neighbors, recall
    )
    return find_clusters(graph, resolution, connected=False)


def subcluster_cell_types(
    spark: SparkSession,
    source: str,
    group_by: str = "cell_type",
    resolution: float = 1.0,
    n_neighbors: int = 10,
    n_dims: int = 30,
    recall: float = 1.0,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Split each cell type into well-connected subclusters, using a separate kNN graph per type.

    Cells that have a null ``group_by`` value or are missing from the cell table form one additional group.
    """
    labelled = attach_label(
        _read_truncated_embedding(spark, source, embedding, n_dims),
        read_table(spark, source, "cells"),
        group_by,
    )
    members = checkpoint(
        with_label_indices(labelled, build_label_table(labelled)).withColumnRenamed(
            "label_no", "group_no"
        )
    )
    subclusters = find_subclusters(
        find_neighbors_within_groups(members, n_neighbors, recall),
        members.drop("vec"),
        resolution,
    )
    return subclusters.select(
        "cell_id", col("label").alias(group_by), "subcluster", "modularity"
    )


def spectral_cell_layout(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    name: str = "spectral",
    n_neighbors: int = 10,
    n_dims: int = 30,
    recall: float = 1.0,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Compute two spectral coordinates per cell within its connected component of the weighted kNN graph.

    The coordinates capture the smoothest variation across the graph, such as a differentiation trajectory.
    They are written to the table ``name``, whose path can be passed to ``cell_map_2d`` as ``start``.
    """
    output_folder = resolve_output_folder(spark, output)
    graph = nearest_neighbors(
        _read_truncated_embedding(spark, source, embedding, n_dims), n_neighbors, recall
    )
    write_tables(
        output_folder,
        **{
            name: compute_spectral_coordinates(
                compute_connectivities(graph), graph.lists
            )
        },
    )
    return spark.read.parquet(table_path(output_folder, name))


def cell_map_2d(
    spark: SparkSession,
    source: str,
    n_neighbors: int = 10,
    n_dims: int = 30,
    min_dist: float = 0.3,
    spread: float = 1.0,
    recall: float = DEFAULT_RECALL,
    embedding: str = DEFAULT_EMBEDDING,
    start: str | None = None,
) -> DataFrame:
    """Compute a 2D cell layout that keeps neighbours in the embedding close together.

    The layout is initialised from two principal components, or from the spectral coordinates at the path ``start``.
    """
    vectors = _read_truncated_embedding(spark, source, embedding, n_dims)
    spectral = spark.read.parquet(start) if start else None
    return lay_out(
        nearest_neighbors(vectors, n_neighbors, recall),
        vectors,
        min_dist,
        spread,
        spectral=spectral,
    )


def explore_te_on_cell_map(
    spark: SparkSession,
    source: str,
    features: Mapping[str, str],
    label: str = "hashtag",
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Return each cell's 2D position for plotting, with a label and feature counts to colour by."""

    def aggregate_feature_counts() -> DataFrame:
        annotated = assembly.with_feature_columns(
            count_files(spark, source), read_table(spark, source, "cells"), features
        )
        return checkpoint(
            annotated.groupBy("cell_id", label).agg(
                *(F.sum(column).alias(column) for column in features)
            )
        )

    positions, feature_counts = run_concurrently(
        spark,
        lambda: cell_map_2d(spark, source, embedding=embedding),
        aggregate_feature_counts,
    )
    return positions.join(feature_counts, "cell_id", "left").select(
        *feature_counts.columns, "map_x", "map_y"
    )


def batch_correct_vectors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_column: str = "hashtag",
    embedding: str = DEFAULT_EMBEDDING,
    **settings,
) -> DataFrame:
    """Remove batch effects from the embedding while preserving the separation between cell types.

    ``settings`` are passed to ``correct_batches``. Writes ``<embedding>_corrected`` and a copy of the embedding.
    """
    vectors = read_embedding(spark, source, embedding)
    corrected = checkpoint(
        correct_batches(
            vectors, read_table(spark, source, "cells"), batch_column, **settings
        )
    )
    write_tables(
        resolve_output_folder(spark, output),
        **{embedding: vectors, f"{embedding}_corrected": corrected},
    )
    return corrected
