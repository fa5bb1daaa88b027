"""Remove batch effects from an embedding, based on the Harmony method (Korsunsky et al. 2019).

Cells are soft-assigned to clusters, with a diversity term that rewards batch mixing. A ridge regression
estimates each batch's offset within each cluster, and the membership-weighted offsets are subtracted from
each cell. An iteration needs only sums by batch and cluster, which take a single pass over the cells.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellweave.functions.arrays import from_matrix, to_matrix, with_columns
from cellweave.functions.geometry import kmeans
from cellweave.operators.dense import FEWEST_CELLS_PER_TASK, DenseMatrix, squares
from cellweave.operators.labels import attach_label, index_batches
from cellweave.operators.reduction import Summary, add, tree_reduce
from cellweave.operators.tiling import sample_vectors
from cellweave.runtime import checkpoint, task_count

# Published defaults for the soft-clustering bandwidth (sigma), diversity weight (theta) and ridge penalty (lambda).
SOFTNESS, DIVERSITY, RIDGE = 0.1, 2.0, 1.0
CELLS_PER_CLUSTER = 30

MAX_CELLS_PER_TASK = 200_000

# Tasks replay up to this many corrections before the corrected vectors are checkpointed.
MAX_PENDING_CORRECTIONS = 4

_STATE_SCHEMA = (
    "cell_id bigint, label_no int, vec array<double>, corrected array<double>"
)


def correct_batches(
    vectors: DataFrame,
    cells: DataFrame,
    batch_column: str,
    max_iterations: int = 50,
    tolerance: float = 1e-4,
    n_clusters: int = 100,
    init_cells_per_cluster: int = 15,
) -> DataFrame:
    """Return each cell's ``corrected`` vector. Cells with a null or unknown batch form one additional batch.

    Uses up to ``n_clusters`` soft clusters, capped at one per ``CELLS_PER_CLUSTER`` cells. They are initialized
    from ``init_cells_per_cluster`` sampled cells each, then refitted to all cells in every iteration. Iteration
    stops when the mean squared displacement falls below ``tolerance`` times the total variance.
    """
    input_vectors = vectors.selectExpr("cell_id", "CAST(vec AS ARRAY<DOUBLE>) AS vec")
    labeled_vectors, batches = index_batches(
        attach_label(input_vectors, cells, batch_column)
    )
    if len(batches) < 2:
        return input_vectors.withColumnRenamed("vec", "corrected")
    n_partitions = task_count(
        vectors.sparkSession, vectors.count(), FEWEST_CELLS_PER_TASK, MAX_CELLS_PER_TASK
    )
    initial_state = labeled_vectors.selectExpr(
        "cell_id", "label_no", "vec", "vec AS corrected"
    )
    matrix = DenseMatrix.from_vectors(
        initial_state.repartition(n_partitions, "cell_id")
    )
    n_cells, origin, scatter = matrix.moments(squares)

    n_clusters = max(1, min(n_clusters, n_cells // CELLS_PER_CLUSTER))
    sample = sample_vectors(matrix.rows, n_cells, init_cells_per_cluster * n_clusters)
    centers = _normalize_rows(kmeans(_normalize_rows(sample - origin), n_clusters))
    clusters = _Clusters(origin, centers, np.zeros((len(batches), len(centers))))

    state, pending = matrix.rows, []
    for _ in range(max_iterations):
        soft_counts, vector_sums, direction_sums, squared_shift = (
            _compute_cluster_stats(state, pending, clusters)
        )
        if pending and squared_shift <= tolerance * scatter.sum():
            break
        if len(pending) == MAX_PENDING_CORRECTIONS:
            state = checkpoint(_apply_corrections(state, pending))
            pending = []
        pending = [
            *pending,
            _Correction(clusters, _fit_batch_offsets(soft_counts, vector_sums)),
        ]
        clusters = clusters.updated(soft_counts, direction_sums)
    return _apply_corrections(state, pending).select("cell_id", "corrected")


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class _Clusters:
    """Unit-length cluster centers relative to ``origin``, and the log diversity reward per batch and cluster."""

    origin: np.ndarray
    centers: np.ndarray
    rewards: np.ndarray

    def memberships(self, points: np.ndarray, batch_ids: np.ndarray) -> np.ndarray:
        logits = (
            2 / SOFTNESS * _normalize_rows(points - self.origin) @ self.centers.T
            + self.rewards[batch_ids]
        )
        weights = np.exp(logits - logits.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)

    def updated(
        self, soft_counts: np.ndarray, direction_sums: np.ndarray
    ) -> "_Clusters":
        """Recompute the centers and reward each batch in the clusters where it is underrepresented.

        The reward update is damped because all cells are reassigned simultaneously.
        """
        expected = (
            np.outer(soft_counts.sum(axis=1), soft_counts.sum(axis=0))
            / soft_counts.sum()
        )
        target_rewards = DIVERSITY * np.log((expected + 1) / (soft_counts + 1))
        return _Clusters(
            self.origin,
            _normalize_rows(direction_sums),
            self.rewards + (target_rewards - self.rewards) / (1 + DIVERSITY),
        )


@dataclass(frozen=True)
class _Correction:
    """The offset of each batch in each cluster."""

    clusters: _Clusters
    offsets: np.ndarray

    def apply(
        self, original: np.ndarray, current: np.ndarray, batch_ids: np.ndarray
    ) -> np.ndarray:
        memberships = self.clusters.memberships(current, batch_ids)
        corrected = original.copy()
        for batch_id in np.unique(batch_ids):
            corrected[batch_ids == batch_id] -= (
                memberships[batch_ids == batch_id] @ self.offsets[batch_id]
            )
        return corrected


def _fit_batch_offsets(soft_counts: np.ndarray, vector_sums: np.ndarray) -> np.ndarray:
    """Fit each cluster's batch offsets by closed-form ridge regression with an unpenalized intercept."""
    soft_counts = soft_counts[:, :, None]
    intercepts = (vector_sums / (soft_counts + RIDGE)).sum(axis=0) / np.maximum(
        (soft_counts / (soft_counts + RIDGE)).sum(axis=0), 1e-300
    )
    return (vector_sums - soft_counts * intercepts) / (soft_counts + RIDGE)


def _replay_corrections(
    rows: pa.RecordBatch, corrections: Sequence[_Correction]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the corrections in order and return the vectors before and after the last one."""
    original = to_matrix(rows["vec"])
    batch_ids = rows["label_no"].to_numpy()
    previous = current = to_matrix(rows["corrected"])
    for correction in corrections:
        previous = current
        current = correction.apply(original, current, batch_ids)
    return previous, current


def _compute_cluster_stats(
    state: DataFrame, pending: Sequence[_Correction], clusters: _Clusters
) -> Summary:
    """Aggregate the statistics for one iteration.

    Returns soft counts and weighted vector sums per batch and cluster, direction sums per cluster,
    and the total squared displacement caused by the last correction.
    """
    shape = (*clusters.rewards.shape, len(clusters.origin))

    def summarize_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
        for rows in partition:
            original = to_matrix(rows["vec"])
            batch_ids = rows["label_no"].to_numpy()
            previous, current = _replay_corrections(rows, pending)
            memberships = clusters.memberships(current, batch_ids)
            soft_counts = np.zeros(shape[:2])
            vector_sums = np.zeros(shape)
            for batch_id in np.unique(batch_ids):
                weights = memberships[batch_ids == batch_id]
                soft_counts[batch_id], vector_sums[batch_id] = (
                    weights.sum(axis=0),
                    weights.T @ original[batch_ids == batch_id],
                )
            yield soft_counts, vector_sums, memberships.T @ _normalize_rows(
                current - clusters.origin
            ), ((current - previous) ** 2).sum()

    return tree_reduce(state, summarize_partition, add, 8 * int(np.prod(shape)))


def _apply_corrections(state: DataFrame, pending: Sequence[_Correction]) -> DataFrame:
    def correct_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in partition:
            yield with_columns(
                rows, corrected=from_matrix(_replay_corrections(rows, pending)[1])
            )

    return state.mapInArrow(correct_partition, _STATE_SCHEMA)
