"""Distance computations and nearest-neighbour search on in-memory blocks of vectors."""

import numpy as np

from cellweave.functions.batches import changes

# Maximum number of pairwise distances held in memory at once.
CHUNK_PAIRS = 1 << 19

# Upper bound on the relative rounding error of a distance computed from dot products.
ROUNDING_TOLERANCE = 1e-11


def float32_error_bound(n_dims: int) -> float:
    """Return the error bound of a squared distance from float32 dot products, relative to the squared norms."""
    return 4 * (n_dims + 8) * float(np.finfo(np.float32).eps)


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def chunk_slices(n_rows: int, n_columns: int) -> list[slice]:
    """Return row slices that each cover at most ``CHUNK_PAIRS`` pairs, or a single row."""
    step = max(1, CHUNK_PAIRS // max(n_columns, 1))
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    half_norms = squared_norms(centers) / 2
    return np.concatenate(
        [
            (half_norms - points[rows] @ centers.T).argmin(axis=1)
            for rows in chunk_slices(len(points), len(centers))
        ]
    )


def kmeans(sample: np.ndarray, n_centers: int, iterations: int = 8) -> np.ndarray:
    """Fit up to ``n_centers`` distinct centroids with Lloyd's algorithm. ``sample`` must be in random order."""
    centers = np.unique(sample[:n_centers], axis=0)
    for _ in range(iterations):
        _, labels, sizes = np.unique(
            nearest_center(sample, centers), return_inverse=True, return_counts=True
        )
        centers = np.zeros((len(sizes), sample.shape[1]))
        np.add.at(centers, labels, sample / sizes[labels, None])
    return centers


def argsort_by_locality(points: np.ndarray) -> np.ndarray:
    """Return row indices in k-d tree order, so each aligned power-of-two block holds nearby points."""

    def sort_rows(rows: np.ndarray) -> np.ndarray:
        if len(rows) <= 2 or not points.size:
            return rows
        rows = rows[
            np.argsort(points[rows, points[rows].std(axis=0).argmax()], kind="stable")
        ]
        split = 1 << ((len(rows) - 1).bit_length() - 1)
        return np.concatenate([sort_rows(rows[:split]), sort_rows(rows[split:])])

    return sort_rows(np.arange(len(points)))


class TopKBuffer:
    """Track the ``k`` lowest scores seen for each row, with their indices in ``places``.

    ``limits`` holds each row's k-th lowest score, or its initial limit until ``k`` scores fall below that.
    """

    def __init__(self, n_rows: int, k: int, limits: np.ndarray | float = np.inf):
        self.limits = np.full(n_rows, limits)
        self.places = np.full((n_rows, k), -1)
        self.scores = np.repeat(self.limits[:, None], k, axis=1)

    def offer(
        self, rows: np.ndarray, scores: np.ndarray, indices: np.ndarray | int = 0
    ) -> None:
        """Merge any number of candidate scores per row into the buffer. ``rows`` must be sorted ascending."""
        if not len(rows):
            return
        is_group_start = changes(rows)
        k = self.scores.shape[1]
        unique_rows = rows[is_group_start]
        group_ids = np.cumsum(is_group_start) - 1
        slots = k + np.arange(len(rows)) - np.flatnonzero(is_group_start)[group_ids]
        shape = len(unique_rows), slots.max() + 1
        all_scores = np.full(shape, np.inf)
        all_indices = np.full(shape, -1)
        all_scores[:, :k], all_indices[:, :k] = (
            self.scores[unique_rows],
            self.places[unique_rows],
        )
        all_scores[group_ids, slots], all_indices[group_ids, slots] = scores, indices
        top_k = (
            np.arange(len(unique_rows))[:, None],
            np.argpartition(all_scores, k - 1, axis=1)[:, :k],
        )
        self.scores[unique_rows], self.places[unique_rows] = (
            all_scores[top_k],
            all_indices[top_k],
        )
        self.limits[unique_rows] = self.scores[unique_rows, -1]


def find_nearest_neighbors(
    query_ids: np.ndarray,
    queries: np.ndarray,
    radii: np.ndarray,
    point_ids: np.ndarray,
    points: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ``k`` nearest points within each query's radius, excluding itself and breaking ties by smaller id.

    Returns query row indices, point ids and distances, sorted by query and then distance. A float32
    matrix product gives a lower bound on every distance; exact distances are then computed only for
    the few remaining candidate pairs.
    """
    origin = np.median(points[:: max(1, len(points) // 64)], axis=0)
    scale = (
        max(
            np.abs(queries - origin).max(initial=0.0),
            np.abs(points - origin).max(initial=0.0),
        )
        or 1.0
    )
    scaled_queries = (queries - origin) / scale
    scaled_points = (points - origin) / scale
    tolerance = float32_error_bound(queries.shape[1])
    query_norms = squared_norms(scaled_queries)
    left = np.column_stack(
        [-2 * scaled_queries, (1 - tolerance) * query_norms, np.ones(len(queries))]
    ).astype(np.float32)
    right = np.vstack(
        [
            scaled_points.T,
            np.ones(len(points)),
            (1 - tolerance) * squared_norms(scaled_points),
        ],
        dtype=np.float32,
    )
    block_starts = np.arange(0, len(points), max(1, len(points) // (3 * k + 3)))

    results = []
    for chunk in chunk_slices(len(queries), len(points)):
        lower_bounds = left[chunk] @ right
        limits = (radii[chunk] / scale) ** 2
        is_candidate = _within_limits(lower_bounds, limits)
        if len(block_starts) > k and np.count_nonzero(is_candidate) > 4 * k * len(
            limits
        ):
            # The minima of k + 1 blocks include k points other than the query, which bounds the k-th distance.
            kth_bound = np.partition(
                np.minimum.reduceat(lower_bounds, block_starts, axis=1), k, axis=1
            )[:, k]
            is_candidate = _within_limits(
                lower_bounds,
                np.minimum(
                    limits,
                    kth_bound
                    + 8 * tolerance * (np.abs(kth_bound) + query_norms[chunk]),
                ),
            )
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(points))
        rows += chunk.start
        ids = point_ids[columns]
        distances = np.sqrt(((queries[rows] - points[columns]) ** 2).sum(axis=1))
        valid = np.flatnonzero((distances <= radii[rows]) & (query_ids[rows] != ids))
        order = valid[np.lexsort((ids[valid], distances[valid], rows[valid]))]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        results.append((rows[top_k], ids[top_k], distances[top_k]))
    return tuple(np.concatenate(parts) for parts in zip(*results))


def _within_limits(bounds: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Compare each row with its limit in float32, adding a small epsilon to allow for underflow."""
    return bounds <= (limits + 1e-35).astype(np.float32)[:, None]
