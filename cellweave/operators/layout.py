"""A two-dimensional layout that preserves cell neighbourhoods.

The layout minimises the UMAP objective (McInnes et al. 2018): cells joined by an edge attract each other, and all
cells repel. It is initialised from the first two principal components, or from spectral coordinates. In each round,
every tile optimises its own cells for a number of epochs with all other cells fixed: neighbours are represented by
their positions, and the rest by a grid histogram. A tile's edges are packed once. Between rounds it sends one position
message to each tile that references any of its cells, itself included, so no round shuffles a row per cell or edge.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, get, lit, xxhash64

from cellweave.functions.batches import changes, iter_rows, numbers
from cellweave.operators.connectivity import compute_connectivities
from cellweave.operators.dense import DenseMatrix
from cellweave.operators.linear import fit_pca
from cellweave.operators.neighbors import NeighborGraph
from cellweave.operators.reduction import Summary, add, tree_reduce
from cellweave.operators.skew import salted_join
from cellweave.operators.tiling import apply_by_tile, repartition_by_tile
from cellweave.runtime import checkpoint

N_EXCHANGES = 4
EPOCHS_PER_EXCHANGE = 30
INIT_STD = 4.0
MOMENTUM = 0.7
MAX_STEP_LENGTH = 4.0

# Per unit of edge weight, a cell receives the repulsive force of this many random cells.
REPULSION = 4.0

# Each epoch estimates the repulsion from this many samples within the tile, and as many from other tiles.
N_NEGATIVE_SAMPLES = 16

# The grid has this many bins on each side of the origin. Bins are a quarter of a unit wide near the
# origin and widen beyond GRID_CORE, so that the grid covers any layout.
GRID_SQUARES = 160
GRID_CORE = 10.0
GRID_PITCH = 0.25

# Message kinds, in the order a tile reads them: its edges, cell ids with positions, and requests for cell positions.
_SPRINGS, _LETTER, _REQUEST = range(3)
_MESSAGE_SCHEMA = "tile int, kind int, sender int, payload binary"


@dataclass(frozen=True)
class Affinity:
    """The similarity of two cells at distance ``d`` in the layout: ``1 / (1 + a * d^(2b))``."""

    a: float
    b: float

    @classmethod
    def fit(cls, min_dist: float, spread: float) -> Self:
        """Fit to a target curve that is flat up to ``min_dist`` and then decays exponentially with scale ``spread``."""
        if not 0 <= min_dist <= spread:
            raise ValueError("min_dist must lie between 0 and spread")
        distance = np.linspace(0.01, 3, 100)
        target = np.exp(-np.maximum(distance - min_dist / spread, 0))
        a, b = (
            grid.reshape(-1, 1)
            for grid in np.meshgrid(
                np.geomspace(0.05, 3, 120), np.linspace(0.6, 2.2, 81)
            )
        )
        best = ((1 / (1 + a * distance ** (2 * b)) - target) ** 2).sum(axis=1).argmin()
        return cls(float(a[best, 0] / spread ** (2 * b[best, 0])), float(b[best, 0]))

    def pull(self, squared_dist: np.ndarray) -> np.ndarray:
        """Return the attractive force along an edge per unit of distance."""
        power = self.a * squared_dist**self.b
        return 2 * self.b * power / ((squared_dist + 1e-9) * (1 + power))

    def push(self, squared_dist: np.ndarray) -> np.ndarray:
        """Return the repulsive force between two cells per unit of distance, softened at very short range."""
        return (
            2 * self.b / ((squared_dist + 0.02) * (1 + self.a * squared_dist**self.b))
        )


def lay_out(
    graph: NeighborGraph,
    vectors: DataFrame,
    min_dist: float = 0.3,
    spread: float = 1.0,
    seed: int = 0,
    spectral: DataFrame | None = None,
) -> DataFrame:
    """Compute each cell's ``map_x`` and ``map_y``. ``vectors`` is the embedding that ``graph`` was built on.

    If ``spectral`` is given, cells that have spectral coordinates are initialised from them.
    """
    affinity = Affinity.fit(min_dist, spread)
    initial_positions = _init_from_pca(vectors, seed)
    if spectral is not None:
        initial_positions = _init_from_spectral(
            initial_positions, spectral, graph.n_cells
        )
    if graph.n_cells < 2:
        return initial_positions
    packed_edges = checkpoint(
        apply_by_tile(
            _build_attraction_edges(graph),
            graph.n_tiles,
            _index_tile_edges,
            f"{_MESSAGE_SCHEMA}, ends array<bigint>",
        )
    )
    cell_owners = graph.lists.selectExpr("cell_id", "tile AS home").join(
        initial_positions, "cell_id"
    )
    endpoints = packed_edges.selectExpr("tile", "explode(ends) AS cell_id").join(
        cell_owners.hint("merge"), "cell_id"
    )
    messages = checkpoint(
        apply_by_tile(
            endpoints, graph.n_tiles, _build_initial_messages, _MESSAGE_SCHEMA
        )
    )
    static_messages = packed_edges.drop("ends").union(
        messages.where(f"kind = {_REQUEST}")
    )
    position_messages = messages.where(f"kind = {_LETTER}")
    for round_index in range(N_EXCHANGES):
        layout_round = _LayoutRound(
            affinity, _aggregate_grid_counts(position_messages), round_index, seed
        )
        partitioned = repartition_by_tile(
            static_messages.union(position_messages), graph.n_tiles
        ).sortWithinPartitions("tile", "kind")
        position_messages = checkpoint(
            partitioned.mapInArrow(layout_round.answer, _MESSAGE_SCHEMA)
        )
    # Repulsion separates identical cells, so assign all duplicates the position of the first one.
    first_copy = (
        "if(distances[0] = 0, least(cell_id, neighbor_ids[0]), cell_id) AS first_copy"
    )
    positions = position_messages.where("sender = tile").mapInArrow(
        _unpack_positions, "first_copy bigint, map_x double, map_y double"
    )
    canonical_ids = graph.lists.selectExpr("cell_id", first_copy)
    cell_positions = salted_join(
        canonical_ids, positions.hint("merge"), "first_copy", graph.n_cells
    )
    return checkpoint(cell_positions.drop("first_copy"))


def _aggregate_grid_counts(letters: DataFrame) -> np.ndarray:
    """Count the cells in each grid bin."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
        return (
            (_compute_grid_histogram(_load_payload(row)[1]),)
            for row in iter_rows(batches)
        )

    return tree_reduce(
        letters.where("sender = tile"), count, add, 8 * (2 * GRID_SQUARES) ** 2
    )[0]


def _compute_grid_histogram(positions: np.ndarray) -> np.ndarray:
    grid_coords = np.floor(
        GRID_CORE / GRID_PITCH * np.arcsinh(positions.astype(np.float64) / GRID_CORE)
    )
    column, row = np.clip(grid_coords + GRID_SQUARES, 0, 2 * GRID_SQUARES - 1).astype(
        np.intp
    )
    return np.bincount(
        column * 2 * GRID_SQUARES + row, minlength=(2 * GRID_SQUARES) ** 2
    )


def _sample_from_grid(
    cumulative_counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``size`` cell positions from the histogram, each at a random point within its bin."""
    bins = np.searchsorted(
        cumulative_counts, rng.integers(cumulative_counts[-1], size=size), "right"
    )
    grid_coords = (
        np.stack(np.divmod(bins, 2 * GRID_SQUARES))
        - GRID_SQUARES
        + rng.random((2, size))
    )
    return (GRID_CORE * np.sinh(grid_coords * GRID_PITCH / GRID_CORE)).astype(
        np.float32
    )


def _init_from_pca(vectors: DataFrame, seed: int) -> DataFrame:
    """Initialise positions from the first two principal components, with jitter so that no two cells coincide."""
    matrix = DenseMatrix.from_vectors(vectors.select("cell_id", "vec"))
    axes = fit_pca(matrix, 2)
    max_std = float(np.sqrt(axes.eigenvalues.max(initial=0.0)))
    scale_factor = INIT_STD / max_std if max_std else 0.0

    def build_coordinate(axis: int) -> Column:
        noise = xxhash64("cell_id", lit(axis), lit(seed)) / 2.0**63
        return scale_factor * coalesce(get("vec", axis), lit(0.0)) + 0.01 * noise

    scores = axes.project(matrix).to_vectors()
    return scores.select(
        "cell_id",
        build_coordinate(0).alias("map_x"),
        build_coordinate(1).alias("map_y"),
    )


def _init_from_spectral(
    start: DataFrame, spectral: DataFrame, n_cells: int
) -> DataFrame:
    """Spread each connected component around its centroid in ``start``, over an area that scales with its cell count.

    A small fraction of ``start`` is retained, as an eigenvector may be nearly constant over a whole population.
    """
    spectral_coords = spectral.selectExpr(
        "cell_id", "part_id", "map_x AS along_x", "map_y AS along_y"
    )
    joined = start.join(spectral_coords, "cell_id", "left").fillna(
        0.0, ["along_x", "along_y"]
    )
    joined = checkpoint(joined.withColumn("part_id", coalesce("part_id", "cell_id")))
    components = joined.groupBy("part_id").agg(
        *(avg(f"map_{axis}").alias(f"center_{axis}") for axis in "xy"),
        (F.count("*") * INIT_STD / max(n_cells, 1) ** 0.5).alias("zoom"),
    )
    position_exprs = (
        f"0.9 * center_{axis} + 0.1 * map_{axis} + zoom * along_{axis} AS map_{axis}"
        for axis in "xy"
    )
    return salted_join(joined, components, "part_id", n_cells).selectExpr(
        "cell_id", *position_exprs
    )


def _build_attraction_edges(graph: NeighborGraph) -> DataFrame:
    """Return the weighted edges from each cell to the cells in its neighbour list, with the source cell's tile."""
    tile_aggs = (
        expr(f"min(if(cell_id {sign} neighbor_id, tile, NULL)) AS tile_{end}")
        for sign, end in zip("<>", "ab")
    )
    directed_edges = compute_connectivities(graph, *tile_aggs).selectExpr(
        "stack(2, tile_a, cell_a, cell_b, tile_b, cell_b, cell_a) AS (tile, cell_id, other)",
        "float(weight) AS weight",
        "listed_by_a AND listed_by_b AS mutual",
    )
    return directed_edges.where("tile IS NOT NULL")


def _index_tile_edges(pulls: pa.Table) -> pa.Table:
    """Pack a tile's weighted edges as indices into its endpoint ids, ``ends``. The tile's own cells come first."""
    cell_ids, neighbor_ids, weights, is_mutual = numbers(
        pulls, "cell_id", "other", "weight", "mutual"
    )
    (local_ids, src), (dst_ids, dst) = np.unique(
        cell_ids, return_inverse=True
    ), np.unique(neighbor_ids, return_inverse=True)
    endpoints = np.r_[local_ids, dst_ids[~np.isin(dst_ids, local_ids)]]
    order = np.argsort(src * len(dst_ids) + dst)
    src = np.int32(src[order])
    dst = np.int32(_find_row_indices(endpoints, dst_ids)[dst[order]])
    weights = weights[order]
    # Add the reverse of each one-way edge within the tile, so that it attracts both cells.
    needs_reverse = ~is_mutual[order] & (dst < len(local_ids))
    edges = (
        np.r_[src, dst[needs_reverse]],
        np.r_[dst, src[needs_reverse]],
        np.r_[weights, weights[needs_reverse]],
    )
    tile = pulls["tile"][0].as_py()
    row = _build_message(tile, _SPRINGS, tile, (endpoints, len(local_ids), *edges))
    return pa.Table.from_batches([row.append_column("ends", pa.array([endpoints]))])


def _build_initial_messages(ends: pa.Table) -> pa.Table:
    """Build a tile's request to each owner (``home``) of its endpoints, and the replies with initial positions."""
    ends = ends.sort_by([("home", "ascending"), ("cell_id", "ascending")])
    (ids, owners), positions = numbers(ends, "cell_id", "home"), np.float32(
        numbers(ends, "map_x", "map_y")
    )
    tile = ends["tile"][0].as_py()
    starts = np.flatnonzero(changes(owners))
    messages = []
    for owner, requested_ids, coords in zip(
        owners[starts],
        np.split(ids, starts[1:]),
        np.split(positions, starts[1:], axis=1),
    ):
        messages += [
            _build_message(owner, _REQUEST, tile, requested_ids),
            _build_message(tile, _LETTER, owner, (requested_ids, coords)),
        ]
    return pa.Table.from_batches(messages).combine_chunks()


@dataclass(frozen=True)
class _LayoutRound:
    """The optimisation epochs between two position exchanges. ``grid`` is the histogram of all cell positions."""

    affinity: Affinity
    grid: np.ndarray
    number: int
    seed: int

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Optimise each tile's cells from the received positions, and reply to every request with the new ones."""
        for tile, messages in groupby(iter_rows(batches), itemgetter("tile")):
            by_kind = (rows for _, rows in groupby(messages, itemgetter("kind")))
            endpoints, n, *edges = _load_payload(next(next(by_kind)))
            received_ids, received_positions = map(
                np.hstack, zip(*map(_load_payload, next(by_kind)))
            )
            local_positions = self._moved(
                tile,
                received_positions.take(
                    _find_row_indices(received_ids, endpoints), axis=1
                ),
                n,
                *edges,
            )
            for request in next(by_kind):
                requested_ids = _load_payload(request)
                yield _build_message(
                    request["sender"],
                    _LETTER,
                    tile,
                    (
                        requested_ids,
                        local_positions[
                            :, np.searchsorted(endpoints[:n], requested_ids)
                        ],
                    ),
                )

    def _moved(
        self,
        tile: int,
        positions: np.ndarray,
        n: int,
        src: np.ndarray,
        dst: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Update and return the positions of a tile's cells, which are the first ``n`` columns of ``positions``."""
        src, dst = src.astype(np.intp), dst.astype(np.intp)
        weighted_degree = np.maximum(np.bincount(src, weights, n), 1)
        local_positions = positions[:, :n]
        local_fraction = n / self.grid.sum()
        n_samples = n + N_NEGATIVE_SAMPLES - 1
        remote_cumulative_counts = np.cumsum(
            np.maximum(self.grid - _compute_grid_histogram(local_positions), 0)
        )
        rng = np.random.default_rng([self.seed, self.number, tile])
        velocity = np.zeros((2, n))
        for epoch in range(EPOCHS_PER_EXCHANGE):
            progress = (self.number + epoch / EPOCHS_PER_EXCHANGE) / N_EXCHANGES
            edge_forces = positions.take(dst, axis=1) - positions.take(src, axis=1)
            edge_forces *= weights * self.affinity.pull(
                edge_forces[0] ** 2 + edge_forces[1] ** 2
            )
            attraction = (
                np.stack(
                    [np.bincount(src, axis_forces, n) for axis_forces in edge_forces]
                )
                / weighted_degree
            )
            repulsion = local_fraction * self._push(
                local_positions,
                local_positions.take(rng.integers(n, size=n_samples), axis=1),
            )
            if remote_cumulative_counts[-1]:
                repulsion += (1 - local_fraction) * self._push(
                    local_positions,
                    _sample_from_grid(remote_cumulative_counts, n_samples, rng),
                )
            # Ramp up repulsion gradually, so that initially overlapping groups can separate.
            velocity = (
                MOMENTUM * velocity
                + attraction
                + REPULSION * min(1.0, 0.1 + 2 * progress) * repulsion
            )
            local_positions += (1 - progress) * np.clip(
                velocity, -MAX_STEP_LENGTH, MAX_STEP_LENGTH
            )
        return local_positions

    def _push(self, local_positions: np.ndarray, samples: np.ndarray) -> np.ndarray:
        """Return the mean repulsion on each local cell from ``N_NEGATIVE_SAMPLES`` consecutive ``samples``."""
        offsets = local_positions[:, None, :] - sliding_window_view(
            samples, local_positions.shape[1], axis=1
        )
        return (offsets * self.affinity.push(offsets[0] ** 2 + offsets[1] ** 2)).mean(
            axis=1
        )


def _find_row_indices(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    sort_order = np.argsort(ids)
    return sort_order[np.searchsorted(ids[sort_order], lookup_ids)]


def _build_message(
    tile: int, kind: int, sender: int, payload: object
) -> pa.RecordBatch:
    header = {
        "tile": np.int32([tile]),
        "kind": np.int32([kind]),
        "sender": np.int32([sender]),
    }
    return pa.record_batch(header | {"payload": [pickle.dumps(payload)]})


def _load_payload(row: dict) -> Any:
    return pickle.loads(row["payload"])


def _unpack_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, positions in map(_load_payload, iter_rows(batches)):
        yield pa.record_batch(
            [ids, *positions.astype(np.float64)], ["first_copy", "map_x", "map_y"]
        )
