"""Approximate nearest-neighbour search using an inverted file with product quantisation (IVF-PQ, Jégou et al. 2011).

1. Each tile clusters its cells into *inverted lists* and encodes each cell's residual from its centroid in a few bytes.
2. Each query probes the lists with the nearest centroids and shortlists candidates by their estimated distances.
3. The shortlist is re-ranked using the full vectors, so the returned distances are exact.

The number of probes and the shortlist size depend on the data, so both are tuned on a sample of cells: one scan finds
their true neighbours, and a second finds the rank of those neighbours by estimated distance.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellweave.functions.arrays import flatten_list_array, to_matrix, with_columns
from cellweave.functions.batches import changes, iter_rows, slices
from cellweave.functions.geometry import (
    ROUNDING_TOLERANCE,
    TopKBuffer,
    chunk_slices,
    find_nearest_neighbors,
    kmeans,
    nearest_center,
    squared_norms,
)
from cellweave.functions.quantization import ProductQuantizer
from cellweave.operators.reduction import Summary, add, tree_reduce
from cellweave.operators.tile_exchange import (
    TILE_SCHEMA,
    LINK_DTYPE,
    MAX_SEARCHED_TILES,
    Exchange,
    Tiles,
    Probe,
    build_cell_dtype,
    build_tile_row,
    pack_cells,
)
from cellweave.operators.tiling import (
    SAMPLE_PER_PIVOT,
    Tiling,
    apply_by_tile,
    sample_vectors,
    sampled,
)
from cellweave.runtime import checkpoint, collect_bounded

# Maximum number of cells sampled to train the codebooks, which are then used to encode all cells.
CODEBOOK_CELLS = 4096
DIMS_PER_BYTE = 3

# Fraction of the allowed recall loss allocated to probing; the rest is allocated to the shortlist.
PROBE_FRACTION = 0.75

_IVF_INDEX_SCHEMA = (
    f"{TILE_SCHEMA}, list_sizes array<bigint>, list_centers array<double>"
)


def approximate_search(
    tiled_df: DataFrame,
    tiling: Tiling,
    n_cells: int,
    k: int,
    recall: float,
    sample_size: int,
    external_queries: Tiles | None = None,
) -> Exchange:
    """Index the ``cell_id, vec, tile`` rows and tune the search to the target ``recall`` on ``sample_size`` cells.

    If given, ``external_queries`` replace the indexed cells as queries and for tuning, as their distribution may differ.
    """
    index_df, index = InvertedFile.build(tiled_df, tiling, n_cells, k)
    queries = external_queries or Tiles(tiled_df, tiling.n_tiles, n_cells)
    search = Exchange(
        index_df,
        tiling.n_tiles,
        n_cells,
        index.tuned(index_df, queries, recall, sample_size),
    )
    return search.for_guests(external_queries) if external_queries else search


@dataclass(frozen=True)
class InvertedFile:
    """Metadata and probe planner for an IVF index with about ``2 * sqrt(n_cells)`` inverted lists.

    ``centers`` (relative to ``origin``), ``sizes`` and ``tiles`` hold one entry per list. A cell's *position* is its
    index in the concatenation of all lists.
    """

    cell_type: np.dtype
    k: int
    origin: np.ndarray
    centers: np.ndarray
    sizes: np.ndarray
    tiles: np.ndarray
    quantizer: ProductQuantizer
    n_probes: int = 1
    shortlist: int = 1

    @classmethod
    def build(
        cls,
        tiled_df: DataFrame,
        tiling: Tiling,
        n_cells: int,
        k: int,
        base_index: Self | None = None,
    ) -> tuple[DataFrame, Self]:
        """Build the index. Returns one checkpointed row per tile (cells and codes ordered by list) and the metadata.

        When extending ``base_index``, reuse its origin and codebooks and size the lists for the combined cell count.
        """
        cell_type = build_cell_dtype(tiled_df, len(tiling.origin))
        origin = (base_index or tiling).origin
        n_indexed = n_cells + (base_index.n_cells if base_index else 0)
        build_lists = partial(
            _build_inverted_lists,
            cell_type,
            max(2 * (k + 1), round(math.sqrt(n_indexed) / 2)),
        )
        index_df = checkpoint(
            apply_by_tile(tiled_df, tiling.n_tiles, build_lists, _IVF_INDEX_SCHEMA)
        )
        metadata = collect_bounded(
            index_df.select("tile", "list_sizes", "list_centers"),
            MAX_SEARCHED_TILES,
            "tiles",
        )
        metadata = metadata.sort_by("tile")
        n_lists, sizes = flatten_list_array(metadata["list_sizes"])
        centers = (
            flatten_list_array(metadata["list_centers"])[1].reshape(
                len(sizes), len(origin)
            )
            - origin
        )
        if base_index:
            quantizer = base_index.quantizer
        else:
            sample = sample_vectors(tiled_df, n_cells, CODEBOOK_CELLS) - origin
            quantizer = ProductQuantizer.fit(
                sample - centers[nearest_center(sample, centers)], DIMS_PER_BYTE
            )
        index = cls(
            cell_type,
            k,
            origin,
            centers,
            sizes,
            np.repeat(metadata["tile"].to_numpy(), n_lists),
            quantizer,
        )
        encoded_df = index_df.drop("list_sizes", "list_centers").mapInArrow(
            index._encode, f"{TILE_SCHEMA}, codes binary"
        )
        return checkpoint(encoded_df), index

    def tuned(
        self, index_df: DataFrame, queries: Tiles, recall: float, sample_size: int
    ) -> Self:
        """Return a copy with the probe count and shortlist size tuned to ``recall`` on ``sample_size`` queries."""
        sample = collect_bounded(
            sampled(queries.rows, queries.n_cells, sample_size, seed=1),
            sample_size,
            "trial cells",
        )
        recall_sample = _RecallSample(
            sample["cell_id"].to_numpy(),
            to_matrix(sample["vec"]),
            min(self.k, self.n_cells - 1),
        )
        return recall_sample.tuned(index_df, self, recall)

    @property
    def n_cells(self) -> int:
        return int(self.sizes.sum())

    @cached_property
    def first_places(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def lists_of(self, tile: int) -> np.ndarray:
        return np.arange(*np.searchsorted(self.tiles, [tile, tile + 1]))

    def list_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_places, positions, "right") - 1

    def center_distances(
        self, points: np.ndarray, list_ids: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the squared distances from points to list centroids, minus each point's squared norm."""
        return (
            squared_norms(self.centers[list_ids])
            - 2 * points @ self.centers[list_ids].T
        )

    def horizons(self, points: np.ndarray) -> np.ndarray:
        """Return each point's probe threshold: the largest :meth:`center_distances` value at which a list is probed.

        The threshold covers at least one list with more than ``k`` cells, so every cell gets a full set of neighbours.
        """
        return np.concatenate([thresholds for _, thresholds in self._outlooks(points)])

    def _outlooks(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the :meth:`center_distances` and probe thresholds (see :meth:`horizons`) for each chunk of points."""
        last_probe = min(self.n_probes, len(self.sizes)) - 1
        for chunk in chunk_slices(len(points), len(self.sizes)):
            distances = self.center_distances(points[chunk])
            min_thresholds = distances.min(
                axis=1, where=self.sizes > self.k, initial=np.inf
            )
            thresholds = np.maximum(
                np.partition(distances, last_probe, axis=1)[:, last_probe],
                min_thresholds,
            )
            yield distances, thresholds + ROUNDING_TOLERANCE * (
                np.abs(thresholds) + squared_norms(points[chunk])
            )

    def scan(
        self,
        points: np.ndarray,
        thresholds: np.ndarray,
        limits: np.ndarray,
        tile: int,
        codes: bytes,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Probe a tile's lists, yielding (rows, estimated distances, positions) for pairs within their row's limit."""
        list_ids = self.lists_of(tile)
        codes = np.frombuffer(codes, self.quantizer.code_type)
        probe_mask = self.center_distances(points, list_ids) <= thresholds[:, None]
        for list_id, query_mask, list_codes in zip(
            list_ids, probe_mask.T, np.split(codes, np.cumsum(self.sizes[list_ids]))
        ):
            if len(rows := np.flatnonzero(query_mask)):
                residuals = points[rows] - self.centers[list_id]
                for query_idx, members, estimates in self.quantizer.near_pairs(
                    residuals, limits[rows], list_codes
                ):
                    yield rows[query_idx], estimates, self.first_places[
                        list_id
                    ] + members

    def admit(self, queries: np.ndarray) -> np.ndarray:
        return queries

    def wishes(self, cells: np.ndarray) -> dict[int, float]:
        is_probed = np.zeros(len(self.sizes), bool)
        for distances, thresholds in self._outlooks(cells["vec"] - self.origin):
            is_probed |= (distances <= thresholds[:, None]).any(axis=0)
        return dict.fromkeys(self.tiles[is_probed].tolist(), 1.0)

    def screen(
        self,
        cells: np.ndarray,
        links: np.ndarray,
        tile_codes: Iterable[tuple[int, bytes]],
    ) -> Iterator[Probe]:
        points = cells["vec"] - self.origin
        top_k = TopKBuffer(len(cells), self.shortlist)
        thresholds = self.horizons(points)
        for tile, codes in tile_codes:
            for candidates in self.scan(points, thresholds, top_k.limits, tile, codes):
                top_k.offer(*candidates)
        rows = np.nonzero(top_k.places >= 0)[0]
        positions = top_k.places[top_k.places >= 0]
        targets = self.tiles[self.list_at(positions)]
        target_order = np.argsort(targets, kind="stable")
        for pairs in np.split(
            target_order, np.flatnonzero(changes(targets[target_order]))[1:]
        ):
            target = targets[pairs[0]]
            yield Probe(
                target,
                rows[pairs],
                positions[pairs] - self.first_places[self.lists_of(target)[0]],
            )

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_row in slices(batches, 0):
            cells = np.frombuffer(tile_row["cells"][0].as_py(), self.cell_type)
            list_ids = self.lists_of(cells["tile"][0])
            residuals = (
                cells["vec"]
                - self.origin
                - np.repeat(self.centers[list_ids], self.sizes[list_ids], axis=0)
            )
            yield with_columns(
                tile_row, codes=[self.quantizer.encode(residuals).tobytes()]
            )


def _build_inverted_lists(
    cell_type: np.dtype, list_cells: int, tile: pa.Table
) -> pa.Table:
    cells = pack_cells(tile, cell_type)
    tile_center = np.median(cells["vec"], axis=0).astype(np.float64)
    n_lists = max(1, len(cells) // list_cells)
    points = cells["vec"] - tile_center
    centers = kmeans(
        np.random.default_rng(0).permutation(points)[: 4 * SAMPLE_PER_PIVOT * n_lists],
        n_lists,
    )
    nonempty_ids, list_ids, sizes = np.unique(
        nearest_center(points, centers), return_inverse=True, return_counts=True
    )
    sorted_cells = cells[np.argsort(list_ids, kind="stable")]
    return build_tile_row(
        sorted_cells,
        np.empty(0, LINK_DTYPE),
        list_sizes=sizes,
        list_centers=(tile_center + centers[nonempty_ids]).ravel(),
    )


@dataclass(frozen=True)
class _RecallSample:
    """Sampled query cells used to measure recall against their ``k`` true nearest neighbours."""

    ids: np.ndarray
    vectors: np.ndarray
    k: int

    def tuned(
        self, index_df: DataFrame, index: InvertedFile, recall: float
    ) -> InvertedFile:
        """Return the index with the fewest probes, then the smallest shortlist, that reach the target ``recall``."""
        points, (positions, estimates) = (
            self.vectors - index.origin,
            self._true_neighbors(index_df, index),
        )
        neighbor_list_distances = np.empty(positions.shape)
        probe_ranks = np.empty(positions.shape)
        for chunk in chunk_slices(len(points), len(index.sizes) * self.k):
            distances = index.center_distances(points[chunk])
            neighbor_list_distances[chunk] = np.take_along_axis(
                distances, index.list_at(positions[chunk]), axis=1
            )
            probe_ranks[chunk] = (
                distances[:, None, :] <= neighbor_list_distances[chunk, :, None]
            ).sum(axis=2)
        index = replace(
            index,
            n_probes=_get_coverage_threshold(
                probe_ranks, 1 - PROBE_FRACTION * (1 - recall)
            ),
        )

        is_probed = neighbor_list_distances <= index.horizons(points)[:, None]
        code_ranks = self._code_ranks(
            index_df,
            index,
            np.where(is_probed, estimates + 1e-4 * np.abs(estimates), -np.inf),
        )
        return replace(
            index,
            shortlist=max(
                index.k + 1,
                _get_coverage_threshold(
                    np.where(is_probed, code_ranks, np.inf), recall
                ),
            ),
        )

    def _true_neighbors(
        self, index_df: DataFrame, index: InvertedFile
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and estimated distances of the true neighbours, as two arrays with one row per cell."""

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
            for tile_row in iter_rows(batches):
                cells = np.frombuffer(tile_row["cells"], index.cell_type)
                candidates = (cells["cell_id"], cells["vec"].astype(np.float64))
                id_order = np.argsort(cells["cell_id"])
                rows, ids, distances = find_nearest_neighbors(
                    self.ids,
                    self.vectors,
                    np.full(len(self.ids), np.inf),
                    *candidates,
                    self.k,
                )
                members = id_order[
                    np.searchsorted(cells["cell_id"], ids, sorter=id_order)
                ]
                positions = (
                    index.first_places[index.lists_of(tile_row["tile"])[0]] + members
                )
                residuals = (
                    self.vectors[rows]
                    - index.origin
                    - index.centers[index.list_at(positions)]
                )
                codes = np.frombuffer(tile_row["codes"], index.quantizer.code_type)[
                    members
                ]
                neighbors = np.full((3, len(self.ids), self.k), np.inf)
                ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
                neighbors[:, rows, ranks] = (
                    distances,
                    positions,
                    index.quantizer.estimates(residuals, codes),
                )
                yield (neighbors,)

        def merge_top_k(left: Summary, right: Summary) -> Summary:
            combined = np.concatenate([*left, *right], axis=2)
            return (
                np.take_along_axis(
                    combined,
                    np.lexsort((combined[1], combined[0]))[None, :, : self.k],
                    axis=2,
                ),
            )

        (neighbors,) = tree_reduce(
            index_df.select("tile", "cells", "codes"),
            search_partition,
            merge_top_k,
            24 * len(self.ids) * self.k,
        )
        return neighbors[1].astype(np.int64), neighbors[2]

    def _code_ranks(
        self, index_df: DataFrame, index: InvertedFile, estimates: np.ndarray
    ) -> np.ndarray:
        """Rank each of a cell's ``estimates`` by counting codes in its probed lists with an equal or lower estimate."""
        points = self.vectors - index.origin
        thresholds = index.horizons(points)
        limits = estimates.max(axis=1, initial=-np.inf)

        def count_closer_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
            ranks = np.zeros(estimates.shape)
            for tile_row in iter_rows(batches):
                for rows, distances, _ in index.scan(
                    points, thresholds, limits, tile_row["tile"], tile_row["codes"]
                ):
                    starts = np.flatnonzero(changes(rows))
                    ranks[rows[starts]] += np.add.reduceat(
                        distances[:, None] <= estimates[rows], starts, dtype=np.int64
                    )
            yield (ranks,)

        return tree_reduce(
            index_df.select("tile", "codes"), count_closer_codes, add, estimates.nbytes
        )[0]


def _get_coverage_threshold(ranks: np.ndarray, fraction: float) -> int:
    """Return the smallest positive threshold that covers at least ``fraction`` of ``ranks``."""
    return int(
        np.sort(ranks, axis=None)[: math.ceil(fraction * ranks.size)].max(initial=1)
    )
