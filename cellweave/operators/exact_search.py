"""Exact nearest-neighbour search. Three increasingly tight and costly bounds prune the tiles a vector is shuffled to.

1. Each cell finds its k nearest neighbours within its own tile. The k-th distance is its initial search radius.
2. A ball tree over the tiles, and the hyperplanes separating them, prune the tiles outside that radius.
   This eliminates other cell types, but prunes very little within a single high-dimensional type.
3. The remaining tiles send their vectors quantised to one byte per dimension. These codes give lower and upper distance
   bounds to within about 1%: the upper bounds shrink the radii, and the lower bounds then prune nearly every tile that
   contains no neighbour. A vector is therefore shuffled to about k tiles, regardless of the total number of tiles, and
   exact distances are computed only for the remaining candidates. Before the matrix multiplication, the codes are
   projected onto the axis towards the query cells to filter out any remaining cells of other types.

A tile in range of only a few cells of a shard sends no codes, as shuffling those cells is cheaper. An external query
cell has no tile of its own, so its initial radius covers a tile's *core*: the k + 1 cells closest to its centre.
"""

from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellweave.functions.arrays import to_matrix
from cellweave.functions.ball_tree import BallTree, ball_gaps
from cellweave.functions.batches import changes
from cellweave.functions.geometry import (
    ROUNDING_TOLERANCE,
    TopKBuffer,
    chunk_slices,
    squared_norms,
)
from cellweave.functions.quantization import (
    byte_code_dtype,
    quantize_to_int8,
    distance_bounds,
)
from cellweave.operators.tile_exchange import (
    TILE_SCHEMA,
    MAX_SEARCHED_TILES,
    Exchange,
    Probe,
    build_cell_dtype,
    build_tile_row,
    find_nearest_links,
    pack_cells,
)
from cellweave.operators.tiling import Tiling, apply_by_tile
from cellweave.runtime import checkpoint, collect_bounded

# Maximum candidates a cell keeps in one tile per requested neighbour. If the codes are too coarse to prune down to this
# limit, the cell falls back to a full scan of the tile. This affects only the execution plan, not the results.
CANDIDATES_PER_NEIGHBOR = 4
_WHOLE_TILE = -1

_EXACT_INDEX_SCHEMA = f"{TILE_SCHEMA}, codes binary, center array<double>, reach double, core double, size bigint"


def exact_search(tiled_df: DataFrame, tiling: Tiling, n_cells: int, k: int) -> Exchange:
    """Run a local search within each tile of the ``cell_id, vec, tile`` rows and prepare the cross-tile search."""
    cell_type = build_cell_dtype(tiled_df, len(tiling.origin))
    n_tiles = tiling.n_tiles
    index_df = checkpoint(
        apply_by_tile(
            tiled_df,
            n_tiles,
            partial(_search_within_tile, cell_type, k),
            _EXACT_INDEX_SCHEMA,
        )
    )
    metadata = collect_bounded(
        index_df.select("tile", "center", "reach", "core", "size"),
        MAX_SEARCHED_TILES,
        "tiles",
    )
    tiles = metadata["tile"].to_numpy()
    centers = np.zeros((n_tiles, len(tiling.origin)))
    tile_radii = np.zeros(n_tiles)
    sizes = np.zeros(n_tiles)
    centers[tiles], tile_radii[tiles], sizes[tiles] = (
        to_matrix(metadata["center"]),
        metadata["reach"],
        metadata["size"],
    )
    tree = BallTree.of(tiles, centers[tiles], tile_radii[tiles])
    core_radii = np.full(n_tiles, np.inf)
    core_radii[tiles] = metadata["core"]
    return Exchange(
        index_df,
        n_tiles,
        n_cells,
        _BoundsPlanner(
            cell_type, k, tiling, tree, centers, tile_radii, core_radii, sizes
        ),
    )


def _search_within_tile(cell_type: np.dtype, k: int, tile: pa.Table) -> pa.Table:
    cells = pack_cells(tile, cell_type)
    links = find_nearest_links(cells, cells, k)
    if len(cells) > k:
        cells["radius"] = links["distance"][k - 1 :: k]
    center = np.median(cells["vec"], axis=0).astype(np.float64)
    offsets = cells["vec"] - center
    sorted_distances = np.sqrt(np.sort(squared_norms(offsets)))
    tile_radius = sorted_distances[-1]
    core_radius = sorted_distances[k] if len(cells) > k else np.inf
    codes = quantize_to_int8(offsets / (tile_radius or 1.0))
    return build_tile_row(
        cells,
        links,
        codes=codes.tobytes(),
        center=center,
        reach=tile_radius,
        core=core_radius,
        size=len(cells),
    )


@dataclass(frozen=True)
class _BoundsPlanner:
    """Probe planner for the exact search. Each tile has a size, a centre and a bounding radius (``reaches``)."""

    cell_type: np.dtype
    k: int
    tiling: Tiling
    tree: BallTree
    centers: np.ndarray
    reaches: np.ndarray
    cores: np.ndarray
    sizes: np.ndarray

    def admit(self, queries: np.ndarray) -> np.ndarray:
        """Assign each external query the smallest radius that covers a tile's core, and that tile as a negative index.

        The negative index lets the tile's hyperplanes apply to the query without any tile being treated as its own.
        """
        points = queries["vec"].astype(np.float64)
        for rows in chunk_slices(len(points), len(self.cores)):
            best_tiles = (
                ball_gaps(points[rows], self.centers, 0.0) + self.cores
            ).argmin(axis=1)
            center_distances = np.sqrt(
                squared_norms(points[rows] - self.centers[best_tiles])
            )
            queries["radius"][rows] = (1 + ROUNDING_TOLERANCE) * (
                center_distances + self.cores[best_tiles]
            )
            queries["tile"][rows] = best_tiles - len(self.cores)
        return queries

    def wishes(self, cells: np.ndarray) -> dict[int, float]:
        compression_ratio = (
            cells.itemsize / byte_code_dtype(self.centers.shape[1]).itemsize
        )
        return {
            target: compression_ratio * len(rows) / self.sizes[target]
            for target, rows in self._reachable(cells)
        }

    def screen(
        self,
        cells: np.ndarray,
        links: np.ndarray,
        tile_codes: Iterable[tuple[int, bytes]],
    ) -> Iterator[Probe]:
        # An external query may also be in the index, so allow for one self-match.
        n_bounds = self.k + 1 if cells["tile"][0] < 0 else self.k
        top_k = TopKBuffer(len(cells), n_bounds, cells["radius"])
        id_order = np.argsort(cells["cell_id"])
        top_k.offer(
            id_order[
                np.searchsorted(cells["cell_id"], links["cell_id"], sorter=id_order)
            ],
            links["distance"],
        )
        points = cells["vec"].astype(np.float64)
        candidates = {
            target: self._passing(points, cells["tile"], top_k, target, codes)
            for target, codes in tile_codes
        }
        cells["radius"] = top_k.limits
        for target, rows in self._reachable(cells, candidates):
            if target in candidates:
                query_rows, members, lower_bounds = candidates.pop(target)
                in_range = lower_bounds <= top_k.limits[query_rows]
                has_member = members != _WHOLE_TILE
                yield Probe(
                    target,
                    query_rows[in_range & has_member],
                    members[in_range & has_member],
                )
                rows = query_rows[in_range & ~has_member]
            yield Probe(target, rows)

    def _reachable(
        self, cells: np.ndarray, screened_tiles: Container[int] = ()
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tile within the search radius of cells from other tiles, with the row indices of those cells.

        Hyperplane pruning is skipped for ``screened_tiles``, whose codes have already given much tighter bounds.
        """
        points = cells["vec"].astype(np.float64)
        radii = cells["radius"]
        for target, rows in self.tree.within(points, radii):
            if target in screened_tiles:
                yield target, rows
                continue
            rows = rows[cells["tile"][rows] != target]
            if len(
                rows := rows[
                    self.tiling.gaps(points[rows], cells["tile"][rows], target)
                    <= radii[rows]
                ]
            ):
                yield target, rows

    def _passing(
        self,
        points: np.ndarray,
        tiles: np.ndarray,
        top_k: TopKBuffer,
        target: int,
        codes: bytes,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a tile's candidate pairs as (query rows, members, lower bounds). Shrinks the radii in ``top_k``."""
        tile_slice = slice(target, target + 1)
        scale = self.reaches[target] or 1.0
        overlaps_tile = (
            ball_gaps(points, self.centers[tile_slice], self.reaches[tile_slice])[:, 0]
            <= top_k.limits
        )
        rows = np.flatnonzero(overlaps_tile & (tiles != target)).astype(np.int32)
        pairs = [(np.int32([]), np.int32([]), [])]
        offsets = (points[rows] - self.centers[target]) / scale
        radii = top_k.limits[rows] / scale
        code_array = np.frombuffer(codes, byte_code_dtype(points.shape[1]))
        for query_idx, members, lower, upper in distance_bounds(
            offsets, radii, code_array
        ):
            top_k.offer(rows[query_idx], scale * upper)
            if (in_range := scale * lower <= top_k.limits[rows[query_idx]]).any():
                pairs.append(
                    self._few_per_row(
                        rows[query_idx[in_range]],
                        np.int32(members[in_range]),
                        scale * lower[in_range],
                    )
                )
        return tuple(map(np.concatenate, zip(*pairs)))

    def _few_per_row(
        self, rows: np.ndarray, members: np.ndarray, lower_bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Replace the pairs of each row that exceeds the candidate limit with a single ``_WHOLE_TILE`` pair."""
        starts = np.flatnonzero(changes(rows))
        counts = np.diff(starts, append=len(rows))
        over_limit = counts > CANDIDATES_PER_NEIGHBOR * self.k
        keep_mask = np.repeat(~over_limit, counts)
        full_scan_idx = starts[over_limit]
        (
            keep_mask[full_scan_idx],
            members[full_scan_idx],
            lower_bounds[full_scan_idx],
        ) = (True, _WHOLE_TILE, np.minimum.reduceat(lower_bounds, starts)[over_limit])
        return rows[keep_mask], members[keep_mask], lower_bounds[keep_mask]
