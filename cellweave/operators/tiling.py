"""Partition an embedding into tiles: size-bounded groups of nearby cells.

Tiles are the unit of work for neighbour search, clustering and map layout. A region is the
part of the space nearest to one pivot. Each region starts as one tile, and oversized tiles are split
recursively using their own pivots.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellweave.functions.arrays import from_matrix, to_matrix, with_columns
from cellweave.functions.geometry import (
    ROUNDING_TOLERANCE,
    kmeans,
    argsort_by_locality,
    nearest_center,
    squared_norms,
)
from cellweave.operators.skew import SaltBuckets
from cellweave.runtime import checkpoint, collect_bounded, limit_arrow_batch_size

MAX_TILE_CELLS = 16_384
# A tile is split when it exceeds this multiple of the target tile size.
CROWDING_FACTOR = 3
# Maximum pivots for the initial partitioning, and for each split of an oversized tile.
FIRST_FAN_OUT, LATER_FAN_OUT = 4096, 16
SAMPLE_PER_PIVOT = 48
# One value per tile is collected to the driver. This many tiles hold over a hundred billion cells.
MAX_TILES = 10_000_000
# Maximum tasks per stage. Beyond this, each task processes more tiles sequentially.
MAX_TASKS = 100_000


def compute_tile_size(n_cells: int) -> int:
    """Return the target number of cells per tile.

    Larger tiles cost more compute and smaller ones more shuffle; the square root balances the two.
    """
    return min(MAX_TILE_CELLS, max(16, round(8 * math.sqrt(n_cells))))


def sampled(cells: DataFrame, n_cells: int, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` of ``n_cells`` rows deterministically, taking the smallest id hashes in ascending order."""
    id_hash = pmod(xxhash64("cell_id", lit(seed)), lit(max(n_cells, 1)))
    # Pre-filter with a loose threshold so that tasks do not each send their own top ``size`` rows.
    return cells.where(id_hash < 2 * size + 64).orderBy(id_hash, "cell_id").limit(size)


def sample_vectors(vectors: DataFrame, n_cells: int, size: int) -> np.ndarray:
    return to_matrix(
        collect_bounded(
            sampled(vectors, n_cells, size).select("vec"), size, "sampled cells"
        )["vec"]
    )


def repartition_by_tile(
    rows: DataFrame, n_tiles: int, number: Column | str = "tile"
) -> DataFrame:
    """Repartition tiles evenly by ``number``, since they are more compute-heavy than their byte size suggests."""
    limit_arrow_batch_size(rows.sparkSession)
    n_partitions = max(
        1,
        min(
            n_tiles,
            max(rows.sparkSession.sparkContext.defaultParallelism, n_tiles // 4),
            MAX_TASKS,
        ),
    )
    return rows.repartitionById(n_partitions, number)


def apply_by_tile(
    rows: DataFrame, n_tiles: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile and cast the result to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_and_cast(tile: pa.Table) -> pa.Table:
        return func(tile).select(arrow_schema.names).cast(arrow_schema)

    return (
        repartition_by_tile(rows, n_tiles)
        .groupBy("tile")
        .applyInArrow(apply_and_cast, schema)
    )


@dataclass(frozen=True)
class Tiling:
    """The region pivots relative to ``origin``, and the region that each tile belongs to."""

    origin: np.ndarray
    pivots: np.ndarray
    tile_regions: np.ndarray

    @classmethod
    def cut(cls, vectors: DataFrame, n_cells: int) -> tuple[Self, DataFrame]:
        """Return a tiling and the vectors with their ``tile``. Pivots are fit on samples, but tile counts are exact."""
        size = compute_tile_size(n_cells)
        n_regions = min(FIRST_FAN_OUT, math.ceil(n_cells / size))
        sample = sample_vectors(vectors, n_cells, SAMPLE_PER_PIVOT * n_regions)
        origin = np.median(sample, axis=0)
        pivots = kmeans(sample - origin, n_regions)
        pivots = pivots[argsort_by_locality(pivots)]

        @arrow_udf("int")
        def assign_region(vec: pa.Array) -> pa.Array:
            return pa.array(
                nearest_center(to_matrix(vec) - origin, pivots).astype(np.int32)
            )

        tiled = checkpoint(vectors.withColumn("tile", assign_region("vec")))
        tile_regions = np.arange(len(pivots))
        for level in itertools.count(1):
            counts = (
                tiled.groupBy("tile")
                .agg(count("*").alias("n_rows"))
                .where(col("n_rows") > CROWDING_FACTOR * size)
            )
            oversized = collect_bounded(counts, MAX_TILES, "tiles").sort_by("tile")
            if not oversized.num_rows:
                return cls(origin, pivots, tile_regions), tiled
            n_new = (
                np.minimum(LATER_FAN_OUT, -(-oversized["n_rows"].to_numpy() // size))
                - 1
            )
            splits = with_columns(
                oversized,
                n_new=n_new,
                first_new=len(tile_regions) + np.cumsum(n_new) - n_new,
            )
            tiled = checkpoint(
                _split(tiled, vectors.sparkSession.createDataFrame(splits), size, level)
            )
            tile_regions = np.append(
                tile_regions, np.repeat(tile_regions[oversized["tile"]], n_new)
            )

    @property
    def n_tiles(self) -> int:
        return len(self.tile_regions)

    def gaps(
        self, points: np.ndarray, source_tiles: np.ndarray, target: int
    ) -> np.ndarray:
        """Return a lower bound on the distance from each point to any cell of the ``target`` tile.

        The cells of another region lie beyond the hyperplane halfway between its pivot and the source region's pivot.
        """
        points = points - self.origin
        source_pivots = self.pivots[self.tile_regions[source_tiles]]
        pivot = self.pivots[self.tile_regions[target]]
        source_norms = squared_norms(source_pivots)
        margins = (pivot @ pivot - source_norms) / 2 - np.einsum(
            "ij,ij->i", points, pivot - source_pivots
        )
        margins -= ROUNDING_TOLERANCE * (
            squared_norms(points) + pivot @ pivot + source_norms
        )
        pivot_distances = np.sqrt(squared_norms(pivot - source_pivots))
        return np.maximum(margins, 0) / np.where(
            pivot_distances > 0, pivot_distances, np.inf
        )


def _split(tiled: DataFrame, splits: DataFrame, size: int, level: int) -> DataFrame:
    """Split each tile in ``splits`` into the original tile and ``n_new`` new tiles numbered from ``first_new``."""
    arrow_schema = to_arrow_schema(tiled.schema)

    def fit_pivots(sample: pa.Table) -> pa.Table:
        plan = sample.drop_columns("vec").slice(0, 1).to_pylist()[0]
        points = to_matrix(sample.sort_by("draw_no")["vec"])
        tiles = plan["first_new"] + np.arange(-1, plan["n_new"])
        tiles[0], origin = plan["tile"], np.median(points, axis=0)
        # Reuse pivots when there are fewer than tiles, so that cells no pivot can separate are still split.
        pivots = np.resize(
            origin + kmeans(points - origin, len(tiles)), (len(tiles), points.shape[1])
        )
        return pa.table(
            {
                "tile": sample["tile"].take([0] * len(tiles)),
                "new": tiles,
                "pivot": from_matrix(pivots),
            }
        )

    def reassign_cells(cells: pa.Table, subtiles: pa.Table) -> pa.Table:
        if cells.num_rows:
            subtiles = subtiles.sort_by("new")
            pivots, pivot_indices = np.unique(
                to_matrix(subtiles["pivot"]), axis=0, return_inverse=True
            )
            origin = np.median(pivots, axis=0)
            tile_counts = np.bincount(pivot_indices)
            nearest = nearest_center(to_matrix(cells["vec"]) - origin, pivots - origin)
            offsets = (np.cumsum(tile_counts) - tile_counts)[nearest] + cells[
                "draw"
            ].to_numpy() % tile_counts[nearest]
            cells = with_columns(
                cells,
                tile=subtiles["new"].take(
                    np.argsort(pivot_indices, kind="stable")[offsets]
                ),
            )
        return cells.select(arrow_schema.names).cast(arrow_schema)

    oversized = tiled.join(broadcast(splits), "tile").withColumn(
        "draw", xxhash64("cell_id", lit(level))
    )
    ranked = oversized.withColumn(
        "draw_no", row_number().over(Window.partitionBy("tile").orderBy("draw"))
    )
    sample = ranked.where(col("draw_no") <= SAMPLE_PER_PIVOT * LATER_FAN_OUT)
    subtiles = checkpoint(
        sample.groupBy("tile").applyInArrow(
            fit_pivots, "tile int, new bigint, pivot array<double>"
        )
    )
    buckets = SaltBuckets.for_counts(splits, ["tile"], CROWDING_FACTOR * size)
    cells, subtiles = (
        df.groupBy("tile", "lane")
        for df in (buckets.deal(oversized, ["cell_id"]), buckets.copy(subtiles))
    )
    reassigned = cells.cogroup(subtiles).applyInArrow(reassign_cells, tiled.schema)
    return reassigned.unionByName(tiled.join(broadcast(splits), "tile", "anti"))
