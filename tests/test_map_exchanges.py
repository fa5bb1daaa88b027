"""Test the data exchanged between tiles across layout optimisation rounds."""

import numpy as np
import pyarrow as pa

from cellweave.operators import layout
from cellweave.operators.neighbors import NeighborGraph
from cellweave.runtime import checkpoint
from tests import brute_force


def test_intermediate_row_count_scales_with_tiles_not_cells(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(600, 8))
    checkpoints = []
    neighbor_ids, distances = brute_force.exact_neighbors(points, 9)
    cells = {
        "cell_id": range(600),
        "tile": np.arange(600, dtype=np.int32) % 3,
        "vec": points.tolist(),
    }
    cells = spark.createDataFrame(
        pa.table(
            cells
            | {"neighbor_ids": neighbor_ids.tolist(), "distances": distances.tolist()}
        )
    )
    monkeypatch.setattr(
        layout,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )

    result = (
        layout.lay_out(NeighborGraph(cells.drop("vec"), 600, 3, 10), cells)
        .toPandas()
        .sort_values("cell_id")
    )
    assert max(df.count() for df in checkpoints[:-1]) <= 2 * 3**2
    coords = result[["map_x", "map_y"]].to_numpy()
    neighbor_dists, all_dists = (
        np.linalg.norm(coords[:, None] - targets, axis=2)
        for targets in (coords[neighbor_ids], coords)
    )
    assert (
        result.cell_id.tolist() == list(range(600))
        and neighbor_dists.mean() < all_dists.mean() / 2
    )
