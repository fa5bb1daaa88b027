"""Tests for contracted graph levels that are too large for a single task."""

import numpy as np
import pyarrow as pa
import pytest

from cellweave.functions.tile_moves import TileGraph
from cellweave.operators import block_moves, moves
from cellweave.operators.communities import CellGraph
from cellweave.operators.neighbors import NeighborGraph
from cellweave.runtime import checkpoint
from tests import brute_force
from tests.compare import rows

NEIGHBOR_LISTS = brute_force.exact_neighbors(
    np.random.default_rng(0).normal(size=(80, 3)) + np.arange(80)[:, None] // 20, 5
)[0]


@pytest.fixture(scope="module")
def above(spark):
    """Return a contracted level with one node per pair of cells and non-uniform edge weights."""
    adjacency = pa.table(
        {
            "cell_id": range(80),
            "tile": np.zeros(80, np.int32),
            "neighbor_ids": NEIGHBOR_LISTS.tolist(),
        }
    )
    cell_level = CellGraph.of(
        NeighborGraph(spark.createDataFrame(adjacency), 80, 1, 6), 1.0
    ).level
    label_exprs = (
        f"{1 / cell_level.n_edges}D AS penalty",
        "node DIV 40 AS community",
        "node DIV 2 AS part",
    )
    return cell_level.contracted(
        checkpoint(cell_level.degrees().selectExpr("*", *label_exprs))
    )


@pytest.mark.parametrize("refine", [False, True])
def test_large_level_merge_matches_single_task_without_joins(
    above, monkeypatch, refine
):
    single_task_merges = rows(above.merged(refine).where("node != merged"))
    monkeypatch.setattr(moves, "TILE_LINKS", above.n_edges - 1)
    monkeypatch.setattr(block_moves, "BLOCK_LINKS", above.n_edges // 2)
    monkeypatch.setattr(
        moves.Level, "offers", lambda *_: pytest.fail("a step was taken by joins")
    )
    assert (
        rows(above.merged(refine).where("node != merged")) == single_task_merges
        and len(single_task_merges) > 20
    )


def test_block_based_refinement_matches_single_tile(spark, monkeypatch):
    pairs = brute_force.links(NEIGHBOR_LISTS)
    src, dst = np.array([*pairs, *((b, a) for a, b in pairs)]).T
    nodes, weight = np.arange(80), 1 + src * dst % 4
    degree = np.bincount(src, weight).astype(int)
    penalty = np.full(80, 1 / weight.sum())
    expected = TileGraph(nodes, degree, penalty, src, dst, weight).refined(nodes % 2)

    monkeypatch.setattr(block_moves, "BLOCK_LINKS", len(src) // 2)
    edges_df = spark.createDataFrame(
        pa.table({"src": src, "dst": dst, "weight": weight})
    )
    labels = pa.table(
        {"node": nodes, "degree": degree, "penalty": penalty, "community": nodes % 2}
    )
    block_level = block_moves.BlockLevel.of_level(moves.Level(edges_df, len(src)))
    assert rows(block_level.edges) == rows(edges_df) and rows(
        block_level.degrees()
    ) == list(zip(nodes, degree))
    assert rows(
        block_level.refined(spark.createDataFrame(labels)), "node", "part"
    ) == list(zip(nodes, expected))
