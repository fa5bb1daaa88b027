"""Tests for block-based versus join-based clustering, and for the extra levels run per tile in large graphs."""

import numpy as np
import pytest

from cellweave.operators import link_blocks, moves, subclusters
from cellweave.operators.block_moves import BlockLevel
from cellweave.operators.communities import CellGraph, find_clusters
from cellweave.operators.neighbors import nearest_neighbors
from cellweave.runtime import checkpoint
from tests import brute_force, made_up
from tests.compare import rows

POINTS = (
    np.random.default_rng(0).normal(size=(900, 4)) + 3 * (np.arange(900) % 3)[:, None]
)


@pytest.fixture(scope="module")
def graph(spark):
    return nearest_neighbors(made_up.make_vector_df(spark, POINTS), 10)


@pytest.fixture
def large(monkeypatch):
    """Lower the size limits so the graph spans several tasks, and fail if a join-based step shuffles its edges."""
    monkeypatch.setattr(link_blocks, "FEWEST_BLOCK_LINKS", 6000)
    monkeypatch.setattr(moves, "TILE_LINKS", 2500)
    monkeypatch.setattr(
        moves.Level, "offers", lambda *_: pytest.fail("a step was taken by joins")
    )


def test_block_based_moves_match_join_based_moves(graph, monkeypatch):
    monkeypatch.setattr(link_blocks, "FEWEST_BLOCK_LINKS", 6000)
    block_level = CellGraph.of(graph, 1.0).level
    monkeypatch.setattr(link_blocks, "MOST_BLOCK_LINKS", 100)
    join_level = CellGraph.of(graph, 1.0).level
    assert isinstance(block_level, BlockLevel) and not isinstance(
        join_level, BlockLevel
    )
    assert rows(block_level.edges) == rows(join_level.edges) and rows(
        block_level.degrees()
    ) == rows(join_level.degrees())

    label_exprs = (
        f"{1 / join_level.n_edges}D AS penalty",
        "nullif(node % 7 - 1, 3) AS community",
        "node - node % 70 AS part",
    )
    labels_df = checkpoint(join_level.degrees().selectExpr("*", *label_exprs))

    def collect_results(level):
        weights_df = (
            level.between_parts(labels_df, inner=True)
            .groupBy("src", "dst")
            .sum("weight")
        )
        return rows(weights_df), rows(
            level.settled(labels_df, lambda step, _: step == 2)[0]
        )

    assert collect_results(block_level) == collect_results(join_level)


@pytest.mark.parametrize("connected", [True, False])
def test_large_graph_clustering_quality_without_joins(graph, large, connected):
    clusters_pdf = (
        find_clusters(graph, connected=connected).toPandas().sort_values("cell_id")
    )
    modularity = brute_force.assert_good_clusters(
        POINTS, clusters_pdf.cluster.to_numpy(), 9, connected
    )
    assert clusters_pdf.modularity.iloc[0] == pytest.approx(modularity)


def test_large_group_subclustering_quality_without_joins(graph, large):
    subclusters_pdf = subclusters.find_subclusters(
        graph, graph.lists.selectExpr("cell_id", "0 AS group_no")
    ).toPandas()
    brute_force.assert_good_clusters(
        POINTS, subclusters_pdf.sort_values("cell_id").subcluster.to_numpy(), 9
    )
