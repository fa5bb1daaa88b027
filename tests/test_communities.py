"""Tests for community detection: local moves (single-tile and join-based), refinement and weak bridge removal."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_array_equal

from cellweave.functions.small_graphs import find_bridges, split_at_bridges
from cellweave.functions.tile_moves import (
    SINGLETON,
    MIN_GAIN,
    TileGraph,
    first_index_in_group,
)
from cellweave.operators import moves, subclusters, tiling
from cellweave.operators.communities import CellGraph, find_clusters
from cellweave.operators.neighbors import NeighborGraph, nearest_neighbors
from cellweave.runtime import checkpoint
from tests import brute_force, made_up
from tests.compare import rows

TWO_CLIQUES = [*combinations(range(6), 2), *combinations(range(6, 12), 2), (5, 6)]


def _make_tile_graph(pairs):
    src, dst = np.array([*pairs, *((b, a) for a, b in pairs)]).T
    degree = np.bincount(src).astype(float)
    return TileGraph(
        np.arange(len(degree)),
        degree,
        np.full(len(degree), 1 / len(src)),
        src,
        dst,
        np.ones(len(src)),
    )


def _make_neighbor_pairs(n_cells, n_dims, k, seed=0):
    return brute_force.links(
        brute_force.exact_neighbors(
            np.random.default_rng(seed).normal(size=(n_cells, n_dims)), k
        )[0]
    )


@pytest.mark.parametrize(
    "pairs",
    [
        _make_neighbor_pairs(400, 5, 9),
        [(hub, n) for hub in range(9) for n in range(9, 2000)],
    ],
)
def test_local_moves_are_batched_and_each_step_increases_modularity(pairs):
    graph, move_counts = _make_tile_graph(pairs), []
    community = nodes = graph.nodes
    while (proposals := graph._offers(community, None, None))[1].max() > MIN_GAIN:
        previous_modularity = brute_force.modularity(pairs, community)
        move_mask = graph._first_colour(community, *proposals, len(move_counts))
        community = first_index_in_group(
            np.where(
                move_mask,
                np.where(proposals[0] == SINGLETON, ~nodes, proposals[0]),
                community,
            )
        )
        assert brute_force.modularity(pairs, community) > previous_modularity
        move_counts.append(move_mask.sum())
    assert len(move_counts) < len(nodes) / 5 and max(move_counts) > len(nodes) / 50


def test_refinement_splits_two_cliques_connected_by_one_edge():
    graph = _make_tile_graph(TWO_CLIQUES)
    single_community = np.zeros(12, int)
    assert_array_equal(graph.settled(single_community), single_community)
    assert_array_equal(graph.merged(single_community, refine=False), single_community)
    assert_array_equal(graph.merged(single_community, refine=True), [0] * 6 + [6] * 6)


def test_refinement_yields_connected_subcommunities_and_isolates_poorly_connected_nodes():
    pairs = _make_neighbor_pairs(300, 4, 9)
    community = np.arange(300) % 2
    graph = _make_tile_graph(pairs)
    subcommunities = graph.refined(community)
    internal_degree = np.bincount(
        graph.src, community[graph.src] == community[graph.dst]
    )
    poorly_connected = internal_degree < graph.penalty * graph.degree * (
        np.bincount(community, graph.degree)[community] - graph.degree
    )
    assert_array_equal(community[subcommunities], community)
    assert (
        brute_force.clusters_are_connected(pairs, subcommunities)
        and len(set(subcommunities)) < 250
    )
    assert (
        poorly_connected.any()
        and (np.bincount(subcommunities)[subcommunities[poorly_connected]] == 1).all()
    )


def test_join_based_merge_matches_single_tile_merge(spark, pool, monkeypatch):
    graph = _make_tile_graph(
        [
            *TWO_CLIQUES,
            *((a + 11, b + 11) for a, b in _make_neighbor_pairs(9, 2, 2)),
            (20, 21),
        ]
    )
    ids = 2**40 * (graph.nodes - 9)
    community = graph.nodes // 12
    edges = {
        "src": ids[graph.src],
        "dst": ids[graph.dst],
        "weight": np.ones(len(graph.src), int),
    }
    edges = pa.table(
        edges | {"penalty": graph.penalty[graph.src], "community": community[graph.src]}
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    level = moves.Level(checkpoint(session.createDataFrame(edges)), len(edges))

    def collect_merges(refine):
        return rows(level.merged(refine).where("node != merged"))

    single_tile_merges = list(pool.map(collect_merges, (False, True)))
    monkeypatch.setattr(moves, "TILE_LINKS", 40)
    assert (
        list(pool.map(collect_merges, (False, True))) == single_tile_merges
        and single_tile_merges[0] != single_tile_merges[1]
    )


def test_modularity_is_stable_across_tile_sizes(spark, pool, monkeypatch):
    rng, graphs = np.random.default_rng(0), []
    points = 1.2 * rng.normal(size=(12, 20))[rng.integers(12, size=3000)] + rng.normal(
        size=(3000, 20)
    )
    for max_tile_cells in (30, 400):
        monkeypatch.setattr(tiling, "MAX_TILE_CELLS", max_tile_cells)
        graphs.append(nearest_neighbors(made_up.make_vector_df(spark, points), 10))
    small_tile_modularity, large_tile_modularity = pool.map(
        lambda graph: find_clusters(graph).first().modularity, graphs
    )
    assert abs(small_tile_modularity - large_tile_modularity) < 0.005


@pytest.mark.parametrize("seed", range(10))
def test_find_bridges_matches_brute_force_edge_removal(seed):
    rng, expected = np.random.default_rng(seed), {}
    pairs = [(a, b) for a, b in rng.integers(30, size=(34, 2)) if a != b]
    sizes = rng.integers(1, 9, 30)
    for edge_index, (a, b) in enumerate(pairs):
        components = brute_force.component_labels(
            pairs[:edge_index] + pairs[edge_index + 1 :], 30
        )
        if components[a] != components[b]:
            expected[edge_index] = (
                sizes[components == components[a]].sum()
                * sizes[components == components[b]].sum()
            )
    assert dict(zip(*find_bridges(sizes, *np.transpose(pairs)))) == expected


def test_bridges_are_cut_only_when_modularity_improves():
    pairs = [*TWO_CLIQUES, (0, 12)]
    components = split_at_bridges(
        _make_tile_graph(pairs).degree, *np.transpose(pairs), 1 / (2 * len(pairs))
    )
    assert_array_equal(components, [0] * 6 + [6] * 6 + [0])


def test_refinement_splits_cross_tile_bridge_and_disconnected_component(
    spark, monkeypatch
):
    monkeypatch.setattr(moves, "TILE_LINKS", 6)
    pairs = [*TWO_CLIQUES, (0, 12), (13, 14)]
    adjacency = [
        (cell, cell % 2, [b for a, b in pairs if a == cell]) for cell in range(15)
    ]
    graph = NeighborGraph(
        spark.createDataFrame(
            adjacency, "cell_id long, tile int, neighbor_ids array<long>"
        ),
        15,
        2,
        7,
    )
    cell_graph = CellGraph.of(graph, 1.0)
    single_community_df = cell_graph.degrees().selectExpr(
        "*", f"{0.5 / len(pairs)}D AS penalty", "0L AS community"
    )
    actual = rows(
        subclusters._refine_communities(cell_graph, single_community_df),
        "node",
        "community",
    )
    assert [community for _, community in actual] == [0] * 6 + [6] * 6 + [0, 13, 13]


def test_neighbors_stay_within_group_regardless_of_group_size(spark):
    points = np.random.default_rng(1).normal(size=(300, 3))
    groups = np.r_[0, 1, 1, 2, 2, 2, 3 + np.arange(294) % 2]
    vectors_df = spark.createDataFrame(
        pa.table({"cell_id": range(300), "vec": points.tolist(), "group_no": groups})
    )
    actual = dict(
        rows(
            subclusters.find_neighbors_within_groups(vectors_df, 6).lists,
            "cell_id",
            "neighbor_ids",
        )
    )
    for members in (np.flatnonzero(groups == group) for group in range(5)):
        assert [actual[cell] for cell in members] == members[
            brute_force.exact_neighbors(points[members], 5)[0]
        ].tolist()
