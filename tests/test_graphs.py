"""Test nearest neighbours, edge weights, clustering, layout and batch correction against brute force."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from cellweave.functions.geometry import find_nearest_neighbors
from cellweave.operators import communities, tile_exchange, tiling
from cellweave.operators.batch_correction import correct_batches
from cellweave.operators.components import connected_components
from cellweave.operators.connectivity import (
    compute_connectivities,
    compute_membership_strengths,
)
from cellweave.operators.layout import Affinity, lay_out
from cellweave.operators.neighbors import nearest_neighbors
from cellweave.plans.example_study_sql import ANNOTATE_CELLS_WITH_FEATURES_SQL
from tests import brute_force, made_up
from tests.compare import rows


@pytest.fixture(scope="module")
def embedding(medium, local):
    return brute_force.vectors(local(medium, "cell_vectors"))


def _assert_exact_neighbors(ranked, ids, points, k):
    neighbor_indices, distances = brute_force.exact_neighbors(points, k)
    ranked = ranked.sort_values(["cell_id", "rank_no"])
    assert_array_equal(
        ranked.rank_no, np.tile(np.arange(distances.shape[1]) + 1, len(ids))
    )
    assert_array_equal(ranked.neighbor_id, ids[neighbor_indices].ravel())
    assert_allclose(ranked.distance, distances.ravel())


def _recall(ranked, ids, points, k):
    ranked = ranked.sort_values(["cell_id", "rank_no"])
    endpoints = (
        points[np.searchsorted(ids, ranked.cell_id)],
        points[np.searchsorted(ids, ranked.neighbor_id)],
    )
    assert_allclose(
        ranked.distance, np.linalg.norm(endpoints[0] - endpoints[1], axis=1)
    )
    assert (
        not ranked.duplicated(["cell_id", "neighbor_id"]).any()
        and (ranked.cell_id != ranked.neighbor_id).all()
    )
    return np.mean(
        ranked.distance.to_numpy().reshape(-1, k)
        <= brute_force.exact_neighbors(points, k)[1][:, -1:] + 1e-12
    )


@pytest.mark.parametrize("seed", range(40))
def test_float32_prefilter_keeps_all_true_neighbors(seed):
    rng = np.random.default_rng(seed)
    shape = rng.integers(2, [400, 50])
    k = rng.integers(1, 15)
    points = [
        rng.normal(size=shape),
        rng.integers(0, 3, shape).astype(float),
        rng.normal(size=shape) * 10.0 ** rng.integers(-25, 25, (shape[0], 1)),
        rng.normal(size=shape) / 1000 + rng.choice([1e6, 1e6 + 1000], (shape[0], 1)),
    ][seed % 4]
    ids = np.arange(len(points))
    neighbor_indices, distances = brute_force.exact_neighbors(points, k)
    for radii in (np.full(len(ids), np.inf), distances[:, -1]):
        assert_array_equal(
            find_nearest_neighbors(ids, points, radii, ids, points, k)[1],
            neighbor_indices.ravel(),
        )


def _make_edge_case_points():
    """Return equal numbers of duplicates, grid points with tied distances, and Gaussian points with two outliers."""
    rng = np.random.default_rng(3)
    points = np.vstack(
        [np.ones((400, 4)), rng.integers(0, 4, (400, 4)), rng.normal(size=(400, 4))]
    )
    points[-2:] *= 1e9
    return rng.permutation(points)


def test_large_table_code_paths_handle_duplicates_ties_and_outliers(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(tile_exchange, "LANE_VISITORS", 100)
    monkeypatch.setattr(tiling, "MAX_TILE_CELLS", 40)
    monkeypatch.setattr(tiling, "FIRST_FAN_OUT", 6)
    points = _make_edge_case_points()
    vectors = made_up.make_vector_df(shuffling_spark, points)
    graph = nearest_neighbors(vectors, 10)
    _assert_exact_neighbors(
        graph.ranked().toPandas(), np.arange(len(points)), points, 9
    )
    assert graph.lists.groupBy("tile").count().toPandas()["count"].max() <= 120

    labels = (
        communities.find_clusters(graph)
        .toPandas()
        .sort_values("cell_id")
        .cluster.to_numpy()
    )
    brute_force.assert_good_clusters(points, labels, 9)
    positions = (
        lay_out(graph, vectors)
        .toPandas()
        .sort_values("cell_id")[["map_x", "map_y"]]
        .to_numpy()
    )
    assert len(positions) == len(points) and np.isfinite(positions).all()
    distinct_counts = [
        len(np.unique(array, axis=0))
        for array in (points, positions, np.hstack([points, positions]))
    ]
    assert (
        len(set(distinct_counts)) == 1
    ), "cells share a place exactly if they share a vector"


@pytest.mark.parametrize("n_cells", [1, 3])
def test_handles_fewer_cells_than_neighbors(spark, n_cells):
    points = np.arange(2.0 * n_cells).reshape(-1, 2) ** 2
    vectors = made_up.make_vector_df(spark, points)
    graph = nearest_neighbors(vectors, 10)
    for search_result in (graph, nearest_neighbors(vectors, 10, recall=0.9)):
        _assert_exact_neighbors(
            search_result.ranked().toPandas(), np.arange(n_cells), points, 9
        )
    assert rows(compute_connectivities(graph), "weight") == [(1.0,)] * math.comb(
        n_cells, 2
    )
    assert rows(communities.find_clusters(graph)) == [
        (n, 0, pytest.approx(0)) for n in range(n_cells)
    ]
    assert np.isfinite(lay_out(graph, vectors).toPandas()).all(axis=None)


def test_oversized_tiles_are_split_into_compact_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiling, "MAX_TILE_CELLS", 20)
    monkeypatch.setattr(tiling, "FIRST_FAN_OUT", 1)
    points = np.vstack(
        [np.random.default_rng(0).random((2000, 2)), np.full((100, 2), 5.0)]
    )
    fitted_tiling, tiled_df = tiling.Tiling.cut(
        made_up.make_vector_df(spark, points), len(points)
    )
    tiles = tiled_df.toPandas().sort_values("cell_id").tile.to_numpy()
    assert np.bincount(tiles).max() <= 60 and tiles.max() < fitted_tiling.n_tiles
    assert max(points[tiles == tile].std(axis=0).max() for tile in set(tiles)) < 0.1


def test_search_and_clustering_on_noise_are_accurate_and_partition_independent(
    spark, pool
):
    points = np.random.default_rng(4).normal(size=(2500, 12))
    vectors = made_up.make_vector_df(spark, points)
    input_dfs = (vectors, vectors.repartition(3))
    search_results = pool.map(
        lambda df: nearest_neighbors(df, 15, 0.95).ranked(), input_dfs
    )
    cluster_results = pool.map(
        lambda df: communities.find_clusters(nearest_neighbors(df, 10)).toPandas(),
        input_dfs,
    )

    neighbors_df, repartitioned_neighbors_df = search_results
    assert (
        0.92 < _recall(neighbors_df.toPandas(), np.arange(len(points)), points, 14) < 1
    )
    assert rows(neighbors_df) == rows(repartitioned_neighbors_df)
    labels, repartitioned_labels = (
        result.sort_values("cell_id").cluster.to_numpy() for result in cluster_results
    )
    assert_array_equal(labels, repartitioned_labels)
    brute_force.assert_good_clusters(points, labels, 9)


def test_higher_resolution_gives_more_clusters(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(600, 2)) + 50 * np.repeat([[0], [1]], 300, axis=0)
    vectors = made_up.make_vector_df(spark, points)
    clusters_df = communities.find_clusters(
        nearest_neighbors(vectors, 6), resolution=20, connected=False
    )
    result = clusters_df.toPandas().sort_values("cell_id")
    edges = brute_force.links(brute_force.exact_neighbors(points, 5)[0])
    assert result.cluster.nunique() > 50
    assert result.modularity.iloc[0] == pytest.approx(
        brute_force.modularity(edges, result.cluster, 20)
    )


def test_connected_components_merges_chains_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    edges = (
        session.range(120)
        .where("id % 40 != 39")
        .selectExpr("id AS src", "id + 1 AS dst")
        .repartition(6)
    )
    components = (
        connected_components(edges, task_edges=8).toPandas().sort_values("node")
    )
    assert list(components.node) == list(range(120))
    assert (
        components.root.nunique() == 3
        and (components.root // 40 == components.node // 40).all()
    )


def test_membership_strengths_sum_to_target_when_feasible():
    distances = np.array(
        [
            [1, 2, 3, 4, 9],
            [0, 1, 1 + 1e-9, 1 + 2e-9, 1e9],
            [0, 0, 2, 2, 3],
            [0, 0, 0, 0, 0.0],
        ]
    )
    strengths = compute_membership_strengths(distances, math.log2(10))
    assert_allclose(strengths[:2].sum(axis=1), math.log2(10), rtol=0, atol=1e-9)
    assert_allclose(np.log(strengths[0]), np.log(strengths[0, 1]) * (distances[0] - 1))
    assert_array_equal(strengths[2:], [[1, 1, 1, 1, 0], [1, 1, 1, 1, 1]])
    assert_allclose(
        compute_membership_strengths(distances[:1] * 1e-20, math.log2(10)),
        strengths[:1],
    )


def test_affinity_fit_matches_published_parameters():
    fitted = Affinity.fit(min_dist=0.1, spread=1.0)
    assert (fitted.a, fitted.b) == pytest.approx((1.577, 0.895), rel=0.03)


def test_batch_correction_leaves_single_batch_unchanged(spark):
    points = np.random.default_rng(6).normal(size=(40, 3))
    cells = spark.range(20).selectExpr("id AS cell_id", "string(NULL) AS pool")
    corrected = correct_batches(made_up.make_vector_df(spark, points), cells, "pool")
    assert_array_equal(brute_force.vectors(corrected, "corrected")[1], points)
    with pytest.raises(ValueError, match="lacks the columns"):
        correct_batches(made_up.make_vector_df(spark, points), cells, "hashtag")


def test_batch_correction_removes_known_shift_with_duplicate_vectors_across_batches(
    spark,
):
    rng = np.random.default_rng(7)
    batch_ids = np.arange(900) % 2
    unshifted = 8 * np.eye(6)[rng.integers(3, size=900)] + rng.normal(size=(900, 6))
    points = unshifted + np.outer(2 * batch_ids - 1, [0, 0, 0, 1, 1, 1])
    points[:30] = unshifted[0]
    cells = spark.range(900).selectExpr("id AS cell_id", "id % 2 AS pool")
    corrected = brute_force.vectors(
        correct_batches(made_up.make_vector_df(spark, points), cells, "pool"),
        "corrected",
    )[1]
    assert (
        np.sign((points - corrected)[:30, 3:]) == (2 * batch_ids[:30, None] - 1)
    ).all()
    assert np.mean((corrected - unshifted)[30:] ** 2) < 0.1 * np.mean(
        (points - unshifted)[30:] ** 2
    )
