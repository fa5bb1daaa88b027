"""Test the indexes, comparison counts and shuffle volume of exact and approximate neighbour search."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from cellweave.functions import ball_tree, quantization
from cellweave.functions.geometry import TopKBuffer
from cellweave.functions.quantization import (
    ProductQuantizer,
    quantize_to_int8,
    distance_bounds,
)
from cellweave.operators import tile_exchange, tiling
from cellweave.operators.exact_search import exact_search
from cellweave.operators.inverted_file import approximate_search
from cellweave.operators.neighbors import find_nearest_candidates, nearest_neighbors
from cellweave.plans import screens
from tests import brute_force, made_up


def _tile_points(spark, points):
    vectors = made_up.make_vector_df(spark, points).withColumn(
        "vec", col("vec").cast("array<float>")
    )
    fitted_tiling, tiled_df = tiling.Tiling.cut(vectors, len(points))
    return tiled_df, fitted_tiling, len(points)


def _make_gaussian_points(n_cells, n_dims):
    return (
        np.random.default_rng(4)
        .normal(size=(n_cells, n_dims))
        .astype(np.float32)
        .astype(float)
    )


def _pairwise_distances(queries, candidates):
    return np.array([np.linalg.norm(candidates - query, axis=1) for query in queries])


def test_top_k_buffer_keeps_lowest_scores_per_row():
    scores = np.random.default_rng(0).random((5, 40))
    top_k = TopKBuffer(6, 3)
    for columns in np.split(np.arange(40), [1, 2, 30]):
        top_k.offer(
            np.repeat(np.arange(5), len(columns)),
            scores[:, columns].ravel(),
            np.tile(columns, 5),
        )
    assert_array_equal(np.sort(top_k.places[:5]), np.sort(np.argsort(scores)[:, :3]))
    assert_array_equal(top_k.limits, [*np.sort(scores)[:, 2], np.inf])


def test_ball_tree_finds_all_balls_within_radius_with_few_comparisons(monkeypatch):
    rng = np.random.default_rng(1)
    comparison_counts = []
    original_gaps = ball_tree.ball_gaps
    centers = rng.random((5000, 3))
    radii = rng.random(5000) / 50
    points = rng.random((200, 3))
    monkeypatch.setattr(
        ball_tree,
        "ball_gaps",
        lambda *args: comparison_counts.append(original_gaps(*args).size)
        or original_gaps(*args),
    )
    matches = ball_tree.BallTree.of(np.arange(5000), centers, radii).within(
        points, np.full(200, 0.05)
    )
    expected = np.argwhere(_pairwise_distances(points, centers) <= radii + 0.05)
    assert (
        sorted([row, ball] for ball, rows in matches for row in rows)
        == expected.tolist()
    )
    assert sum(comparison_counts) < 200 * 5000 / 10


@pytest.mark.parametrize("seed", range(12))
def test_int8_codes_give_valid_lower_and_upper_distance_bounds(seed):
    rng = np.random.default_rng(seed)
    shape = 200, rng.integers(1, 60)
    points = [
        rng.normal(size=shape),
        rng.integers(0, 3, shape).astype(float),
        rng.normal(size=shape) * 10.0 ** rng.integers(-25, 25, (200, 1)),
    ][seed % 3]
    points /= np.linalg.norm(points[:100], axis=1).max()
    exact_distances = _pairwise_distances(points, points[:100])
    codes = quantize_to_int8(points[:100])
    [(_, _, lower, upper)] = distance_bounds(points, np.full(200, np.inf), codes)
    assert (lower <= exact_distances.ravel()).all() and (
        exact_distances.ravel() <= upper
    ).all()
    assert seed % 3 == 2 or np.median(upper - lower) < 0.03 * np.median(exact_distances)
    [(rows, columns, _, _)] = distance_bounds(
        points, exact_distances.min(axis=1), codes
    )
    assert set(zip(rows, columns)) >= set(enumerate(exact_distances.argmin(axis=1)))


def test_projection_filter_prunes_most_of_overlapping_ball_and_keeps_near_pairs(
    monkeypatch,
):
    candidates, queries = np.split(_make_gaussian_points(3100, 50) / 10, [3000])
    candidates[:20, 0] += 0.5
    candidates /= np.maximum(np.linalg.norm(candidates, axis=1, keepdims=True), 1)
    queries[:, 0] += 1.5
    original_facing = quantization._facing
    unpruned = []
    monkeypatch.setattr(
        quantization,
        "_facing",
        lambda *args: unpruned.extend(original_facing(*args)) or original_facing(*args),
    )
    [(rows, columns, _, _)] = distance_bounds(
        queries, np.full(100, 1.1), quantize_to_int8(candidates)
    )
    near_pairs = set(zip(*np.nonzero(_pairwise_distances(queries, candidates) <= 1.1)))
    assert (ball_tree.ball_gaps(queries, np.zeros((1, 50)), np.ones(1)) <= 1.1).all()
    assert (
        near_pairs
        and near_pairs <= set(zip(rows, columns))
        and len(unpruned) < len(candidates) / 3
    )


def test_exact_search_evaluates_few_extra_pairs(spark):
    search = exact_search(*_tile_points(spark, _make_gaussian_points(4000, 50)), 10)
    prefiltered_df = search.visits().join(
        search.deliveries().selectExpr("shard", "tile AS target"), ["shard", "target"]
    )
    n_pairs = prefiltered_df.select(length("pairs") / 8).toPandas().squeeze()
    assert n_pairs.min() > 0 and 10 * 4000 / 2 < n_pairs.sum() < 2 * 10 * 4000


def test_product_quantizer_gives_compact_codes_and_accurate_distances():
    points = _make_gaussian_points(3000, 50) * np.geomspace(5, 0.5, 50)
    quantizer = ProductQuantizer.fit(points[:2000], dims_per_byte=3)
    codes = quantizer.encode(points[2000:])
    queries = points[:20]
    [(rows, columns, estimates)] = quantizer.near_pairs(
        queries, np.full(20, np.inf), codes
    )
    assert codes.itemsize == 21
    assert_allclose(
        estimates, quantizer.estimates(queries[rows], codes[columns]), rtol=1e-4
    )
    assert (
        np.std(np.sqrt(estimates) / _pairwise_distances(queries, points[2000:]).ravel())
        < 0.03
    )


def _evaluate_search(spark, points, n_tuning_cells=500):
    search = approximate_search(*_tile_points(spark, points), 14, 0.95, n_tuning_cells)
    ids, distances = brute_force.vectors(search.lists(), "distances")
    exact_kth_distances = np.sort(_pairwise_distances(points[:300], points))[:, 14:15]
    n_pairs = search.visits().agg(F.sum(length("pairs"))).first()[0] / 8
    assert distances.shape == (
        len(points),
        14,
    ) and n_pairs <= search.scout.shortlist * len(ids)
    return (
        np.mean(distances[:300] <= exact_kth_distances + 1e-12),
        n_pairs / len(points),
        search.scout,
    )


def test_approximate_search_in_50d_computes_exact_distances_to_under_ten_percent_of_cells(
    spark,
):
    recall, pairs_per_cell, index = _evaluate_search(
        spark, _make_gaussian_points(20_000, 50)
    )
    assert 0.92 < recall < 1 and index.n_probes > 1
    assert (
        pairs_per_cell < 100 and pairs_per_cell + len(index.centers) + 500 < 20_000 / 10
    )


def test_approximate_search_cost_per_cell_is_stable_as_input_quadruples(spark, pool):
    small, large = pool.map(
        lambda n_cells: _evaluate_search(spark, _make_gaussian_points(n_cells, 12)),
        (4000, 16_000),
    )
    assert 0.92 < small[0] < 1 and 0.92 < large[0] < 1
    assert large[1] < 1.5 * small[1]
    assert large[2].n_probes / len(large[2].sizes) < 0.75 * small[2].n_probes / len(
        small[2].sizes
    )


def test_approximate_search_handles_duplicates_outliers_and_mixed_cluster_scales(
    shuffling_spark,
):
    points = _make_gaussian_points(1200, 8)
    points[:400], points[400:800], points[-2:] = (
        1,
        50 + points[400:800] / 1e4,
        points[-2:] * 1e9,
    )
    graph = nearest_neighbors(
        made_up.make_vector_df(shuffling_spark, points), 10, recall=0.95
    )
    distances = brute_force.vectors(graph.lists, "distances")[1]
    assert (
        np.mean(
            distances[400:]
            <= brute_force.exact_neighbors(points, 9)[1][400:, -1:] * (1 + 1e-12)
        )
        > 0.92
    )


def test_exact_search_tile_visits_per_cell_are_bounded_by_ball_pruning(
    spark, pool, monkeypatch
):
    monkeypatch.setattr(tiling, "MAX_TILE_CELLS", 40)
    monkeypatch.setattr(tiling, "FIRST_FAN_OUT", 1)

    def check_search(n_cells):
        points = np.random.default_rng(5).random((n_cells, 2), np.float32).astype(float)
        search = exact_search(*_tile_points(spark, points), 5)
        visits = search.visits().select("shard", "target", "n_rows").toPandas()
        assert (
            visits.n_rows.sum() < n_cells
            and not visits.duplicated(["shard", "target"]).any()
        )
        assert_array_equal(
            brute_force.vectors(search.lists(), "neighbor_ids")[1],
            brute_force.exact_neighbors(points, 5)[0],
        )

    list(pool.map(check_search, (600, 2400)))


def test_exact_search_shuffle_bytes_per_cell_are_bounded_by_quantized_pruning(
    spark, pool, monkeypatch
):
    monkeypatch.setattr(tiling, "MAX_TILE_CELLS", 50)
    n_cores = spark.sparkContext.defaultParallelism
    vector_bytes = 4 * 50

    def measure_shuffle_bytes_per_cell(n_cells):
        points = _make_gaussian_points(n_cells, 50)
        search = exact_search(*_tile_points(spark, points), 5)
        assert_array_equal(
            brute_force.vectors(search.lists(), "neighbor_ids")[1],
            brute_force.exact_neighbors(points, 5)[0],
        )
        payload_dfs = (
            search.deliveries().select("codes"),
            search.visits().select("cells"),
            search.answers().select("links"),
        )
        code_bytes, cell_bytes, link_bytes = (
            df.agg(F.sum(length(df[0]))).first()[0] / n_cells for df in payload_dfs
        )
        assert (
            code_bytes <= 2 * n_cores * (50 + 8) and cell_bytes < 2 * 5 * vector_bytes
        )
        return code_bytes + cell_bytes + link_bytes

    small, large = pool.map(measure_shuffle_bytes_per_cell, (1600, 4800))
    assert large < 1.25 * small and large < 4800 / 50 * vector_bytes / 5


def _search_candidates(spark, queries, candidates, k, recall=1.0):
    """Return each query's neighbour list, offsetting query IDs so they do not collide with candidate IDs."""
    query_df = made_up.make_vector_df(spark, queries).withColumn(
        "cell_id", col("cell_id") + len(candidates)
    )
    return (
        find_nearest_candidates(
            query_df, made_up.make_vector_df(spark, candidates), k, recall
        )
        .lists.toArrow()
        .to_pandas()
    )


@pytest.mark.parametrize("n_dims", [2, 40])
def test_candidate_search_is_exact_with_duplicates_dense_clusters_and_outliers(
    shuffling_spark, monkeypatch, n_dims
):
    monkeypatch.setattr(tiling, "MAX_TILE_CELLS", 60)
    monkeypatch.setattr(tile_exchange, "LANE_VISITORS", 100)
    queries, candidates = np.split(_make_gaussian_points(1800, n_dims), [1000])
    candidates[:100], candidates[100:300], candidates[-1] = (
        1,
        30 + candidates[100:300] / 1e4,
        1e6,
    )
    queries[:150], queries[150:500], queries[-3:] = (
        1,
        30 + queries[150:500],
        queries[-3:] * 1e5,
    )
    neighbor_ids = brute_force.vectors(
        _search_candidates(shuffling_spark, queries, candidates, 7), "neighbor_ids"
    )[1]
    assert_array_equal(
        neighbor_ids,
        np.argsort(_pairwise_distances(queries, candidates), kind="stable")[:, :7],
    )


def test_recall_is_tuned_on_out_of_distribution_queries(spark):
    queries, candidates = np.split(_make_gaussian_points(7500, 50), [1500])
    queries = 2 * queries + 1
    distances = brute_force.vectors(
        _search_candidates(spark, queries, candidates, 10, recall=0.95), "distances"
    )[1]
    assert distances.shape == (1500, 10)
    assert (
        0.92
        < np.mean(
            distances
            <= np.sort(_pairwise_distances(queries, candidates))[:, 9:10] + 1e-12
        )
        < 1
    )


def test_candidate_search_returns_all_candidates_when_fewer_than_k(spark, pool):
    def check_search(n_candidates, recall):
        candidates, queries = np.split(_make_gaussian_points(40, 3), [n_candidates])
        neighbor_ids = brute_force.vectors(
            _search_candidates(spark, queries, candidates, 5, recall), "neighbor_ids"
        )[1]
        assert_array_equal(
            neighbor_ids, np.argsort(_pairwise_distances(queries, candidates))
        )

    list(pool.map(check_search, (1, 1, 4, 4), (1.0, 0.9, 1.0, 0.9)))


def test_candidate_search_excludes_self_matches(spark):
    points = _make_gaussian_points(900, 20)
    vectors = made_up.make_vector_df(spark, points)
    graph = find_nearest_candidates(
        vectors, vectors.withColumn("vec", col("vec").cast("array<float>")), 6
    )
    assert_array_equal(
        brute_force.vectors(graph.lists, "neighbor_ids")[1],
        brute_force.exact_neighbors(points, 6)[0],
    )


def test_nearest_control_centering_removes_more_cell_type_variance_than_pooled(
    spark, medium, local, tmp_path
):
    ids, centered = brute_force.vectors(
        screens.center_on_nearest_controls(spark, medium, str(tmp_path)), "centered"
    )
    assert_array_equal(
        brute_force.vectors(local(tmp_path, "cell_vectors_signature"))[1], centered
    )
    types = (
        local(medium, "cells")
        .set_index("cell_id")
        .cell_type.reindex(ids)
        .fillna("")
        .to_numpy()
    )

    def between_type_sum_of_squares(points):
        return sum(
            (types == label).sum()
            * np.square(points[types == label].mean(axis=0)).sum()
            for label in set(types)
        )

    pooled = brute_force.vectors(
        screens.center_on_pooled_controls(spark, medium), "centered"
    )[1]
    assert (
        between_type_sum_of_squares(centered) < between_type_sum_of_squares(pooled) / 2
    )
