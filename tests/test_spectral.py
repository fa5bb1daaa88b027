"""Tests for the edge table eigensolver against NumPy and for spectral initialisation of the 2D layout."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from cellweave.operators import link_blocks, spectral
from cellweave.plans import graphs
from tests import brute_force


def test_solves_large_components_on_edge_table_alongside_small_components(
    spark, monkeypatch
):
    monkeypatch.setattr(spectral, "TASK_CELLS", 20)
    rng = np.random.default_rng(0)

    def make_clique(start_id, size):
        return [
            (a, b, rng.uniform(0.5, 1))
            for a, b in combinations(range(start_id, start_id + size), 2)
        ]

    clique_chain = [
        *make_clique(0, 12),
        *make_clique(12, 14),
        *make_clique(26, 16),
        (0, 12, 0.3),
        (13, 26, 1e-4),
    ]
    zero_weight_chain = [
        *make_clique(100, 20),
        *make_clique(120, 20),
        *make_clique(140, 20),
        (100, 120, 0.0),
        (121, 140, 0.0),
    ]
    edges = [*clique_chain, *zero_weight_chain, *make_clique(200, 7), (-2, -1, 0.4)]
    edges = pd.DataFrame(edges, columns=["cell_a", "cell_b", "weight"])
    cells = pd.DataFrame({"cell_id": [*{*edges.cell_a, *edges.cell_b}, 2**50]})
    actual = spectral.compute_spectral_coordinates(
        *map(spark.createDataFrame, (edges, cells)), width=4
    ).toPandas()
    assert set(actual.part_id) == {-2, 0, 100, 200, 2**50}
    brute_force.assert_spectral_embedding(actual, edges)


def test_tiled_cells_avoid_edge_join_per_matrix_product(spark, monkeypatch):
    monkeypatch.setattr(spectral, "TASK_CELLS", 20)
    monkeypatch.setattr(link_blocks, "FEWEST_BLOCK_LINKS", 2000)
    monkeypatch.setattr(
        spectral, "repeated_join", lambda *_: pytest.fail("the links were joined")
    )
    rng = np.random.default_rng(1)
    points = rng.normal(size=(400, 6)) + 50 * (np.arange(400) % 2)[:, None]
    edges = (
        pd.DataFrame(
            brute_force.links(brute_force.exact_neighbors(points, 9)[0]),
            columns=["cell_a", "cell_b"],
        )
        - 7
    )
    edges["weight"] = rng.uniform(0.1, 1, len(edges))
    cells = pd.DataFrame({"cell_id": np.arange(401) - 7, "tile": np.arange(401) % 5})
    actual = spectral.compute_spectral_coordinates(
        *map(spark.createDataFrame, (edges, cells))
    ).toPandas()
    assert set(actual.part_id) == {-7, -6, 393}
    brute_force.assert_spectral_embedding(actual, edges)


def test_large_component_ids_are_fetched_in_batches(spark, monkeypatch):
    monkeypatch.setattr(spectral, "PARTS_AT_ONCE", 3)
    batches = spectral._iter_part_id_batches(spark.range(5, -2, -1).toDF("part_id"))
    assert [batch.tolist() for batch in batches] == [[-1, 0, 1], [2, 3, 4], [5]]


def test_layout_initializes_from_saved_spectral_coordinates(
    spark, medium, local, tmp_path
):
    graphs.spectral_cell_layout(spark, medium, str(tmp_path), name="slow_axes")
    layout = graphs.cell_map_2d(
        spark, medium, recall=1.0, start=f"{tmp_path}/slow_axes.parquet"
    ).toPandas()
    points = brute_force.vectors(local(medium, "cell_vectors"))[1][:, :30]
    brute_force.assert_preserves_neighbors(points, layout.sort_values("cell_id"), 9)
