"""Tests for tag calling against hand-computed results and for sphering against a NumPy reference."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from cellweave.operators import controls, tags
from cellweave.plans import screens
from tests import brute_force, made_up
from tests.compare import assert_tables_equal, rows, stored


@pytest.mark.parametrize(
    "settings, calls",
    [
        ({}, ["singlet", "singlet", "unknown", "unknown", "doublet", "doublet"]),
        (
            {"min_umis": 3, "min_margin": 5},
            ["doublet", "singlet", "unknown", "doublet", "doublet", "doublet"],
        ),
    ],
)
def test_calls_by_margin(spark, settings, calls):
    top_tags_df = spark.sql(
        "VALUES (10, 2), (3, 0), (0, 0), (4, 3), (8, 7), (8, 4) AS t(best_umis, second_umis)"
    )
    assert [
        row.margin_call
        for row in tags.call_by_margin(top_tags_df, **settings).collect()
    ] == calls


@pytest.fixture(params=["medium", "messy"])
def screen(request, local):
    """Return a dataset folder, its vectors ordered by cell ID, and each cell's target gene."""
    folder = request.getfixturevalue(request.param)
    ids, points = brute_force.vectors(local(folder, "cell_vectors"))
    return (
        folder,
        points,
        local(folder, "cells").set_index("cell_id").target_gene.reindex(ids).to_numpy(),
    )


def test_sphering_and_effect_sizes(spark, screen, tmp_path):
    folder, points, targets = screen
    expected = brute_force.sphered(points, points[targets == "NTC"])
    sphered_df = screens.sphere_on_controls(spark, folder, tmp_path)
    assert_allclose(brute_force.vectors(sphered_df, "sphered")[1], expected, atol=1e-9)
    assert_tables_equal(stored(spark, tmp_path, "cell_vectors_sphered"), sphered_df)

    groups = pd.DataFrame(expected).groupby(targets)
    effects = (
        groups.mean()
        .apply(np.linalg.norm, axis=1)
        .drop("NTC")
        .sort_values(ascending=False)
    )
    assert rows(
        screens.target_effect_sizes(spark, folder),
        "rank_no",
        "target_gene",
        "n_cells",
        "effect",
    ) == [
        (index + 1, target, groups.size()[target], pytest.approx(effect))
        for index, (target, effect) in enumerate(effects.items())
    ]


def test_recoloring_and_saved_transform_round_trip(spark, screen, tmp_path):
    folder, points, targets = screen
    control_points = points[targets == "NTC"]
    ridge = 1e-6 * np.eye(50)
    sphered = (points - points.mean(axis=0)) @ brute_force.matrix_power(
        np.cov(points.T) + ridge, -0.5
    )
    recolored = sphered @ brute_force.matrix_power(
        np.cov(control_points.T) + ridge, 0.5
    ) + control_points.mean(axis=0)
    result_df = screens.sphere_and_recolor(spark, folder, tmp_path)
    assert_allclose(brute_force.vectors(result_df, "sphered")[1], sphered, atol=1e-7)
    assert_allclose(
        brute_force.vectors(result_df, "recolored")[1], recolored, atol=1e-6
    )

    sphering = controls.Sphering.from_table(
        stored(spark, tmp_path, "all_cells_sphering")
    )
    assert_allclose(
        brute_force.vectors(result_df.withColumn("vec", sphering.recolor("sphered")))[
            1
        ],
        points,
        atol=1e-8,
    )


def test_pca_sphering_yields_identity_covariance(spark, messy):
    vectors_df = stored(spark, messy, "cell_vectors")
    sphering = controls.Sphering.fit(controls.covariance(vectors_df), keep_axes=False)
    assert_allclose(
        np.cov(
            brute_force.vectors(vectors_df.withColumn("vec", sphering.sphere("vec")))[
                1
            ].T
        ),
        np.eye(50),
        atol=1e-7,
    )


@pytest.mark.parametrize("n_controls", [1, 3])
def test_too_few_or_identical_controls_yield_empty_result(spark, tmp_path, n_controls):
    cells = [
        (n, f"c{n}", *[None] * 5, "NTC" if n < n_controls else "KOQ1") for n in range(4)
    ]
    source = made_up.write(
        tmp_path,
        cells=cells,
        cell_vectors=[(n, [0.1, 0.7 * (n // 3)]) for n in range(4)],
    )
    assert (
        screens.sphere_on_controls(spark, source).isEmpty()
        and screens.target_effect_sizes(spark, source).isEmpty()
    )
    assert screens.center_on_control_guides(spark, source).isEmpty()
    assert screens.sphere_on_controls(spark, source, controls=None).count() == 4
    assert screens.sphere_and_recolor(spark, source).dropna().count() == (
        0 if n_controls == 1 else 4
    )
