"""Tests for end-to-end workflows on raw counts and their underlying models."""

import math
import threading

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from cellweave.analysis import Analysis, MissingStageError
from cellweave.functions import count_autoencoder
from cellweave.operators.markers import rank_contrast
from cellweave.plans.quality_sql import QC_FILTER_CELLS_FIRST_SQL
from cellweave.sources.container import Container
from tests import brute_force, made_up
from tests.compare import rows, stored


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def expected(medium, local):
    return brute_force.preprocess(local(medium, "gene_counts"))


@pytest.fixture(scope="module")
def cells(medium, local):
    return local(medium, "cells").set_index("cell_id")


def _assert_clustered_and_mapped(actual, cell_ids, components):
    actual = actual.sort_values("cell_id")
    assert_array_equal(actual.cell_id, cell_ids)
    brute_force.assert_good_clusters(components, actual.cluster.to_numpy(), 9)
    brute_force.assert_preserves_neighbors(components, actual, 9)


@pytest.fixture
def stop_at_the_components(monkeypatch):
    """Return a function that runs a job up to its neighbour search and returns the embeddings computed so far."""
    original_find_neighbors = Analysis.find_neighbors

    def interrupt_on_main_thread(analysis, *args, **kwargs):
        if threading.current_thread() is threading.main_thread():
            raise InterruptedError(analysis.embeddings)
        return original_find_neighbors(analysis, *args, **kwargs)

    def capture_embeddings(job, *args, **kwargs):
        with pytest.raises(InterruptedError) as exc_info:
            job(*args, **kwargs)
        return exc_info.value.args[0]

    monkeypatch.setattr(Analysis, "find_neighbors", interrupt_on_main_thread)
    return capture_embeddings


def _depth_covariates(folder, local, cell_ids):
    counts = brute_force.pivot_counts(local(folder, "gene_counts")).loc[cell_ids]
    genes = local(folder, "genes")
    mt_counts = counts.loc[
        :, counts.columns.isin(genes[genes.symbol.str.startswith("MT-")].gene_id)
    ].sum(axis=1)
    return counts.sum(axis=1), mt_counts / counts.sum(axis=1)


def test_markers_converge_quickly_with_duplicate_cells(spark, monkeypatch):
    rng = np.random.default_rng(8)
    classes = rng.integers(3, size=1500)
    x = rng.poisson(rng.gamma(1, 1, (3, 60))[classes])
    x[::3] = x[0]
    counts = [
        (int(cell), int(gene), int(umis))
        for (cell, gene), umis in np.ndenumerate(x)
        if umis
    ]
    labels = spark.createDataFrame(
        list(enumerate(classes.tolist())), "cell_id bigint, kind int"
    )
    monkeypatch.setattr("cellweave.operators.logistic.MAX_STEPS", 40)
    actual = (
        Analysis(spark.createDataFrame(made_up.table("gene_counts", counts)), labels)
        .normalize(None)
        .markers("kind")
    )
    reference = brute_force.fit_logistic_regression(x, classes, 3)
    assert_allclose(
        actual.toPandas().pivot(index="kind", columns="gene_id").score,
        reference,
        atol=0.02 * reference.max(),
    )


def test_markers_reject_missing_labels_and_groups(spark, messy):
    analysis = Analysis.of(Container.open(spark, messy)).normalize()
    with pytest.raises(ValueError, match="lacks the columns"):
        analysis.markers("tissue")
    with pytest.raises(ValueError, match="at least two groups"):
        analysis.markers("cell_type", groups=["stem"])
    with pytest.raises(ValueError, match="no cells have target_gene"):
        rank_contrast(
            analysis.expression, analysis.cells, "target_gene", "KOQ1", "absent"
        )


@pytest.mark.parametrize(
    "stage",
    [
        "select_variable_genes",
        "scale",
        "pca",
        "sphere",
        "find_neighbors",
        "cluster",
        "lay_out",
        "markers",
        "cell_map",
    ],
)
def test_stage_raises_when_upstream_stage_is_missing(spark, messy, stage):
    with pytest.raises(MissingStageError):
        getattr(Analysis.of(Container.open(spark, messy)), stage)()


def test_control_centered_pca_on_subset_of_unnormalized_counts(spark, messy, local):
    analysis = (
        Analysis.of(Container.open(spark, messy))
        .first_cells(40)
        .normalize(None)
        .pca(3)
        .center(balance_by=None)
    )
    first = local(messy, "cells").set_index("cell_id").sort_index()[:40]
    counts = brute_force.pivot_counts(
        local(messy, "gene_counts").query("cell_id in @first.index")
    )
    scores = brute_force.pca(counts.to_numpy(), 3)[0]
    centered = scores - scores[first.target_gene[counts.index] == "NTC"].mean(axis=0)
    assert_allclose(
        brute_force.vectors(analysis.embedding("pca_centered"))[1], centered, atol=1e-7
    )


def test_chained_regressions_apply_sequentially(spark, messy):
    analysis = (
        Analysis.of(Container.open(spark, messy))
        .filter_quality()
        .normalize()
        .select_variable_genes(20, "top_z")
    )
    ids, x = brute_force.vectors(analysis.dense_matrix().to_vectors())
    metrics = analysis.cells.toPandas().set_index("cell_id").loc[ids]
    residuals = (
        analysis.regress_out(["total"])
        .regress_out(["pct_mt"])
        .dense_matrix()
        .to_vectors()
    )
    expected = brute_force.residuals(
        brute_force.residuals(x, metrics.total), metrics.pct_mt
    )
    assert_allclose(brute_force.vectors(residuals)[1], expected, atol=1e-9)


def test_sharded_training_learns_cell_types_regardless_of_task_count(
    spark, medium, cells, monkeypatch
):
    monkeypatch.setattr("cellweave.operators.latent.MINIBATCH", 16)
    monkeypatch.setattr("cellweave.operators.latent.SHARD_CELLS", 128)
    analysis = Analysis.of(Container.open(spark, medium)).preprocess()
    embeddings = []
    for n_tasks in (2, 7):
        monkeypatch.setattr("cellweave.operators.dense.task_count", lambda *_: n_tasks)
        embeddings.append(
            brute_force.vectors(
                analysis.learn_latent_space(n_latent=10, epochs=12).embedding("latent")
            )
        )
    (ids, points), (_, rerun_points) = embeddings
    assert_array_equal(points, rerun_points)
    assert (
        brute_force.label_agreement(
            brute_force.exact_neighbors(points, 9)[0], cells.cell_type.reindex(ids)
        )
        > 0.8
    )


def test_autoencoder_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    counts = rng.poisson(2.0, (6, 5)).astype(float)
    batches = np.array([0, 1, 0, 1, 1, 0])
    noise = rng.normal(size=(6, 2))
    initial_weights = count_autoencoder.init_weights(
        counts.mean(axis=0), n_batches=2, n_hidden=4, n_latent=2, seed=0
    )
    weights = {
        name: values + rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }
    log_gamma = np.vectorize(math.lgamma)

    def loss(model):
        _, mean, log_variance = count_autoencoder.encode(
            model, np.log1p(counts), batches
        )
        frequencies = count_autoencoder.decode(
            model, mean + np.exp(log_variance / 2) * noise, batches
        )[1]
        mu = frequencies * counts.sum(axis=1, keepdims=True)
        shape = np.exp(model["log_shape"])
        log_likelihood = (
            log_gamma(counts + shape)
            - log_gamma(shape)
            - shape * np.log1p(mu / shape)
            - counts * np.log1p(shape / mu)
        )
        return (
            0.7 * (mean**2 + np.exp(log_variance) - log_variance).sum() / 2
            - log_likelihood.sum()
        )

    gradients = count_autoencoder.gradients(
        weights, counts, np.log1p(counts), batches, noise, 0.7
    )
    for name, values in weights.items():
        step = 1e-6 * rng.normal(size=values.shape)
        central_diff = (
            loss({**weights, name: values + step})
            - loss({**weights, name: values - step})
        ) / 2
        assert np.vdot(gradients[name], step) == pytest.approx(
            central_diff, rel=1e-3
        ), name
