"""Test the marker logistic regression on many nearly separable classes, as is typical of clusters."""

import pickle
from types import SimpleNamespace

import numpy as np
from numpy.testing import assert_allclose

from cellweave.functions.geometry import kmeans, nearest_center
from cellweave.functions.sparse import SparseBlock
from cellweave.operators import logistic
from cellweave.operators.sparse import CellBlock


def test_logistic_fit_converges_in_few_passes_on_cell_type_subclusters(spark):
    rng, passes = np.random.default_rng(0), []
    log_rates = rng.normal(size=(8, 300))[rng.integers(8, size=5000)]
    log_rates += 0.3 * rng.normal(size=(5000, 6)) @ rng.normal(size=(6, 300))
    x = np.log1p(8 * rng.poisson(np.exp(log_rates - 2)))
    (cells, genes), mean = np.nonzero(x), x.mean(axis=0)
    pca_scores = (x - mean) @ np.linalg.eigh(np.cov(x.T))[1][:, -13:]
    labels = nearest_center(pca_scores, kmeans(pca_scores, 24))
    block = CellBlock(
        SparseBlock.of(np.count_nonzero(x, axis=1), genes, x[cells, genes], 300),
        {"label_no": labels},
    )
    matrix = SimpleNamespace(
        rows=spark.range(1),
        n_cells=5000,
        width=300,
        moments=lambda: (mean, 5000 * x.var(axis=0)),
        summed=lambda summarize, _: passes.append(summarize) or summarize(block),
    )
    class_counts = spark.createDataFrame(
        list(enumerate(np.bincount(labels).tolist())), "label_no long, n_cells long"
    )
    coefs = pickle.loads(
        logistic.fit_logistic(matrix, class_counts, 24, 1.0).first().payload
    ).point

    exp_logits = np.exp((x - mean) @ coefs[:-1] + coefs[-1])
    residuals = exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(24)[labels]
    assert (
        np.linalg.norm((x - mean).T @ residuals + coefs[:-1])
        <= 0.05 * np.abs(coefs[:-1]).max(axis=0).min()
    )
    assert_allclose(residuals.sum(axis=0), 0, atol=0.01)
    assert len(passes) < 100
