"""Test dense operations on variable genes against NumPy, using sample tables and degenerate matrices."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from cellweave.operators import linear, normalization, variable_genes
from cellweave.operators.dense import DenseMatrix
from cellweave.plans import expression
from tests import brute_force, made_up
from tests.compare import assert_tables_equal, rows, stored

JOBS_WITH_OUTPUT = [
    "dense_variable_genes",
    "scale_variable_genes",
    "regress_out_depth",
    "regress_out_cell_cycle",
]


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def result(spark, medium, outputs, start_jobs):
    job_args = {name: [outputs / name] for name in JOBS_WITH_OUTPUT} | dict.fromkeys(
        ["pca_scores", "pca_whitened", "pca_axes"], []
    )
    return start_jobs(
        {
            name: (getattr(expression, name), spark, medium, *args)
            for name, args in job_args.items()
        }
    )


@pytest.fixture(scope="module")
def expected(medium, local):
    return brute_force.preprocess(local(medium, "gene_counts"))


def _assert_vectors(df, column, expected, expected_values):
    cell_ids, actual_values = brute_force.vectors(df, column)
    assert list(cell_ids) == list(expected.cell_ids)
    assert_allclose(actual_values, expected_values, atol=1e-8)


def test_normalized_layer_is_written_without_modifying_counts(spark, tmp_path):
    counts = [(1, 1, 1, "s"), (1, 2, 3, "s"), (2, 1, 0, "s")]
    source = made_up.write(tmp_path, gene_counts=counts)
    expression.normalize_log_counts(spark, source, source)
    expected_layer = [
        (1, gene, value, pytest.approx(np.log1p(value)))
        for gene, value in ((1, 2500), (2, 7500))
    ]
    assert (
        rows(stored(spark, source, "normalized")) == expected_layer
        and rows(stored(spark, source, "gene_counts")) == counts
    )


def test_dense_vectors(result, expected):
    _assert_vectors(result("dense_variable_genes"), "vec", expected, expected.x)


def test_scaled_vectors_and_saved_scaling_parameters(result, expected, outputs, local):
    _assert_vectors(
        result("scale_variable_genes"),
        "vec",
        expected,
        brute_force.scale_and_clip(expected.x),
    )
    gene_order = local(outputs / "scale_variable_genes", "gene_order").sort_values(
        "column_no"
    )
    assert_allclose(
        gene_order[["gene_id", "mean", "deviation"]].T,
        [expected.gene_ids, expected.x.mean(0), expected.x.std(0)],
    )


def test_regresses_out_depth_and_mitochondrial_fraction(
    result, expected, medium, local
):
    counts = brute_force.pivot_counts(local(medium, "gene_counts")).loc[
        expected.cell_ids
    ]
    genes = local(medium, "genes")
    mito_counts = counts.loc[
        :, counts.columns.isin(genes[genes.symbol.str.startswith("MT-")].gene_id)
    ].sum(axis=1)
    residuals = brute_force.residuals(
        expected.x, counts.sum(axis=1), mito_counts / counts.sum(axis=1)
    )
    _assert_vectors(result("regress_out_depth"), "residuals", expected, residuals)


def test_regresses_out_cell_cycle_scores(result, expected, medium, outputs, local):
    scores = brute_force.cycle_scores(
        expected, local(medium, "genes").merge(local(medium, "cycle_genes"))
    )
    _assert_vectors(
        result("regress_out_cell_cycle"),
        "residuals",
        expected,
        brute_force.residuals(expected.x, *scores),
    )
    saved_scores = local(
        outputs / "regress_out_cell_cycle", "cycle_scores"
    ).sort_values("cell_id")
    assert_allclose(saved_scores[["s_score", "g2m_score"]].T, scores, atol=1e-10)


def test_principal_components(result, expected):
    scaled = brute_force.scale_and_clip(expected.x)
    scores, axes, eigenvalues = brute_force.pca(scaled)
    _assert_vectors(result("pca_scores"), "vec", expected, scores)
    report = result("pca_axes").pivot(index="gene_id", columns="component")
    assert list(report.index) == list(expected.gene_ids) and list(
        report.loading
    ) == list(range(1, 51))
    assert_allclose(report.loading, axes, atol=1e-8)
    assert_allclose(report.eigenvalue.iloc[0], eigenvalues)
    assert_allclose(
        report.variance_share.iloc[0], eigenvalues / scaled.var(axis=0, ddof=1).sum()
    )


def test_whitened_components(result, expected):
    scores, _, eigenvalues = brute_force.pca(expected.x)
    _assert_vectors(
        result("pca_whitened"), "vec", expected, scores / np.sqrt(eigenvalues)
    )


def test_pca_on_messy_data_with_custom_settings(shuffling_spark, messy, local):
    settings = {"min_genes": 100, "min_cells": 5, "n_top": 150}
    expected = brute_force.preprocess(local(messy, "gene_counts"), **settings)
    scores_df = expression.pca_scores(
        shuffling_spark, messy, n_components=200, **settings
    )
    _assert_vectors(
        scores_df,
        "vec",
        expected,
        brute_force.pca(brute_force.scale_and_clip(expected.x), 200)[0],
    )


def test_handles_constant_columns_collinear_covariates_and_large_offset(spark):
    trend = np.arange(600.0)
    noise = np.random.default_rng(1).normal(size=600)
    values = np.column_stack([1e7 + noise, np.full(600, 0.1), 3 * trend, 1e7 + noise])
    cells_df = made_up.make_vector_df(spark, values).selectExpr(
        "*", "cell_id AS a", "7 - 2 * cell_id AS b", "0.1D AS c"
    )
    matrix = DenseMatrix.from_vectors(cells_df.repartition(5))

    scaled = brute_force.vectors(
        linear.scale(linear.regress_out(matrix, ["a", "b", "c"])).to_vectors()
    )[1]
    assert_allclose(
        scaled[:, :1],
        brute_force.scale_and_clip(brute_force.residuals(noise[:, None], trend)),
        atol=1e-6,
    )
    assert_allclose(scaled[:, 1:3], 0, atol=1e-6)
    whitened = brute_force.vectors(
        linear.fit_pca(matrix).project(matrix, whiten=True).to_vectors()
    )[1]
    assert_allclose(np.cov(whitened.T), np.diag([1, 1, 0, 0]), atol=1e-6)


def test_zero_variance_genes_lead_to_null_or_infinite_scores(spark):
    # Genes 0 to 2 are constant; gene 3 has the same mean but varies.
    counts = [(cell, gene, 2) for cell in range(3) for gene in range(3)] + [(0, 3, 6)]
    layer = normalization.normalize(
        spark.createDataFrame(made_up.table("gene_counts", counts)), None
    )
    scores = [(0, None), (1, None), (2, None), (3, np.inf)]
    for n_top, selected in ((1, [3]), (2, [0, 1, 2, 3])):
        actual = rows(
            variable_genes.compute_robust_dispersion(layer, n_top),
            "gene_id",
            "score",
            "selected",
        )
        assert actual == [(gene, score, gene in selected) for gene, score in scores]
    assert rows(
        variable_genes.compute_standardized_dispersion(layer), "gene_id", "z"
    ) == [*scores[:3], (3, 1.0)]


def test_gene_sets_load_from_csv_and_unmatched_set_yields_nulls(spark, messy, tmp_path):
    (tmp_path / "sets.csv").write_text(
        "symbol,note,phase\nG1,,S\nKOQ1,twice in genes,S\nNOGENE,,G2/M\n"
    )
    scores_df = expression.cell_cycle_scores(spark, messy, f"{tmp_path}/sets.csv")
    assert_tables_equal(
        scores_df.select("cell_id", "s_score"),
        expression.cell_cycle_scores(spark, messy).select("cell_id", "s_score"),
    )
    assert rows(scores_df.select("g2m_score", "phase").distinct()) == [(None, None)]
