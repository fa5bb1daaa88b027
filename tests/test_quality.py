"""Test quality control with non-default settings and the tables that the filters write."""

import math
from dataclasses import replace

import numpy as np
import pytest

from cellweave.operators import qc
from cellweave.plans import quality
from cellweave.sources.container import Container
from tests import made_up
from tests.compare import physical_plan, rows, stored


def test_gene_classes_depend_on_organism(spark, tmp_path):
    genes = [(1, "MT-A"), (2, "mt-a"), (3, "Rpl1"), (4, "RPS1")]
    source = made_up.write(
        tmp_path,
        genes=genes,
        cells=[(1, "c")],
        gene_counts=[(1, n, n, "s") for n in range(1, 5)],
    )
    assert rows(
        quality.cell_qc_metrics(spark, source, "mouse"), "pct_mt", "pct_ribo"
    ) == [(20.0, 30.0)]
    with pytest.raises(ValueError, match="organism"):
        quality.cell_qc_metrics(spark, source, "newt")


def test_metrics_scan_uses_predicate_pushdown_and_column_pruning(spark, small):
    plan = physical_plan(quality.cell_qc_metrics(spark, small))
    assert (
        "GreaterThan(umis,0)" in plan
        and "ReadSchema: struct<cell_id:bigint,gene_id:bigint,umis:int>" in plan
    )


def test_fixed_limits_handle_boundary_values(spark, tmp_path):
    profiles = {
        "min_genes": [0, 9],
        "max_genes": [1, 9, 9, 9],
        "pct_mt": [1, 9],
        "total": [1, 20],
        "kept": [1, 9, 10],
    }
    cells = [
        (cell_id, verdict, "s", "singlet") for cell_id, verdict in enumerate(profiles)
    ]
    counts = [
        (cell, gene, n, "s")
        for cell, profile in enumerate(profiles.values())
        for gene, n in enumerate(profile)
    ]
    source = made_up.write(
        tmp_path / "in", cells=cells, gene_counts=counts, genes=[(0, "MT-A")]
    )
    qc_df = quality.qc_filter_fixed_limits(
        spark, source, tmp_path, min_genes=2, min_cells=2, max_genes=3, max_total=20
    )
    assert rows(qc_df, "cell_id", "verdict") == list(enumerate(profiles))
    assert rows(stored(spark, tmp_path, "cells"), "cell_name") == [("kept",)]
    assert rows(stored(spark, tmp_path, "genes"), "gene_id") == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    "job", [quality.qc_filter_cells_first, quality.qc_filter_genes_first]
)
def test_stored_container_and_funnel_match_passing_cells(spark, messy, tmp_path, job):
    passing_df = job(spark, messy, tmp_path, group_by="hashtag", max_pct_mt=7.5)
    filtered = Container.open(spark, tmp_path)
    assert (
        rows(filtered.matrix.groupBy("cell_id").sum("umis"))
        == rows(passing_df, "cell_id", "kept_total")
        != []
    )
    assert filtered.matrix.join(filtered.genes, "gene_id", "anti").isEmpty()
    assert filtered.cells.where("pct_mt >= 7.5").isEmpty()
    assert (
        rows(stored(spark, tmp_path, "qc_funnel"), "step_no", "cells_left")[-1][1]
        == passing_df.count()
    )


def test_singlet_filter_falls_back_to_crispr_and_raises_if_no_call_column_exists(
    spark, messy
):
    data = Container.open(spark, messy)
    rules = qc.QcRules(
        max_genes=900,
        max_pct_mt=50,
        max_total=9000,
        ribo_fences=False,
        first_call_only=True,
    )
    assert qc.evaluate_cell_qc(data, rules).steps[-2:] == ["total", "hashing"]
    assert qc.evaluate_cell_qc(
        replace(data, cells=data.cells.drop("hashing_type")), rules
    ).steps[-2:] == ["total", "crispr"]
    with pytest.raises(ValueError, match="none of the singlet calls"):
        qc.evaluate_cell_qc(data, replace(rules, singlet_calls=("hashing_tpye",)))


def test_explicit_fences_override_computed_fences(spark, messy):
    fences = spark.sql(
        "VALUES ('007', 'total', 0D, 0D) AS t(sample_id, metric, lower_fence, upper_fence)"
    )
    qc_result = qc.evaluate_cell_qc(
        Container.open(spark, messy), qc.QcRules(min_genes=0, singlet_calls=()), fences
    )
    assert rows(
        qc_result.cells.where("verdict != 'kept'")
        .select("sample_id", "verdict")
        .distinct()
    ) == [("007", "total")]


def test_approximate_quartile_rank_error_is_within_one_percent(spark):
    hash_template = "pmod(xxhash64(id, {}), 100000)"
    cells = spark.range(150_000).selectExpr(
        "if(id < 7, string(id DIV 3), 'large') AS sample_id",
        *(
            f"if(id % 11 = 10, NULL, pow({hash_template.format(n)}, 2)) AS {metric}"
            for n, metric in enumerate(qc.METRICS)
        ),
    )
    values = cells.toArrow().to_pandas()
    fences = qc.approximate_outlier_fences(cells, "sample_id").collect()
    assert len(fences) == 16
    for fence in fences:
        sorted_values = np.sort(
            values[values.sample_id == fence.sample_id][fence.metric].dropna()
        )
        assert fence.n_values == len(sorted_values)
        assert fence.upper_fence == fence.q3 + 1.5 * (fence.q3 - fence.q1)
        for q, estimate in ((0.25, fence.q1), (0.75, fence.q3)):
            rank_bounds = [
                math.floor((q - 0.01) * len(sorted_values)) - 1,
                math.ceil((q + 0.01) * len(sorted_values)),
            ]
            low, high = sorted_values.take(rank_bounds, mode="clip")
            assert low <= estimate <= high


def test_approximate_and_exact_fences_have_same_schema_and_groups(spark, messy):
    exact_df = quality.qc_outlier_fences(spark, messy).where("n_values > 0")
    approx_df = quality.approx_qc_fences(spark, messy)
    assert approx_df.dtypes == exact_df.dtypes
    assert rows(approx_df, "sample_id", "metric", "n_values") == rows(
        exact_df, "sample_id", "metric", "n_values"
    )
