"""Tests for the containers written by the load, filter, sample, split and concatenate jobs."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import input_file_name

from cellweave.operators.reshaping import sample_cells_by_group
from cellweave.plans import containers, example_study
from cellweave.sources.container import Container
from tests import made_up
from tests.compare import assert_tables_equal, rows, stored


def test_container_row_counts_match_load_report(spark, messy, tmp_path):
    report = containers.load_cell_container(spark, messy, tmp_path).toPandas()
    assert (
        stored(spark, tmp_path, "quarantine").count()
        == (report.unknown_cell + report.unknown_gene).sum()
        > 0
    )
    reload_report = containers.load_cell_container(spark, tmp_path).toPandas()
    assert (
        reload_report.entries.sum() == reload_report.loaded.sum() == report.loaded.sum()
    )


def test_job_raises_instead_of_overwriting_input(spark, tmp_path):
    source = made_up.write(tmp_path, gene_counts=[(1, 1, 5, "s")])
    with pytest.raises(AnalysisException, match="already exists"):
        containers.filter_genes_by_total(spark, source, source)
    assert stored(spark, source, "gene_counts").count() == 1


def test_rejects_table_missing_required_columns(spark, tmp_path):
    spark.range(1).selectExpr("id AS cell_id", "id AS gene_id").write.parquet(
        f"{tmp_path}/gene_counts.parquet"
    )
    with pytest.raises(
        ValueError, match="gene_counts lacks the columns .'umis', 'sample_id'"
    ):
        containers.load_cell_container(spark, tmp_path)


def test_transform_is_applied_before_gene_filtering(spark, tmp_path):
    source = made_up.write(
        tmp_path / "in", gene_counts=[(1, 1, 1, "s"), (1, 2, 0, "s"), (2, 2, 9, "s")]
    )

    def double_umis(df):
        return df.mapInPandas(
            lambda batches: (batch.assign(umis=2 * batch.umis) for batch in batches),
            df.schema,
        )

    containers.read_matrix_with_filter(
        spark, source, tmp_path, min_genes=2, transform=double_umis
    )
    assert rows(stored(spark, tmp_path, "gene_counts")) == [(1, 1, 2, "s")]


def test_max_cells_is_applied_before_cell_filtering(spark, tmp_path):
    counts = [(1, 1, 5, "s")] + [
        (cell, gene, cell, "s") for cell in (2, 3) for gene in (1, 2)
    ]
    genes_df = containers.read_matrix_with_filter(
        spark, made_up.write(tmp_path, gene_counts=counts), min_genes=2, max_cells=2
    )
    assert rows(genes_df, "gene_id", "entries", "total") == [(1, 1, 2), (2, 1, 2)]


def test_cells_can_be_selected_and_split_without_a_gene_table(spark, tmp_path):
    source = made_up.write(
        tmp_path / "in",
        gene_counts=[(1, 1, 5, "s")],
        cells=[(1, "s-A", "s"), (2, "t-A", "t")],
    )
    assert rows(
        containers.select_cells(spark, source, samples=["s"], condition=None),
        "cell_id",
        "total",
    ) == [(1, 5)]
    assert rows(containers.split_cells(spark, source, tmp_path)) == [
        (1, 0, 0, 1),
        (2, 1, 1, 0),
    ]
    assert Container.open_piece(spark, tmp_path, 1).genes is None


def test_gene_filtering_is_idempotent(spark, messy, tmp_path):
    first_df = containers.filter_genes_by_total(spark, messy, tmp_path).where(
        "kept_genes > 0"
    )
    second_df = containers.filter_genes_by_total(spark, tmp_path)
    assert rows(second_df, "cell_id", "total", "kept_total") == rows(
        first_df, "cell_id", "kept_total", "kept_total"
    )


def test_cell_selection_is_idempotent(spark, messy, tmp_path):
    filters = {
        "samples": ["007"],
        "condition": "target_gene == 'KOQ1' OR guide IS NULL",
    }
    selected_df = containers.select_cells(spark, messy, tmp_path, **filters)
    assert 0 < selected_df.count() == stored(spark, tmp_path, "cells").count() < 16
    assert_tables_equal(
        containers.select_cells(spark, tmp_path, **filters), selected_df
    )


@pytest.mark.parametrize(
    "job, quota",
    [
        (
            example_study.subsample_targets_by_count,
            lambda name, n: min(n, {"NTC": 50, "KOQ1": 25, "KOQ2": 3}.get(name, n)),
        ),
        (
            example_study.subsample_targets_by_fraction,
            lambda name, n: round(n * {"NTC": 0.5, "KOQ1": 0.25}.get(name, 1)),
        ),
    ],
)
def test_subsampling_meets_exact_group_quotas_and_preserves_entries(
    spark, medium, local, tmp_path, job, quota
):
    report = job(spark, medium, tmp_path).toPandas()
    assert sorted(report.cell_id) == sorted(local(medium, "cells").cell_id)
    for name, group in report.groupby("target_gene", dropna=False):
        assert set(group.group_size) == {len(group)}
        assert set(group.group_kept) == {group.kept.sum()} == {quota(name, len(group))}
    sampled_ids = set(report[report.kept].cell_id)
    assert set(local(tmp_path, "cells").cell_id) == sampled_ids
    assert (
        len(local(tmp_path, "gene_counts"))
        == local(medium, "gene_counts").cell_id.isin(sampled_ids).sum()
    )
    assert list(local(tmp_path, "genes")) == [
        "gene_id",
        "accession",
        "symbol",
        "gene_type",
    ]


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    cells_df = spark.range(20_000).selectExpr("id AS cell_id", "'all' AS label")

    def get_sampled_ids(df, seed):
        return sorted(
            sample_cells_by_group(df, "label", {"all": 0.2}, "fraction", seed)
            .where("kept")
            .toPandas()
            .cell_id
        )

    ids = get_sampled_ids(cells_df, 1)
    assert (
        ids
        == get_sampled_ids(cells_df.repartition(5), 1)
        != get_sampled_ids(cells_df, 2)
    )
    assert np.bincount(np.array(ids) // 2000) == pytest.approx(400, abs=70)
    with pytest.raises(ValueError, match="unit"):
        sample_cells_by_group(cells_df, "label", {}, "percent")


def test_split_opens_as_container_with_all_its_entries(spark, messy, tmp_path):
    report_df = containers.split_cells(spark, messy, tmp_path, n_splits=3)
    assert rows(report_df.groupBy("split_no").count()) == [(0, 28), (1, 28), (2, 26)]
    split = Container.open_piece(spark, tmp_path, 1)
    expected_df = report_df.where("split_no = 1")
    assert rows(split.cells, "cell_id") == rows(expected_df, "cell_id")
    assert rows(split.matrix.groupBy("cell_id").count()) == rows(
        expected_df.where("entries > 0"), "cell_id", "entries"
    )
    assert rows(
        split.matrix.select(input_file_name().contains("split_no=1")).distinct()
    ) == [(True,)]


def test_concat_unions_genes_and_keeps_first_seen_metadata(spark, tmp_path):
    first_source = made_up.write(
        tmp_path / "a",
        gene_counts=[(1, 9, 2, "a")],
        cells=[(1, "a-1")],
        genes=[(9, "Old"), (8, "Idle")],
    )
    second_source = made_up.write(
        tmp_path / "b",
        gene_counts=[(2, 9, 3, "b"), (2, 1, 4, "b")],
        cells=[(2, "b-1")],
        genes=[(1, "Old"), (9, "New")],
    )
    genes_df = containers.concat_containers(
        spark, first_source, tmp_path / "out", [second_source]
    )
    assert rows(
        genes_df, "column_no", "gene_id", "symbol", "n_containers", "total"
    ) == [
        (0, 8, "Idle", 1, 0),
        (1, 9, "Old", 2, 5),
        (2, 1, "Old", 1, 4),
    ]
    assert rows(Container.open(spark, tmp_path / "out").cells, "cell_name") == [
        ("a-1",),
        ("b-1",),
    ]
