"""Tests for counting rules on hand-checked reads, and for how counting jobs write, overwrite and resume."""

import pytest

from cellweave.plans import alignments, counting, counting_sql, replicates
from cellweave.sources.container import Container
from cellweave.sources.keyed_table import KeyedTable
from cellweave.sources.sinks import read_sample_counts
from cellweave.sources.stores import open_quarantine_table
from tests import made_up
from tests.compare import (
    assert_tables_equal,
    physical_plan,
    rows,
    run_sql,
    stored,
    read_part_lines,
)

GENOME = {
    "gene_exons": [("chr1", 100, 200, "+", "Gene"), ("chr1", 2048, 2100, "+", "Far")],
    "repeat_bed": [("chr1", 150, 400, "a|b|c|Te:f:c")],
}


def _make_alignment(read_id, pos, cigar, sample="s", barcode="AAAC-1", umi="U"):
    return read_id, sample, 0, "chr1", pos, 255, cigar, barcode, umi


def test_feature_assignment_handles_boundaries_splicing_and_precedence(spark, tmp_path):
    cases = {
        (91, "10M"): [],
        (91, "11M"): ["Gene"],
        (200, "5S10M"): ["Gene"],
        (201, "5S10M"): ["Te"],
        (401, "10M"): [],
        (91, "10M100N10M"): ["Te"],
        (91, "10M1D1M"): ["Gene"],
        (391, "10M1648N1M"): ["Far"],
        (1889, "160M"): [],
        (1890, "160M"): ["Far"],
        (1889, "161M"): ["Far"],
        (1, "3000M"): ["Far", "Gene"],
    }
    reads = [
        _make_alignment(read_id, *pos_and_cigar)
        for read_id, pos_and_cigar in enumerate(cases)
    ]
    assigned_df = counting.assign_reads_to_features(
        spark, made_up.write(tmp_path, alignments=reads, **GENOME)
    )
    expected = [
        (read_id, feature)
        for read_id, features in enumerate(cases.values())
        for feature in features
    ]
    assert rows(assigned_df, "read_id", "feature") == expected


def test_skewed_bins_are_salted_when_annotation_is_shuffled(
    shuffling_spark, messy, monkeypatch
):
    monkeypatch.setattr("cellweave.operators.counting.LANE_RECORDS", 5)
    assigned_df = counting.assign_reads_to_features(shuffling_spark, messy)
    assert "lane" in physical_plan(assigned_df)
    assert_tables_equal(
        assigned_df, run_sql(counting_sql.ASSIGN_READS_TO_FEATURES_SQL, messy)
    )


def test_count_molecules_with_prebuilt_index_and_lower_cell_limit(
    spark, messy, tmp_path
):
    alignments.build_feature_index(spark, messy, tmp_path)
    counts_df = counting.count_molecules(
        spark, messy, tmp_path, index=str(tmp_path), expected_cells=7
    )
    assert_tables_equal(
        counts_df,
        run_sql(counting_sql.COUNT_MOLECULES_SQL.replace("25000", "7"), messy),
    )
    assert_tables_equal(read_sample_counts(spark, tmp_path), counts_df)


def test_rerun_overwrites_only_samples_in_its_input(spark, tmp_path):
    first_source = made_up.write(
        tmp_path / "first",
        alignments=[
            _make_alignment(1, 101, "9M", "a"),
            _make_alignment(2, 101, "9M", "b"),
        ],
        **GENOME,
    )
    second_source = made_up.write(
        tmp_path / "second",
        alignments=[_make_alignment(3, 301, "9M", "b", umi="V")],
        **GENOME,
    )
    counting.count_molecules(spark, first_source, tmp_path)
    counting.count_molecules(
        spark, second_source, tmp_path, barcode_field="umi", umi_field="barcode"
    )
    assert rows(read_sample_counts(spark, tmp_path)) == [
        ("a", "AAAC-1", "Gene", 1),
        ("b", "V", "Te", 1),
    ]


def test_rerun_clears_stale_counts_for_samples_with_no_molecules(spark, tmp_path):
    first_source = made_up.write(
        tmp_path / "first",
        alignments=[_make_alignment(1, 101, "9M", sample) for sample in "abc"],
        **GENOME,
    )
    uncounted_reads = [
        _make_alignment(2, 901, "9M", "b"),
        _make_alignment(3, 101, "9M", "c", barcode=None),
    ]
    counting.count_molecules(spark, first_source, tmp_path)
    counting.count_molecules(
        spark,
        made_up.write(tmp_path / "second", alignments=uncounted_reads, **GENOME),
        tmp_path,
    )
    assert rows(read_sample_counts(spark, tmp_path)) == [("a", "AAAC-1", "Gene", 1)]
    assert rows(stored(spark, tmp_path, "molecule_counts").dropna(), "sample_id") == [
        ("a",)
    ]


def test_count_csv_export_round_trips(spark, messy, tmp_path):
    lines_df = counting.export_count_csv(spark, messy, tmp_path).where(
        "sample_id = '007'"
    )
    partition_dir = f"{tmp_path}/count_csv/sample_id=007"
    assert read_part_lines(partition_dir) == [
        line for _, line in rows(lines_df, "line_no", "line")
    ]
    reloaded_df = replicates.read_count_csv(
        spark, "", replicates={"007": partition_dir}
    ).drop("file_id", "line_no")
    assert_tables_equal(
        reloaded_df,
        run_sql(f"{counting_sql.COUNT_MOLECULES_SQL} WHERE sample_id = '007'", messy),
    )


def test_pipeline_resumes_after_last_completed_stage(
    spark, messy, tmp_path, monkeypatch
):
    def interrupt(*args):
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(counting.assembly, "cell_matrix", interrupt)
        counting.reads_to_marked_matrix(spark, messy, tmp_path)
    for completed_stage in (
        "build_feature_index",
        "extract_te_names",
        "clean_and_index_alignments",
        "write_sample_counts",
    ):
        monkeypatch.setattr(counting, completed_stage, interrupt)
    expected = run_sql(counting_sql.READS_TO_MARKED_MATRIX_SQL, messy)
    summary_df = counting.reads_to_marked_matrix(spark, messy, tmp_path)
    assert_tables_equal(summary_df, expected)
    container = Container.open(spark, max((tmp_path / "container").iterdir()))
    te_counts_df = (
        container.matrix.join(container.genes.where("is_te"), "gene_id")
        .groupBy("cell_id")
        .sum("umis")
    )
    assert (
        rows(te_counts_df)
        == rows(
            summary_df.where("te_molecules > 0").groupBy("cell_id").sum("te_molecules")
        )
        != []
    )


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, messy, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def fail_on_new_counts_upsert(table, changed, version=None):
        if table.folder.endswith("/counts") and version == 1:
            raise OSError("interrupted")
        original_upsert(table, changed, version)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", fail_on_new_counts_upsert)
        counting.merge_topup_reads(spark, messy, tmp_path)
    monkeypatch.setattr(
        counting,
        "_records",
        lambda *args: pytest.fail("the old records were read again"),
    )
    for _ in range(2):
        assert_tables_equal(
            counting.merge_topup_reads(spark, messy, tmp_path),
            run_sql(counting_sql.MERGE_TOPUP_READS_SQL, messy),
        )
    assert open_quarantine_table(spark, str(tmp_path)).read().count() == 6


def test_saturation_estimates_are_within_five_percent(spark, messy, tmp_path):
    deep_sample_df = spark.range(400_000).selectExpr(
        "'deep' AS sample_id", "string(id % 30011) AS barcode", "string(id % 7) AS umi"
    )
    stored(spark, messy, "alignments").unionByName(
        deep_sample_df, allowMissingColumns=True
    ).write.parquet(f"{tmp_path}/alignments.parquet")
    exact = run_sql(
        """SELECT sample_id, count(*) AS records, count(DISTINCT barcode) AS n_barcodes,
                  count(DISTINCT (barcode, umi)) AS molecules
           FROM alignments WHERE barcode IS NOT NULL AND umi IS NOT NULL GROUP BY 1 ORDER BY 1""",
        tmp_path,
    ).to_pandas()
    estimated = (
        counting.approx_library_saturation(spark, tmp_path)
        .orderBy("sample_id")
        .toPandas()
    )
    assert list(estimated.records) == list(exact.records)
    for column in ("n_barcodes", "molecules"):
        assert list(estimated[column]) == pytest.approx(list(exact[column]), rel=0.05)
    assert list(estimated.saturation) == pytest.approx(
        list(1 - estimated.molecules / estimated.records)
    )
