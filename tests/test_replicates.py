"""Test assembly of replicate count CSV files, the intermediate outputs and the replicate count store."""

import io

import pandas as pd
import pytest

from cellweave.operators.count_files import CountFiles
from cellweave.plans import replicates, replicates_sql
from cellweave.plans.alignments import extract_te_names
from cellweave.sources.container import Container
from cellweave.sources.stores import ReplicateStore, open_quarantine_table
from cellweave.sources.text import read_indexed_csv
from tests import made_up, row_by_row
from tests.compare import assert_tables_equal, rows, run_sql, stored, read_part_lines


@pytest.mark.parametrize(
    "repeats_within, second_line",
    [("dataset", "r2-AA,,,"), ("sample_id", "r2-AA,1,0,")],
)
def test_replicate_assembly_uses_per_file_headers(
    spark, tmp_path, repeats_within, second_line
):
    # Synthetic count files. The second uses CRLF line endings and duplicates a record from the first.
    csv_contents = {
        "r1": "barcodes,Te,Gene\nAA-1,1,0\nBB-1,2,n/a\nZZ-1,9,9\n",
        "r2": "barcodes,Gene,Te\r\nAA-1,0,1\r\n",
        "r3": "barcodes,New,Te\nCC,07,\n",
    }
    for sample, text in csv_contents.items():
        (tmp_path / f"{sample}.csv").write_bytes(text.encode())
    cells = [
        (1, "r1-AA", "r1"),
        (2, "r2-AA", "r2"),
        (3, "r1-BB", "r1"),
        (4, "r3-CC", "r3"),
        (5, "r4-AA", "r4"),
    ]
    source = made_up.write(
        tmp_path / "screen", cells=cells, repeat_bed=[("chr1", 0, 1, "a|b|c|Te")]
    )
    files = {sample: f"{tmp_path}/{sample}.csv" for sample in csv_contents}

    matrix = replicates.assemble_replicates(
        spark, source, tmp_path, files, repeats_within
    )
    expected_lines = [
        ",Te,Gene,New",
        "r1-AA,1,0,",
        second_line,
        "r1-BB,,,",
        "r3-CC,,,7",
    ]
    assert read_part_lines(tmp_path / "assembled_csv/dataset=screen") == expected_lines
    data = Container.open(spark, tmp_path)
    entries = rows(
        data.matrix.join(data.genes, "gene_id"), "cell_id", "symbol", "umis", "is_te"
    )
    assert entries == rows(matrix.dropna(), "cell_id", "feature", "molecules", "is_te")
    assert rows(data.cells, "cell_id") == [(1,), (2,), (3,), (4,)]
    assert rows(data.genes) == [(0, "Gene", False), (1, "New", False), (2, "Te", True)]
    assert rows(stored(spark, tmp_path, "quarantine"), "line", "reason") == [
        ("BB-1,2,n/a", "value is not a count")
    ]


def test_assembled_csv_round_trips_with_cell_name_index(spark, small, tmp_path):
    replicates.export_assembled_csv(spark, small, tmp_path)
    csv_dir = f"{tmp_path}/assembled_csv/dataset=DQ00000"
    values = pd.read_csv(
        io.StringIO("\n".join(read_part_lines(csv_dir))), index_col=0
    ).stack()
    files = read_indexed_csv(spark, {"first": csv_dir})
    actual = rows(files.entries(files.sound_lines()), "barcode", "feature", "molecules")
    assert (
        actual
        == sorted((*key, value) for key, value in values[values > 0].items())
        != []
    )


def test_read_count_csv_quarantines_malformed_lines_and_writes_feature_lists(
    spark, messy, tmp_path
):
    replicates.read_count_csv(spark, messy, tmp_path)
    reason_counts = stored(spark, tmp_path, "quarantine").groupBy("reason").count()
    assert rows(reason_counts) == [
        ("value is not a count", 5),
        ("wrong number of fields", 4),
    ]
    features = stored(spark, tmp_path, "file_features").where("file_id = 1")
    assert rows(features, "place", "feature") == [(0, "ValkA"), (1, " X"), (2, "")]


def test_attach_counts_writes_side_table_column_names_and_cells(spark, messy, tmp_path):
    side_counts_df = replicates.attach_counts_to_cells(spark, messy, tmp_path)
    assert_tables_equal(stored(spark, tmp_path, "side_counts"), side_counts_df)
    columns = stored(spark, tmp_path, "side_columns").where("dataset = 'DQ00000'")
    assert rows(columns, "column_no", "feature") == [(0, "RPLQ1"), (1, "Twin")]
    cells = stored(spark, tmp_path, "cells")
    assert set(cells.columns) > set(made_up.COLUMNS["cells"])
    assert rows(cells, "cell_id") == rows(side_counts_df.select("cell_id").distinct())


def test_top_features_job_writes_totals_for_all_features(spark, messy, tmp_path):
    top_df = replicates.top_ten_features(spark, messy, tmp_path, n_features=1)
    expected_totals = sorted(row_by_row.feature_totals(row_by_row.Tables(messy)))
    assert rows(
        stored(spark, tmp_path, "feature_totals")
    ) == expected_totals and top_df.count() < len(expected_totals)


def test_annotate_cells_accepts_arbitrary_feature_names(spark, messy):
    annotated_df = replicates.annotate_cells_with_features(
        spark, messy, {"beta": "β.x-1", "none": "it's"}, ("cell_name",)
    )
    cell_df = annotated_df.where("cell_name = 'DQ00000_rep1-AAAG'")
    assert rows(cell_df, "file_id", "beta", "none") == [
        (5, 0, None),
        (2**33, None, None),
    ]


def test_stored_te_names_are_used_instead_of_repeat_annotation(spark, messy, tmp_path):
    source = made_up.write(
        tmp_path,
        count_csv=made_up.number_lines(1, ["d", "s"], ["barcodes,ValkA,G1"]),
        genes=[(1, "G1")],
    )
    extract_te_names(spark, messy, source)
    flagged_df = replicates.mark_te_features(spark, source)
    assert rows(flagged_df, "feature", "is_te", "is_gene") == [
        ("G1", False, True),
        ("ValkA", True, False),
    ]


def test_store_upsert_handles_duplicate_and_out_of_order_files(spark, messy, tmp_path):
    store = ReplicateStore(spark, f"{tmp_path}/replicate_counts")
    lines_df = stored(spark, messy, "count_csv")
    for batch_filter in ("file_id > 9", "file_id <= 9", "file_id = 5"):
        store.load(CountFiles.from_lines(lines_df.where(batch_filter)))
    expected = run_sql(replicates_sql.UPSERT_REPLICATE_COUNTS_SQL, messy)
    assert_tables_equal(store.summary(), expected)
    assert_tables_equal(
        replicates.upsert_replicate_counts(spark, messy, tmp_path), expected
    )
    updated_df = store.table.read().where(
        "sample_id = 'DQ00000_rep1' AND barcode = 'AAAC-1'"
    )
    assert rows(updated_df.selectExpr("inline(counts)")) == [("ValkA", 8)]
    assert open_quarantine_table(spark, str(tmp_path)).read().count() == 9
