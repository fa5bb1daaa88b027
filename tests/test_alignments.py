"""Tests for alignment job inputs and outputs. Returned DataFrames are compared with SQL elsewhere."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cellweave.plans import alignments
from cellweave.runtime import CHECKPOINT_DIR_KEY
from cellweave.sources.sinks import read_records, read_region
from tests import made_up
from tests.compare import physical_plan, rows, stored, read_part_lines


def test_clean_sam_files_preserves_line_order_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    # Synthetic reads; every third read has no barcode.
    reads = [
        made_up.make_sam_record(
            f"r{n}", "mix_chr1", n + 1, "9M", *["CB:Z:AAAC-1\r"][: n % 3]
        )
        for n in range(900)
    ]
    lines = ["@SQ\tSN:mix_chr1\tLN:900", "", *reads]
    (tmp_path / "a 1.sam").write_bytes("\n".join(lines).encode())
    (tmp_path / "b.sam.gz").write_bytes(gzip.compress("\n".join(lines[:5]).encode()))
    files = {"first": f"{tmp_path}/a 1.sam", "second": [f"{tmp_path}/b.sam.gz"]}

    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    cleaned_df = alignments.clean_sam_files(
        session, "", tmp_path / "out", "mix_", files
    )
    assert (
        set(checkpoint_dir.glob("*/*")) <= checkpoints_before
    ), "nothing temporary is left"
    expected = [
        (n, line.replace("mix_", ""))
        for n, line in enumerate(lines)
        if line[:1] == "@" or "CB:" in line
    ]
    assert rows(cleaned_df.where("sample_id = 'first'"), "line_no", "line") == expected
    assert read_part_lines(tmp_path / "out/cleaned_sam/file_id=0") == [
        line for _, line in expected
    ]
    assert read_part_lines(tmp_path / "out/cleaned_sam/file_id=1") == [
        line for _, line in expected[:3]
    ]


def test_clean_sam_files_rerun_overwrites_output_without_stale_directories(
    spark, small, messy, tmp_path
):
    alignments.clean_sam_files(spark, small, tmp_path)
    alignments.clean_sam_files(spark, messy, tmp_path)
    dir_names = sorted(path.name for path in tmp_path.rglob("*") if path.is_dir())
    assert dir_names == ["cleaned_sam", "file_id=3", f"file_id={2**35}"]


def test_every_line_is_routed_to_records_headers_or_quarantine(spark, messy, tmp_path):
    alignments.parse_sam_records(spark, messy, tmp_path)
    keys_per_table = [
        rows(stored(spark, tmp_path, name), "file_id", "line_no")
        for name in ("sam_records", "sam_headers", "quarantine")
    ]
    assert sorted(sum(keys_per_table, [])) == rows(
        stored(spark, messy, "sam_lines"), "file_id", "line_no"
    )
    assert rows(stored(spark, tmp_path, "quarantine").groupBy("reason").count()) == [
        ("empty line", 1),
        ("flag, position or quality is not a number", 3),
        ("too few fields", 2),
    ]


def test_read_region_prunes_partitions_by_contig(spark, messy, tmp_path):
    index_df = alignments.clean_and_index_alignments(spark, messy, tmp_path)
    assert rows(stored(spark, tmp_path, "alignment_index")) == rows(index_df)
    assert (
        read_records(spark, tmp_path).count()
        == index_df.agg(F.sum("records")).first()[0]
    )
    for part_file in (tmp_path / "alignments.parquet").rglob("part-*"):
        sort_keys = (
            pq.ParquetFile(part_file).read(["sample_id", "pos"]).drop_null().to_pylist()
        )
        assert sort_keys == sorted(
            sort_keys, key=lambda record: (record["sample_id"], record["pos"])
        )

    region_df = read_region(spark, tmp_path, "chr1", 1000, 9000, "007")
    predicate = "barcode IS NOT NULL AND endswith(contig, 'chr1') AND pos BETWEEN 1000 AND 9000 AND sample_id = '007'"
    assert (
        rows(region_df, "read_id", "pos")
        == rows(stored(spark, messy, "alignments").where(predicate), "read_id", "pos")
        != []
    )
    plan = physical_plan(region_df)
    assert (
        "PartitionFilters: [isnotnull(contig" in plan
        and "GreaterThanOrEqual(pos,1000)" in plan
    )


def test_te_names_are_extracted_from_bed_without_trimming(spark, tmp_path):
    labels = ["a|b|c|X:f:c\t7\t+", "a|b|c|X", "a|b|c|x:f", 'a|b|c| "Y', "a|b", ""]
    (tmp_path / "repeats.bed").write_text(
        "".join(f"chr1\t0\t9\t{label}\n" for label in labels)
    )
    alignments.extract_te_names(spark, "", tmp_path, f"{tmp_path}/repeats.bed")
    assert rows(stored(spark, tmp_path, "te_names")) == [(' "Y',), ("X",), ("x",)]
