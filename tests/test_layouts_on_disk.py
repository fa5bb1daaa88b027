"""Test storage layouts that avoid downstream shuffles and full scans: cell buckets, genome buckets and region bins."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from cellweave.operators import counting, normalization, qc
from cellweave.plans.alignments import read_feature_intervals, fetch_region_reads
from cellweave.plans.counting import count_molecules_from_buckets
from cellweave.plans.counting_sql import ASSIGNED_ALIGNMENTS_CTES
from cellweave.runtime import MAX_BROADCAST_BYTES_KEY
from cellweave.sources.buckets import is_bucketed_by
from cellweave.sources.container import Container
from cellweave.sources.genome_buckets import GenomeBuckets
from cellweave.sources.regions import RegionStore
from tests import made_up
from tests.compare import (
    assert_tables_equal,
    physical_plan,
    rows,
    run_sql,
    shuffled_columns,
    stored,
)


def test_bucketed_container_avoids_matrix_shuffle_in_qc_and_normalization(
    spark, messy, tmp_path
):
    session = spark.newSession()
    output_dir = str(tmp_path / "the lab's data")
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "-1")
    unbucketed = Container.open(session, messy)
    replace(unbucketed, n_buckets=3).write(output_dir)
    bucketed = Container.open(session, output_dir)
    metrics = qc.cell_metrics(bucketed)
    layer = normalization.normalize(bucketed.matrix).entries
    assert shuffled_columns(qc.cell_metrics(unbucketed)) and not shuffled_columns(
        metrics
    )
    assert "SortMergeJoin" in physical_plan(layer) and not any(
        "umis" in names for names in shuffled_columns(layer)
    )
    assert_tables_equal(metrics, qc.cell_metrics(unbucketed))
    assert_tables_equal(layer, normalization.normalize(unbucketed.matrix).entries)

    bucketed.with_cells(bucketed.cells.where("cell_type = 'stem'")).write(
        f"{tmp_path}/stem"
    )
    assert is_bucketed_by(Container.open(session, f"{tmp_path}/stem").matrix, "cell_id")
    assert (
        not is_bucketed_by(unbucketed.matrix, "cell_id")
        and not session.catalog.listTables()
    )
    with pytest.raises(FileExistsError):
        bucketed.write(output_dir)


def test_bucketed_short_reads_are_assigned_without_shuffle_or_sort(
    shuffling_spark, messy, tmp_path, monkeypatch
):
    monkeypatch.setattr(counting, "LANE_RECORDS", 20)
    records = counting.normalize_contig_names(
        stored(shuffling_spark, messy, "alignments")
    )
    reads = GenomeBuckets.write(records, f"{tmp_path}/reads", n_buckets=5)
    reads.write_index(
        read_feature_intervals(shuffling_spark, messy), f"{tmp_path}/index"
    )
    short_reads_df, other_reads_df = reads.assignments(f"{tmp_path}/index")
    plan_tree = physical_plan(short_reads_df).partition("\n\n")[0]
    assert plan_tree.count("SortMergeJoin") == 2 and not re.search(
        r"Exchange|Sort \(", plan_tree
    )
    assert reads.table("lanes").count() > 3
    sql = f"""WITH {ASSIGNED_ALIGNMENTS_CTES}
              SELECT DISTINCT {", ".join(short_reads_df.columns)} FROM tagged JOIN assigned USING (contig, pos, cigar)"""
    assert_tables_equal(
        short_reads_df.union(other_reads_df).distinct(), run_sql(sql, messy)
    )


def test_stored_reads_are_recounted_with_new_annotation(spark, tmp_path):
    read = (1, "s", 0, "chr1", 101, 0, "50M", "B", "U")
    initial = made_up.write(
        tmp_path / "first",
        alignments=[read],
        gene_exons=[("chr1", 0, 120, "+", "G")],
        repeat_bed=[],
    )
    updated = made_up.write(
        tmp_path / "later", gene_exons=[], repeat_bed=[("chr1", 140, 200, "a|b|c|T:f")]
    )
    counts = [
        rows(count_molecules_from_buckets(spark, source, f"{tmp_path}/store"))
        for source in (initial, updated)
    ]
    assert counts == [[("s", "B", "G", 1)], [("s", "B", "T", 1)]]


def test_region_lookup_finds_overlapping_reads_and_reuses_store_without_source(
    spark, tmp_path
):
    cigars = {
        1: "10M2999990N10M",
        2: "10M4000000N10M",
        3: "5M",
        4: "2M3D2I4=",
        5: "9M",
        6: "9S",
        7: "9M!",
        8: "9M",
    }
    starts = {
        1: 1,
        2: 1,
        3: 2_999_996,
        4: 2_999_998,
        5: 3_000_101,
        6: 3_000_010,
        7: 3_000_010,
        8: 0,
    }
    reads = [
        (
            read_id,
            "s",
            0,
            "GRCh38-2020-A_chr1",
            starts[read_id],
            0,
            cigars[read_id],
            "B",
        )
        for read_id in (*cigars, 4)
    ]
    source = made_up.write(
        tmp_path / "source",
        alignments=[*reads, (9, "s", 0, "chr1", 3_000_010, 0, "9M")],
    )
    region = ("chr1", 3_000_000, 3_000_100)
    empty_regions = [("chr1", 5, 5), ("chr2", 0, 2**62)]
    result_df = fetch_region_reads(
        spark, source, f"{tmp_path}/store", [region, region, *empty_regions]
    )
    assert rows(result_df, "read_id", "covered_bases", "records") == [
        (1, 10, 1),
        (2, 0, 1),
        (4, 6, 2),
    ]
    store_only_df = fetch_region_reads(
        spark,
        "gone",
        f"{tmp_path}/store",
        [("chr1", -9, 0), ("chr1", 3_500_000, 2**62)],
    )
    assert rows(store_only_df, "read_id", "covered_bases") == [(2, 10), (8, 1)]


def test_region_lookup_prunes_files(spark, tmp_path):
    records = spark.range(0, 20_000, numPartitions=24).selectExpr(
        "id AS read_id",
        "'chr1' AS contig",
        "1 + 1000 * id AS pos",
        "if(id % 50 = 0, '9M200000N9M', '90M') AS cigar",
    )
    region = spark.createDataFrame(
        [("chr1", 9_020_000, 9_021_001)], "contig string, start_pos long, end_pos long"
    )
    result_df = RegionStore.write(records, str(tmp_path)).overlapping(region)
    assert rows(result_df, "read_id") == [
        (8850,),
        (8900,),
        (8950,),
        (9000,),
        (9020,),
        (9021,),
    ]
    assert (
        len(result_df.inputFiles()) <= 3
        and len(list(Path(tmp_path, "binned_records.parquet").glob("part-*"))) == 24
    )
