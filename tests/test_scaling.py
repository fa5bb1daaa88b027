"""Tests for behaviour that only matters at scale: shuffles, file pruning and data skew."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_array_equal
from pyspark.sql.functions import col, spark_partition_id

from cellweave.operators import assembly, communities
from cellweave.operators.neighbors import nearest_neighbors
from cellweave.operators.skew import SALT_BUCKET_ROWS_KEY, salted_join
from cellweave.operators.wide_csv import build_dataset_csv_lines
from cellweave.plans import counting, replicates
from cellweave.runtime import get_checkpoint_folder
from cellweave.sources import sinks
from cellweave.sources.folders import list_names
from cellweave.sources.keyed_table import KeyedTable
from cellweave.sources.stores import MoleculeStore
from cellweave.sources.text import MIN_PARTITIONS_KEY, read_text_files
from cellweave.streaming.daily_yield import DailyYield
from tests import brute_force, made_up
from tests.compare import physical_plan, rows, shuffled_columns, stored, read_part_lines


@pytest.fixture
def static_spark(spark):
    """Return a session with AQE and auto-broadcast joins disabled, to isolate the jobs' own optimisations."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_salted_join_spreads_skewed_key_across_partitions(static_spark):
    static_spark.conf.set(SALT_BUCKET_ROWS_KEY, "200")
    skewed_df = static_spark.range(20_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    dim_df = static_spark.range(15_000).selectExpr("id AS key", "-id AS value")
    joined = (
        salted_join(skewed_df, dim_df, "key", 20_000, "left")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        len(joined) == 20_000
        and joined.value.count() == 17_500
        and joined.task.value_counts().max() < 4000
    )


def test_salting_hot_keys_preserves_clusters_with_duplicate_cells(spark, pool):
    salted_session = spark.newSession()
    salted_session.conf.set(SALT_BUCKET_ROWS_KEY, "100")
    points = np.random.default_rng(0).normal(size=(900, 3))
    points[::3] = points[0]
    vector_dfs = [
        made_up.make_vector_df(session, points) for session in (salted_session, spark)
    ]
    salted, unsalted = pool.map(
        lambda df: communities.find_clusters(nearest_neighbors(df, 10)).toPandas(),
        vector_dfs,
    )
    assert_array_equal(
        salted.sort_values("cell_id").cluster, unsalted.sort_values("cell_id").cluster
    )
    brute_force.assert_good_clusters(
        points, salted.sort_values("cell_id").cluster.to_numpy(), 9
    )


def test_barcode_limit_is_applied_before_read_assignment(spark, tmp_path, monkeypatch):
    reads = [
        (n, "s", 0, "chr1", 1, 0, "9M", f"B{n % 25_100:05}", f"U{n // 25_100}")
        for n in range(25_100)
    ]
    reads.append((0, "s", 0, None, None, 0, None, "B25099", "deeper"))
    source = made_up.write(
        tmp_path, alignments=reads, gene_exons=[("chr1", 0, 9, "+", "G")], repeat_bed=[]
    )
    plans, checkpoint = [], counting.checkpoint
    monkeypatch.setattr(
        counting,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or checkpoint(df),
    )
    retained_barcodes = [
        barcode
        for (barcode,) in rows(counting.count_molecules(spark, source), "barcode")
    ]
    assert retained_barcodes == [f"B{n:05}" for n in (*range(24_999), 25_099)]
    plan_tree = plans[0].partition("\n\n")[0]
    assert plan_tree.count("Scan parquet") == 2 and plan_tree.rindex(
        "LeftSemi"
    ) > plan_tree.rindex("LeftOuter")


def test_wide_lines_are_shuffled_once_for_csv_and_never_for_matrix(
    static_spark, small, monkeypatch
):
    monkeypatch.setattr("cellweave.operators.count_files.spread", lambda df: df)
    files = replicates.count_files(static_spark, small)
    container, assembled = replicates.build_assembled_container(
        static_spark, small, files
    )
    lines_df = build_dataset_csv_lines(files, assembled, files.dataset_features())
    n_shuffles = [
        sum("line" in cols for cols in shuffled_columns(df))
        for df in (lines_df, container.matrix)
    ]
    assert n_shuffles == [1, 0] and not any(
        "line" in cols for cols in shuffled_columns(assembly.get_valid_lines(files))
    )


def test_text_splits_are_written_without_shuffle(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    (tmp_path / "numbers.txt").write_text(
        "".join(f"{number}\n" for number in range(5000))
    )
    lines_df = read_text_files(session, {"s": f"{tmp_path}/numbers.txt"})
    monkeypatch.setattr(
        sinks, "in_sorted_ranges", lambda *_: pytest.fail("the text was shuffled")
    )
    sinks.write_text_files(lines_df, f"{tmp_path}/out", "file_id")
    assert read_part_lines(tmp_path / "out/file_id=0") == [
        str(number) for number in range(5000)
    ]
    assert session.conf.get(MIN_PARTITIONS_KEY) == str(
        spark.sparkContext.defaultParallelism
    )

    session.conf.set("spark.sql.files.maxPartitionBytes", "3k")
    with pytest.raises(Exception, match="splits changed"):
        rows(lines_df, "line_no")


@pytest.mark.parametrize("store", ["molecules", "daily_yield"])
def test_single_sample_batch_prunes_files_of_other_samples(
    spark, messy, tmp_path, store
):
    alignments = stored(spark, messy, "alignments").dropna()
    molecules = alignments.selectExpr(
        "sample_id", "barcode", "contig AS feature", "umi"
    )
    add_batch = {
        "molecules": lambda cond, _: MoleculeStore(spark, str(tmp_path)).merge(
            molecules.where(cond).distinct()
        ),
        "daily_yield": lambda cond, batch_id: DailyYield(spark, str(tmp_path)).add(
            alignments.where(cond), batch_id
        ),
    }[store]
    add_batch("umi = 'U1'", 0)
    # Corrupt the other samples' files so that any attempt to read them fails.
    other_files = [
        path
        for path in tmp_path.rglob("part-*")
        if set(pq.read_table(path)["sample_id"].to_pylist()) != {"007"}
    ]
    for path in other_files:
        path.write_bytes(b"spoilt")
    add_batch("sample_id = '007'", 1)
    assert other_files


def test_only_modified_partitions_are_compacted(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "kind string, key int",
        ("kind", "key"),
        ("kind",),
        snapshot_every=2,
    )
    for values in ("('', 1), (NULL, 1)", "('', 2), (NULL, 2)", "('', 3)"):
        table.upsert(spark.sql(f"VALUES {values} AS t(kind, key)"))
    assert rows(table.read()) == [(None, 1), (None, 2), ("", 1), ("", 2), ("", 3)]
    assert sorted(
        int(Path(path).parts[-3][:10]) for path in table.read().inputFiles()
    ) == [0, 1, 2]


def test_batches_clean_up_staged_tables_even_when_compacting(spark, messy, tmp_path):
    def list_staged_tables():
        return {
            name
            for name in list_names(spark, get_checkpoint_folder(spark))
            if name.startswith("stage-")
        }

    staged_before = list_staged_tables()
    daily_yield = DailyYield(spark, str(tmp_path))
    daily_yield.reads = replace(daily_yield.reads, snapshot_every=1)
    for batch_id, umi in enumerate(["U1", "U2"]):
        daily_yield.add(
            stored(spark, messy, "alignments").where(col("umi") == umi), batch_id
        )
    assert list_staged_tables() <= staged_before
