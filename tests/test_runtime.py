"""Tests for runtime utilities that bound resource usage: size checks, ranking, reduction and persisted tables."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from cellweave import runtime
from cellweave.cli import main
from cellweave.functions.numeric import percent_to_one_decimal
from cellweave.operators import reduction
from cellweave.operators.ranking import compute_exact_quantiles, with_position
from cellweave.sources.folders import run_stage_if_needed
from cellweave.sources.keyed_table import KeyedTable
from cellweave.sources.sinks import in_sorted_ranges
from tests.compare import physical_plan, rows


def test_stage_writes_to_configured_checkpoint_dir(spark):
    staged_df = runtime.stage(spark.range(3))
    assert all(
        spark.conf.get(runtime.CHECKPOINT_DIR_KEY) in path
        for path in staged_df.inputFiles()
    )


def test_release_deletes_staged_table_and_rejects_unstaged_table(spark):
    staged_df = runtime.stage(spark.range(3))
    staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file:")).parent
    assert staging_dir.exists()
    runtime.release(staged_df)
    assert not staging_dir.exists()
    with pytest.raises(KeyError):
        runtime.release(spark.range(3))


def test_cluster_session_requires_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_folder(session)


def test_local_session_falls_back_to_temp_checkpoint_dir():
    folders = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    assert Path(
        runtime.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
    ).is_dir()


@pytest.mark.parametrize(
    "text_length, join", [(1, "BroadcastHashJoin"), (5000, "SortMergeJoin")]
)
def test_broadcast_if_small_uses_actual_data_size(spark, text_length, join):
    session = spark.newSession()
    session.conf.set(runtime.MAX_BROADCAST_BYTES_KEY, "10000")
    lookup_df = session.range(10).selectExpr(
        "id", f"array(struct(repeat('x', {text_length}) AS text)) AS nested"
    )
    assert join in physical_plan(
        session.range(100).join(runtime.broadcast_if_small(lookup_df), "id")
    )


def test_collect_bounded_raises_above_row_limit(spark):
    assert runtime.collect_bounded(spark.range(5), 5, "things").num_rows == 5
    with pytest.raises(ValueError, match="more than 5 things"):
        runtime.collect_bounded(spark.range(6), 5, "things")


def test_positions_and_quantiles_for_group_spanning_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 2 = 0 THEN string(id % 50) END AS key",
        "CASE WHEN id % 17 = 0 THEN double('nan') WHEN id % 19 > 0 THEN hash(id) % 40 END AS value",
    )
    ranked = (
        with_position(df, ["key"], [desc("id")])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    groups = ranked.groupby("key", dropna=False)
    assert ranked[ranked.key == "hot"].task.nunique() > 3
    assert (ranked.position == groups.id.rank(ascending=False) - 1).all()
    assert (ranked.group_size == groups.id.transform("size")).all()

    quantiles = (
        compute_exact_quantiles(df, ["key"], "value", {"low": 0, "q": 0.3, "high": 1})
        .toPandas()
        .sort_values("key")
    )
    np.testing.assert_allclose(
        quantiles[["low", "q", "high"]].T,
        [groups.value.quantile(p) for p in (0, 0.3, 1)],
    )
    assert list(quantiles.n_values) == list(groups.value.count())


def test_range_partitioning_spreads_identical_rows_across_partitions(spark):
    partitioned_df = in_sorted_ranges(
        spark.range(0, 4000, 1, 16).selectExpr("'same' AS key"), ["key"]
    )
    assert (
        partitioned_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 1000
    )


def test_tree_reduce_merges_large_partial_aggregates(spark):
    def summarize(batches):
        return ((batch.num_rows, batch["id"].to_numpy().sum()) for batch in batches)

    df = spark.range(0, 100, 1, 11)
    assert reduction.tree_reduce(
        df, summarize, reduction.add, reduction.MERGE_BYTES
    ) == (100, 4950)
    assert (
        reduction.tree_reduce(df.where("id < 0"), summarize, reduction.add, 16) is None
    )


def test_percentages_round_half_to_even(spark):
    ratios_df = spark.sql(
        "VALUES (3, 2000), (5, 2000), (7, 2000), (49, 400), (2, 3), (0, 0) AS t(part, whole)"
    )
    percentages = [
        row[0]
        for row in ratios_df.select(percent_to_one_decimal("part", "whole")).collect()
    ]
    assert percentages == [0.2, 0.2, 0.4, 12.2, 66.7, None]


def test_keyed_table_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ("key",), snapshot_every=2
    )
    assert rows(table.read()) == []
    for values in (
        "('a', 1), (NULL, 1)",
        "('a', 2), ('b', 2)",
        "(NULL, 3), ('c', 3)",
        "('b', 4)",
    ):
        table.upsert(spark.sql(f"VALUES {values} AS t(key, value)"))
    table.upsert(spark.sql("VALUES ('a', 99) AS t(key, value)"), version=3)
    assert rows(table.read()) == [(None, 3), ("a", 2), ("b", 4), ("c", 3)]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    assert rows(table.changes(2)) == [(None, 3), ("c", 3)]
    lookup_keys_df = spark.sql("VALUES ('b'), (NULL), ('z') AS t(key)")
    assert rows(table.read(among=lookup_keys_df)) == [(None, 3), ("b", 4)]
    assert rows(table.unknown(lookup_keys_df)) == [("z",)]


def test_keyed_table_ignores_failed_upsert(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ("key",))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(9).selectExpr(
                "id AS key", "if(id = 8, raise_error('lost'), id) AS value"
            )
        )
    assert table.last_version() == -1
    table.upsert(spark.range(1).selectExpr("id AS key", "id AS value"))
    assert rows(table.read()) == [(0, 0)]


def test_stage_reruns_after_failure_and_is_skipped_after_success(spark, tmp_path):
    def failing_stage(folder):
        Path(folder).mkdir(parents=True)
        raise OSError("interrupted")

    with pytest.raises(OSError):
        run_stage_if_needed(spark, str(tmp_path), failing_stage)
    assert (
        run_stage_if_needed(spark, str(tmp_path), lambda folder: None)
        == f"{tmp_path}/attempt-2"
    )
    assert (
        run_stage_if_needed(spark, str(tmp_path), failing_stage)
        == f"{tmp_path}/attempt-2"
    )


def test_cli_passes_settings_and_writes_result(spark, messy, tmp_path):
    main(
        [
            "group_composition",
            messy,
            'keys=["hashtag"]',
            "min_size=1",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/result"), "hashtag", "pct") == [
        ("H1", 100.0),
        ("H2", 100.0),
    ]
