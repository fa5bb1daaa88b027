"""Tests for aggregating a layer's entries into one row per cell."""

import pytest

from cellweave.operators.dense import build_cell_rows
from cellweave.operators.normalization import Expression
from cellweave.runtime import checkpoint_with_size


def _make_expression(spark, cell_expr, gene_expr):
    entries_df = spark.range(0, 600, 1, 3).selectExpr(
        f"{cell_expr} AS cell_id", f"10 * ({gene_expr}) AS gene_id"
    )
    return Expression(
        entries_df.selectExpr("*", "cell_id + gene_id / 2 AS x"),
        checkpoint_with_size(spark.range(21).toDF("cell_id")),
    )


@pytest.mark.parametrize(
    "cell, gene", [("id DIV 30", "id % 30"), ("id % 20", "id DIV 20")]
)
def test_cell_rows_include_all_entries_across_partitions_and_batches(spark, cell, gene):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "47")
    cell_rows_df, gene_ids = build_cell_rows(_make_expression(session, cell, gene))
    actual = {
        cell_id: sorted(zip(gene_ids[columns], values))
        for cell_id, columns, values in cell_rows_df.collect()
    }
    assert actual == {
        n: [(gene_id, n + gene_id / 2) for gene_id in range(0, 300, 10)]
        for n in range(20)
    } | {20: []}


def test_entries_are_preaggregated_before_collect_list(spark, capsys):
    build_cell_rows(_make_expression(spark, "id DIV 30", "id % 30"))[0].explain()
    assert "MapInArrow" in capsys.readouterr().out.partition("partial_collect_list")[2]
