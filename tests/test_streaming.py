"""Tests that streaming jobs match batch results for any micro-batch split and recover from a pre-commit failure."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cellweave.plans.alignments_sql import CLEAN_SAM_FILES_SQL
from cellweave.sources.keyed_table import KeyedTable
from cellweave.sources.tables import table_path
from cellweave.streaming import jobs
from tests.compare import assert_tables_equal, run_sql, get_job_sql


@pytest.mark.parametrize(
    "job, streamed",
    [
        (jobs.stream_clean_sam, "sam_lines"),
        (jobs.stream_molecule_counts, "alignments"),
        (jobs.stream_daily_yield, "alignments"),
        (jobs.stream_cell_qc, "gene_counts"),
    ],
)
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, messy, tmp_path, monkeypatch, job, streamed
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    shutil.copytree(messy, source, ignore=shutil.ignore_patterns(f"{streamed}.*"))
    (source / f"{streamed}.parquet").mkdir()
    full_table = pq.read_table(table_path(messy, streamed))

    def write_input_batch(batch_id):
        batch = full_table.take(np.arange(batch_id, full_table.num_rows, 3))
        pq.write_table(
            batch, f"{table_path(source, streamed)}/delivery-{batch_id}.parquet"
        )

    write_input_batch(0)
    assert_tables_equal(job(spark, source, output), run_sql(get_job_sql(job), source))

    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, *args):
        original_upsert(table, *args)
        raise OSError("stopped before the batch was committed")

    write_input_batch(1)
    write_input_batch(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        job(spark, source, output, files_per_batch=1)

    assert_tables_equal(
        job(spark, source, output, files_per_batch=1), run_sql(get_job_sql(job), messy)
    )
    if job is jobs.stream_clean_sam:
        assert_tables_equal(
            spark.read.parquet(f"{output}/cleaned_lines"),
            run_sql(CLEAN_SAM_FILES_SQL, messy),
        )
