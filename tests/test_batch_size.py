"""Tests for the size of Arrow batches sent to Python workers."""

import pyarrow as pa

from cellweave.operators.dense import repartition_evenly

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_bounded_for_wide_rows(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    wide_df = (
        spark.newSession()
        .range(200)
        .selectExpr("id AS cell_id", "array_repeat(double(id), 25000) AS values")
    )
    sizes = [
        row.n_bytes
        for row in repartition_evenly(wide_df, 200, None)
        .mapInArrow(get_batch_sizes, "n_bytes long")
        .collect()
    ]
    assert sum(sizes) >= 40e6 and max(sizes) < 10e6


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "1000000")
    repartition_evenly(session.range(3).toDF("cell_id"), 3, None)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1000000"
