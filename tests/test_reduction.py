"""Test how much data a tree reduction collects to the driver."""

import numpy as np
from numpy.testing import assert_array_equal

from cellweave.operators import reduction


def test_collected_bytes_do_not_grow_with_partition_count(spark, monkeypatch):
    numbers_df = spark.range(0, 24, 1, 12)
    collected_sizes = []
    original_collect = type(numbers_df).collect

    def collect_spy(df):
        collected_rows = original_collect(df)
        collected_sizes.extend(len(row.summary) for row in collected_rows)
        return collected_rows

    def summarize(batches):
        return ((np.full(100_000, batch["id"].to_numpy().sum()),) for batch in batches)

    monkeypatch.setattr(type(numbers_df), "collect", collect_spy)
    assert_array_equal(
        reduction.tree_reduce(numbers_df, summarize, reduction.add, 800_000)[0], 276
    )
    assert 800_000 < sum(collected_sizes) < 900_000
