"""Tree reduction of a DataFrame to one fixed-size numeric summary, such as a covariance or a model update."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from cellweave.functions.batches import iter_rows

Summary = tuple[np.ndarray | float, ...]

# Maximum summary bytes read by one task. Each task merges its summaries one at a time.
MERGE_BYTES = 256 << 20
# Maximum bytes collected to the driver, unless two summaries alone exceed this limit.
COLLECT_BYTES = 2 << 20
_SCHEMA = StructType().add("part", "integer").add("summary", "binary")


def add(left: Summary, right: Summary) -> Summary:
    return tuple(a + b for a, b in zip(left, right))


def tree_reduce(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterator[Summary]],
    merge: Callable[[Summary, Summary], Summary],
    summary_bytes: int,
) -> Summary | None:
    """Merge the summaries that ``summarize`` yields for each partition, or return ``None`` if there are none.

    Summaries are merged within each task, then through as many shuffle levels as needed to keep each
    merge under ``MERGE_BYTES`` and the final collect under ``COLLECT_BYTES``, regardless of the task count.
    The merge order is deterministic, so results are reproducible. ``df`` should be checkpointed.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = summarize(batches)
        first = next(summaries, None)
        if first is not None:
            yield from _serialize_summary(
                TaskContext.get().partitionId(), reduce(merge, summaries, first)
            ).to_batches()

    def merge_rows(sorted_rows: Iterable) -> Summary:
        return reduce(merge, map(pickle.loads, map(itemgetter("summary"), sorted_rows)))

    def merge_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for branch, branch_rows in groupby(iter_rows(batches), itemgetter("branch")):
            yield from _serialize_summary(branch, merge_rows(branch_rows)).to_batches()

    fan_in = max(2, MERGE_BYTES // max(summary_bytes, 1))
    partials = df.mapInArrow(summarize_partition, _SCHEMA)
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > 2 and n_partitions * summary_bytes > COLLECT_BYTES:
        n_partitions = math.ceil(n_partitions / fan_in)
        branches = partials.withColumn(
            "branch", expr(f"int(part DIV {fan_in})")
        ).repartitionById(n_partitions, "branch")
        partials = branches.sortWithinPartitions("part").mapInArrow(
            merge_branches, _SCHEMA
        )
    collected_rows = partials.collect()
    return merge_rows(sorted(collected_rows)) if collected_rows else None


def _serialize_summary(partition_id: int, summary: Summary) -> pa.Table:
    payload = pickle.dumps(tuple(summary), pickle.HIGHEST_PROTOCOL)
    return pa.table(
        {
            "part": pa.array([partition_id], pa.int32()),
            "summary": pa.array([payload], pa.binary()),
        }
    )
