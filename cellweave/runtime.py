"""Checkpointing and staging of intermediate results, and size checks for broadcasts and collects.

Intermediate results are written to the shared folder set by ``spark.checkpoint.dir``, so they survive
executor loss.
"""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from cellweave.sources.folders import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES_KEY = "spark.cellweave.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 8 << 20

_STAGED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, initializing it if needed. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="cellweave-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` so that it is computed only once."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and evaluate SQL aggregates over it in the same pass."""
    observed_df, observation = _observe_metrics(frame, aggregates)
    return checkpoint(observed_df), observation.get


def stage(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet in the checkpoint folder and read it back.

    A checkpoint inherits its source plan's size estimate, and these estimates grow without bound in
    iterative joins. A Parquet table has accurate size statistics and uses columnar storage.
    """
    path = new_temp_path(frame.sparkSession, "stage")
    frame.write.parquet(path)
    staged_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _STAGED_PATHS[staged_df] = path
    return staged_df


def release(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`stage`. They must not be read afterwards."""
    for df in staged_dfs:
        file_system, path = resolve_hadoop_path(df.sparkSession, _STAGED_PATHS.pop(df))
        file_system.delete(path, True)


def stage_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``frame`` and evaluate SQL aggregates over it in the same pass."""
    observed_df, observation = _observe_metrics(frame, aggregates)
    return stage(observed_df), observation.get


def _observe_metrics(
    frame: DataFrame, aggregates: dict[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        frame.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        ),
        observation,
    )


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame and its measured size. A subset may carry its parent's size as an upper bound."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def broadcastable(self) -> bool:
        limit = self.frame.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.n_bytes <= int(limit)

    def narrowed(self, subset_df: DataFrame) -> "Measured":
        """Wrap a subset of this table's rows or columns, measuring it only if the parent is too large to broadcast."""
        return (
            replace(self, frame=subset_df)
            if self.broadcastable
            else checkpoint_with_size(subset_df)
        )

    def for_join(self, *columns: str) -> DataFrame:
        """Return the table or selected ``columns`` with a broadcast hint if small enough, otherwise a merge hint.

        The merge hint selects a sort-merge join, where adaptive query execution handles skewed keys.
        """
        join_side = self.narrowed(self.frame.selectExpr(*columns)) if columns else self
        return join_side.frame.hint("broadcast" if join_side.broadcastable else "merge")


def checkpoint_with_size(frame: DataFrame) -> Measured:
    """Checkpoint ``frame`` and compute its row count and size in bytes in the same pass."""
    row_size_sql = " + ".join(
        [
            "8L",
            *(
                _value_size_sql(f"`{field.name}`", field.dataType)
                for field in frame.schema
            ),
        ]
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        frame, n_rows="count(*)", n_bytes=f"sum({row_size_sql})"
    )
    return Measured(checkpointed_df, metrics["n_rows"], metrics["n_bytes"] or 0)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` and add a broadcast hint if it is within the size limit, otherwise a merge hint."""
    return checkpoint_with_size(frame).for_join()


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of a value in a row, in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _value_size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_size_sql = _value_size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 8L, (bytes, item) -> bytes + {item_size_sql}), 8L)"
    if isinstance(data_type, StringType):
        return f"coalesce(8L + octet_length({expr}), 8L)"
    return "8L"


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return table


def task_count(
    spark: SparkSession, n_rows: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Return the task count for ``n_rows`` rows: one per core, adjusted for the rows-per-task bounds."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_rows_per_task)
    )
    return max(1, parallelism, math.ceil(n_rows / max_rows_per_task))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    A worker holds several copies of a batch, so with wide rows and Spark's default, memory grows with partition size.
    """
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, str(DEFAULT_BATCH_BYTES))


def spread(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for scans with few input splits but expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    get_checkpoint_folder(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
