"""File helpers and restartable stages for any Hadoop file system. Files are never deleted or renamed."""

from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession

FINISHED_MARKER = "_FINISHED"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _list_attempts(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_names(spark, folder) if name.startswith("attempt-")]


def find_finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return the output folder of a finished :func:`run_stage_if_needed` attempt, or ``None`` if there is none."""
    attempt_paths = (f"{folder}/{name}" for name in _list_attempts(spark, folder))
    return next(
        (path for path in attempt_paths if exists(spark, f"{path}/{FINISHED_MARKER}")),
        None,
    )


def run_stage_if_needed(
    spark: SparkSession, folder: str, write_output: Callable[[str], object]
) -> str:
    """Return a stage's output folder, calling ``write_output`` only if no previous attempt has finished.

    Each attempt writes to its own ``<folder>/attempt-<n>`` and adds a completion marker once all its tables are
    written, so partial output from an interrupted attempt is never read.
    """
    if finished_path := find_finished_attempt(spark, folder):
        return finished_path
    attempt_no = 1 + max(
        (int(name.removeprefix("attempt-")) for name in _list_attempts(spark, folder)),
        default=0,
    )
    attempt_path = f"{folder}/attempt-{attempt_no}"
    write_output(attempt_path)
    write_text(spark, f"{attempt_path}/{FINISHED_MARKER}", "")
    return attempt_path
