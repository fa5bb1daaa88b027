"""Bucketed Parquet tables that Spark can group and join on their bucket keys without a shuffle.

Spark stores bucketing metadata only in its catalog. This module saves it to a sidecar file and registers a catalog
table only while writing or opening the data, so the folder is self-contained and works with any Parquet reader.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cellweave.sources.folders import (
    exists,
    list_names,
    resolve_hadoop_path,
    read_text,
    write_text,
)

LAYOUT_FILE = "_buckets.json"
_MAX_BUCKETS_KEY = "spark.sql.sources.bucketing.maxBuckets"


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets, hash-partitioned by ``keys`` and each sorted by ``keys``, then ``order``."""

    count: int
    keys: Sequence[str]
    order: Sequence[str] = ()

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self | None:
        """Load the bucket spec of the table at ``path``, or return ``None`` if it is not bucketed."""
        spec_path = f"{path}/{LAYOUT_FILE}"
        return (
            cls(**json.loads(read_text(spark, spec_path)))
            if exists(spark, spec_path)
            else None
        )

    def write(self, rows: DataFrame, path: str) -> None:
        """Write ``rows`` as a bucketed table, raising ``FileExistsError`` if ``path`` exists."""
        spark = rows.sparkSession
        table_name = _new_table_name()
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")
        writer = rows.repartition(self.count, *self.keys).write.bucketBy(
            self.count, *self.keys
        )
        writer.sortBy(*self.keys, *self.order).saveAsTable(
            table_name, "parquet", path=_qualify_path(spark, path)
        )
        _drop_external_table(spark, table_name)
        if any(file_name.startswith("part-") for file_name in list_names(spark, path)):
            write_text(spark, f"{path}/{LAYOUT_FILE}", json.dumps(asdict(self)))
        else:
            # Empty input produces no bucket files, so write an empty Parquet file to preserve the schema.
            rows.limit(0).write.mode("append").parquet(path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        table_name = _new_table_name()
        location = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE {table_name} ({spark.read.parquet(path).schema.toDDL()}) USING parquet
                CLUSTERED BY ({", ".join(self.keys)}) SORTED BY ({", ".join([*self.keys, *self.order])})
                INTO {self.count} BUCKETS LOCATION '{location}'"""
        )
        try:
            return spark.table(table_name)
        finally:
            _drop_external_table(spark, table_name)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, applying its bucket spec if it has one."""
    bucket_spec = BucketSpec.at(spark, path)
    return bucket_spec.read(spark, path) if bucket_spec else spark.read.parquet(path)


def estimate_bucket_count(df: DataFrame) -> int:
    """Return the number of input splits, capped at Spark's bucket limit, so each bucket is about one split in size."""
    return max(
        1,
        min(df.rdd.getNumPartitions(), int(df.sparkSession.conf.get(_MAX_BUCKETS_KEY))),
    )


def is_bucketed_by(rows: DataFrame, key: str) -> bool:
    """Return whether bucketing lets Spark group ``rows`` by ``key`` without a shuffle."""
    plan = rows.groupBy(key).count()._jdf.queryExecution().executedPlan().toString()
    return "Bucketed: true" in plan and "Exchange hashpartitioning" not in plan


def _new_table_name() -> str:
    return f"cellweave_{uuid.uuid4().hex}"


def _drop_external_table(spark: SparkSession, table_name: str) -> None:
    """Drop a table from the catalog. The table is external, so its files are not deleted."""
    spark.sql(f"DROP TABLE {table_name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, since the catalog resolves relative paths against the warehouse directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
