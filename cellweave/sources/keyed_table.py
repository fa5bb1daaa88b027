"""A merge-on-read Parquet table: each upsert adds a version folder, and reads return the latest row per key."""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, md5, row_number, struct, to_json

from cellweave.runtime import collect_bounded, release, stage
from cellweave.sources.folders import (
    FINISHED_MARKER,
    exists,
    list_names,
    read_text,
    write_text,
)

# The driver holds a few folder names per partition in memory.
MAX_PARTITIONS = 1_000_000
_VERSION_NAME = re.compile(r"\d{10}-[0-9a-f]+")
_MANIFEST_FILE = "_live.json"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with unique key ``keys``, partitioned by ``partition_by`` (a subset of ``keys``).

    Each upsert writes the changed rows and a manifest of the versions holding each partition's current rows, so
    lookups read only the requested partitions. A version is committed once its completion marker is written;
    an interrupted write is ignored and can be retried. A partition that reaches ``snapshot_every`` versions
    is compacted on its next update, after which its older folders may be archived.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    snapshot_every: int = 32

    def last_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return next((int(version_dir[:10]) for version_dir in self._versions()), -1)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to keys in ``among``, which must include the partition columns."""
        manifest = self._live(among)
        df = self._rows(manifest)
        if among is not None and manifest:
            df = df.join(
                among, [df[key].eqNullSafe(among[key]) for key in among.columns], "semi"
            )
        return (
            self._newest(df)
            if any(len(version_dirs) > 1 for version_dirs in manifest.values())
            else df
        ).drop("_version")

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        version_dir = next(
            version_dir
            for version_dir in self._versions()
            if int(version_dir[:10]) == version
        )
        changed_partitions = {
            part: [version_dir]
            for part, version_dirs in self._live_in(version_dir).items()
            if version_dir in version_dirs
        }
        return (
            self._rows(changed_partitions)
            .where(col("_version") == version)
            .drop("_version")
        )

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return rows of ``df`` whose keys are not in the table. ``df`` is read twice, so materialize it first."""
        existing_df = self._rows(self._live(df))
        return df.join(
            existing_df,
            [df[key].eqNullSafe(existing_df[key]) for key in self.keys],
            "anti",
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert the rows of ``df``, replacing rows with matching keys. Already committed versions are skipped."""
        last_version = self.last_version()
        version = last_version + 1 if version is None else version
        if version <= last_version:
            return
        manifest = self._live()
        version_dir = f"{version:010d}-{uuid.uuid4().hex}"
        df, to_compact, staged_dfs = (
            df.withColumn("_version", lit(version).cast("bigint")),
            {},
            [],
        )
        if any(
            len(version_dirs) >= self.snapshot_every
            for version_dirs in manifest.values()
        ):
            staged_dfs.append(df := stage(df))
            to_compact = {
                part: version_dirs
                for part, version_dirs in self._live(df).items()
                if len(version_dirs) >= self.snapshot_every
            }
            df = self._newest(self._rows(to_compact).unionByName(df))

        path = f"{self.folder}/{version_dir}"
        df.select("*", self._part()).hint("rebalance", "part").write.partitionBy(
            "part"
        ).parquet(path)
        for part in (
            entry[5:]
            for entry in list_names(self.spark, path)
            if entry.startswith("part=")
        ):
            manifest[part] = (
                [version_dir]
                if part in to_compact
                else [*manifest.get(part, []), version_dir]
            )
        write_text(self.spark, f"{path}/{_MANIFEST_FILE}", json.dumps(manifest))
        write_text(self.spark, f"{path}/{FINISHED_MARKER}", "")
        release(*staged_dfs)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, Sequence[str]], DataFrame],
        version: int | None = None,
    ) -> None:
        """Merge ``df`` with matching existing rows using ``combine``, then upsert. ``df`` must have unique keys."""
        if self.last_version() < 0:
            self.upsert(df, version)
            return
        df = stage(df)
        self.upsert(
            combine(self.read(among=df.select(*self.keys)).unionByName(df), self.keys),
            version,
        )
        release(df)

    def _part(self) -> Column:
        """Hash the partition columns so any value, including null or an empty string, gives a valid folder name."""
        return md5(to_json(struct(*self.partition_by or [lit(0)]))).alias("part")

    def _versions(self) -> Iterator[str]:
        """Yield the folder names of committed versions, latest first."""
        for name in reversed(list_names(self.spark, self.folder)):
            if _VERSION_NAME.fullmatch(name) and exists(
                self.spark, f"{self.folder}/{name}/{FINISHED_MARKER}"
            ):
                yield name

    def _live(self, among: DataFrame | None = None) -> dict[str, list[str]]:
        """Return the current manifest (partition to version folders), optionally limited to partitions in ``among``."""
        manifest = next(map(self._live_in, self._versions()), {})
        if among is None or not manifest:
            return manifest
        requested_partitions = collect_bounded(
            among.select(self._part()).distinct(), MAX_PARTITIONS, "partitions"
        )
        return {
            part: manifest[part]
            for part in requested_partitions["part"].to_pylist()
            if part in manifest
        }

    def _live_in(self, version_dir: str) -> dict[str, list[str]]:
        return json.loads(
            read_text(self.spark, f"{self.folder}/{version_dir}/{_MANIFEST_FILE}")
        )

    def _rows(self, manifest: dict[str, list[str]]) -> DataFrame:
        schema = f"{self.schema}, _version bigint"
        paths = [
            f"{self.folder}/{version_dir}/part={part}"
            for part, version_dirs in manifest.items()
            for version_dir in version_dirs
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        dedup_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
        return (
            df.withColumn("_age", row_number().over(dedup_window))
            .where("_age = 1")
            .drop("_age")
        )
