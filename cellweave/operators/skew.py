"""Hot key salting for skewed shuffle joins."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)

from cellweave.runtime import checkpoint

SALT_BUCKET_ROWS_KEY = "spark.cellweave.laneRows"
DEFAULT_SALT_BUCKET_ROWS = 500_000

# Salt only the most frequent keys to bound the broadcast size. Any other key has under 1/50,000 of the rows.
MAX_HOT_KEYS = 50_000


@dataclass(frozen=True)
class SaltBuckets:
    """Salt bucket counts per hot key. Adding the salt column ``lane`` to the join keys neither drops nor duplicates rows."""

    keys: list[str]
    hot: DataFrame

    @classmethod
    def for_rows(
        cls, rows: DataFrame, keys: Sequence[str], rows_per_bucket: int
    ) -> Self:
        """Count ``rows`` by key and allocate one salt bucket per ``rows_per_bucket`` rows."""
        return cls.for_counts(
            rows.groupBy(*keys).agg(count("*").alias("n_rows")), keys, rows_per_bucket
        )

    @classmethod
    def for_counts(
        cls, key_counts: DataFrame, keys: Sequence[str], rows_per_bucket: int
    ) -> Self:
        """Allocate salt buckets from precomputed per-key row counts in ``n_rows``."""
        hot_keys = key_counts.select(
            *keys, ceil(col("n_rows") / rows_per_bucket).alias("lanes")
        ).where("lanes > 1")
        return cls(
            list(keys),
            broadcast(
                checkpoint(hot_keys.orderBy(desc("lanes"), *keys).limit(MAX_HOT_KEYS))
            ),
        )

    def deal(self, rows: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
        """Assign each row of the large side to a salt bucket by hashing the ``by`` columns.

        By default, hash all columns and the partition id, so duplicate rows also spread across buckets.
        """
        row_hash = (
            xxhash64(*by) if by else xxhash64(spark_partition_id(), *rows.columns)
        )
        salt = pmod(row_hash, expr("coalesce(lanes, 1)"))
        return rows.join(self.hot, self.keys, "left").select(
            *rows.columns, salt.alias("lane")
        )

    def copy(self, side: DataFrame) -> DataFrame:
        """Replicate each row of the small side across all salt buckets for its key."""
        salt = expr("explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane")
        return side.join(self.hot, self.keys, "left").select(*side.columns, salt)

    def join(self, rows: DataFrame, side: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to ``side``, which should have few rows per key. Supports inner, left, semi and anti joins."""
        return (
            self.deal(rows)
            .join(self.copy(side), [*self.keys, "lane"], how)
            .drop("lane")
        )


def salted_join(
    rows: DataFrame, side: DataFrame, key: str, max_rows: int, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in ``rows``, whose row count is at most ``max_rows``.

    If ``max_rows`` exceeds the salt bucket size, ``rows`` is scanned a second time to detect hot keys.
    """
    return repeated_join(rows, key, max_rows, how)(side)


def repeated_join(
    rows: DataFrame, key: str, max_rows: int, how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable :func:`salted_join` against ``rows``, detecting hot keys only once."""
    rows_per_bucket = int(
        rows.sparkSession.conf.get(SALT_BUCKET_ROWS_KEY, str(DEFAULT_SALT_BUCKET_ROWS))
    )
    if max_rows <= rows_per_bucket:
        return partial(rows.join, on=key, how=how)
    return partial(
        SaltBuckets.for_rows(rows, [key], rows_per_bucket).join, rows, how=how
    )
