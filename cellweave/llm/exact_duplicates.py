"""Exact deduplication using only DataFrame operations.

The first scan stages a digest of each normalised text. A row with a unique 128-bit hash forms a singleton group, so
its text needs no shuffle. The remaining rows are shuffled by hash and compared byte by byte, so that a hash
collision can't merge different texts. Hot hashes are salted into buckets (the ``lane`` column): rows are compared
within each bucket, then one representative of each distinct text (the ``witness`` column) is compared across buckets.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    rank,
    regexp_replace,
    row_number,
    sha2,
    when,
)

from cellweave.llm.frames import (
    LANE_ROWS,
    hash_128,
    keep_canonical_rows,
    seniority,
    sanitize_text,
)
from cellweave.operators.skew import SaltBuckets
from cellweave.runtime import release, stage

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Number of 64-bit words in the bitmap of duplicate candidates, which caps its broadcast at 32 MB. A false positive
# only shuffles a text unnecessarily. The rate is 1 in 14 at ten million duplicated texts, and about 100% at a billion.
BITMAP_WORDS = 1 << 21


def exact_duplicate_groups(
    docs: DataFrame,
    rows_per_bucket: int = LANE_ROWS,
    hash_fn: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``,
    ``kept`` (whether the two ids are equal) and ``text_sha256`` of the normalised text. Other columns are ignored.

    Null and empty texts form one group. A null id counts towards the size, and is kept only if all ids in the group
    are null. Duplicate rows are each counted and get the same result. Empty input returns an empty DataFrame.
    ``hash_fn`` derives the grouping hash from the digest; like ``rows_per_bucket``, it doesn't affect the result.
    """
    return _assign_duplicate_groups(docs, rows_per_bucket, hash_fn).selectExpr(
        "seniority.doc_id",
        "senior.doc_id AS keep_id",
        "group_size",
        "seniority.doc_id <=> senior.doc_id AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row of each group of :func:`exact_duplicate_groups`, unchanged and with all columns."""
    return keep_canonical_rows(
        docs, _assign_duplicate_groups(docs, LANE_ROWS, hash_128)
    )


def _assign_duplicate_groups(
    docs: DataFrame, rows_per_bucket: int, hash_fn: Callable[[Column], Column]
) -> DataFrame:
    def normalize_and_hash(rows: DataFrame) -> DataFrame:
        content = regexp_replace(
            sanitize_text(), _IRREGULAR_WHITESPACE_PATTERN, " "
        ).cast("binary")
        sha256_df = rows.select("seniority", content.alias("content")).withColumn(
            "text_sha256", sha2("content", 256)
        )
        return sha256_df.withColumn("hash", hash_fn(col("text_sha256")))

    rows = docs.select(seniority(), "text")
    digests_df = stage(normalize_and_hash(rows).drop("content"))
    duplicate_counts_df = stage(
        digests_df.groupBy("hash").agg(count("*").alias("n_rows")).where("n_rows > 1")
    )
    salt_buckets = SaltBuckets.for_counts(
        duplicate_counts_df, ["hash"], rows_per_bucket
    )
    raw_hashes_df = digests_df.select("hash", "seniority.text_hash")
    bitmap_df = _build_bitmap(
        salt_buckets.join(raw_hashes_df, duplicate_counts_df, "semi")
    )
    groups_df = _compared(
        normalize_and_hash(_mark_bitmap_matches(rows, bitmap_df).where("marked")),
        salt_buckets,
    )
    release(duplicate_counts_df)
    unique_df = _mark_bitmap_matches(digests_df, bitmap_df).where("NOT marked")
    return groups_df.unionByName(
        unique_df.selectExpr(
            "seniority", "seniority AS senior", "1L AS group_size", "text_sha256"
        )
    )


def _bitmap_position(text_hash: str) -> dict[str, Column]:
    return {
        "word": expr(f"pmod(shiftright({text_hash}, 6), {BITMAP_WORDS})"),
        "bit": expr(f"shiftleft(1L, int({text_hash} & 63))"),
    }


def _build_bitmap(rows: DataFrame) -> DataFrame:
    """Build a sparse bitmap of the ``text_hash`` values, with one row of ``bits`` per non-empty ``word``."""
    return stage(
        rows.withColumns(_bitmap_position("text_hash"))
        .groupBy("word")
        .agg(bit_or("bit").alias("bits"))
    )


def _mark_bitmap_matches(rows: DataFrame, bitmap_df: DataFrame) -> DataFrame:
    """Add a ``marked`` flag for rows in the bitmap. The lookup uses the raw text hash to avoid normalising again."""
    joined_df = rows.withColumns(_bitmap_position("seniority.text_hash")).join(
        broadcast(bitmap_df), "word", "left"
    )
    return joined_df.select(
        *rows.columns, expr("coalesce(bits, 0L) & bit != 0 AS marked")
    )


def _compared(rows: DataFrame, lanes: SaltBuckets) -> DataFrame:
    """Group rows that share a hash by their exact content, first within and then across salt buckets."""
    content_window = Window.partitionBy("hash", "lane").orderBy("content")
    same_content_window = content_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    is_representative = col("lanes").isNotNull() & (
        row_number().over(content_window) == rank().over(content_window)
    )
    salted_df = lanes.deal(rows).join(lanes.hot, "hash", "left")
    ranked_df = stage(
        salted_df.select(
            *("seniority", "text_sha256", "hash", "lane"),
            rank().over(content_window).alias("variant"),
            F.min("seniority").over(same_content_window).alias("lane_senior"),
            count("*").over(same_content_window).alias("lane_size"),
            when(is_representative, col("content")).alias("witness"),
        )
    )

    representatives_df = ranked_df.where("witness IS NOT NULL")
    group_totals_df = representatives_df.groupBy("hash", "witness").agg(
        F.min("lane_senior").alias("senior"), F.sum("lane_size").alias("group_size")
    )
    join_keys = ["hash", "lane", "variant"]
    cross_bucket_df = representatives_df.join(
        lanes.copy(group_totals_df), ["hash", "lane", "witness"]
    )
    return ranked_df.join(
        cross_bucket_df.select(*join_keys, "senior", "group_size"), join_keys, "left"
    ).select(
        "seniority",
        coalesce("senior", "lane_senior").alias("senior"),
        coalesce("group_size", "lane_size").alias("group_size"),
        "text_sha256",
    )
