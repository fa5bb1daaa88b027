"""Prefix filtering: bucket candidate texts by their rarest shingles without missing a similar pair (Xiao et al., 2008).

Order all shingles globally, rarest first. Every shingle before the first one that two texts share belongs to only one
of them, so similar texts must share a shingle within a short prefix. A text therefore only needs to be compared with
texts that share one of its prefix shingles. Boilerplate shingles sort last, so they generate no candidate pairs among
pages that have enough other text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, explode, expr, xxhash64

from cellweave.llm.frames import LANE_ROWS, sliced_udf
from cellweave.llm.sketches import MinHashScheme
from cellweave.operators.skew import SaltBuckets
from cellweave.runtime import release, stage


def explode_shingles(scheme: MinHashScheme) -> Column:
    """Explode the binary column ``text`` into one row per distinct shingle, with its hash as ``shingle``."""

    def hash_shingles(batch: pa.Array) -> list[np.ndarray]:
        return [
            scheme.shingle_hashes(text).view(np.int64) for text in batch.to_pylist()
        ]

    return explode(sliced_udf(hash_shingles, "array<long>")(col("text"))).alias(
        "shingle"
    )


def may_be_similar(scheme: MinHashScheme) -> Column:
    """Check whether the upper bound on two texts' Jaccard similarity reaches the threshold.

    One text has ``n_private`` unshared shingles out of ``n_shingles``; the other has ``fewest_private`` unshared.
    """
    return scheme.reaches_threshold(
        expr("n_shingles - n_private"), expr("n_shingles + fewest_private")
    )


def build_rare_shingle_buckets(
    candidates: DataFrame, scheme: MinHashScheme, rows_per_salt: int
) -> tuple[SaltBuckets, DataFrame]:
    """Build buckets such that any two similar texts with different ``root`` values share a bucket.

    ``candidates`` has one row ``node, root, n_shingles, text`` per text. Returns the salting for buckets with more
    than ``rows_per_salt`` members, and a staged table ``bucket, node, lane``. Shingles that occur in the same set of
    texts, such as those of one passage, form one bucket. Hash collisions only merge buckets. Empty input gives no
    buckets.
    """
    postings = stage(
        candidates.select("node", "root", "n_shingles", explode_shingles(scheme))
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n_rows"),
        bit_xor(xxhash64("node")).alias("bucket"),
        expr("min(root) != max(root) AS joins_roots"),
    )
    shared_shingles = stage(shingle_stats.where("joins_roots").drop("joins_roots"))
    shared_postings = SaltBuckets.for_counts(
        shared_shingles, ["shingle"], LANE_ROWS
    ).join(postings, shared_shingles)
    node_buckets = shared_postings.groupBy(
        "node", "n_shingles", "n_rows", "bucket"
    ).agg(count("*").alias("length"))

    # Accumulate from the most frequent shingle, so that shingles unique to one root implicitly start the prefix.
    frequency_window = Window.partitionBy("node").orderBy(desc("n_rows"), "bucket")
    positions = node_buckets.withColumn(
        "n_private", col("n_shingles") - F.sum("length").over(frequency_window)
    )
    prefixes = stage(
        positions.where(
            scheme.reaches_threshold(expr("n_shingles - n_private"), col("n_shingles"))
        )
    )
    bucket_stats = stage(
        prefixes.groupBy("bucket").agg(
            count("*").alias("n_rows"), F.min("n_private").alias("fewest_private")
        )
    )
    salt_buckets = SaltBuckets.for_counts(bucket_stats, ["bucket"], rows_per_salt)
    salted = salt_buckets.deal(prefixes.drop("n_rows")).join(
        salt_buckets.copy(bucket_stats.where("n_rows > 1")), ["bucket", "lane"]
    )
    members = stage(
        salted.where(may_be_similar(scheme)).select("bucket", "node", "lane")
    )
    release(postings, shared_shingles, prefixes, bucket_stats)
    return salt_buckets, members
