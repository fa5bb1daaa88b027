"""MinHash near-deduplication: LSH bands generate candidates, odd sketches filter them, shingle sets verify them.

Identical texts are first deduplicated into one *node*. The pairs in a bucket are never materialized, since only the
connected components are needed:

1. Split each bucket into tiles and compare each member with its tile's *leader*: the member with the largest total
   bucket size, and so the most representative of a near-duplicate group. This is linear and connects most nodes.
2. In buckets that still span several components, compare each member (the *probe* side, ``guest`` in column names)
   with the members of larger components (the *build* side, ``host``), tile by tile. This covers every candidate pair
   that could merge two components and skips pairs within a component.

Pages from one template can fill buckets without being linked, as can the outliers of a large group. Counting the
shingles *private* to a node's component detects this without pairwise comparisons. Such nodes are pruned from large
buckets before tiling, so they are neither replicated to those tiles nor compared by text.

Pages that fill a template from a shared pool of passages have few private shingles. Their buckets stay *skewed*: the
probe side spans several tiles, so replication is quadratic in the bucket size, in every band. The members of all such
buckets are rebucketed once by their rarest shingles, if that reduces replication. Neither optimization loses links.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from cellweave.functions.arrays import flatten_list_array
from cellweave.functions.batches import (
    changes,
    numbers,
    slices,
    align_batches_to_groups,
)
from cellweave.llm.frames import (
    LANE_ROWS,
    ROW_KEY,
    hash_128,
    keep_canonical_rows,
    row_key_columns,
    seniority,
    sliced_udf,
    sanitize_text,
)
from cellweave.llm.rare_shingles import (
    explode_shingles,
    may_be_similar,
    build_rare_shingle_buckets,
)
from cellweave.llm.sketches import SIGNATURE_SCHEMA, SKETCH_BITS, MinHashScheme
from cellweave.operators.components import connected_components
from cellweave.operators.skew import SaltBuckets
from cellweave.runtime import (
    checkpoint,
    broadcast_if_small,
    release,
    stage,
    stage_with_metrics,
)

# Approximate size limits for a component part, which a task holds in memory while streaming the probe rows.
PART_SHINGLES, PART_NODES = 200_000, 128

# A node's buckets are considered hot if their average size exceeds this threshold.
CROWDED_BUCKET_THRESHOLD = 4

_SKEW_CONDITION = "guest_lanes > 1"
_PART_KEY = ["root", "part"]
_SUMMARY_COLUMNS = ["n_shingles", "n_private", "sketch"]
_TILE_KEY = ["bucket", "host_lane", "guest_lane"]


def near_duplicate_groups(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme(), tile_rows: int = LANE_ROWS
) -> DataFrame:
    """Group documents into connected components by shingle set similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component)
    and ``kept`` (whether the two ids are equal). Other columns are ignored. Links have no false positives, and
    ``scheme`` bounds the false negative probability. ``tile_rows`` limits how many rows a task compares at once.

    Null, empty or blank texts have no shingles and are never linked. Rows with a null id can be linked, but are
    kept only if the whole group has null ids. Rows that share an id are grouped by their own texts, and
    duplicate rows get identical results. Empty input produces empty output.
    """
    return _assign_duplicate_groups(docs, scheme, tile_rows).selectExpr(
        "seniority.doc_id",
        "n_shingles",
        "senior.doc_id AS component_id",
        "seniority.doc_id <=> senior.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all columns unchanged."""
    return keep_canonical_rows(docs, _assign_duplicate_groups(docs, scheme, LANE_ROWS))


def _assign_duplicate_groups(
    docs: DataFrame, scheme: MinHashScheme, tile_rows: int
) -> DataFrame:
    rows = docs.select(
        seniority(), *row_key_columns(), sanitize_text().cast("binary").alias("text")
    )
    rows = rows.withColumn("fingerprint", hash_128(sha2("text", 256)))
    nodes = _build_text_nodes(rows, scheme)
    bucket_salts, members = _find_shared_buckets(nodes, tile_rows)
    node_bucket_stats = members.groupBy("node").agg(
        F.sum("n_rows").alias("centrality"), F.max("n_rows").alias("fullest")
    )
    candidates = stage(
        nodes.drop("buckets", "fingerprint", "n_rows").join(node_bucket_stats, "node")
    )
    candidate_rows = rows.join(
        broadcast_if_small(
            candidates.select("senior.id_hash", "senior.text_hash", "node")
        ),
        ROW_KEY,
    )
    texts = stage(candidate_rows.select("node", "text").dropDuplicates(["node"]))

    singleton_parts = candidates.select(
        "node", col("node").alias("root"), lit(0).alias("part")
    )
    leader_candidates = stage(_find_leader_candidates(members, candidates, scheme))
    leader_links = _verify_candidate_links(
        leader_candidates, singleton_parts, texts, scheme
    )
    node_components = candidates.join(
        connected_components(leader_links), "node", "left"
    )
    node_components = node_components.withColumn("root", coalesce("root", "node"))
    hot_nodes = _find_hot_bucket_nodes(
        node_components, leader_candidates, scheme, tile_rows
    )
    node_parts = _assign_component_parts(
        node_components.join(
            _count_private_shingles(hot_nodes, texts, scheme), "node", "left"
        )
    )
    eligible_members = _hopeful_members(
        members, bucket_salts, node_parts, scheme, tile_rows
    )
    cross_component_candidates = _find_cross_component_candidates(
        eligible_members, bucket_salts, node_parts, texts, scheme, tile_rows
    )
    merged_components = connected_components(
        leader_links.union(
            _verify_candidate_links(
                cross_component_candidates, node_parts, texts, scheme
            )
        )
    )

    linked_nodes = stage(
        merged_components.join(candidates.select("node", "senior"), "node")
    )
    release(
        members,
        candidates,
        texts,
        leader_candidates,
        leader_links,
        hot_nodes,
        node_parts,
        cross_component_candidates,
    )
    with_canonical = _with_component_aggregates(
        linked_nodes, F.min("senior").alias("reached")
    )
    fingerprint_groups = nodes.join(
        with_canonical.select("node", "reached"), "node", "left"
    ).select(
        "fingerprint", "n_shingles", coalesce("reached", "senior").alias("reached")
    )
    fingerprint_salts = SaltBuckets.for_counts(nodes, ["fingerprint"], LANE_ROWS)
    row_groups = fingerprint_salts.join(
        rows.select("seniority", "fingerprint"), fingerprint_groups
    )
    return row_groups.selectExpr(
        "seniority", "n_shingles", "if(n_shingles > 0, reached, seniority) AS senior"
    )


def _build_text_nodes(rows: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Build one ``node`` per distinct text, with its signature, row count and canonical row (``senior``)."""
    with_signatures = rows.withColumn(
        "signature", sliced_udf(scheme.sign, SIGNATURE_SCHEMA)(col("text"))
    )
    deduplicated = with_signatures.groupBy("fingerprint").agg(
        F.min("seniority").alias("senior"),
        count("*").alias("n_rows"),
        first("signature").alias("signature"),
    )
    node_id = monotonically_increasing_id().alias("node")
    return stage(
        deduplicated.select(node_id, "fingerprint", "senior", "n_rows", "signature.*")
    )


def _find_shared_buckets(
    nodes: DataFrame, tile_rows: int
) -> tuple[SaltBuckets, DataFrame]:
    """Return the salts for large buckets and the members (``bucket, lane, node``) of buckets with ``n_rows`` > 1."""
    node_buckets = nodes.where("n_shingles > 0").select(
        "node", explode("buckets").alias("bucket")
    )
    shared_buckets = stage(
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
    bucket_salts = SaltBuckets.for_counts(shared_buckets, ["bucket"], tile_rows)
    return bucket_salts, stage(
        bucket_salts.deal(node_buckets).join(
            bucket_salts.copy(shared_buckets), ["bucket", "lane"]
        )
    )


def _find_leader_candidates(
    members: DataFrame, candidates: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Pair each node with the most similar and the most central of its tile leaders that pass the sketch filter."""
    tile_window = Window.partitionBy("bucket", "lane").orderBy(
        desc("centrality"), desc("node")
    )
    leader = (
        first(struct("centrality", "node", "sketch")).over(tile_window).alias("leader")
    )
    leader_pairs = (
        members.join(candidates, "node")
        .select("node", "sketch", leader)
        .where("node != leader.node")
    )
    hamming_distance = sum(
        expr(f"bit_count(sketch[{word}] ^ leader.sketch[{word}])")
        for word in range(SKETCH_BITS // 64)
    )
    distances = leader_pairs.select(
        "node",
        col("leader").dropFields("sketch").alias("leader"),
        hamming_distance.alias("bits"),
    )
    best_leader_ids = expr(
        "array_distinct(array(min((bits, leader)).leader.node, max(leader).node))"
    )
    leaders = (
        distances.where(col("bits") <= scheme.max_differing_bits)
        .groupBy("node")
        .agg(best_leader_ids.alias("chosen"))
    )
    return leaders.select("node", explode("chosen").alias("root"), lit(0).alias("part"))


def _find_hot_bucket_nodes(
    node_components: DataFrame,
    leader_candidates: DataFrame,
    scheme: MinHashScheme,
    tile_rows: int,
) -> DataFrame:
    """Return all nodes in multi-tile buckets, plus nodes in leader candidate pairs whose buckets are hot on average."""
    similar_nodes = leader_candidates.selectExpr(
        "explode(array(node, root)) AS node", "true AS similar"
    ).distinct()
    hot_condition = f"fullest > {tile_rows} OR (similar AND centrality > {CROWDED_BUCKET_THRESHOLD * scheme.n_bands})"
    return stage(
        node_components.join(similar_nodes, "node", "left")
        .where(hot_condition)
        .select("node", "root", "n_shingles")
    )


def _count_private_shingles(
    hot_nodes: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Compute ``n_private``, a lower bound on a node's shingles that occur in no hot node outside its component.

    The bound is the larger of the node's unique shingle count and its total minus the shingles that its component
    shares with others.
    """
    component_shingles = (
        texts.join(hot_nodes, "node")
        .select("node", "root", explode_shingles(scheme))
        .groupBy("shingle", "root")
    )
    component_shingles = stage(
        component_shingles.agg(expr("if(count(*) = 1, min(node), NULL) AS node"))
    )
    shingle_stats = component_shingles.groupBy("shingle").agg(
        F.min("root").alias("root"), F.min("node").alias("node"), count("*")
    )
    private_counts = stage(
        shingle_stats.where("`count(1)` = 1")
        .groupBy("root", "node")
        .agg(count("*").alias("n_own"))
    )
    count_deltas = component_shingles.selectExpr("root", "1L AS n").union(
        private_counts.selectExpr("root", "-n_own")
    )
    shared_counts = count_deltas.groupBy("root").agg(F.sum("n").alias("n_shared"))
    node_counts = SaltBuckets.for_rows(hot_nodes, ["root"], LANE_ROWS).join(
        hot_nodes, shared_counts
    )
    node_counts = node_counts.join(
        private_counts.where("node IS NOT NULL").drop("root"), "node", "left"
    )
    lower_bounds = stage(
        node_counts.selectExpr(
            "node", "greatest(n_own, n_shingles - n_shared, 0) AS n_private"
        )
    )
    release(component_shingles, private_counts)
    return lower_bounds


def _hopeful_members(
    members: DataFrame,
    lanes: SaltBuckets,
    placed: DataFrame,
    scheme: MinHashScheme,
    tile_rows: int,
) -> DataFrame:
    """Prune members of large buckets that have too many private shingles to match any other member."""
    large_bucket_members = members.where(col("n_rows") > tile_rows).join(
        placed.select("node", "n_shingles", "n_private"), "node"
    )
    min_private_counts = large_bucket_members.groupBy("bucket").agg(
        F.min("n_private").alias("fewest_private")
    )
    eligible_members = (
        large_bucket_members.join(lanes.copy(min_private_counts), ["bucket", "lane"])
        .where(may_be_similar(scheme))
        .select(*members.columns)
    )
    return members.where(col("n_rows") <= tile_rows).union(checkpoint(eligible_members))


def _assign_component_parts(node_components: DataFrame) -> DataFrame:
    """Return each candidate's summary columns with its current component size and assigned component ``part``."""
    node_components = stage(node_components.select("node", "root", *_SUMMARY_COLUMNS))
    n_parts = ceil(
        greatest(F.sum("n_shingles") / PART_SHINGLES, count("*") / PART_NODES)
    )
    with_sizes = _with_component_aggregates(
        node_components, count("*").alias("n_nodes"), n_parts.alias("n_parts")
    )
    part = pmod(xxhash64("node"), col("n_parts")).alias("part")
    return stage(with_sizes.select("node", "root", part, "n_nodes", *_SUMMARY_COLUMNS))


def _with_component_aggregates(
    node_components: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add per-component aggregates to each node, using a salted join since components can be arbitrarily large."""
    component_stats = node_components.groupBy("root").agg(*aggregates)
    return SaltBuckets.for_rows(node_components, ["root"], LANE_ROWS).join(
        node_components, component_stats
    )


def _find_cross_component_candidates(
    members: DataFrame,
    lanes: SaltBuckets,
    placed: DataFrame,
    texts: DataFrame,
    scheme: MinHashScheme,
    tile_rows: int,
) -> DataFrame:
    """Pair each node with parts of larger components where a member shares a bucket and passes the sketch filter."""
    band_members, replica_counts = _find_cross_component_members(
        members, lanes, placed, tile_rows
    )
    tiles = _replicate_to_tiles(band_members, lanes, placed)
    staged_dfs = [band_members]
    if replica_counts["congested"]:
        skewed_nodes = placed.join(
            band_members.where(_SKEW_CONDITION), "node", "left_semi"
        ).join(texts, "node")
        rare_salts, rare_members = build_rare_shingle_buckets(
            skewed_nodes, scheme, tile_rows
        )
        rebucketed, rebucketed_replica_counts = _find_cross_component_members(
            rare_members, rare_salts, placed, tile_rows
        )
        staged_dfs += [rare_members, rebucketed]
        if (rebucketed_replica_counts["total"] or 0) < replica_counts["congested"]:
            non_skewed_tiles = _replicate_to_tiles(
                band_members.where(f"NOT {_SKEW_CONDITION}"), lanes, placed
            )
            tiles = non_skewed_tiles.union(
                _replicate_to_tiles(rebucketed, rare_salts, placed)
            )
    tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "n_nodes", "root"
    )
    candidate_links = stage(
        tiles.mapInArrow(
            partial(_compare_sketches, scheme), "node long, root long, part long"
        ).distinct()
    )
    release(*staged_dfs)
    return candidate_links


def _find_cross_component_members(
    members: DataFrame, lanes: SaltBuckets, placed: DataFrame, tile_rows: int
) -> tuple[DataFrame, dict]:
    """Return the members of buckets spanning several components, and the build-side replica counts for tiling them.

    Counts are reported for all buckets (``total``) and for skewed buckets (``congested``).
    """
    per_component = (
        members.join(placed, "node")
        .groupBy("bucket", "n_nodes", "root")
        .agg(count("*").alias("n_rows"))
    )
    per_bucket = per_component.groupBy("bucket").agg(
        F.sum("n_rows").alias("n_members"),
        F.max(struct("n_nodes", "root", "n_rows")).alias("largest"),
    )
    cross_component_buckets = per_bucket.where("n_members > largest.n_rows").select(
        "bucket",
        col("largest.root").alias("largest_root"),
        ceil(expr("n_members - largest.n_rows") / tile_rows).alias("guest_lanes"),
    )
    cross_component_members = (
        members.select("bucket", "lane", "node")
        .join(lanes.copy(cross_component_buckets), ["bucket", "lane"])
        .drop("lane")
    )
    return stage_with_metrics(
        cross_component_members,
        total="sum(guest_lanes)",
        congested=f"sum(if({_SKEW_CONDITION}, guest_lanes, 0))",
    )


def _replicate_to_tiles(
    members: DataFrame, lanes: SaltBuckets, placed: DataFrame
) -> DataFrame:
    """Replicate member summaries so each probe row shares a tile with every build row in its bucket."""

    def select_tile_columns(
        df: DataFrame, probe_salt_expr: str, is_probe: bool
    ) -> DataFrame:
        tile_key_exprs = [
            "bucket",
            "lane AS host_lane",
            f"{probe_salt_expr} AS guest_lane",
        ]
        return df.selectExpr(
            *tile_key_exprs,
            f"{is_probe} AS is_guest",
            "node",
            "n_nodes",
            *_PART_KEY,
            *_SUMMARY_COLUMNS,
        )

    summaries = members.join(placed, "node")
    build_side = select_tile_columns(
        lanes.deal(summaries, by=_PART_KEY),
        "explode(sequence(0, guest_lanes - 1))",
        False,
    )
    probe_side = select_tile_columns(
        lanes.copy(summaries.where("root != largest_root")),
        "pmod(xxhash64(node), guest_lanes)",
        True,
    )
    return build_side.union(probe_side)


def _compare_sketches(
    scheme: MinHashScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, _TILE_KEY):
        node, root, part, is_probe, n_shingles = numbers(
            batch, "node", *_PART_KEY, "is_guest", "n_shingles"
        )
        # NaN where private shingles weren't counted; the overlap of such pairs is bounded only by set size.
        n_shareable = n_shingles - batch["n_private"].to_numpy(zero_copy_only=False)
        sketches = (
            flatten_list_array(batch["sketch"])[1]
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        is_tile_start = changes(*numbers(batch, *_TILE_KEY))
        tile_ids = np.cumsum(is_tile_start)
        component_ids = np.cumsum(is_tile_start | changes(root))
        probe_indices = np.flatnonzero(is_probe)
        build_indices = np.flatnonzero(~is_probe)
        # Components are sorted by size, so compare each probe row with the build rows of later components in its tile.
        starts = np.searchsorted(
            component_ids[build_indices], component_ids[probe_indices], "right"
        )
        ends = np.searchsorted(
            tile_ids[build_indices], tile_ids[probe_indices], "right"
        )
        candidate_links = set()
        for probe, start, end in zip(probe_indices, starts, ends):
            candidates = build_indices[start:end]
            max_overlap = np.fmin(
                np.minimum(n_shingles[candidates], n_shingles[probe]),
                np.minimum(n_shareable[candidates], n_shareable[probe]),
            )
            candidates = candidates[
                scheme.reaches_threshold(
                    max_overlap,
                    n_shingles[candidates] + n_shingles[probe] - max_overlap,
                )
            ]
            matches = candidates[
                np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(axis=1)
                <= scheme.max_differing_bits
            ]
            candidate_links.update(
                (node[probe], *part_key)
                for part_key in set(zip(root[matches].tolist(), part[matches].tolist()))
            )
        if candidate_links:
            yield pa.record_batch(
                list(np.array(list(candidate_links), np.int64).T), ["node", *_PART_KEY]
            )


def _verify_candidate_links(
    candidate_links: DataFrame,
    node_parts: DataFrame,
    texts: DataFrame,
    scheme: MinHashScheme,
) -> DataFrame:
    """Return a ``src, dst`` link for each candidate (``node, root, part``) confirmed by the full shingle sets."""
    part_salts = SaltBuckets.for_rows(candidate_links, _PART_KEY, PART_NODES)
    build_nodes = node_parts.join(
        candidate_links.select(*_PART_KEY).distinct(), _PART_KEY
    ).select("node", *_PART_KEY)
    comparison_rows = part_salts.copy(build_nodes).withColumn("is_guest", lit(False))
    comparison_rows = comparison_rows.unionByName(
        part_salts.deal(candidate_links).withColumn("is_guest", lit(True))
    )
    sorted_rows = (
        comparison_rows.join(texts, "node")
        .repartition(*_PART_KEY, "lane")
        .sortWithinPartitions(*_PART_KEY, "lane", "is_guest")
    )
    return stage(
        sorted_rows.mapInArrow(
            partial(_compare_shingle_sets, scheme), "src long, dst long"
        )
    )


def _compare_shingle_sets(
    scheme: MinHashScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_key = None
    build_shingles_by_node = {}
    all_build_shingles = set()
    for batch in slices(batches):
        links = []
        for row in batch.to_pylist():
            if (group_key := (row["root"], row["part"], row["lane"])) != current_key:
                current_key = group_key
                build_shingles_by_node = {}
                all_build_shingles = set()
            shingles = scheme.shingles(row["text"])
            if not row["is_guest"]:
                build_shingles_by_node[row["node"]] = shingles
                all_build_shingles |= shingles
            elif scheme.reaches_threshold(
                len(shingles & all_build_shingles), len(shingles)
            ):
                # The build nodes are already connected, so one link to them is enough.
                for build_node, build_shingles in build_shingles_by_node.items():
                    n_shared = len(shingles & build_shingles)
                    if scheme.reaches_threshold(
                        n_shared, len(shingles) + len(build_shingles) - n_shared
                    ):
                        links.append({"src": row["node"], "dst": build_node})
                        break
        if links:
            yield pa.RecordBatch.from_pylist(links)
