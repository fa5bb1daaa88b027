"""Exact and near deduplication: hash collisions, skewed groups, transitive chains, and pairs at the threshold."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellweave.llm import exact_duplicates, near_duplicates
from cellweave.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from cellweave.llm.sketches import MinHashScheme, estimate_jaccard_similarity
from tests.compare import physical_plan, rows
from tests.llm import brute_force, made_up


def test_hash_collisions_do_not_merge_distinct_texts_across_salt_buckets(spark):
    texts = ["a hot text"] * 40 + [f"text {i % 25}" for i in range(80)]
    result_df = exact_duplicate_groups(
        made_up.documents(spark, texts), 4, lambda digest: F.ascii(digest) % 3
    )
    assert rows(result_df) == sorted(
        brute_force.exact_duplicate_report(list(enumerate(texts)))
    )


@pytest.mark.parametrize(
    "bitmap_words, fewest, most",
    [(exact_duplicates.BITMAP_WORDS, 43, 43), (1, 200, 800)],
)
def test_only_candidates_are_shuffled_and_bitmap_saturation_does_not_affect_results(
    shuffling_spark, monkeypatch, bitmap_words, fewest, most
):
    texts = (
        [f"text {i}" for i in range(1000)]
        + [f"text \t{i}" for i in range(20)]
        + [None, "", ""]
    )
    original_compare = exact_duplicates._compared
    candidate_counts = []

    def compare_spy(marked, lanes):
        candidate_counts.append(marked.count())
        return original_compare(marked, lanes)

    monkeypatch.setattr(exact_duplicates, "BITMAP_WORDS", bitmap_words)
    monkeypatch.setattr(exact_duplicates, "_compared", compare_spy)
    result_df = exact_duplicate_groups(made_up.documents(shuffling_spark, texts))
    assert rows(result_df) == sorted(
        brute_force.exact_duplicate_report(
            list(enumerate(text or "" for text in texts))
        )
    )
    assert fewest <= sum(candidate_counts) <= most


@pytest.mark.parametrize(
    "drop", [drop_exact_duplicates, near_duplicates.drop_near_duplicates]
)
def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark, drop):
    input_rows = [
        (7, "a b"),
        (7, "a  b"),
        (7, "a b"),
        (None, "a\tb"),
        (None, "c d"),
        (None, "c\nd"),
        (None, "c d"),
    ]
    deduplicated = rows(
        drop(spark.createDataFrame(made_up.table("documents", input_rows))),
        "doc_id",
        "text",
    )
    assert [(doc_id, text.split()) for doc_id, text in deduplicated] == [
        (None, ["c", "d"]),
        (7, ["a", "b"]),
    ]


def test_exact_deduplication_uses_no_python_udfs(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for result_df in (exact_duplicate_groups(docs), drop_exact_duplicates(docs)):
        assert not any(
            node in physical_plan(result_df) for node in ("Python", "Pandas", "Arrow")
        )


def _make_overlapping_signatures(n_shared, n_unique):
    """Return LSH bucket matches and sketch Hamming distances for 300 pairs of texts.

    The texts in each pair share ``n_shared`` words and have ``n_unique`` unique words each.
    """
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + n_shared + n_unique))
        for pair in range(300)
        for start in (0, n_unique)
    ]
    signatures = MinHashScheme(shingle_words=1).sign(pa.array(texts))
    buckets, sketches = (
        np.array(signatures.field(name).to_pylist()) for name in ("buckets", "sketch")
    )
    differing_bits = np.bitwise_count(
        (sketches[::2] ^ sketches[1::2]).view(np.uint64)
    ).sum(axis=1)
    return buckets[::2] == buckets[1::2], differing_bits


@pytest.mark.parametrize(
    "n_shared, n_own, error", [(190, 5, 0.02), (120, 20, 0.035), (6, 1, 0.035)]
)
def test_sketches_estimate_high_similarity_and_accept_pairs_at_threshold(
    n_shared, n_own, error
):
    similarity = n_shared / (n_shared + 2 * n_own)
    same_bucket, differing_bits = _make_overlapping_signatures(n_shared, n_own)
    assert (
        np.sqrt(
            np.mean((estimate_jaccard_similarity(differing_bits) - similarity) ** 2)
        )
        < error
    )
    assert same_bucket.mean() == pytest.approx(similarity**4, abs=0.02)
    assert (
        same_bucket.any(axis=1).all()
        and differing_bits.max() <= MinHashScheme().max_differing_bits
    )


def test_sketches_reject_dissimilar_pairs():
    assert (
        _make_overlapping_signatures(80, 60)[1].min()
        > MinHashScheme().max_differing_bits
    )


def test_near_deduplication_handles_large_groups_outliers_chains_and_borderline_pairs(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 1500)
    base = made_up.generate_prose(1, 120)
    chain = [made_up.generate_prose(2, 120)]
    words = [f"w{n}" for n in range(12)]
    for step in range(25):
        chain.append(made_up.edited(chain[-1], 3, step))
    at_threshold = [
        " ".join(words[:11]),
        " ".join(words[1:]),
        " ".join([*words[2:], "x", "y"]),
    ]
    group = [made_up.edited(base, 1 + i % 6, i) for i in range(200)]
    texts = list(
        np.random.default_rng(0).permutation(
            [*group, *chain, *at_threshold, *[group[5]] * 300]
        )
    )

    result_df = near_duplicates.near_duplicate_groups(
        made_up.documents(shuffling_spark, texts), tile_rows=8
    )
    expected = sorted(brute_force.near_duplicate_report(list(enumerate(texts))))
    assert rows(result_df) == expected
    assert {1, 2, 26} < set(Counter(row[2] for row in expected).values())


def test_templated_pages_are_pruned_before_tiling_without_losing_matches(
    spark, monkeypatch
):
    template = " ".join(f"t{i}" for i in range(84))
    member_counts = {}
    original_prune = near_duplicates._hopeful_members

    def prune_spy(members, lanes, placed, scheme, tile_rows):
        candidates = original_prune(members, lanes, placed, scheme, tile_rows)
        member_counts.update(
            before=members.where("n_rows > 16").count(),
            after=candidates.where("n_rows > 16").count(),
        )
        return candidates

    pages = [
        f"{template} " + " ".join(f"p{page}w{word}" for word in range(20))
        for page in range(400)
    ]
    texts = pages + [f"{page} postscript" for page in pages[::2]]
    monkeypatch.setattr(near_duplicates, "_hopeful_members", prune_spy)
    result_df = near_duplicates.near_duplicate_groups(
        made_up.documents(spark, texts), tile_rows=16
    )
    assert rows(result_df) == sorted(
        brute_force.near_duplicate_report(list(enumerate(texts)))
    )
    assert (
        member_counts["before"] > 10 * len(texts)
        and member_counts["after"] < member_counts["before"] / 100
    )
