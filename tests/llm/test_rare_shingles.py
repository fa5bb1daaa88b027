"""Splitting oversized buckets by rare shingles preserves all similar pairs and keeps row replication linear."""

from itertools import combinations

import numpy as np
import pytest

from cellweave.llm import near_duplicates
from cellweave.llm.rare_shingles import build_rare_shingle_buckets
from cellweave.llm.sketches import MinHashScheme
from tests.compare import rows
from tests.llm import brute_force, made_up

CANDIDATE_SCHEMA = "node long, root long, n_shingles long, text binary"


def make_templated_pages(n_pages):
    """Generate pages with a shared template between two passages sampled from a pool of ``n_pages // 4``."""
    rng = np.random.default_rng(n_pages)
    template = " ".join(f"t{word}" for word in range(84))
    passages = [
        " ".join(f"p{passage}w{word}" for word in range(16))
        for passage in range(n_pages // 4)
    ]
    return [
        f"{passages[first]} {template} {passages[last]}"
        for first, last in rng.integers(len(passages), size=(n_pages, 2))
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_similar_texts_in_different_components_share_a_bucket(
    shuffling_spark, threshold
):
    scheme = MinHashScheme(threshold, shingle_words=1)
    rng = np.random.default_rng(0)
    texts = [
        b" ".join(b"w%d" % word for word in rng.zipf(1.4, size) % 20)
        for size in rng.integers(1, 25, 300)
    ]
    shingles = [scheme.shingles(text) for text in texts]
    candidates = [
        (node, node // 3, len(shingles[node]), text) for node, text in enumerate(texts)
    ]
    _, members = build_rare_shingle_buckets(
        shuffling_spark.createDataFrame(candidates, CANDIDATE_SCHEMA), scheme, 8
    )
    buckets = [set() for _ in texts]
    for bucket, node in rows(members, "bucket", "node"):
        buckets[node].add(bucket)
    pairs = [(a, b) for a, b in combinations(range(len(texts)), 2) if a // 3 != b // 3]
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b])
    }
    assert len(similar_pairs) > 50 and similar_pairs <= {
        (a, b) for a, b in pairs if buckets[a] & buckets[b]
    }


def test_empty_input_yields_no_buckets(spark):
    assert build_rare_shingle_buckets(
        spark.createDataFrame([], CANDIDATE_SCHEMA), MinHashScheme(), 8
    )[1].isEmpty()


def test_templated_pages_replicate_linearly_without_losing_matches(spark, monkeypatch):
    original_compare = near_duplicates._compare_sketches
    row_counts = []
    for n_pages in (400, 800):
        row_counter = spark.sparkContext.accumulator(0)

        def compare_spy(scheme, batches, row_counter=row_counter):
            batches = list(batches)
            row_counter.add(sum(batch.num_rows for batch in batches))
            return original_compare(scheme, iter(batches))

        monkeypatch.setattr(near_duplicates, "_compare_sketches", compare_spy)
        texts = make_templated_pages(n_pages)
        result_df = near_duplicates.near_duplicate_groups(
            made_up.documents(spark, texts), tile_rows=16
        )
        expected = sorted(brute_force.near_duplicate_report(list(enumerate(texts))))
        assert rows(result_df) == expected and len({row[2] for row in expected}) < len(
            set(texts)
        )
        row_counts.append(row_counter.value)
    assert 0 < row_counts[1] <= 2.5 * row_counts[0]
