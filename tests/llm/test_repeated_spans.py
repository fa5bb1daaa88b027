"""Compare suffix array construction, run merging and repeated span removal with brute-force results."""

import os
import random

import numpy as np
import pytest

from cellweave.llm.repeated_spans import remove_repeated_spans
from cellweave.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from tests.compare import physical_plan, rows
from tests.llm import brute_force, made_up


@pytest.mark.parametrize("seed", range(30))
def test_suffix_array_is_sorted_and_lcp_array_is_exact(seed):
    rng = random.Random(seed)
    parts = [
        bytes(rng.choices([0, 1, 255][: 1 + seed % 3], k=rng.randint(1, 40)))
        for _ in range(4)
    ]
    text = b"".join(rng.choices(parts, k=rng.randint(1, 30)))
    depth = rng.choice([1, 5, 10, 17, 40, 200])
    array = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(array, depth)
    prefixes = [(text + bytes(depth))[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert list(build_lcp_array(array, suffix_array, depth)) == [0, *expected_lcp]


@pytest.mark.parametrize("seed", range(10))
def test_merge_runs_flags_duplicate_strings_within_each_group(seed):
    rng = np.random.default_rng(seed)
    entries = sorted(
        {
            (group, run, tuple(rng.choice([0, 32, 200], 3)))
            for group in range(6)
            for run in range(rng.integers(1, 8))
            for _ in range(rng.integers(1, 9))
        }
    )
    group, run, strings = (np.array(column) for column in zip(*entries))
    merged, is_duplicate = merge_runs(strings.astype(np.uint8), group, run)
    keys = [(entry[0], entry[2]) for entry in entries]
    assert list(is_duplicate) == [keys.count(key) > 1 for key in keys]
    assert sorted((keys[row] for row in merged), key=lambda key: key[0]) == sorted(
        set(keys)
    )


def test_spans_are_detected_on_original_text_and_never_cross_documents(spark):
    texts = [
        "abcdXabcd",
        "zzzzz",
        "qr",
        "st",
        "qrst",
        "12abcd34",
        "1234",
        "éaab",
        "©aab",
    ]
    result_df = remove_repeated_spans(made_up.documents(spark, texts), min_bytes=4)
    assert [
        row[1:] for row in rows(result_df, "doc_id", "kept_text", "removed_spans")
    ] == [
        ("X", [(0, 4), (5, 9)]),
        ("", [(0, 5)]),
        ("qr", []),
        ("st", []),
        ("qrst", []),
        ("1234", [(2, 6)]),
        ("1234", []),
        ("\N{REPLACEMENT CHARACTER}", [(1, 5)]),
        ("\N{REPLACEMENT CHARACTER}", [(1, 5)]),
    ]


@pytest.mark.parametrize("shard_bytes", [1, 5000])
def test_removes_frequent_passage_with_tiny_shards_and_buckets(
    shuffling_spark, shard_bytes
):
    passage = made_up.generate_prose(0, 5)
    texts = [
        f"{made_up.generate_prose(n, 6)} {passage[: 12 + n % 20]} {made_up.generate_prose(-n % 40, 6)}"
        for n in range(80)
    ]
    texts += [texts[3]] * 40
    result_df = remove_repeated_spans(
        made_up.documents(shuffling_spark, texts), 24, shard_bytes, lane_windows=64
    )
    encoded = [text.encode() for text in texts]
    expected = [
        bytes(byte for byte, is_repeated in zip(text, mask) if not is_repeated)
        for text, mask in zip(encoded, brute_force.repeated_byte_masks(encoded, 24))
    ]
    assert rows(result_df, "doc_id", "kept_bytes") == list(enumerate(expected))


def test_texts_are_shuffled_only_once(shuffling_spark, small):
    result_df = remove_repeated_spans(
        shuffling_spark.read.parquet(f"{small}/documents.parquet")
    )
    result_df.collect()
    assert "ReusedExchange" in physical_plan(result_df)
