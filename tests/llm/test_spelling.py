"""Test spelling variant grouping against brute-force edit enumeration. All words and misspellings are synthetic."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cellweave.llm.part_enum import PartEnum, fold_to_parity_bits
from cellweave.llm.spelling import group_spelling_variants, word_occurrences
from cellweave.operators.skew import SALT_BUCKET_ROWS_KEY
from tests.compare import rows
from tests.llm import brute_force, made_up


def _collect_variant_groups(spark, words, **settings):
    table = pa.table(
        {
            "word": pa.array(words, pa.string()),
            "n": [0] * len(words),
            "letters": ["x"] * len(words),
        }
    )
    return Counter(
        rows(group_spelling_variants(spark.createDataFrame(table), **settings))
    )


def _flatten_multisets(multisets):
    return np.array(
        [ord(letter) for letters in multisets for letter in letters]
    ), np.array(list(map(len, multisets)))


@pytest.mark.parametrize("n_parts", [3, 4, 7, 8])
def test_multisets_one_edit_apart_always_share_a_signature(n_parts):
    multisets = [
        letters
        for size in (3, 4)
        for letters in itertools.combinations_with_replacement("abcdé🙂", size)
    ]
    signatures, shorter_signatures = PartEnum(n_parts).signatures(
        *_flatten_multisets(multisets)
    )
    bits = fold_to_parity_bits(*_flatten_multisets(multisets)).view(np.uint64)
    for (i, left), (j, right) in itertools.permutations(
        enumerate(map(Counter, multisets)), 2
    ):
        if (left - right).total() == 1 and (right - left).total() <= 1:
            probe_signatures = (
                signatures if left.total() == right.total() else shorter_signatures
            )
            assert set(probe_signatures[i]) & set(signatures[j])
            assert np.bitwise_count(bits[i] ^ bits[j]) <= 2


def test_more_parts_reduce_signature_collisions():
    rng = random.Random(0)
    multisets = list(
        {tuple(sorted(rng.choices("abcdefghijklmnopqrst", k=9))) for _ in range(5000)}
    )
    mean_collisions = []
    for n_parts in (4, 8):
        sizes = np.unique(
            PartEnum(n_parts).signatures(*_flatten_multisets(multisets))[0],
            return_counts=True,
        )[1]
        mean_collisions.append(np.sum(sizes * (sizes - 1)) / len(multisets))
    assert (
        mean_collisions[1] < mean_collisions[0] / 3
        and mean_collisions[1] < len(multisets) / 500
    )


@pytest.mark.parametrize("n_parts", [3, 8])
def test_dense_vocabulary_with_anagrams_and_ties_matches_brute_force(
    shuffling_spark, n_parts
):
    session = shuffling_spark.newSession()
    rng = random.Random(n_parts)
    session.conf.set(SALT_BUCKET_ROWS_KEY, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    anagrams = ["".join(letters) for letters in itertools.permutations("aabcé🙂")]
    random_words = [
        "".join(rng.choices("abcé🙂", k=rng.randint(1, 7))) for _ in range(1500)
    ]
    words = [
        word
        for word in anagrams + random_words
        for _ in range(rng.choice([1, 1, 2, 2, 4, 9, 20]))
    ] + [None, ""] * 9
    thresholds = {"min_length": 1, "min_count": 2, "min_ratio": 2}
    expected = brute_force.spelling_variants(words, **thresholds)
    assert _collect_variant_groups(
        session, words, scheme=PartEnum(n_parts), **thresholds
    ) == Counter(expected)
    assert any(root not in (word, form) for word, form, root, *_ in expected)


def test_variant_chains_resolve_to_root_and_thresholds_are_inclusive(spark):
    counts = {
        "abcdef": 5,
        "abcdeg": 25,
        "abcdegh": 125,
        "bcdegh": 625,
        "bcdexh": 3125,
        "abcdfe": 999,
        "abcde": 999,
    }
    counts |= {
        "abcdez": 4,
        "uvwxyz": 5,
        "uvwxya": 24,
        "mnopqr": 5,
        "mnopqé": 25,
        "mnopqz": 25,
    }
    actual = {
        row[0]: row[1:]
        for row in _collect_variant_groups(spark, list(Counter(counts).elements()))
    }
    assert actual.keys() == counts.keys() - {"abcde", "abcdez"}
    assert actual["abcdef"] == ("abcdeg", "bcdexh", 5, 1, 25)
    assert actual["abcdfe"] == (None, "abcdfe", 999, 0, None)
    assert actual["uvwxyz"] == (None, "uvwxyz", 5, 1, None)
    assert actual["mnopqr"] == ("mnopqz", "mnopqz", 5, 2, 25)


def test_handles_very_long_words_and_hash_collisions(spark):
    long_word = "".join(random.Random(0).choices("abc", k=300_000))
    # A Thue-Morse word and its complement have the same polynomial hash modulo 2**64.
    colliding = [
        "".join(letters[i.bit_count() % 2] for i in range(2048))
        for letters in ("ab", "ba")
    ]
    words = [long_word] * 5 + [
        long_word[:1000] + long_word[1001:],
        long_word[:-7] + "z" + long_word[-6:],
        *colliding,
        colliding[0] + "c",
    ]
    actual = {
        row[0]: row[1:] for row in _collect_variant_groups(spark, words, min_count=1)
    }
    assert [actual[word][3] for word in words[4:]] == [2, 1, 1, 1, 0, 1]
    assert {actual[word][1] for word in words[:7]} == {long_word}


def test_words_are_maximal_letter_runs_with_only_ascii_lowercased(spark):
    docs = made_up.documents(
        spark, ["ÉCOLES, l'École×2 \N{KELVIN SIGN}elvin ab", None, "", "aĀb"]
    )
    assert rows(word_occurrences(docs, 3)) == [
        (0, "elvin"),
        (0, "Écoles"),
        (0, "École×"),
    ]
    assert rows(word_occurrences(docs).where("doc_id = 3"), "word") == [("a",), ("b",)]


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="min_ratio"):
        _collect_variant_groups(spark, ["word"], min_ratio=1)
    with pytest.raises(ValueError, match="three parts"):
        PartEnum(2)
