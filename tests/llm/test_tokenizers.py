"""Test tree concatenation, decoding and the single-token fast path against the reference tokenizer libraries."""

import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellweave.llm.bpe import TreeEncoder, leaves
from cellweave.llm.token_counts import PreTokenCache, find_single_token_strings
from cellweave.llm.vocabularies import load_vocabulary
from tests.llm import brute_force

FRAGMENTS = [
    *" \n\t\r'!.-0aeé漢🙂\x1c\x85\xa0\u180e▁",
    "  ",
    "'s",
    "'ll",
    "the",
    " of",
    "<|endoftext|>",
    "<|",
    "<s>",
]
RUNS = st.tuples(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3),
    st.sampled_from([1, 1, 1, 2, 3, 90]),
)
TEXTS = st.lists(RUNS, max_size=120).map(
    lambda runs: "".join(fragment * count for fragment, count in runs)
)


@pytest.fixture(scope="module")
def encoder(byte_level):
    return TreeEncoder(byte_level)


@pytest.fixture(scope="module")
def library():
    return brute_force.load_reference_byte_bpe()


@pytest.fixture(scope="module")
def piece_library():
    return brute_force.load_reference_sentencepiece()


@settings(deadline=None, derandomize=True, database=None, max_examples=150)
@given(TEXTS.filter(bool), st.sampled_from([7, 50, 300]))
def test_concatenated_leaves_match_reference_for_any_split(
    encoder, library, text, leaf_bytes
):
    ids = encoder.concatenate(encoder.encode(leaves(text, leaf_bytes)))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoder.decode(pa.array([ids])) == [text]


@pytest.mark.parametrize(
    "text",
    ["a" * 9001, "x" + "=" * 20_003, "1234567" * 900, " " * 4001 + "b", "漢🙂" * 999],
)
def test_window_expands_until_unbroken_runs_match_reference(encoder, library, text):
    ids = encoder.concatenate(encoder.encode(leaves(text, 1500)))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_pre_tokenization_matches_reference_across_code_points(byte_level, library):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x2A000, 0x34000, 8)]
    # The contraction is a separate token only when it follows a letter, number or whitespace character.
    for batch in itertools.batched(code_points, 5000):
        text = "".join(
            f"{chr(code_point)}'s\n\n{chr(code_point)}" for code_point in batch
        )
        assert (
            byte_level.encode(text).tolist()
            == library.encode(text, add_special_tokens=False).ids
        )


def test_encodes_very_long_whitespace_run(encoder):
    assert len(encoder.concatenate(encoder.encode(["\n" * 600_001] * 2))) == 600_001


def test_decoding_arbitrary_ids_matches_reference(encoder, library):
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(rng.choice([300, 50_300])) for _ in range(20)] + [50_256]
        for _ in range(300)
    ]
    assert encoder.decode(pa.array(id_lists)) == library.decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert encoder.decode(pa.array([None, [], [None, -1, 64]])) == ["", "", "a"]


@settings(deadline=None, derandomize=True, database=None, max_examples=150)
@given(TEXTS)
def test_pre_token_encoding_matches_full_text_encoding(pieces, piece_library, text):
    assert sum(pieces.encode_each(pieces.pre_tokens(text)), []) == piece_library.encode(
        text
    )


def test_single_token_strings_match_reference(pieces, piece_library):
    single_tokens = find_single_token_strings(pieces)
    assert {" the", " ", "  "} <= single_tokens and not {
        "<s>",
        "<0x41>",
        "ing",
    } & single_tokens
    for string in set(pieces.token_strings()) - {" "}:
        assert (string in single_tokens) == (
            string.startswith(" ") and len(piece_library.encode(string[1:])) == 1
        )


def test_full_cache_evicts_all_but_permanent_entries():
    cache_misses = []
    cache = PreTokenCache(
        lambda missing: cache_misses.append(sorted(missing)) or map(len, missing),
        {"known": 1},
        400,
    )
    for texts in ([["known", "ab"]], [["ab", "c"], ["def"]], [["known", "ab"]]):
        counts = cache.covering(texts)
    assert cache_misses == [["ab"], ["c", "def"], ["ab"]] and counts == {
        "known": 1,
        "ab": 2,
    }


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.tiktoken"])
def test_rejects_vocabulary_that_cannot_encode_words_independently(name):
    with pytest.raises(ValueError):
        load_vocabulary(name)
