"""Group rare spelling variants with much more frequent words at an edit distance of one.

1. Count words and group anagrams by their multiset of letters.
2. Equi-join on PartEnum signatures to find candidate multiset pairs within a Hamming distance of two.
3. Verify each candidate pair and extract its edit, such as deleting an "e" or replacing an "e" with an "a".
4. Apply the edit at each matching position in the words of one multiset and look up the result. This avoids a
   cross join between the words of two multisets, so the cost per word is independent of the anagram group's size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    when,
)

from cellweave.functions.arrays import flatten_list_array, from_matrix
from cellweave.functions.batches import changes, slices
from cellweave.llm.arrays import mix64, segment_ids, concat_ranges, segment_offsets
from cellweave.llm.frames import ascii_lower, sliced_udf, sanitize_text
from cellweave.llm.part_enum import PartEnum, fold_to_parity_bits
from cellweave.operators.skew import salted_join
from cellweave.runtime import release, stage, stage_with_metrics

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# An edit is encoded as the removed letter, shifted left by this many bits, plus the added letter (0 for a deletion).
_LETTER_BITS = 21
_LETTER_MASK = (1 << _LETTER_BITS) - 1
# The base of a word's polynomial hash. It is odd, so it has an inverse modulo 2**64.
_HASH_BASE = 0xD1342543DE82EF95
# Keep slices small, because applying the edits expands them severalfold.
_EDIT_SLICE_BYTES = 1 << 18


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return a ``doc_id``, ``word`` row per maximal run of at least ``min_length`` letters, with ASCII lowercased.

    Texts are not truncated, and null or empty texts produce no rows. Duplicate rows are not removed, ids may be
    null, and other columns are ignored.
    """
    words = regexp_extract_all(
        ascii_lower(sanitize_text()),
        lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"),
        0,
    )
    return docs.select("doc_id", explode(words).alias("word"))


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's count, and ``n_near`` is the number of other qualifying words one code point insertion,
    deletion or substitution away. ``form`` is the most frequent of these neighbours (ties go to the first in
    code-point order) and ``form_n`` is its count; both are null unless ``form_n >= min_ratio * n``. ``root`` is
    the end of the chain of forms and identifies the word's group. All pairs are found regardless of ``scheme``.

    Null and empty words are dropped. Word length is unlimited, other columns are ignored, and empty input
    produces empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    counts = counts.where(
        (length("word") >= max(min_length, 1)) & (col("n") >= min_count)
    )
    keys = sliced_udf(_build_word_keys, "letters string, hash long")(
        sanitize_text("word")
    ).alias("keys")
    keyed_counts = counts.select(
        "*", monotonically_increasing_id().alias("word_no"), keys
    )
    words, metrics = stage_with_metrics(
        keyed_counts.select("word_no", "word", "n", "keys.*"),
        n_words="count(*)",
        span="max(n) / min(n)",
    )

    both_directions = (
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )
    neighbours = (
        _find_single_edit_pairs(words, metrics["n_words"], scheme)
        .selectExpr(both_directions)
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            expr("min((-near_n AS rarity, near AS form, near_n AS form_n)) AS best"),
        )
    )
    word_forms = stage(
        words.join(neighbours, "word", "left")
        .withColumn(
            "best", when(col("best.form_n") >= min_ratio * col("n"), col("best"))
        )
        .selectExpr(
            "word", "best.form", "n", "coalesce(n_near, 0) AS n_near", "best.form_n"
        )
    )
    release(words)
    # Counts grow by a factor of at least min_ratio per step, which bounds the length of a chain of forms.
    max_chain_length = 1 + int(math.log(metrics["span"] or 1, min_ratio))
    roots = _resolve_root_forms(
        word_forms.where("form IS NOT NULL"), max_chain_length, metrics["n_words"]
    )
    return word_forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _find_single_edit_pairs(
    words: DataFrame, n_words: int, scheme: PartEnum
) -> DataFrame:
    """Return each ``word``, ``other`` pair at an edit distance of one exactly once, with both counts."""
    edits = _find_multiset_edits(
        words.groupBy("letters").agg(count("*").alias("n_words")), scheme
    )
    words_with_edits = salted_join(
        words.select("letters", "word_no", "word"), edits, "letters", n_words
    )
    edited_hashes = words_with_edits.select(
        "word_no", sanitize_text("word").alias("word"), "edits"
    ).mapInArrow(_hash_edited_words, "word_no long, place int, n_added int, hash long")
    candidates = edited_hashes.join(
        words.selectExpr("hash", "word AS other", "n AS other_n"), "hash"
    )
    # Compare the actual strings to rule out hash collisions.
    is_single_edit = "word != other AND overlay(word, substring(other, place, n_added), place, 1) = other"
    return candidates.join(words.select("word_no", "word", "n"), "word_no").where(
        is_single_edit
    )


def _find_multiset_edits(multisets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the ``edits`` that turn each multiset of ``letters`` into another. Alphabet size bounds their number.

    Each pair's edit is assigned to the larger multiset or, for equal sizes, to the one with fewer words.
    """

    def compute_signatures(sorted_letters: pa.Array) -> pa.Array:
        letters, lengths = _to_code_points(sorted_letters)
        own_sigs, smaller_sigs = map(from_matrix, scheme.signatures(letters, lengths))
        return pa.StructArray.from_arrays(
            [own_sigs, smaller_sigs, fold_to_parity_bits(letters, lengths)],
            ["own", "smaller", "bits"],
        )

    signatures = sliced_udf(
        compute_signatures, "own array<long>, smaller array<long>, bits long"
    )("letters").alias("signed")
    with_signatures = multisets.select("*", signatures).select(
        "letters", "n_words", "signed.*"
    )
    with_signatures, metrics = stage_with_metrics(
        with_signatures, n_rows="coalesce(sum(size(own) + size(smaller)), 0)"
    )
    probe_side = with_signatures.selectExpr(
        "explode(own || smaller) AS signature", "letters", "n_words", "bits"
    )
    index_side = with_signatures.selectExpr(
        "explode(own)", "letters", "n_words", "bits"
    )
    index_side = index_side.toDF(
        "signature", "other_letters", "other_words", "other_bits"
    ).hint("merge")
    candidates = salted_join(
        probe_side, index_side, "signature", metrics["n_rows"]
    ).where(
        """bit_count(bits ^ other_bits) <= 2 AND (length(letters) > length(other_letters) OR n_words < other_words
                                                  OR (n_words = other_words AND letters < other_letters))"""
    )
    verified = candidates.select("letters", "other_letters").mapInArrow(
        _extract_single_edits, "letters string, edit long"
    )
    return verified.groupBy("letters").agg(
        sort_array(collect_set("edit")).alias("edits")
    )


def _resolve_root_forms(
    word_forms: DataFrame, max_chain_length: int, n_words: int
) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form by pointer jumping, doubling the hops per iteration."""
    roots = word_forms.selectExpr("word", "form AS root")
    for iteration in range((max_chain_length - 1).bit_length()):
        joined = salted_join(
            roots, roots.toDF("root", "further"), "root", n_words, "left"
        )
        prev_roots = roots
        roots = stage(joined.selectExpr("word", "coalesce(further, root) AS root"))
        if iteration:
            release(prev_roots)
    return roots


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words, and each word's length."""
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    return code_points, pc.utf8_length(words).to_numpy().astype(np.intp)


class _PolynomialHashes:
    """Polynomial hashes for a batch of words, with constant-time rehashing after a single edit."""

    def __init__(self, words: pa.Array):
        self.points, lengths = _to_code_points(words)
        self.word_of = segment_ids(lengths)
        starts = segment_offsets(lengths)
        self.places = np.arange(len(self.points)) - starts[self.word_of]
        self._powers = np.cumprod(np.full(lengths.max(), _HASH_BASE, np.uint64))[
            self.places
        ]
        self._terms = mix64(self.points.astype(np.uint64)) * self._powers
        self.hashes = np.add.reduceat(self._terms, starts)
        prefix_sums = np.cumsum(self._terms) - self._terms
        self._before = prefix_sums - prefix_sums[starts][self.word_of]

    def edited(self, positions: np.ndarray, new_letters: np.ndarray) -> np.ndarray:
        """Return the hash after replacing the letter at each position. A new letter of 0 means deletion."""
        suffix = (
            self.hashes[self.word_of[positions]]
            - self._before[positions]
            - self._terms[positions]
        )
        replaced = (
            mix64(new_letters.astype(np.uint64)) * self._powers[positions] + suffix
        )
        return self._before[positions] + np.where(
            new_letters > 0, replaced, suffix * np.uint64(pow(_HASH_BASE, -1, 1 << 64))
        )


def _build_word_keys(words: pa.Array) -> pa.Array:
    letters = pa.array(["".join(sorted(word)) for word in words.to_pylist()])
    return pa.StructArray.from_arrays(
        [letters, _PolynomialHashes(words).hashes.view(np.int64)], ["letters", "hash"]
    )


def _extract_single_edits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the encoded edit for each pair of multisets that differ by one deletion or substitution."""
    for pairs in slices(batches):
        (left, left_lengths), (right, right_lengths) = _to_code_points(
            pairs["letters"]
        ), _to_code_points(pairs["other_letters"])
        keys = np.concatenate(
            [
                segment_ids(left_lengths) << _LETTER_BITS | left,
                segment_ids(right_lengths) << _LETTER_BITS | right,
            ]
        )
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(changes(keys[order]))
        count_diffs = np.add.reduceat(np.where(order < len(left), 1, -1), group_starts)
        pair_idx, letter = np.divmod(keys[order[group_starts]], 1 << _LETTER_BITS)
        n_removed, n_added, removed, added = (
            np.bincount(
                pair_idx, np.maximum(sign * count_diffs, 0) * value, len(pairs)
            ).astype(np.int64)
            for value in (1, letter)
            for sign in (1, -1)
        )
        edits = pa.record_batch(
            {"letters": pairs["letters"], "edit": removed << _LETTER_BITS | added}
        )
        yield edits.filter((n_removed == 1) & (n_added <= 1))


def _hash_edited_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's hash after each of its sorted ``edits``, at every position matching the removed letter."""
    for words in slices(batches, _EDIT_SLICE_BYTES):
        word_hashes, (n_edits, edits) = _PolynomialHashes(
            words["word"]
        ), flatten_list_array(words["edits"])
        edit_keys = segment_ids(n_edits) << _LETTER_BITS | edits >> _LETTER_BITS
        letter_keys = word_hashes.word_of << _LETTER_BITS | word_hashes.points
        match_starts = np.searchsorted(edit_keys, letter_keys)
        match_counts = np.searchsorted(edit_keys, letter_keys, "right") - match_starts
        positions = segment_ids(match_counts)
        new_letters = edits[concat_ranges(match_starts, match_counts)] & _LETTER_MASK
        # Deduplicate deletions: removing any letter from a run of identical letters gives the same word.
        is_distinct = (new_letters > 0) | changes(letter_keys)[positions]
        positions = positions[is_distinct]
        new_letters = new_letters[is_distinct]
        yield pa.record_batch(
            {
                "word_no": words["word_no"].take(word_hashes.word_of[positions]),
                "place": word_hashes.places[positions].astype(np.int32) + 1,
                "n_added": (new_letters > 0).astype(np.int32),
                "hash": word_hashes.edited(positions, new_letters).view(np.int64),
            }
        )
