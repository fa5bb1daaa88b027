"""Tokenization, feature extraction and skip-edge construction for the PII tagger's token graph."""

import re
import unicodedata
from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cellweave.functions.batches import changes
from cellweave.llm.arrays import to_code_points, mix64, map_code_points
from cellweave.llm.pii_patterns import PATTERN_KINDS, Span
from cellweave.llm.skip_chain import TokenGraph

LABELS = ("other", *PATTERN_KINDS, "name", "secret")

_LOWER, _UPPER, _DIGIT = 1, 2, 4
# Bin edges for the token length feature.
_LENGTH_BIN_EDGES = np.array([2, 3, 4, 5, 8, 12, 16, 24])
# A casing is a bitmask of the three character classes in a token, plus a bit for an uppercase first character.
_N_CASINGS = 16
_N_SHAPES = _N_CASINGS * (len(_LENGTH_BIN_EDGES) + 1)
_MIN_SKIP_LENGTH = 3
# Long tokens rarely repeat, so features use only their prefix, which identifies the issuer of an access key.
_LONG_TOKEN, _STEM_LENGTH = 16, 4
# Words longer than this are treated as similar if they differ only in doubled letters or a trailing "s".
_SHORT_WORD_LENGTH = 4
_SPELLING_VARIATION_PATTERN = re.compile(r"(.)(?=\1)|s$")


class Tokens:
    """The alphanumeric tokens of a batch of texts. The separator between two tokens is called a *gap*."""

    def __init__(self, texts: list[str]):
        self._texts, (code_points, self.text_starts) = texts, to_code_points(texts)
        char_classes = map_code_points(code_points, _classify_character, np.uint8)
        boundaries = np.flatnonzero(np.diff(char_classes > 0, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_no = np.searchsorted(self.text_starts, self.starts, "right") - 1
        self.opens_text = changes(self.text_no)

        class_masks = np.bitwise_or.reduceat(char_classes, self.starts).astype(np.intp)
        self.casings = class_masks + 8 * (char_classes[self.starts] == _UPPER)
        self.shapes = self.casings + _N_CASINGS * np.searchsorted(
            _LENGTH_BIN_EDGES, self.ends - self.starts, "right"
        )

        # Hash each character with its offset in its token or gap. A text's first gap begins at the start of the text.
        gap_starts = np.where(
            self.opens_text, self.text_starts[self.text_no], np.roll(self.ends, 1)
        )
        segment_starts = np.zeros(len(code_points), np.intp)
        segment_starts[gap_starts], segment_starts[self.starts] = (
            gap_starts,
            self.starts,
        )
        offsets = np.arange(len(code_points)) - np.maximum.accumulate(segment_starts)
        lowercased = map_code_points(
            code_points, lambda character: ord(character.lower()[0]), np.intp
        )
        hash_sums = np.cumulative_sum(
            mix64(mix64((lowercased | offsets << 21).view(np.uint64))),
            include_initial=True,
        )
        self.words, self.gaps = (
            hash_sums[self.ends] - hash_sums[self.starts],
            hash_sums[self.starts] - hash_sums[gap_starts],
        )
        prefix_hashes = mix64(
            hash_sums[np.minimum(self.starts + _STEM_LENGTH, self.ends)]
            - hash_sums[self.starts]
        )
        self.stems = np.where(
            self.ends - self.starts >= _LONG_TOKEN, prefix_hashes, self.words
        )

    def labels_of(self, spans: list[list[Span]], default: int) -> np.ndarray:
        """Return the label of the span each token overlaps, or ``default``, given the spans of each text."""
        labels = np.full(len(self.starts), default)
        for offset, text_spans in zip(self.text_starts, spans):
            for kind, start, end in reversed(text_spans):
                first_token = np.searchsorted(self.ends, offset + start, "right")
                labels[first_token : np.searchsorted(self.starts, offset + end)] = (
                    LABELS.index(kind)
                )
        return labels

    def likenesses(self, observed_labels: np.ndarray) -> np.ndarray:
        """Return a similarity key for each skip-edge candidate, and 0 for all other tokens.

        Candidates contain an uppercase letter or a digit, or are part of known PII. For example, "Okafor",
        "OKAFOR's", "Ókaffors" and the address "okafor@..." share a key.
        """
        is_distinctive = ((self.casings & (_UPPER | _DIGIT)) > 0) | (
            observed_labels > 0
        )
        candidates = np.flatnonzero(
            is_distinctive & (self.ends - self.starts >= _MIN_SKIP_LENGTH)
        )
        _, first_indices, word_ids = np.unique(
            self.words[candidates], return_index=True, return_inverse=True
        )
        joined_text = "\n".join(self._texts)
        bounds = (
            offsets[candidates[first_indices]].tolist()
            for offsets in (self.starts, self.ends)
        )
        similarity_keys = np.zeros(len(self.starts), np.uint64)
        similarity_keys[candidates] = np.array(
            [
                _hash_normalized_token(joined_text[start:end])
                for start, end in zip(*bounds)
            ],
            np.uint64,
        )[word_ids]
        return similarity_keys

    def skip_edges(self, similarity_keys: np.ndarray) -> np.ndarray:
        """Link each candidate token to the next similar token in the same text, unless they are adjacent.

        Edges between mentions of the same token are contiguous in the result.
        """
        candidates = np.flatnonzero(similarity_keys)
        candidates = candidates[
            np.lexsort((similarity_keys[candidates], self.text_no[candidates]))
        ]
        is_nonadjacent = np.diff(candidates, prepend=0) > 1
        repeat_indices = np.flatnonzero(
            ~changes(self.text_no[candidates], similarity_keys[candidates])
            & is_nonadjacent
        )
        return np.array([candidates[repeat_indices - 1], candidates[repeat_indices]])

    def shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens ahead of each token, or 0 if that falls outside its text."""
        window = slice(abs(offset) + offset, abs(offset) + offset + len(values))
        same_text = (
            np.pad(self.text_no, abs(offset), constant_values=-1)[window]
            == self.text_no
        )
        return np.pad(values, abs(offset))[window] * same_text


@dataclass(frozen=True)
class FeatureSpace:
    """The tagger's vocabularies of word and gap hashes. Out-of-vocabulary values share a single id."""

    words: np.ndarray = field(repr=False)
    gaps: np.ndarray = field(repr=False)

    @classmethod
    def of(cls, tokens: Tokens, min_doc_freq: int = 5) -> Self:
        """Keep words and gaps found in at least ``min_doc_freq`` texts, to avoid memorizing rare words like names."""

        def build_vocabulary(hashes: np.ndarray) -> np.ndarray:
            order = np.lexsort((tokens.text_no, hashes))
            values, doc_freqs = np.unique(
                hashes[order][changes(hashes[order], tokens.text_no[order])],
                return_counts=True,
            )
            return values[doc_freqs >= min_doc_freq]

        return cls(build_vocabulary(tokens.stems), build_vocabulary(tokens.gaps))

    @property
    def n_features(self) -> int:
        return sum(size for _, size in self._templates(Tokens([""])))

    def graph(
        self, tokens: Tokens, observed_labels: np.ndarray, similarity_keys: np.ndarray
    ) -> TokenGraph:
        values, sizes = zip(*self._templates(tokens))
        features = np.array(values) + (np.cumsum(sizes) - sizes)[:, None]
        successors = np.flatnonzero(~tokens.opens_text)
        return TokenGraph(
            features,
            (
                np.array([successors - 1, successors]),
                tokens.skip_edges(similarity_keys),
            ),
            observed_labels,
        )

    def _templates(self, tokens: Tokens) -> list[tuple[np.ndarray, int]]:
        """Return the per-token values and the cardinality of each feature template."""
        word_ids, n_words = _hashes_to_ids(tokens.stems, self.words)
        gap_ids, n_gaps = _hashes_to_ids(tokens.gaps, self.gaps)
        casing = tokens.casings
        shape = tokens.shapes
        shift = tokens.shifted
        return [
            (np.zeros_like(word_ids), 1),
            (shape * 2 + (word_ids > 1), _N_SHAPES * 2),
            *((shift(word_ids, offset), n_words) for offset in (-3, -2, -1, 0, 1)),
            *((shift(shape, offset), _N_SHAPES) for offset in (-1, 1)),
            *(
                (shift(gap_ids, offset) * _N_CASINGS + casing, n_gaps * _N_CASINGS)
                for offset in (0, 1)
            ),
            *(
                (shift(word_ids, offset) * _N_CASINGS + casing, n_words * _N_CASINGS)
                for offset in (-2, -1, 0)
            ),
        ]


def _hashes_to_ids(
    hashes: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the id of each hash and the size of the id space. Vocabulary ids start at 2; unknown hashes get 1."""
    indices = pc.index_in(pa.array(hashes), pa.array(vocabulary)).fill_null(-1)
    return indices.to_numpy().astype(np.intp) + 2, len(vocabulary) + 2


def _hash_normalized_token(token: str) -> int:
    normalized = token.lower()
    if not normalized.isascii():
        normalized = "".join(
            char
            for char in unicodedata.normalize("NFD", normalized)
            if not unicodedata.combining(char)
        )
    if (
        len(normalized) > _SHORT_WORD_LENGTH
        and normalized.isalpha()
        and len(stemmed := _SPELLING_VARIATION_PATTERN.sub("", normalized))
        > _SHORT_WORD_LENGTH
    ):
        normalized = stemmed
    return xxhash.xxh3_64_intdigest(normalized.encode()) | 1


def _classify_character(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if character.isupper():
        return _UPPER
    return _LOWER if unicodedata.category(character)[0] in "LM" else 0
