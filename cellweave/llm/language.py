"""Language identification that models each document as a mixture of languages.

Each word is drawn from one language, with a likelihood computed from its character n-grams. Expectation-
maximisation (EM) estimates a document's mixture weights. Languages are then added greedily in order of weight,
as long as the log-likelihood gain exceeds a per-language penalty. A background component with a uniform
n-gram distribution absorbs the words that match no known language.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, lit, struct

from cellweave.functions.batches import slices
from cellweave.llm.arrays import (
    to_code_points,
    segment_ids,
    map_code_points,
    segment_offsets,
    iter_text_blocks,
)
from cellweave.llm.frames import annotate, sliced_udf, sanitize_text, pack_row
from cellweave.runtime import collect_bounded, stage

UNDETERMINED = "und"
MAX_ORDER = 4
BUCKET_BITS = 16
MAX_KNOWN_LANGUAGES = 256
# Minimum fraction of a text's words that must be in the target languages for it to be kept.
MIN_LANGUAGE_SHARE = 0.3

# Weight of the uniform distribution mixed into each language's n-gram distribution to avoid zero probabilities.
_SMOOTHING = 0.01
# Floor on a word's relative likelihood, so that a single name or code can't dominate the prediction.
_WORD_FLOOR = 1e-4
# EM stops for a text once no mixture weight changes by more than this. Any larger step increases the
# likelihood by at least a fixed amount, so convergence is guaranteed.
_TOLERANCE = 1e-3
# A language is selected only if its log-likelihood gain exceeds this value times the log of the word count.
_PENALTY = 3.0
_MAX_SCORES_PER_BATCH = 1 << 22
_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against the background, indexed by n-gram order, hash bucket and language."""

    languages: list[str]
    log_ratios: np.ndarray = field(repr=False)

    def predict(self, texts: list[str]) -> list[tuple]:
        """Return the primary language, its score and the language mixture for each text."""
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        blocks = []
        for rows, chunks in iter_text_blocks(texts if self.languages else []):
            words = _Words(chunks)
            if len(non_empty := np.flatnonzero(words.per_text)):
                blocks.append(
                    _LikelihoodBlock(
                        np.array(rows)[non_empty],
                        words.per_text[non_empty],
                        self._likelihoods(words),
                    )
                )
        if blocks:
            weights, confidence = _select_mixtures(blocks, len(texts))
            for row in {row for block in blocks for row in block.texts.tolist()}:
                ranked = sorted(
                    zip(self.languages, weights[row].tolist()),
                    key=lambda entry: -entry[1],
                )
                score = min(1.0, ranked[0][1] * float(confidence[row]))
                results[row] = (
                    ranked[0][0],
                    score,
                    [entry for entry in ranked if entry[1] > 0],
                )
        return results

    def _likelihoods(self, words: "_Words") -> np.ndarray:
        """Return unnormalised word likelihoods, with one row per language and a final row for the background."""
        scores = np.zeros((len(self.languages) + 1, len(words.starts)), np.float32)
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(words.letters))
        for table, buckets in zip(self.log_ratios, words.ngram_buckets()):
            for start in range(0, len(self.languages), batch_size):
                ratios = table[:, start : start + batch_size].take(buckets, axis=0)
                scores[start : start + ratios.shape[1]] += np.add.reduceat(
                    ratios, words.starts
                ).T
        # All n-gram orders cover the same letters, so their scores are averaged.
        return np.exp((scores - scores.max(axis=0)) / MAX_ORDER) + np.float32(
            _WORD_FLOOR
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model by counting character n-grams over the full text of every document with a ``lang`` label.

    Rows with a null or ``und`` label or no letters are ignored, as are all rows if the column is missing. Duplicate
    rows are each counted. The model has a fixed size per language; exceeding ``MAX_KNOWN_LANGUAGES`` raises an error.
    """
    lang = (col("lang") if "lang" in map(str.lower, docs.columns) else lit(None)).cast(
        "string"
    )
    labelled_df = docs.select(lang.alias("lang"), sanitize_text().alias("text")).where(
        col("lang") != UNDETERMINED
    )
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, slot long, count long"
    )
    counts_df = stage(
        partial_counts_df.groupBy("lang", "slot").agg(F.sum("count").alias("count"))
    )
    languages = collect_bounded(
        counts_df.select("lang").distinct(), MAX_KNOWN_LANGUAGES, "languages"
    )
    languages = sorted(languages["lang"].to_pylist())

    table = np.zeros((MAX_ORDER << BUCKET_BITS, len(languages)), np.float32)
    entries = collect_list(
        struct(col("slot").cast("int"), col("count").cast("float"))
    ).alias("entries")
    profiles = counts_df.groupBy("lang").agg(entries).toArrow()
    for language, profile in zip(profiles["lang"].to_pylist(), profiles["entries"]):
        slots, slot_counts = (column.to_numpy() for column in profile.values.flatten())
        table[slots, languages.index(language)] = slot_counts
    table = table.reshape(MAX_ORDER, 1 << BUCKET_BITS, len(languages))
    ratios = table / table.mean(axis=1, keepdims=True, dtype=np.float64).astype(
        np.float32
    )
    return LanguageModel(languages, np.log((1 - _SMOOTHING) * ratios + _SMOOTHING))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``mixture`` (every detected language with its share of the text's words).

    ``lang_pred`` is the language with the largest share, with ties broken by name. ``score`` is that share,
    multiplied by the language's posterior probability if the text is monolingual. Null texts and texts
    without letters get ``und`` with score 0, as do all texts if the model has no languages. The result depends
    only on the full text, so ids may be null and duplicate rows get the same result. Long texts are processed in
    blocks, retaining four bytes per word per language. Other columns pass through unless they share a name with
    an output column. Empty input returns an empty DataFrame.
    """
    return annotate(
        docs, sliced_udf(lambda texts: model.predict(texts.to_pylist()), _RESULT_SCHEMA)
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_share: float = MIN_LANGUAGE_SHARE,
) -> DataFrame:
    """Return, unchanged, the documents with at least ``min_share`` of their words in ``languages`` combined.

    ``languages`` defaults to all known languages, so any mix of them is kept. Texts without letters, or mostly in a
    script unknown to the model, are dropped. If the model has no languages, all texts are dropped.
    """
    languages = model.languages if languages is None else languages
    target_entries = F.filter("mixture", lambda entry: entry.lang.isin(languages))
    share = aggregate(target_entries, lit(0.0), lambda acc, entry: acc + entry.share)
    return (
        identify_languages(docs.select(pack_row(), "text"), model)
        .where(share >= min_share)
        .select("row.*")
    )


class _Words:
    """The words of a batch of texts as a flat array of lowercase code points, each word terminated by 0."""

    def __init__(self, texts: list[str]):
        code_points, text_starts = to_code_points(texts)
        letters = map_code_points(code_points, _normalize_letter, np.int32)
        has_letter = np.maximum.reduceat(letters, text_starts) > 0
        in_word = (letters != 0) & np.repeat(
            has_letter, np.diff(text_starts, append=len(code_points))
        )
        prev_in_word = np.roll(in_word, 1)
        self.per_text = np.add.reduceat(
            in_word & ~prev_in_word, text_starts, dtype=np.intp
        )
        self.letters = np.abs(letters[in_word | prev_in_word]).astype(np.uint32)
        self.starts = np.flatnonzero(np.roll(self.letters, 1) == 0)

    def ngram_buckets(self) -> Iterator[np.ndarray]:
        """For each order, yield the hash bucket of the n-gram ending at each position, within word boundaries."""
        prefix_hashes = np.uint32(0)
        in_word = self.letters != 0
        for _ in range(MAX_ORDER):
            hashes = (prefix_hashes + self.letters) * np.uint32(0x9E3779B1)
            yield hashes >> np.uint32(32 - BUCKET_BITS)
            prefix_hashes = np.roll((hashes ^ hashes >> np.uint32(15)) * in_word, 1)


def _normalize_letter(character: str) -> int:
    """Return the lowercase code point for a letter, the negated code point for a combining mark, and 0 otherwise."""
    category = unicodedata.category(character)[0]
    return (
        ord(character.lower()[0])
        if category == "L"
        else -ord(character) if category == "M" else 0
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros((MAX_ORDER, 1 << BUCKET_BITS), np.int64))
    for docs in slices(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(docs["lang"].to_pylist(), docs["text"].to_pylist()):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            for _, chunks in iter_text_blocks(texts):
                for order, buckets in enumerate(_Words(chunks).ngram_buckets()):
                    counts[language][order] += np.bincount(
                        buckets, minlength=1 << BUCKET_BITS
                    )
            if len(counts) > MAX_KNOWN_LANGUAGES:
                raise ValueError(f"more than {MAX_KNOWN_LANGUAGES} languages")
    for language, table in counts.items():
        slots = np.flatnonzero(table)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(slots)),
                "slot": slots,
                "count": table.ravel()[slots],
            }
        )


class _LikelihoodBlock(NamedTuple):
    """Word ``likelihoods``, one row per mixture component, for ``n_words`` words of each text indexed by ``texts``."""

    texts: np.ndarray
    n_words: np.ndarray
    likelihoods: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> Self:
        if (mask := text_mask[self.texts]).all():
            return self
        return _LikelihoodBlock(
            self.texts[mask],
            self.n_words[mask],
            self.likelihoods.compress(mask.repeat(self.n_words), 1),
        )

    def of_components(self, components: np.ndarray) -> Self:
        """Return a block with only the likelihood rows listed in each text's column of ``components``."""
        rows = components[:, self.texts][:, segment_ids(self.n_words)]
        return self._replace(
            likelihoods=np.take_along_axis(self.likelihoods, rows, axis=0)
        )

    def joint(self, weights: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(
            weights[:, self.texts].astype(np.float32), self.n_words, axis=1
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, segment_offsets(self.n_words), axis=-1)


def _select_mixtures(
    blocks: list[_LikelihoodBlock], n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's weights for its best language set, and a confidence: the posterior if monolingual, else 1."""
    n_languages = len(blocks[0].likelihoods) - 1
    text_indices = np.arange(n_texts)
    n_words = np.zeros(n_texts)
    monolingual_scores = np.zeros((n_languages, n_texts))
    for block in blocks:
        n_words[block.texts] += block.n_words
        monolingual_scores[:, block.texts] += block.per_text(
            np.log(block.likelihoods[:-1])
        )
    full_weights, _ = _fit_mixture_weights(blocks, np.ones((n_languages + 1, n_texts)))
    ranked_languages = np.argsort(-full_weights[:-1], axis=0, kind="stable")
    background = np.full((1, n_texts), n_languages)

    best_weights, best_score, improving = (
        np.zeros_like(full_weights),
        np.full(n_texts, -np.inf),
        n_words > 0,
    )
    for n_selected in range(1, n_languages + 1):
        components = np.vstack([ranked_languages[:n_selected], background])
        candidate_blocks = [
            block.of_components(components)
            for block in _filter_blocks_by_text(blocks, improving)
        ]
        weights, log_likelihood = _fit_mixture_weights(
            candidate_blocks, full_weights[components, text_indices] + 1e-3
        )
        score = log_likelihood - n_selected * _PENALTY * np.log1p(n_words)
        improving &= score > best_score
        if not improving.any():
            break
        (
            best_weights[components[:, improving], text_indices[improving]],
            best_score[improving],
        ) = (weights[:, improving], score[improving])

    posterior = np.exp(
        monolingual_scores[ranked_languages[0], text_indices]
        - np.logaddexp.reduce(monolingual_scores, axis=0)
    )
    return best_weights[:-1].T, np.where(
        np.count_nonzero(best_weights[:-1], axis=0) > 1, 1.0, posterior
    )


def _fit_mixture_weights(
    blocks: list[_LikelihoodBlock], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from the initial ``weights`` until each text converges. Return the fitted weights and log-likelihoods."""
    unconverged_blocks = blocks
    log_likelihood = np.zeros(weights.shape[1])
    while unconverged_blocks:
        expected_counts = np.zeros_like(weights)
        for block in unconverged_blocks:
            joint = block.joint(weights)
            expected_counts[:, block.texts] += block.per_text(joint / joint.sum(axis=0))
        n_words = expected_counts.sum(axis=0)
        prev_weights = weights
        weights = np.where(
            n_words > 0,
            np.maximum(expected_counts / np.maximum(n_words, 0.5), 1e-12),
            weights,
        )
        unconverged_blocks = _filter_blocks_by_text(
            unconverged_blocks, np.abs(weights - prev_weights).max(axis=0) > _TOLERANCE
        )
    for block in blocks:
        log_likelihood[block.texts] += block.per_text(
            np.log(block.joint(weights).sum(axis=0))
        )
    return weights, log_likelihood


def _filter_blocks_by_text(
    blocks: list[_LikelihoodBlock], text_mask: np.ndarray
) -> list[_LikelihoodBlock]:
    return [
        block.of_texts(text_mask) for block in blocks if text_mask[block.texts].any()
    ]
