"""PII detection and redaction using regex patterns and a skip-chain conditional random field (CRF).

Pattern matches are fixed evidence. The CRF adds PII with no fixed format: names, credentials and local phone
numbers. A first, linear-chain pass finds *anchor* mentions, which local context alone identifies ("Dr. Okafor").
All similar tokens in the document then share their potentials, and message passing runs over the chain and skip
edges until convergence. As a result, no number of mentions without context cues can outweigh an anchor.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import batched, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, struct

from cellweave.functions.batches import changes
from cellweave.llm import sampling, skip_chain
from cellweave.llm.arrays import block_bounds
from cellweave.llm.frames import annotate, sliced_udf
from cellweave.llm.pii_examples import generate_synthetic_examples
from cellweave.llm.pii_patterns import Span, find_pattern_spans
from cellweave.llm.pii_tokens import LABELS, FeatureSpace, Tokens

_EXAMPLES_PER_BATCH = 100
# Consecutive tokens with the same label merge into one span if at most this many characters separate them.
_MAX_GAP = 2
# Labels that apply to every mention of a token. Phone is excluded: a digit group only counts within a full number.
_SHARED_LABELS = [LABELS.index("name"), LABELS.index("secret")]
# Characters of context included on each side when tagging a block of a long text.
_CONTEXT_LENGTH = 1000
_RESULT_SCHEMA = "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>, redacted string"


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF and its feature space."""

    space: FeatureSpace
    field: skip_chain.SkipChainCrf

    def added_spans(
        self, texts: list[str], known: list[list[Span]], min_probability: float
    ) -> list[list[Span]]:
        """Return the additional spans the CRF predicts for each text. They never overlap the ``known`` spans."""
        bounds, spans_by_row = [list(block_bounds(text)) for text in texts], {}
        if short_rows := [row for row, blocks in enumerate(bounds) if len(blocks) == 1]:
            batch = _TokenizedBatch(
                self,
                [texts[row] for row in short_rows],
                [known[row] for row in short_rows],
                min_probability,
            )
            spans_by_row = dict(zip(short_rows, batch.spans(batch.told())))
        for row in set(range(len(texts))) - set(short_rows):
            spans_by_row[row] = self._added_in_blocks(
                texts[row], bounds[row], known[row], min_probability
            )
        return [spans_by_row[row] for row in range(len(texts))]

    def _added_in_blocks(
        self, text: str, bounds: list, known: list[Span], min_probability: float
    ) -> list[Span]:
        """Tag a long text block by block in two passes. Only anchor labels are shared across blocks."""

        def tokenize_block(start: int, end: int) -> tuple[int, _TokenizedBatch]:
            window_start = max(0, start - _CONTEXT_LENGTH)
            window_end = end + _CONTEXT_LENGTH
            window_spans = [
                _shift_span(span, -window_start)
                for span in known
                if window_start < span.end and span.start < window_end
            ]
            return window_start, _TokenizedBatch(
                self, [text[window_start:window_end]], [window_spans], min_probability
            )

        anchor_labels, predicted_spans = {}, []
        for start, end in reversed(bounds):
            anchor_labels |= tokenize_block(start, end)[1].told()
        for start, end in bounds:
            offset, batch = tokenize_block(start, end)
            predicted_spans += [
                _shift_span(span, offset)
                for span in batch.spans(anchor_labels)[0]
                if start <= offset + span.start < end
            ]
        return predicted_spans


class _TokenizedBatch:
    """Token graph for a batch of texts. ``telling`` holds the label of each anchor token and 0 for other tokens."""

    def __init__(
        self,
        tagger: PiiTagger,
        texts: list[str],
        known: list[list[Span]],
        min_probability: float,
    ):
        self.field = tagger.field
        self.tokens = Tokens(texts)
        self.min_probability = min_probability
        observed_labels = self.tokens.labels_of(known, default=-1)
        similarity_keys = self.tokens.likenesses(observed_labels)
        self.graph = tagger.space.graph(self.tokens, observed_labels, similarity_keys)
        self.telling = np.zeros(len(observed_labels), np.intp)
        self.mentions = np.where(
            similarity_keys,
            similarity_keys + 2 * self.tokens.text_no.astype(np.uint64),
            0,
        )
        chain_edges, skip_edges = self.graph.edges
        for label, first, last in self._runs(
            replace(self.graph, edges=(chain_edges, skip_edges[:, :0]))
        ):
            self.telling[first : last + 1] = label

    def told(self) -> dict[int, int]:
        """Map each key in ``mentions`` to its first anchor label. Similar tokens within a text share a key."""
        anchor_indices = np.flatnonzero(
            np.isin(self.telling, _SHARED_LABELS) & (self.mentions > 0)
        )[::-1]
        return dict(
            zip(
                self.mentions[anchor_indices].tolist(),
                self.telling[anchor_indices].tolist(),
            )
        )

    def spans(self, anchor_labels: dict[int, int]) -> list[list[Span]]:
        tokens = self.tokens
        shared_labels = self.telling.copy()
        mention_indices = np.flatnonzero(
            np.isin(self.mentions, np.fromiter(anchor_labels, np.uint64))
        )
        shared_labels[mention_indices] = [
            anchor_labels[mention]
            for mention in self.mentions[mention_indices].tolist()
        ]
        spans_by_row = [[] for _ in tokens.text_starts]
        for label, first, last in self._runs(replace(self.graph, shared=shared_labels)):
            span = Span(
                LABELS[label], int(tokens.starts[first]), int(tokens.ends[last])
            )
            row = tokens.text_no[first]
            spans_by_row[row].append(_shift_span(span, -int(tokens.text_starts[row])))
        return spans_by_row

    def _runs(self, graph: skip_chain.TokenGraph) -> list[tuple[int, int, int]]:
        """Return the label and the first and last token indices of each run of PII tokens.

        Loopy belief propagation can reinforce a label without evidence. A run is therefore kept only if one of
        its tokens, or another mention of that token, is classified as PII by its own potential.
        """
        (marginals, unary_probs), tokens = self.field.marginals(graph), self.tokens
        candidates = np.flatnonzero(
            (marginals[0] <= 1 - self.min_probability) & (graph.given < 0)
        )
        labels = marginals[1:, candidates].argmax(axis=0) + 1
        gaps = tokens.starts[candidates] - np.roll(tokens.ends[candidates], 1)
        is_run_start = changes(
            tokens.text_no[candidates], labels, candidates - np.arange(len(candidates))
        ) | (gaps > _MAX_GAP)
        has_evidence = _propagate_mention_flags(unary_probs[0] < 0.5, *graph.edges[1])[
            candidates
        ]
        runs = pairwise([*np.flatnonzero(is_run_start), len(candidates)])
        return [
            (labels[start], candidates[start], candidates[end - 1])
            for start, end in runs
            if has_evidence[start:end].any()
        ]


def _shift_span(span: Span, offset: int) -> Span:
    return Span(span.kind, span.start + offset, span.end + offset)


def train_tagger(examples: Iterable[tuple[str, list[Span]]]) -> PiiTagger:
    """Train a tagger on texts annotated with all their PII spans. Span kinds must be in ``LABELS``."""
    examples = list(examples)
    feature_space = FeatureSpace.of(Tokens([text for text, _ in examples]))
    batches = []
    for batch in batched(examples, _EXAMPLES_PER_BATCH):
        texts, spans = map(list, zip(*batch))
        tokens = Tokens(texts)
        observed_labels = tokens.labels_of(
            [find_pattern_spans(text) for text in texts], default=-1
        )
        graph = feature_space.graph(
            tokens, observed_labels, tokens.likenesses(observed_labels)
        )
        batches.append(
            (
                graph,
                np.where(
                    observed_labels >= 0,
                    observed_labels,
                    tokens.labels_of(spans, default=0),
                ),
            )
        )
    return PiiTagger(
        feature_space, skip_chain.train(batches, feature_space.n_features, len(LABELS))
    )


def fit_pii_tagger(
    docs: DataFrame,
    sample_rows: int = 2000,
    sample_bytes: int = 8 << 20,
    n_examples: int = 4000,
) -> PiiTagger:
    """Train a tagger for an unlabeled corpus on ``n_examples`` passages with synthetic PII.

    The passages come from a sample of at most ``sample_rows`` texts and ``sample_bytes`` bytes. If there is no
    text to sample, random words are used instead.
    """
    sample = sampling.collect_sampled_rows(
        docs,
        sampling.draw(sampling.build_sampling_frame(docs), sample_rows, sample_bytes),
    )
    return train_tagger(
        generate_synthetic_examples([row["text"] for row in sample], n_examples)
    )


def find_pii(
    docs: DataFrame, tagger: PiiTagger, min_probability: float = 0.8
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, in which each span is replaced by its kind, as in ``[EMAIL]``.

    A span has a ``kind``, ``start`` and ``end`` offsets (code points, end exclusive) and a ``by_pattern`` flag.
    Spans are sorted by kind in ``LABELS`` order, then by start. Pattern spans are always included; the CRF adds
    tokens whose PII probability is at least ``min_probability``.

    Null and empty texts have no spans and redact to an empty string. Each text is tagged in full and
    independently, so ids may be null and duplicate rows get the same result. Long texts are tagged in blocks that
    share anchor labels. Other columns pass through unless their name matches an output column. Empty input
    produces empty output.
    """
    tag_udf = sliced_udf(
        lambda texts: _tag_texts(texts.to_pylist(), tagger, min_probability),
        _RESULT_SCHEMA,
    )

    def build_annotations(text: Column) -> Column:
        result = tag_udf(text)
        return struct(
            result["spans"].alias("pii_spans"),
            coalesce(result["redacted"], text).alias("redacted_text"),
        )

    return annotate(docs, build_annotations)


def _propagate_mention_flags(
    flags: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Propagate flags both ways along skip edges, which link earlier ``sources`` to later ``targets``."""
    chain_ids = np.cumsum(sources != np.roll(targets, 1))
    in_flagged_chain = (
        np.bincount(chain_ids, flags[sources] | flags[targets])[chain_ids] > 0
    )
    propagated = flags.copy()
    propagated[sources[in_flagged_chain]] = propagated[targets[in_flagged_chain]] = True
    return propagated


def _tag_texts(
    texts: list[str], tagger: PiiTagger, min_probability: float
) -> list[tuple]:
    pattern_spans_by_row = [find_pattern_spans(text) for text in texts]
    results = []
    for text, pattern_spans, crf_spans in zip(
        texts,
        pattern_spans_by_row,
        tagger.added_spans(texts, pattern_spans_by_row, min_probability),
    ):
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in crf_spans
        ]
        spans.sort(key=lambda span: (LABELS.index(span[0]), span[1]))
        results.append(
            (spans, _redact_spans(text, pattern_spans + crf_spans) if spans else None)
        )
    return results


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with its kind. Overlapping spans are merged and take the kind of the first."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
