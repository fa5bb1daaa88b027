"""PII patterns, belief propagation and the CRF tagger. All names, numbers and credentials are synthetic."""

import itertools
import time
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from cellweave.llm.pii import find_pii, train_tagger
from cellweave.llm.pii_examples import generate_synthetic_examples
from cellweave.llm.pii_patterns import find_pattern_spans
from cellweave.llm.skip_chain import SkipChainCrf, TokenGraph
from tests.compare import rows
from tests.llm import brute_force, made_up

FRAGMENTS = [
    *"@.+- _()ab0159é٣",
    "255",
    "256",
    "a@b.c",
    "1.2",
    ".3.4",
    "4111111111111111",
    "4111 1111 ",
    "+1 555",
]


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_linear_time_patterns_match_reference_implementation(text):
    assert find_pattern_spans(text) == brute_force.pattern_spans(text)


def test_long_near_matches_do_not_take_quadratic_time():
    start_time = time.process_time()
    assert (
        find_pattern_spans(
            f"{'a' * 200_000} @ {'1' * 200_000}.1.1.1 +1{'(' * 200_000} x@{'b' * 200_000}"
        )
        == []
    )
    assert time.process_time() - start_time < 5


def _random_field():
    rng = np.random.default_rng(0)
    couplings = rng.normal(0, 0.3, (2, 3, 3)).astype(np.float32)
    couplings[1] += couplings[1].T
    edges = (np.array([range(5), range(1, 6)]), np.array([[0, 1], [4, 5]]))
    graph = TokenGraph(np.arange(6)[None], edges, np.full(6, -1))
    crf = SkipChainCrf(rng.normal(size=(6, 3)).astype(np.float32), couplings)
    label_sequences = np.array(list(itertools.product(range(3), repeat=6)))
    scores = crf.weights[np.arange(6), label_sequences].sum(axis=1)
    for (src, dst), coupling in zip(edges, couplings):
        scores += coupling[label_sequences[:, src], label_sequences[:, dst]].sum(axis=1)
    return crf, graph, np.eye(3)[label_sequences], np.exp(scores) / np.exp(scores).sum()


def test_loopy_marginals_and_gradients_approximate_exact_inference():
    crf, graph, one_hot, probs = _random_field()
    assert_allclose(
        crf.marginals(graph)[0], np.einsum("n,ntl->lt", probs, one_hot), atol=0.01
    )

    observed_index = 100
    residuals = probs - (np.arange(len(probs)) == observed_index)
    weight_grads, coupling_grads = crf.gradients(
        graph, one_hot[observed_index].argmax(axis=1)
    )
    chain, skip = (
        np.einsum("n,nea,neb->ab", residuals, one_hot[:, a], one_hot[:, b])
        for a, b in graph.edges
    )
    assert_allclose(weight_grads, np.einsum("n,ntl->tl", residuals, one_hot), atol=0.01)
    assert_allclose(coupling_grads, [chain, skip + skip.T], atol=0.03)


@pytest.fixture(scope="module")
def background():
    sentences = [
        made_up.generate_prose(seed, 3 + seed % 9).capitalize() + "."
        for seed in range(2000)
    ]
    return [" ".join(batch) for batch in itertools.batched(sentences, 20)]


@pytest.fixture(scope="module")
def tagger(background):
    return train_tagger(generate_synthetic_examples(background[:80], 3000))


def test_tagger_precision_and_recall_on_held_out_examples(tagger, background):
    texts, true_spans = zip(*generate_synthetic_examples(background[80:], 400, seed=1))
    regex_spans = [find_pattern_spans(text) for text in texts]

    def get_char_positions(spans_by_text):
        spans = (
            (row, *span)
            for row, text_spans in enumerate(spans_by_text)
            for span in text_spans
        )
        return {
            (row, pos)
            for row, _, start, end in spans
            for pos in range(start, end)
            if texts[row][pos].isalnum()
        }

    predicted = get_char_positions(tagger.added_spans(list(texts), regex_spans, 0.8))
    expected = get_char_positions(true_spans) - get_char_positions(regex_spans)
    assert len(predicted & expected) >= 0.98 * len(predicted) and len(
        predicted & expected
    ) >= 0.85 * len(expected)


def test_labels_propagate_to_distant_mentions_only_from_context_cues(
    spark, tagger, background
):
    filler = background[90]
    texts = [
        f"ka Dr. Okafor ri. {filler} ka OKAFOR's to, Lagos mu",
        f"{filler} ka OKAFOR's to, Lagos mu",
        f"ka okafor@mail.example ri. {filler} ka Okafor mu",
        f"ka password=hunter22xq ri. {filler} ka hunter22xq mu 4111 1111 1111 1112",
        "Okafor " * 300 + "ka Lagos mu " * 300,
        "ka +10.20.30.40 ri",
    ]
    redacted_rows = rows(
        find_pii(made_up.documents(spark, texts), tagger), "doc_id", "redacted_text"
    )
    assert [text for _, text in redacted_rows] == [
        f"ka Dr. [NAME] ri. {filler} ka [NAME]'s to, Lagos mu",
        texts[1],
        f"ka [EMAIL] ri. {filler} ka [NAME] mu",
        f"ka password=[SECRET] ri. {filler} ka [SECRET] mu 4111 1111 1111 1112",
        texts[4],
        "ka [PHONE] ri",
    ]


def _extract_added_spans(tagger, text):
    return [
        (kind, text[start:end])
        for kind, start, end in tagger.added_spans(
            [text], [find_pattern_spans(text)], 0.8
        )[0]
    ]


@pytest.mark.parametrize("n_mentions", [1, 3, 10, 100])
@pytest.mark.parametrize(
    "telling, plain, found",
    [
        (
            "set password=hunter22xq now. ",
            "then type hunter22xq again, ",
            ("secret", "hunter22xq"),
        ),
        ("Dr. Okafor came in. ", "and later Okafor left. ", ("name", "Okafor")),
    ],
)
def test_ambiguous_mentions_do_not_override_a_context_cue(
    tagger, n_mentions, telling, plain, found
):
    n_before = n_mentions // 2
    assert (
        _extract_added_spans(
            tagger, plain * n_before + telling + plain * (n_mentions - 1 - n_before)
        )
        == [found] * n_mentions
    )
    assert _extract_added_spans(tagger, plain * n_mentions) == []


def test_similar_tokens_share_a_label(tagger):
    spans = _extract_added_spans(
        tagger, "ka Dr. Okafor ri to Ókafor mu ka Okaffor ri to Okafors mu ka Okapi ri"
    )
    assert [mention for _, mention in spans] == [
        "Okafor",
        "Ókafor",
        "Okaffor",
        "Okafors",
    ]


def test_long_text_is_tagged_consistently_within_memory_limit(tagger, background):
    filler = " ".join(background[80:]).lower() * 250
    tracemalloc.start()
    spans = _extract_added_spans(
        tagger, f"ka Okafor ri {filler} ka a@b.example ri {filler} ka Dr. Okafor ri"
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        spans == [("name", "Okafor")] * 2 and len(filler) > 3e6 and peak_bytes < 120e6
    )


@pytest.mark.parametrize(
    ("prefix", "rest"), [("AKIA", "MADEUP00" * 2), ("ghp_", "madeUp123" * 4)]
)
def test_detects_access_key_by_prefix_without_context(tagger, prefix, rest):
    texts = [
        f"ka to {prefix}{rest} ri mu",
        f"ka to QZWX{rest} ri mu",
        f"ka to {prefix.strip('_')} ri mu",
    ]
    assert tagger.added_spans(texts, [[], [], []], 0.8) == [
        [("secret", 6, 6 + len(prefix + rest))],
        [],
        [],
    ]


@pytest.mark.parametrize("text", ["", "?!", "x"])
def test_empty_or_trivial_text_yields_no_spans(tagger, text):
    assert tagger.added_spans([text], [[]], 0.8) == [[]]
