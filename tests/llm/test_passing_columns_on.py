"""Operators that add columns preserve every row and all other columns, regardless of column names."""

from collections import Counter

import pytest

from cellweave.llm import bpe
from cellweave.llm.decontamination import find_contamination
from cellweave.llm.language import fit_language_model, identify_languages
from cellweave.llm.main_text import extract_main_text
from cellweave.llm.pii import find_pii, fit_pii_tagger
from cellweave.llm.quality import fit_quality_model, score_quality
from cellweave.llm.repeated_spans import remove_repeated_spans
from cellweave.llm.token_counts import count_tokens
from tests.compare import stored
from tests.llm.made_up import CLASHING

# Input columns that each operator overwrites because their names collide with its output columns.
OVERWRITTEN_COLUMNS = {
    "spans": {"kept_text"},
    "round_trip": {"token_ids"},
    "quality": {"Score"},
    "pii": {"pii_spans"},
    "contamination": {"n_words"},
    "counts": {"n_tokens"},
    "main_text": set(),
    "language": {"lang_pred", "Score"},
}


@pytest.fixture(scope="module")
def outcomes(spark, odd_texts, pool, byte_level):
    docs, labels, benchmark = (
        stored(spark, odd_texts, name) for name in ("documents", "labels", "benchmark")
    )
    operators = {
        "spans": lambda: remove_repeated_spans(docs),
        "round_trip": lambda: bpe.decode(
            bpe.encode(docs, byte_level, leaf_bytes=100), byte_level
        ),
        "quality": lambda: score_quality(docs, fit_quality_model(docs, labels)),
        "pii": lambda: find_pii(docs, fit_pii_tagger(docs, n_examples=100)),
        "contamination": lambda: find_contamination(docs, benchmark),
        "counts": lambda: count_tokens(docs, byte_level),
        "main_text": lambda: extract_main_text(docs.withColumn("html", docs.text)),
        "language": lambda: identify_languages(docs, fit_language_model(docs)),
    }
    return {
        name: pool.submit(lambda op: op().toArrow().to_pydict(), op)
        for name, op in operators.items()
    }


@pytest.mark.parametrize("name", OVERWRITTEN_COLUMNS)
def test_preserves_rows_and_passthrough_columns(outcomes, odd_texts, listed, name):
    actual = outcomes[name].result()
    assert Counter(actual["doc_id"]) == Counter(
        doc_id for doc_id, _ in listed(odd_texts)
    )
    unchanged = {
        column
        for column in CLASHING
        if actual.get(column) == [column] * len(actual["doc_id"])
    }
    assert set(CLASHING) - unchanged == OVERWRITTEN_COLUMNS[name]


def test_bpe_round_trips_with_small_leaves_and_token_counts_match(
    outcomes, odd_texts, listed
):
    tokens = outcomes["round_trip"].result()
    counts = outcomes["counts"].result()
    assert Counter(zip(tokens["doc_id"], tokens["text"])) == Counter(listed(odd_texts))
    lengths = map(len, tokens["token_ids"])
    assert Counter(zip(tokens["doc_id"], lengths)) == Counter(
        zip(counts["doc_id"], counts["n_tokens"])
    )
