"""License detection on synthetic documents with verbatim and deliberately edited notices."""

import random

import pytest

from cellweave.llm import licenses
from cellweave.llm.license_texts import NAME, NOTICE, PARAGRAPHS, PHRASES
from cellweave.llm.licenses import scan_licenses
from cellweave.runtime import stage
from tests.compare import physical_plan, shuffled_columns
from tests.llm import made_up
from tests.llm.brute_force import edit_distance, split_words

TEMPLATE_SCHEMA = "label string, kind string, text string, min_score double"


def _find_license_spans(spark, texts, kind=NOTICE, **scan_options):
    results = (
        scan_licenses(made_up.documents(spark, texts), **scan_options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(*span[:3], span.score) for span in row.license_spans if span.kind == kind]
        for row in results
    ]


def _embed_in_prose(words):
    return " ".join(
        [made_up.generate_prose(0, 50), *words, made_up.generate_prose(1, 50)]
    )


def _apply_random_edits(words, positions, seed):
    """Return a copy of ``words`` with a random insertion, deletion or substitution at each of ``positions``."""
    rng, edited = random.Random(seed), list(words)
    for pos in sorted(positions, reverse=True):
        edited[pos : pos + 1] = rng.choice([["zzz", edited[pos]], [], ["zzz"]])
    return edited


def test_each_notice_matches_only_its_own_label(spark):
    notices = [*PHRASES, *PARAGRAPHS.items()]
    actual = _find_license_spans(
        spark,
        [
            _embed_in_prose(["/*", text.upper().replace(" ", "\n * ", 3), "*/"])
            for _, text in notices
        ],
    )
    assert actual == [
        [(50, 50 + len(split_words(text)), label, 1.0)] for label, text in notices
    ]


def test_diagonals_merge_across_edits_and_score_matches_edit_similarity(
    shuffling_spark,
):
    cases = []
    for seed, label in enumerate(
        ["mit", "isc", "apache-2.0", "unlicense", "bsd-3-clause"] * 4
    ):
        words = split_words(PARAGRAPHS[label])
        cases.append(
            (
                label,
                words,
                _apply_random_edits(
                    words, range(4 + seed % 4, len(words) - 4, 7), seed
                ),
            )
        )
    actual = _find_license_spans(
        shuffling_spark, [_embed_in_prose(edited) for *_, edited in cases]
    )
    for (label, words, edited), spans in zip(cases, actual, strict=True):
        assert spans == [
            (
                50,
                50 + len(edited),
                label,
                pytest.approx(1 - edit_distance(words, edited) / len(words)),
            )
        ]


def test_score_never_overestimates_similarity_with_clustered_edits(spark):
    words = split_words(PARAGRAPHS["mit"])
    texts = [
        _apply_random_edits(
            words, random.Random(seed).sample(range(len(words)), seed), seed
        )
        for seed in range(30)
    ]
    actual = _find_license_spans(spark, [" ".join(text) for text in texts])
    assert all(actual[:8]) and not any(actual[22:])
    for text, spans in zip(texts, actual):
        for start, end, _, score in spans:
            assert (
                0.8
                <= score
                <= 1 - edit_distance(words, text[start:end]) / len(words) + 1e-12
            )


def test_ignores_scattered_or_out_of_order_ngram_matches(spark):
    words = split_words(PARAGRAPHS["mit"])
    chunks = [" ".join(words[start : start + 5]) for start in range(0, len(words), 5)]
    swapped = [chunk for pair in zip(chunks[1::2], chunks[::2]) for chunk in pair]
    texts = [
        " ".join(swapped),
        f" {made_up.generate_prose(2, 4)} ".join(chunks),
        " ".join(words[:50]),
        made_up.generate_prose(3, 999),
    ]
    assert _find_license_spans(spark, texts) == [[]] * 4


def test_adjacent_notices_in_long_text_are_not_merged(spark):
    labels = [
        "gpl-3.0",
        "gpl-3.0",
        "lgpl-2.1",
        "bsd-2-clause",
        "bsd-2-clause",
        "isc",
    ] * 40
    expected, start = [], 200_000
    for label in labels:
        expected.append(
            (start, start + len(split_words(PARAGRAPHS[label])), label, 1.0)
        )
        start = expected[-1][1]
    assert _find_license_spans(
        spark,
        ["\n".join([made_up.generate_prose(4, 200_000), *map(PARAGRAPHS.get, labels)])],
    ) == [expected]


def test_handles_self_overlapping_duplicate_and_empty_custom_templates(spark):
    template_rows = [("ha", NAME, "ha ha ha ha", None)] * 2 + [
        ("x", NAME, "WTFPL", 1.0),
        ("", NAME, "...", 1.0),
        (None,) * 4,
    ]
    texts = ["Ha ha ha ha ha, wtfpl", "ha ha ha"]
    actual = _find_license_spans(
        spark,
        texts,
        NAME,
        templates=spark.createDataFrame(template_rows, TEMPLATE_SCHEMA),
        gram_words=2,
    )
    assert actual == [[(0, 4, "ha", 1.0), (1, 5, "ha", 1.0), (5, 6, "x", 1.0)], []]
    assert _find_license_spans(
        spark, texts, NAME, templates=spark.createDataFrame([], TEMPLATE_SCHEMA)
    ) == [[], []]


def test_texts_are_scanned_once_without_python_and_never_shuffled(
    spark, odd_texts, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        licenses, "stage", lambda df: captured_dfs.append(df) or stage(df)
    )
    captured_dfs.append(
        scan_licenses(spark.read.parquet(f"{odd_texts}/documents.parquet"))
    )
    plan_text = "".join(map(physical_plan, captured_dfs))
    assert (
        plan_text.count("text:string") == 1
        and "Python" not in plan_text
        and "Arrow" not in plan_text
    )
    shuffled = {
        name for df in captured_dfs for names in shuffled_columns(df) for name in names
    }
    assert shuffled and not shuffled & {"text", "words", "gram"}
