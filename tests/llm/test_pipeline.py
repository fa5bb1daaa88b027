"""Corpus pipeline tests: each stage in isolation, and an end-to-end run with a restart."""

from collections import Counter

import pytest

import corpus_pipeline
from cellweave.llm import bpe
from tests.compare import rows, stored
from tests.llm import brute_force, made_up
from tests.llm.made_up import generate_prose

FILTERS = dict(corpus_pipeline.STAGES[:-1])


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a corpus with clean documents (IDs 0-9) and one document for each filter stage to drop (IDs 20+)."""
    clean_docs = [
        (doc_id, generate_prose(doc_id, 100, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 5)
    ]
    benchmark_text = generate_prose(50, 12)
    texts_to_drop = [
        "1 2 3",
        clean_docs[0][1].replace(" ", "\t"),
        made_up.edited(clean_docs[2][1], 1, 0),
        f"{generate_prose(51, 80)} {benchmark_text}",
    ]
    docs = (
        clean_docs
        + [(20 + i, text, "north") for i, text in enumerate(texts_to_drop)]
        + clean_docs[:1]
    )
    return made_up.write(
        tmp_path_factory.mktemp("planted"),
        documents=docs,
        benchmark=[(1, benchmark_text)],
    )


@pytest.fixture(scope="module")
def started(spark, planted, odd_texts, no_texts, pool):
    docs = stored(spark, odd_texts, "documents")
    return {
        "planted": pool.submit(corpus_pipeline.run, spark, planted, f"{planted}/out"),
        "empty": pool.submit(corpus_pipeline.run, spark, no_texts),
        **{
            name: pool.submit(
                lambda key: FILTERS[key](spark, docs, odd_texts).toArrow(), name
            )
            for name in FILTERS
        },
    }


def test_each_stage_drops_expected_rows_and_rerun_skips_completed_stages(
    spark, started, planted, listed, byte_level, monkeypatch
):
    tokens = started["planted"].result()
    assert (
        rows(bpe.decode(tokens, byte_level), "doc_id", "text") == listed(planted)[:10]
    )
    row_counts = [
        stored(spark, f"{planted}/out/{name}/attempt-1", "documents").count()
        for name in FILTERS
    ]
    assert row_counts == [14, 12, 11, 10]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, planted, f"{planted}/out").count() == 10


def test_empty_input_yields_empty_output_with_expected_schema(started):
    tokens = started["empty"].result()
    assert tokens.isEmpty() and tokens.schema == started["planted"].result().schema


@pytest.mark.parametrize("name", FILTERS)
def test_filter_returns_unmodified_subset_of_edge_case_rows(
    spark, started, odd_texts, name
):
    source = stored(spark, odd_texts, "documents").toArrow()
    filtered = started[name].result()
    assert (
        filtered.column_names == source.column_names
        and 0 < filtered.num_rows < source.num_rows
    )
    assert Counter(map(str, filtered.to_pylist())) <= Counter(
        map(str, source.to_pylist())
    )


@pytest.mark.parametrize(
    "name, report",
    [
        ("exact_dedup", brute_force.exact_duplicate_report),
        ("near_dedup", brute_force.near_duplicate_report),
    ],
)
def test_deduplication_keeps_one_row_per_group_even_with_identical_rows(
    started, odd_texts, listed, name, report
):
    distinct_rows = list(set(listed(odd_texts)))
    expected = Counter(row[0] for row in report(distinct_rows) if row[3])
    assert Counter(started[name].result()["doc_id"].to_pylist()) == expected


def test_decontamination_keeps_exactly_the_rows_without_benchmark_overlap(
    spark, started, odd_texts, listed
):
    benchmark_items = rows(stored(spark, odd_texts, "benchmark"), "item_id", "text")
    expected = Counter(
        row[0]
        for row in brute_force.contamination(listed(odd_texts), benchmark_items)
        if not row[-1]
    )
    assert (
        Counter(started["decontamination"].result()["doc_id"].to_pylist()) == expected
    )


def test_language_filter_keeps_exactly_the_rows_with_letters_with_or_without_lang_column(
    spark, started, odd_texts, listed
):
    unlabeled_df = FILTERS["language_id"](
        spark, stored(spark, odd_texts, "documents").drop("lang"), odd_texts
    )
    expected = Counter(
        doc_id for doc_id, text in listed(odd_texts) if any(map(str.isalpha, text))
    )
    for filtered in (started["language_id"].result(), unlabeled_df.toArrow()):
        assert Counter(filtered["doc_id"].to_pylist()) == expected


def test_tokenization_round_trips_all_edge_case_rows(
    spark, odd_texts, listed, byte_level
):
    tokens = corpus_pipeline.encode_tokens(
        spark, stored(spark, odd_texts, "documents"), odd_texts
    )
    assert Counter(rows(bpe.decode(tokens, byte_level), "doc_id", "text")) == Counter(
        listed(odd_texts)
    )


def test_keeps_multilingual_text_only_if_known_language_share_meets_threshold(spark):
    labeled_rows = [
        (seed, generate_prose(seed, 200, lang), lang)
        for seed, lang in enumerate(["north", "south"] * 3)
    ]
    mixed_text = f"{generate_prose(7, 25)} {generate_prose(8, 25, 'south')} {'совсем другой ' * 25}"
    docs = spark.createDataFrame(
        made_up.table("documents", [*labeled_rows, (9, mixed_text)])
    )
    assert [
        corpus_pipeline.keep_known_languages(spark, docs, "", min_share).count()
        for min_share in (0.3, 0.6)
    ] == [7, 6]
