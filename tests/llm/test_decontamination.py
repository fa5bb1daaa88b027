"""Tests for the suffix automaton and benchmark decontamination, including brute-force comparisons."""

import random
from collections import Counter

import pytest

from cellweave.llm.decontamination import decontaminate, find_contamination
from cellweave.llm.suffix_automaton import SuffixAutomaton
from cellweave.llm.tables import read_text_table
from tests.compare import physical_plan, rows, stored
from tests.llm import brute_force, made_up


@pytest.mark.parametrize("seed", range(40))
def test_automaton_finds_all_matching_windows_and_items(seed):
    rng = random.Random(seed)
    word_lists = [
        rng.choices("abc"[: 1 + seed % 3], k=rng.randint(0, 14)) for _ in range(8)
    ]
    items = [
        (label, words, min(len(words), rng.randint(1, 6)))
        for label, words in enumerate(word_lists)
    ]
    text = rng.choices("aaabbbcd", k=150)
    expected = {
        (start, start + window, label)
        for label, words, window in items
        for item_start in range(len(words) - window + 1)
        for start in range(len(text))
        if words
        and text[start : start + window] == words[item_start : item_start + window]
    }
    matches = SuffixAutomaton(items).matches(text)
    assert {
        (start, end, label) for start, end, labels in matches for label in labels
    } == expected


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        made_up.table(
            "benchmark", [(10, "a b c d e f g h"), (9, "e f g h i j"), (1, "x é")]
        )
    )


@pytest.mark.parametrize("shard_bytes", [15, 30, 1000])
def test_removes_spans_by_length_or_coverage_regardless_of_shard_size(
    spark, benchmark, shard_bytes
):
    docs = made_up.documents(
        spark, ["So: A b, c d e f g h i j. End", "é a b c d!", "g h i (é)", "X É", None]
    )
    result = find_contamination(
        docs, benchmark, min_words=5, min_coverage=0.5, shard_bytes=shard_bytes
    )
    assert [
        row[1:]
        for row in rows(
            result, "doc_id", "n_hit", "item_ids", "hit_spans", "clean_text"
        )
    ] == [
        (10, ["10", "9"], [(4, 24)], "So: . End"),
        (5, ["1", "10"], [(0, 10)], "!"),
        (4, ["1", "9"], [(0, 9)], ")"),
        (1, ["1"], [(0, 1)], " É"),
        (0, [], [], None),
    ]


def test_documents_are_scanned_once_without_shuffle(shuffling_spark, odd_texts):
    docs, items = (
        read_text_table(shuffling_spark, odd_texts, name)
        for name in ("documents", "benchmark")
    )
    plan = physical_plan(decontaminate(docs, items))
    assert (
        plan.count(") Scan parquet") == plan.count(") ArrowEvalPython") == 1
        and "Exchange" not in plan
    )


def test_removes_contaminated_spans_and_drops_documents_above_threshold(
    spark, benchmark
):
    docs = made_up.documents(spark, ["x é", "one two x é three", "clean", None])
    assert rows(decontaminate(docs, benchmark, max_hit_share=0.5)) == [
        (1, "one two  three"),
        (2, "clean"),
        (3, None),
    ]
    assert decontaminate(docs, benchmark.limit(0)).count() == 4


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_contamination_with_small_shards_matches_brute_force(
    request, odd_texts, listed, session
):
    docs, items = (
        stored(request.getfixturevalue(session), odd_texts, name)
        for name in ("documents", "benchmark")
    )
    actual = find_contamination(docs, items, shard_bytes=150).selectExpr(
        "doc_id", "n_words", "n_hit", "size(item_ids)"
    )
    expected = brute_force.contamination(
        listed(odd_texts), rows(items, "item_id", "text")
    )
    assert Counter(rows(actual)) == Counter(row[:4] for row in expected)


def test_20_mb_benchmark_requires_single_document_scan(spark, tmp_path, monkeypatch):
    words_expr = "transform(sequence(1, 250), place -> 'w' || pmod(xxhash64(id, place), 10000000))"
    items = spark.range(10_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    item_words = items.where("item_id = 77").first().text.split()
    texts = [
        " ".join(["so", *item_words[100:112], "on"]),
        " ".join(item_words[:9]),
        made_up.generate_prose(1, 50),
    ]
    docs = stored(
        spark, made_up.write(tmp_path, documents=list(enumerate(texts))), "documents"
    )
    monkeypatch.setattr(
        "cellweave.llm.decontamination.stage", lambda _: pytest.fail("a further pass")
    )
    result = find_contamination(docs, items)
    plan_tree = physical_plan(result).partition("\n\n")[0]
    assert items.selectExpr("sum(length(text))").first()[0] > 20e6
    assert plan_tree.count("Scan") == 1 and "Exchange" not in plan_tree
    assert rows(result, "doc_id", "n_hit", "item_ids") == [
        (0, 12, ["77"]),
        (1, 0, []),
        (2, 0, []),
    ]
