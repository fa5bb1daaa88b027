"""Tests for language identification, quality scoring and training data selection, using synthetic languages."""

import random
import tracemalloc
import zlib

import numpy as np
import pytest

from cellweave.llm import language, quality, reports, sampling
from cellweave.llm.language import fit_language_model, keep_languages
from cellweave.llm.quality import fit_quality_model
from tests.compare import rows
from tests.llm import brute_force, made_up
from tests.llm.made_up import generate_prose


@pytest.fixture(scope="module")
def languages(spark):
    labeled_rows = [
        (seed, generate_prose(seed, 200, lang), lang)
        for seed in range(5)
        for lang in ("north", "south")
    ]
    invalid_rows = [
        (10, generate_prose(10, 50), None),
        (11, "1234", "digits"),
        (12, generate_prose(12, 50), "und"),
    ]
    return fit_language_model(
        spark.createDataFrame(made_up.table("documents", labeled_rows + invalid_rows))
    )


def test_detects_language_mixture_and_ignores_single_foreign_word(languages):
    texts = [
        f"{generate_prose(20, 140)} {generate_prose(21, 60, 'south')}",
        f"{generate_prose(20, 200, 'south')} karito",
    ]
    (lang, score, mixture), (other_lang, other_score, other_mixture) = (
        languages.predict(texts)
    )
    assert languages.languages == ["north", "south"]
    assert (lang, score) == ("north", pytest.approx(0.7, abs=0.01))
    assert dict(mixture) == pytest.approx({"north": 0.7, "south": 0.3}, abs=0.01)
    assert other_lang == "south" and other_score > 0.98 and len(other_mixture) == 1


def test_detects_and_keeps_uniform_mixture_of_six_languages(spark):
    def generate_text(seed, letters):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(200))

    alphabets = ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]
    labeled_rows = [
        (0, generate_text(seed, letters), letters)
        for letters in alphabets
        for seed in range(5)
    ]
    model = fit_language_model(
        spark.createDataFrame(made_up.table("documents", labeled_rows))
    )
    mixed_text = " ".join(generate_text(9, letters) for letters in alphabets)
    assert dict(model.predict([mixed_text])[0][2]) == pytest.approx(
        dict.fromkeys(alphabets, 1 / 6), abs=0.005
    )
    docs = made_up.documents(spark, [mixed_text])
    assert [
        keep_languages(docs, model, alphabets[:n], 0.9).count() for n in (6, 5)
    ] == [1, 0]


def test_mixture_proportions_match_maximum_likelihood_grid_search(languages):
    text = (
        f"{generate_prose(1, 37)} {generate_prose(2, 21, 'south')} совсем другой язык"
    )
    steps = np.arange(0, 1, 0.004)
    grid = np.array(
        [
            (north, south, 1 - north - south)
            for north in steps
            for south in steps
            if north + south <= 1
        ]
    )
    log_likelihoods = np.log(
        grid @ languages._likelihoods(language._Words([text]))
    ).sum(axis=1)
    expected = dict(zip(languages.languages, grid[log_likelihoods.argmax()]))
    assert dict(languages.predict([text])[0][2]) == pytest.approx(expected, abs=0.005)


def test_long_text_is_fully_processed_with_bounded_memory(languages):
    text = (
        f"{generate_prose(1, 1000)} " * 900
        + f"{generate_prose(2, 1000, 'south')} " * 600
    )
    tracemalloc.start()
    (_, _, mixture), peak_bytes = (
        languages.predict([text])[0],
        tracemalloc.get_traced_memory()[1],
    )
    tracemalloc.stop()
    assert (
        len(text) > 7e6
        and peak_bytes < 80e6
        and dict(mixture) == pytest.approx({"north": 0.6, "south": 0.4}, abs=0.005)
    )


def test_prediction_is_independent_of_other_texts_in_batch(languages):
    texts = [
        "",
        "ka",
        "\N{COMBINING ACUTE ACCENT}",
        generate_prose(1, 30, "south").upper(),
        "42",
        generate_prose(2, 9),
        "漢字 かな",
    ]
    predictions = languages.predict(texts)
    assert [prediction[0] for prediction in predictions[:6]] == [
        "und",
        "north",
        "und",
        "south",
        "und",
        "north",
    ]
    for text, (lang, score, _) in zip(texts, predictions):
        assert languages.predict([text])[0][:2] == (
            lang,
            pytest.approx(score, abs=1e-6),
        )


def test_filters_out_unknown_scripts_and_unselected_languages(spark, languages):
    docs = made_up.documents(
        spark,
        [
            generate_prose(1, 20),
            generate_prose(1, 20, "south"),
            "это совсем другой язык",
            "12",
            None,
        ],
    )
    assert rows(keep_languages(docs, languages), "doc_id") == [(0,), (1,)]
    assert rows(keep_languages(docs, languages, ["south"]), "doc_id") == [(1,)]


@pytest.mark.parametrize(
    "report, n_folds, fold",
    [(reports.quality_report, 3, 1), (reports.language_report, 4, 2)],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tmp_path_factory, report, n_folds, fold
):
    def run_report(corrupt_labels):
        docs, labels = [], []
        for doc_id in range(40):
            held_out = zlib.crc32(str(doc_id).encode()) % n_folds == fold
            label = doc_id % 2
            lang = ["north", "south"][label]
            docs.append(
                (
                    doc_id,
                    generate_prose(doc_id, 60, lang),
                    "west" if corrupt_labels and held_out else lang,
                )
            )
            labels.append((doc_id, 1 - label if corrupt_labels and held_out else label))
        return rows(
            report(
                spark,
                made_up.write(
                    tmp_path_factory.mktemp("folds"), documents=docs, labels=labels
                ),
            )
        )

    assert run_report(corrupt_labels=True) == run_report(corrupt_labels=False)


def test_single_class_model_returns_smoothed_prior(spark):
    labels = spark.createDataFrame(
        made_up.table("labels", [(0, 1), (1, 1), (2, 0), (2, 1)])
    )
    model = fit_quality_model(made_up.documents(spark, ["a", "b", "tied"]), labels)
    assert list(model.scores([b"anything", b"else" * 999, b""])) == pytest.approx(
        [0.75, 0.75, 0]
    )


def test_sampling_respects_limits_and_ignores_partitioning_and_duplicates(spark):
    docs = made_up.documents(
        spark, [f"text {number:05}" for number in range(50)] * 3 + ["long" * 50]
    )
    row_limited, byte_limited = (
        [
            row["text"]
            for row in sampling.collect_sampled_rows(
                df, sampling.draw(sampling.build_sampling_frame(df), *limits)
            )
        ]
        for df, limits in ((docs, (20, 1000)), (docs.repartition(7), (60, 125)))
    )
    assert (
        len(set(row_limited)) == len(row_limited) == 20
        and byte_limited == row_limited[:12]
    )


def test_quality_scores_match_reference_implementation(spark):
    good, bad = (
        [generate_prose(seed, 20 + 30 * seed, lang) for seed in range(12)]
        for lang in ("north", "south")
    )
    mixed_texts = [
        f"{generate_prose(40, 40 * tenths)} {generate_prose(41, 400 - 40 * tenths, 'south')}"
        for tenths in range(1, 10)
    ]
    texts = [
        *mixed_texts,
        generate_prose(42, 3000),
        generate_prose(43, 5, "south"),
        "совсем другой язык",
        "x",
        "",
        None,
    ]
    model = quality._fit_from_samples(
        *([text.encode() for text in samples] for samples in (good, bad)),
        good_share=0.7,
    )
    actual = rows(
        quality.score_quality(made_up.documents(spark, texts), model),
        "doc_id",
        "score",
        "predicted",
    )
    expected = brute_force.quality_scores(
        good, bad, 0.7, [text or "" for text in texts]
    )
    assert [score for _, score, _ in sorted(actual)] == pytest.approx(
        expected, abs=1e-4
    )
    assert [predicted for _, _, predicted in sorted(actual)] == [
        score >= 0.5 for score in expected
    ]
    assert expected[0] < 0.5 < expected[8]
