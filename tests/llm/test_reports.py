"""Test each report on sample, edge-case and empty tables using brute-force or SQL references, or held-out accuracy."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pytest

from cellweave.llm import reports
from cellweave.sources.tables import table_path
from tests.compare import get_job_sql
from tests.llm import brute_force

COLUMNS = {
    "repeated_span_report": "doc_id n_bytes n_removed n_spans kept_sha256:string",
    "round_trip_report": "doc_id n_tokens ids_sha256:string decoded_sha256:string",
    "quality_report": "doc_id held_out:bool score:double predicted:int32",
    "personal_data_report": "doc_id n_email n_ip n_card n_phone base_sha256:string spans:string",
    "contamination_report": "doc_id n_words n_hit n_items items_sha256:string contaminated:bool",
    "token_count_report": "doc_id n_bytes n_tokens over_limit:bool",
    "main_text_report": "page_id url:string text:string n_chars",
    "language_report": "doc_id held_out:bool lang_pred:string score:double",
    "near_duplicate_report": "doc_id n_shingles component_id kept:bool",
    "exact_duplicate_report": "doc_id keep_id group_size kept:bool text_sha256:string",
    "spelling_report": "word:string form:string root:string n n_near form_n",
    "prefix_trie_report": (
        "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256:string first_position"
    ),
    "license_report": "doc_id n_words n_base first_word last_word base_labels:string labels:string score:double",
}
# Columns with method-specific results that go beyond fixed-pattern matches.
OPEN_ENDED_COLUMNS = {"spans", "labels", "score"}
TABLES = ["medium", "odd_texts", "no_texts"]


@pytest.fixture(scope="module")
def result(request, spark, pool):
    """Return a getter for a report's Arrow table on a dataset. The first request runs the report on all datasets."""
    folders = {tables: request.getfixturevalue(tables) for tables in TABLES}
    futures = {}

    def get_result(name, tables):
        if name not in futures:
            job = getattr(reports, name)
            futures[name] = {
                key: pool.submit(lambda path: job(spark, path).toArrow(), path)
                for key, path in folders.items()
            }
        return futures[name][tables].result()

    return get_result


def _rows(table):
    return Counter(tuple(row.values()) for row in table.to_pylist())


@pytest.mark.parametrize("name", COLUMNS)
def test_schema_is_stable_and_empty_input_returns_no_rows(result, name):
    for tables in TABLES:
        fields = [
            f"{field.name}:{field.type}".removesuffix(":int64")
            for field in result(name, tables).schema
        ]
        assert " ".join(fields) == COLUMNS[name]
    assert result(name, "no_texts").num_rows == 0


@pytest.mark.parametrize("tables", TABLES[:2])
@pytest.mark.parametrize(
    "name", [name for name in COLUMNS if hasattr(brute_force, name)]
)
def test_report_matches_brute_force(request, result, listed, name, tables):
    actual = result(name, tables)
    actual = actual.select(
        [column for column in actual.column_names if column not in OPEN_ENDED_COLUMNS]
    )
    assert _rows(actual) == Counter(
        getattr(brute_force, name)(listed(request.getfixturevalue(tables)))
    )


@pytest.mark.parametrize("tables", TABLES[:2])
def test_contamination_matches_brute_force(request, spark, result, listed, tables):
    folder = request.getfixturevalue(tables)
    items = (
        spark.read.parquet(table_path(folder, "benchmark"))
        .select("item_id", "text")
        .collect()
    )
    assert _rows(result("contamination_report", tables)) == Counter(
        brute_force.contamination(listed(folder), items)
    )


@pytest.mark.parametrize("tables", TABLES)
@pytest.mark.parametrize(
    "name", [name for name in COLUMNS if get_job_sql(getattr(reports, name))]
)
def test_report_matches_sql(request, result, name, tables):
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.read_parquet(
                table_path(request.getfixturevalue(tables), view)
            ).create_view(view)
        expected = connection.sql(get_job_sql(getattr(reports, name))).to_arrow_table()
    assert result(name, tables).schema.types == expected.schema.types
    assert _rows(result(name, tables)) == _rows(expected)


def _assert_held_out_fold(actual, fold, n_folds):
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in actual.doc_id
    ]


def test_quality_scores_are_accurate_and_calibrated_on_held_out_labels(
    result, medium, local
):
    actual = result("quality_report", "medium").to_pandas()
    _assert_held_out_fold(actual, 1, 3)
    assert (
        actual.score.between(0, 1).all()
        and (actual.predicted == (actual.score >= 0.5)).all()
    )
    held_out = actual[actual.held_out].merge(local(medium, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.85
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.03


def test_language_predictions_are_accurate_on_held_out_documents(result, medium, local):
    actual = (
        result("language_report", "medium")
        .to_pandas()
        .merge(local(medium, "documents"))
    )
    _assert_held_out_fold(actual, 2, 4)
    assert actual.score.between(0, 1).all()
    assert (actual.lang_pred == actual.lang)[actual.held_out].mean() >= 0.98


@pytest.mark.parametrize("name", ["quality_report", "language_report"])
def test_all_edge_case_rows_are_scored_and_null_ids_are_not_held_out(
    result, odd_texts, listed, name
):
    actual = result(name, "odd_texts").to_pylist()
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in listed(odd_texts)
    )
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert {row["held_out"] for row in actual if row["doc_id"] is None} == {False}
    empty_doc_ids = {doc_id for doc_id, text in listed(odd_texts) if not text} - {None}
    assert {row["score"] for row in actual if row["doc_id"] in empty_doc_ids} == {0.0}


def test_language_is_undetermined_iff_text_has_no_letters(result, odd_texts, listed):
    actual = [
        row["doc_id"]
        for row in result("language_report", "odd_texts").to_pylist()
        if row["lang_pred"] == "und"
    ]
    assert Counter(actual) == Counter(
        doc_id for doc_id, text in listed(odd_texts) if not any(map(str.isalpha, text))
    )


def test_pii_spans_include_credentials_and_skip_clean_documents(result, medium, listed):
    texts, n_credentials = dict(listed(medium)), 0
    for row in result("personal_data_report", "medium").to_pylist():
        text = texts[row["doc_id"]]
        spans = {
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row["spans"])
        }
        credentials = {
            ("secret", *match.span(1))
            for match in re.finditer(r'\b(?:password=|token = ")(\w+)', text)
        }
        assert spans >= credentials | set(brute_force.pattern_spans(text))
        assert not spans or re.search("[0-9@]", text)
        n_credentials += len(credentials)
    assert n_credentials


def test_extracts_article_text_from_sample_pages(result, medium, local):
    actual = (
        result("main_text_report", "medium").to_pandas().merge(local(medium, "pages"))
    )
    assert len(actual) == len(local(medium, "pages"))
    for page in actual.itertuples():
        blocks = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert page.text == "\n".join(filter(None, lines)) and page.n_chars == len(
            page.text
        )


def test_returns_one_row_per_edge_case_page(result):
    actual = result("main_text_report", "odd_texts").to_pylist()
    assert Counter((row["page_id"], len(row["text"].split())) for row in actual) == {
        (1, 0): 1,
        (2, 0): 1,
        (3, 0): 2,
        (None, 30_001): 1,
    }
