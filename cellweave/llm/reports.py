"""Report jobs, one per text operator. Each processes a whole table in ``source`` and returns a compact summary.

Texts, spans and token lists are reported as SHA-256 digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from cellweave.llm import bpe
from cellweave.llm.decontamination import find_contamination
from cellweave.llm.exact_duplicates import exact_duplicate_groups
from cellweave.llm.frames import sanitize_text
from cellweave.llm.language import fit_language_model, identify_languages
from cellweave.llm.license_texts import NAME
from cellweave.llm.licenses import scan_licenses
from cellweave.llm.main_text import extract_main_text
from cellweave.llm.near_duplicates import near_duplicate_groups
from cellweave.llm.pii import find_pii, fit_pii_tagger
from cellweave.llm.pii_patterns import PATTERN_KINDS
from cellweave.llm.prefix_trie import PrefixTrie
from cellweave.llm.quality import fit_quality_model, score_quality
from cellweave.llm.repeated_spans import remove_repeated_spans
from cellweave.llm.spelling import group_spelling_variants, word_occurrences
from cellweave.llm.tables import read_text_table
from cellweave.llm.token_counts import count_tokens
from cellweave.llm.vocabularies import load_vocabulary

__all__ = [
    "repeated_span_report",
    "round_trip_report",
    "quality_report",
    "personal_data_report",
    "contamination_report",
    "token_count_report",
    "main_text_report",
    "language_report",
    "near_duplicate_report",
    "exact_duplicate_report",
    "spelling_report",
    "prefix_trie_report",
    "license_report",
]

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def repeated_span_report(
    spark: SparkSession, source: str, min_bytes: int = 200
) -> DataFrame:
    """Report how much of each document is covered by repeated spans, and a digest of the remaining bytes."""
    docs = read_text_table(spark, source, "documents").select("doc_id", "text")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_spans(docs, min_bytes).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def round_trip_report(
    spark: SparkSession,
    source: str,
    tokenizer: str = BYTE_LEVEL_TOKENIZER,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and of the decoded text."""
    vocabulary = load_vocabulary(tokenizer, tokenizer_folder)
    docs = read_text_table(spark, source, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _list_digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    held_out = _in_fold(1, of=3)
    docs = read_text_table(spark, source, "documents").select("doc_id", "text")
    model = fit_quality_model(
        docs, read_text_table(spark, source, "labels").where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's email addresses, IP addresses, card and phone numbers, and list all its PII spans."""
    docs = read_text_table(spark, source, "documents").select("doc_id", "text")
    annotated = find_pii(docs, fit_pii_tagger(docs)).withColumn(
        "base", F.filter("pii_spans", lambda span: span.by_pattern)
    )

    def format_spans(spans_col: str) -> Column:
        return transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    return annotated.select(
        "doc_id",
        *(
            _array_size(expr(f"filter(base, span -> span.kind = '{kind}')")).alias(
                f"n_{kind}"
            )
            for kind in PATTERN_KINDS
        ),
        _list_digest(format_spans("base")).alias("base_sha256"),
        array_join(format_spans("pii_spans"), ",").alias("spans"),
    )


def contamination_report(
    spark: SparkSession, source: str, min_words: int = 10
) -> DataFrame:
    """Report how many of each document's words overlap with benchmark passages, and how many items match."""
    docs = read_text_table(spark, source, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_text_table(spark, source, "benchmark"), min_words
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _list_digest(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_count_report(
    spark: SparkSession,
    source: str,
    tokenizer: str = PIECE_TOKENIZER,
    tokenizer_folder: str | None = None,
    context_length: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a model's context length."""
    docs = read_text_table(spark, source, "documents").select("doc_id", "text")
    return count_tokens(docs, load_vocabulary(tokenizer, tokenizer_folder)).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > context_length).alias("over_limit"),
    )


def main_text_report(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_text_table(spark, source, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_report(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = _in_fold(2, of=4)
    docs = read_text_table(spark, source, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document the smallest id in its connected component of near-duplicates.

    Two documents are linked if their five-word shingles have a Jaccard similarity of at least 0.75.
    """
    return near_duplicate_groups(read_text_table(spark, source, "documents"))


def exact_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document the smallest id among those with the same text after whitespace normalization."""
    return exact_duplicate_groups(read_text_table(spark, source, "documents"))


def spelling_report(
    spark: SparkSession,
    source: str,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: int = 5,
) -> DataFrame:
    """List the documents' words, mapping each likely misspelling to its much more frequent spelling."""
    occurrences = word_occurrences(
        read_text_table(spark, source, "documents"), min_length
    )
    return group_spelling_variants(occurrences, min_length, min_count, min_ratio)


def prefix_trie_report(spark: SparkSession, source: str) -> DataFrame:
    """List every distinct conversation prefix, with the number of words that caching it would save."""
    return PrefixTrie.build(read_text_table(spark, source, "conversations")).nodes()


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Report where each document mentions a common license by name, and which license notices it contains."""
    annotated = scan_licenses(read_text_table(spark, source, "documents"))
    annotated = annotated.withColumn(
        "base", F.filter("license_spans", lambda span: span.kind == NAME)
    )

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    return annotated.select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("license_spans").alias("labels"),
        coalesce(array_max("license_spans.score"), lit(0.0)).alias("score"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def _list_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
