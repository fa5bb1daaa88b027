"""Detect licence names and notices by diagonal voting, using only DataFrame operations.

1. Hash each document's word n-grams and join them to the template n-grams.
2. Each match votes for its diagonal: its document position minus its template position. An exact copy of a template
   puts all its votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one.
3. Merge the votes of nearby diagonals into the one with the most votes.
4. Verify the span covered by those votes using its word-level edit distance from the template.

Documents are scanned once, and only their votes are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cellweave.llm.frames import ascii_lower, sanitize_text
from cellweave.llm.license_texts import NAME, build_default_templates
from cellweave.runtime import Measured, broadcast_if_small, checkpoint_with_size, stage

NGRAM_SIZE = 3

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOC_KEY = ["doc_id", "text_hash"]
_DOC_TEMPLATE_KEY = [*_DOC_KEY, "template"]


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, gram_words: int = NGRAM_SIZE
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and ``license_spans`` sorted by position.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lowercased. Each span has
    ``first_word`` (zero-based), ``end_word`` (exclusive), its template's ``label`` and ``kind``, and a ``score`` of
    1 - edits / template word count. Words count as unchanged only in matching runs of at least ``gram_words``.

    ``templates`` has columns ``label, kind, text, min_score`` and defaults to
    ``license_texts.build_default_templates``. Every occurrence of a template of kind ``name`` is reported. When other
    spans overlap, as notices of related licences do, only the one with the most unchanged words minus edits is
    reported, with ties broken by ascending label. A null ``min_score`` is treated as 1. Duplicate templates and
    templates without words are ignored.

    Texts are not truncated, and null or empty texts have no words. Ids may be null, duplicate rows get identical
    results, other columns are ignored, and empty input produces empty output.
    """
    if gram_words < 1:
        raise ValueError("gram_words must be at least 1")
    known = checkpoint_with_size(
        _prepare_templates(
            (
                build_default_templates(docs.sparkSession)
                if templates is None
                else templates
            ),
            gram_words,
        )
    )
    votes = stage(_match_ngrams(docs, known, gram_words))
    candidates = _merge_diagonals(votes.where("template IS NOT NULL"), known)
    spans = _resolve_overlapping_spans(_verify_candidates(candidates, known))
    spans_by_doc = spans.groupBy(*_DOC_KEY).agg(
        expr(
            "sort_array(collect_list(struct(first_word, end_word, label, kind, score))) AS spans"
        )
    )
    join_key = struct(*_DOC_KEY).alias("document")
    return (
        votes.where("template IS NULL")
        .select(join_key, "n_words", expr("explode(array_repeat(0, int(n_rows)))"))
        .join(spans_by_doc.select(join_key, "spans"), "document", "left")
        .selectExpr(
            "document.doc_id", "n_words", "coalesce(spans, array()) AS license_spans"
        )
    )


def _words() -> Column:
    return regexp_extract_all(
        ascii_lower(sanitize_text()), lit(_WORD_PATTERN), 0
    ).alias("words")


def _explode_ngrams(words_col: str, gram_words: int) -> Column:
    """Explode a word array into rows of position (``place``) and n-gram (``gram``), null-padded past the end."""
    shifted = (
        F.slice(words_col, 1 + offset, size(words_col)).alias(f"word_{offset}")
        for offset in range(gram_words)
    )
    return posexplode(arrays_zip(*shifted)).alias("place", "gram")


def _hash_ngram_prefixes(widths: list[int] | range) -> Column:
    """Return an array of ``gram`` prefix hashes, one for each prefix length in ``widths``."""
    return array(
        *(
            xxhash64(*(f"gram.word_{offset}" for offset in range(width)))
            for width in widths
        )
    )


def _prepare_templates(templates: DataFrame, gram_words: int) -> DataFrame:
    """Tokenize and deduplicate templates, and encode each as ``symbols`` with one character per distinct word."""
    unique_templates = (
        templates.select("label", "kind", _words(), "min_score")
        .where("size(words) > 0")
        .distinct()
    )
    symbol_expr = "decode(unhex(lpad(hex(65535 + array_position(words, word)), 8, '0')), 'UTF-32')"
    return unique_templates.selectExpr(
        "xxhash64(*) AS template",
        "label",
        "kind",
        "words",
        "size(words) AS length",
        f"least(size(words), {gram_words}) AS width",
        "int(floor(greatest(1 - min_score, 0) * size(words) + 1e-9)) AS max_edits",
        f"array_join(transform(words, word -> {symbol_expr}), '') AS symbols",
    )


def _match_ngrams(docs: DataFrame, known: Measured, gram_words: int) -> DataFrame:
    """Return distinct ``place, template_place`` matches, plus null-template rows holding document row counts."""
    template_ngrams = known.frame.select(
        "template", "width", _explode_ngrams("words", gram_words), "length"
    )
    template_ngrams = template_ngrams.where("place + width <= length").select(
        get(_hash_ngram_prefixes(range(1, gram_words + 1)), col("width") - 1).alias(
            "template_hash"
        ),
        "template",
        col("place").alias("template_place"),
        col("gram").alias("template_gram"),
        "width",
    )
    widths = known.frame.agg(collect_set("width")).first()[0] or [1]

    # Prepend a null sentinel that never matches, so documents without votes still produce a row.
    tokenized = docs.select("doc_id", xxhash64("text").alias("text_hash"), _words())
    tokenized = tokenized.selectExpr(
        *_DOC_KEY,
        "bigint(size(words)) AS n_words",
        "array_prepend(words, NULL) AS words",
    )
    doc_ngrams = tokenized.select(
        *_DOC_KEY, "n_words", _explode_ngrams("words", gram_words)
    )
    doc_ngrams = doc_ngrams.select(
        "*", posexplode(_hash_ngram_prefixes(widths)).alias("width_no", "hash")
    )
    word_conditions = (
        f"(width <= {n} OR gram.word_{n} = template_gram.word_{n})"
        for n in range(gram_words)
    )
    ngrams_match = expr(" AND ".join(["hash = template_hash", *word_conditions]))
    joined = doc_ngrams.join(
        broadcast_if_small(template_ngrams),
        ngrams_match & (col("width") == get(lit(widths), "width_no")),
        "left",
    )
    # Salt the document counts with the partition id so heavily duplicated rows don't cause skew.
    partition_salt = when(col("template").isNull(), spark_partition_id())
    return (
        joined.where("template IS NOT NULL OR place + width_no = 0")
        .withColumns({"place": col("place") - 1, "task": partition_salt})
        .groupBy(*_DOC_TEMPLATE_KEY, "n_words", "place", "template_place", "task")
        .agg(count("*").alias("n_rows"))
    )


def _merge_diagonals(votes: DataFrame, known: Measured) -> DataFrame:
    """Return each diagonal that has the most votes within ``max_edits``, with the merged ``votes`` of that range."""
    votes = votes.selectExpr(
        *_DOC_TEMPLATE_KEY,
        "place",
        "template_place",
        "place - template_place AS diagonal",
    )
    votes = votes.join(known.for_join("template", "max_edits"), "template").repartition(
        *_DOC_KEY
    )
    # N-grams repeated in a template vote on several diagonals. Keep only the vote with the highest support.
    with_support = votes.withColumn(
        "support", count("*").over(Window.partitionBy(*_DOC_TEMPLATE_KEY, "diagonal"))
    )
    support_rank = row_number().over(
        Window.partitionBy(*_DOC_TEMPLATE_KEY, "place").orderBy(
            desc("support"), "diagonal"
        )
    )
    diagonals = (
        with_support.withColumn("choice", support_rank)
        .where("choice = 1 OR max_edits = 0")
        .groupBy(*_DOC_TEMPLATE_KEY, "max_edits", "diagonal")
        .agg(expr("sort_array(collect_list(struct(place, template_place))) AS own"))
    )
    diagonal_window = (
        Window.partitionBy(*_DOC_TEMPLATE_KEY)
        .orderBy(expr("diagonal / (max_edits + 0.5D)"))
        .rangeBetween(-1, 1)
    )
    rank_key = expr("struct(size(own) AS n_votes, -diagonal AS earliness)")
    merged = diagonals.withColumns(
        {
            "is_peak": rank_key == F.max(rank_key).over(diagonal_window),
            "votes": flatten(collect_list("own").over(diagonal_window)),
        }
    )
    # A vote that precedes or follows the peak's votes in the document must also do so in the template.
    consistent_votes_expr = """filter(votes, vote -> (vote.place >= first.place OR vote.template_place < first.template_place)
                                    AND (vote.place <= last.place OR vote.template_place > last.template_place))"""
    peaks = merged.where("is_peak").withColumns(
        {"first": element_at("own", 1), "last": element_at("own", -1)}
    )
    return peaks.selectExpr(
        *_DOC_TEMPLATE_KEY, f"sort_array({consistent_votes_expr}) AS votes"
    )


def _verify_candidates(candidates: DataFrame, known: Measured) -> DataFrame:
    """Return the spans within ``max_edits`` of their template. Unmatched words are encoded as question marks."""
    encoded_span_expr = """array_join(transform(votes, (vote, no) -> rpad(substring(symbols, vote.template_place + 1, width),
                   coalesce(get(votes, no + 1).place - vote.place, width), '?')), '')"""
    template_metadata = known.for_join(
        "template", "label", "kind", "length", "width", "max_edits", "symbols"
    )
    return (
        candidates.join(template_metadata, "template")
        .where("size(votes) * width >= length - max_edits")
        .withColumn(
            "edits", expr(f"levenshtein({encoded_span_expr}, symbols, max_edits)")
        )
        .where("edits >= 0")
        .selectExpr(
            *_DOC_KEY,
            "bigint(votes[0].place) AS first_word",
            "bigint(element_at(votes, -1).place + width) AS end_word",
            "label",
            "kind",
            "1D - edits / length AS score",
            "length - 2 * edits AS merit",
        )
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all name spans and the top-ranked span in each group of overlapping notices."""
    spans = spans.withColumn("is_name", col("kind").eqNullSafe(NAME))
    position_window = Window.partitionBy(*_DOC_KEY, "is_name").orderBy(
        "first_word", "end_word", "label"
    )
    prev_max_end = F.max("end_word").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opens_run", coalesce(col("first_word") >= prev_max_end, lit(True))
    )
    with_run_ids = with_run_starts.withColumn(
        "run", count_if("opens_run").over(position_window)
    )
    run_window = Window.partitionBy(*_DOC_KEY, "is_name", "run")
    rank_window = run_window.orderBy(desc("merit"), "label", "first_word", "score")
    return with_run_ids.withColumn("place", row_number().over(rank_window)).where(
        "is_name OR place = 1"
    )
