"""Benchmark decontamination: find and remove the passages that documents share with test items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The items are indexed in
a suffix automaton, and each task streams its documents through it in a single scan with no shuffle. This requires
the benchmark to be small enough to broadcast, by default up to 32 MB of text. A larger benchmark is split into
partitions of that size, and each additional partition needs its own scan, whose hits are joined back.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cellweave.functions.arrays import with_columns
from cellweave.functions.batches import slices
from cellweave.llm.arrays import merge_spans, split_around_spans
from cellweave.llm.benchmark_index import (
    WORD_TRANSLATION_TABLE,
    BenchmarkIndex,
    split_words,
)
from cellweave.llm.frames import (
    ROW_KEY,
    row_key_columns,
    sliced_udf,
    sanitize_text,
    unpack_row,
    pack_row,
)
from cellweave.runtime import (
    MAX_BROADCAST_BYTES_KEY,
    DEFAULT_BROADCAST_BYTES,
    broadcast_if_small,
    stage,
    stage_with_metrics,
)

# Approximate size of an indexed benchmark as a multiple of its text size.
_INDEX_GROWTH_FACTOR = 4
_WORD_PATTERN = re.compile(rb"[^ ]+")
_MATCH_COLUMN_TYPES = {"runs": "array<array<long>>", "item_ids": "array<string>"}
_HITS_SCHEMA = "id_hash long, text_hash long, runs {runs}, item_ids {item_ids}".format(
    **_MATCH_COLUMN_TYPES
)
_REPORT_SCHEMA = "n_words long, n_hit long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>, cut_text string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Flag word sequences that match at least ``min_words`` words, or ``min_coverage``, of a ``benchmark`` item.

    Adds ``n_words``, ``n_hit`` (number of matched words), ``hit_spans`` (UTF-8 byte offsets, end exclusive),
    ``item_ids`` (matched items, as sorted strings) and ``clean_text`` (the text with the spans removed).
    ``shard_bytes`` is roughly how much benchmark text a task holds as automata; it doesn't affect the result.

    Null or empty documents have no words, and null or empty items match nothing. An item with a null id
    matches but isn't listed, and duplicate items are listed once. Null document ids and duplicate rows are allowed.
    Other columns pass through unless they share a name with an output column. Either input may be empty.
    """
    report_df = _build_contamination_reports(
        docs, benchmark, min_words, min_coverage, shard_bytes
    )
    return unpack_row(
        report_df, struct("n_words", "n_hit", "hit_spans", "item_ids", "clean_text")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.0,
    min_words: int = 10,
) -> DataFrame:
    """Drop documents whose fraction of matched words exceeds ``max_hit_share``, and remove the hits from the rest.

    By default any hit drops a document. The columns stay the same, and only ``text`` may change. Documents
    without hits, including null and empty ones, are returned unchanged. See :func:`find_contamination`.
    """
    report_df = _build_contamination_reports(docs, benchmark, min_words, 1.0, 1 << 20)
    filtered_df = report_df.where(col("n_hit") <= max_hit_share * col("n_words"))
    return filtered_df.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")


def _build_contamination_reports(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int,
    min_coverage: float,
    shard_bytes: int,
) -> DataFrame:
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    partitions = _iter_benchmark_partitions(benchmark, shard_bytes)
    indexes = (
        BenchmarkIndex(items, min_words, min_coverage, shard_bytes)
        for items in partitions
    )
    # Marked as non-deterministic only so that a filter on the report doesn't evaluate the UDF twice.
    report_udf = sliced_udf(
        partial(_summarize_hits, next(indexes)), _REPORT_SCHEMA
    ).asNondeterministic()
    udf_input = struct(
        sanitize_text("row.text").cast("binary").alias("text"), "runs", "item_ids"
    )
    report_df = _with_hits(docs, indexes).select(
        "row", report_udf(udf_input).alias("report")
    )
    return report_df.select(
        *(
            "row",
            "report.n_words",
            "report.n_hit",
            "report.hit_spans",
            "report.item_ids",
        ),
        coalesce("report.cut_text", col("row.text").cast("string")).alias("clean_text"),
    )


def _with_hits(docs: DataFrame, indexes: Iterable[BenchmarkIndex]) -> DataFrame:
    """Pack each document into ``row`` and add the ``runs`` and ``item_ids`` matched by the indexes (null if none)."""
    texts_df = docs.select(
        *row_key_columns(), sanitize_text().cast("binary").alias("text")
    )
    partition_hits = [
        stage(texts_df.mapInArrow(partial(_scan_batches, index), _HITS_SCHEMA))
        for index in indexes
    ]
    if not partition_hits:
        return docs.select(
            pack_row(),
            *(
                lit(None).cast(dtype).alias(name)
                for name, dtype in _MATCH_COLUMN_TYPES.items()
            ),
        )
    hits_df = (
        reduce(DataFrame.union, partition_hits)
        .groupBy(*ROW_KEY)
        .agg(
            *(
                array_distinct(flatten(collect_set(name))).alias(name)
                for name in _MATCH_COLUMN_TYPES
            )
        )
    )
    return docs.select(*row_key_columns(), pack_row()).join(
        broadcast_if_small(hits_df), ROW_KEY, "left"
    )


def _iter_benchmark_partitions(
    benchmark: DataFrame, min_target_bytes: int
) -> Iterator[list]:
    """Collect the distinct items one hash partition at a time. Their measured size determines the partition count."""
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitize_text().cast("binary").alias("text")
    ).distinct()
    items_df, metrics = stage_with_metrics(items_df, n_bytes="sum(length(text) + 16)")
    budget_bytes = (
        int(
            benchmark.sparkSession.conf.get(
                MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        // _INDEX_GROWTH_FACTOR
    )
    n_partitions = max(
        1, math.ceil((metrics["n_bytes"] or 0) / max(budget_bytes, min_target_bytes))
    )
    for partition_id in range(n_partitions):
        table = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_partitions)) == partition_id
        ).toArrow()
        yield list(zip(table["item_id"].to_pylist(), table["text"].to_pylist()))


def _find_hits(
    index: BenchmarkIndex, words: list[bytes]
) -> tuple[list[tuple[int, int]], set[str]]:
    """Return the merged spans of ``words`` that match the index, and the ids of the matched items."""
    windows, item_ids = [], set()
    for start, end, matched_ids in index.matches(words):
        windows.append((start, end))
        item_ids |= matched_ids
    return merge_spans(windows), item_ids - {None}


def _scan_batches(
    index: BenchmarkIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slices(batches):
        hits = [
            _find_hits(index, split_words(text)) for text in docs["text"].to_pylist()
        ]
        if matched_rows := [row for row, (runs, _) in enumerate(hits) if runs]:
            runs, item_ids = zip(*(hits[row] for row in matched_rows))
            sorted_ids = pa.array(map(sorted, item_ids), pa.list_(pa.string()))
            yield with_columns(
                docs.select(ROW_KEY).take(matched_rows),
                runs=pa.array(runs),
                item_ids=sorted_ids,
            )


def _summarize_hits(index: BenchmarkIndex, docs: pa.StructArray) -> list[tuple]:
    """Build a report for each text, merging its hits in ``index`` with those from other benchmark partitions."""
    reports = []
    for text, other_runs, other_ids in zip(
        *(column.to_pylist() for column in docs.flatten())
    ):
        words = split_words(text)
        runs, item_ids = _find_hits(index, words)
        runs = merge_spans([*runs, *map(tuple, other_runs or [])])
        if not runs:
            reports.append((len(words), 0, [], [], None))
            continue
        word_offsets = [
            word.span()
            for word in _WORD_PATTERN.finditer(text.translate(WORD_TRANSLATION_TABLE))
        ]
        spans = [
            (word_offsets[start][0], word_offsets[end - 1][1]) for start, end in runs
        ]
        n_hit = sum(end - start for start, end in runs)
        clean_text = b"".join(split_around_spans(text, spans)).decode()
        reports.append(
            (
                len(words),
                n_hit,
                spans,
                sorted(item_ids.union(other_ids or [])),
                clean_text,
            )
        )
    return reports
