"""Suffix-array deduplication: remove every passage that occurs more than once anywhere in the corpus.

A *window* is a string of ``min_bytes`` bytes. Its *anchor* (minimizer) is the smallest hash among its substrings
of a third of that length, so equal windows have equal anchors. A *piece* is a run of consecutive windows with
the same anchor.

1. Count anchors across the corpus. A window whose anchor occurs only once can't be a duplicate.
2. Partition the remaining text into shards, co-locating most duplicates. Each shard's suffix array and LCP
   array give the windows that repeat within it, and the sorted order of its distinct windows.
3. Where an anchor occurs in several shards, merge their sorted windows by binary search. Anchors only determine
   which shards to compare; window equality is always checked on the bytes themselves.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cellweave.functions.arrays import flatten_list_array, to_list_array
from cellweave.functions.batches import changes, numbers, slices
from cellweave.llm import arrays
from cellweave.llm.arrays import segment_ids, segment_offsets
from cellweave.llm.frames import (
    LANE_ROWS,
    ROW_KEY,
    row_key_columns,
    sliced_udf,
    unpack_row,
    pack_row,
)
from cellweave.llm.suffix_arrays import (
    MAX_TEXT_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from cellweave.operators.skew import SaltBuckets
from cellweave.runtime import release, stage

# Long texts are processed in blocks of this many windows. Blocks overlap so that no window is missed.
BLOCK_WINDOWS = 1 << 16

_PIECES_SCHEMA = "id_hash long, text_hash long, start long, n_windows long, anchor long, n_places long"
_REGIONS_SCHEMA = (
    "id_hash long, text_hash long, start long, least_anchor long, bytes binary, "
    "pieces array<struct<start: long, n_windows: long, anchor: long, anchor_windows: long>>"
)
_SPANS_SCHEMA = "id_hash long, text_hash long, start long, end long"
# A shard emits two kinds of rows: repeated spans (with `end`), and sorted windows to merge (with `bytes`).
_MATCHES_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("id_hash", "text_hash", "start", "end", "anchor", "lane", "shard")
    ]
    + [
        ("bytes", pa.binary()),
        ("offsets", pa.list_(pa.int32())),
        ("ranks", pa.list_(pa.int32())),
    ]
)
_WINDOW_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("anchor", "lane", "shard", "id_hash", "text_hash", "start")
    ]
)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 1 << 19,
    lane_windows: int = 1 << 14,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs at another position.

    Occurrences may be in the same document and may overlap; all are removed, and none crosses a document
    boundary. Adds ``removed_spans`` (maximal runs, as UTF-8 byte offsets, end exclusive), ``kept_bytes``, and
    ``kept_text``, in which a partially removed character is replaced with U+FFFD.

    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats. Ids may be null, other
    columns are preserved unless they share an output column's name, and empty input gives empty output.
    ``shard_bytes`` and ``lane_windows`` limit how much a task sorts and merges at once; they don't affect
    the result.
    """
    if min_bytes < 1 or max(shard_bytes, BLOCK_WINDOWS + min_bytes) > MAX_TEXT_BYTES:
        raise ValueError(
            f"min_bytes must be positive, and a shard can't exceed {MAX_TEXT_BYTES} bytes"
        )
    # Both joins use identical input, so Spark reuses the exchange and shuffles the texts only once.
    keyed = docs.select(*row_key_columns(), pack_row())
    candidates = keyed.join(_find_candidate_pieces(docs, min_bytes), ROW_KEY)
    regions = candidates.mapInArrow(
        partial(_extract_regions, min_bytes), _REGIONS_SCHEMA
    )
    shards = regions.hint("rebalance", "least_anchor").sortWithinPartitions(
        "least_anchor", *ROW_KEY, "start"
    )
    search = partial(_search_shards, min_bytes, shard_bytes, lane_windows)
    matches = shards.mapInArrow(search, from_arrow_schema(_MATCHES_SCHEMA))
    by_anchor = matches.repartition("anchor", "lane").sortWithinPartitions(
        "anchor", "lane", "shard"
    )
    spans = by_anchor.mapInArrow(
        partial(_merge_shards, min_bytes, shard_bytes), _SPANS_SCHEMA
    )
    spans_per_doc = spans.groupBy(*ROW_KEY).agg(
        collect_set(array("start", "end")).alias("spans")
    )

    remove_spans_udf = sliced_udf(
        _remove_spans,
        "removed_spans array<struct<start: long, end: long>>, kept_bytes binary",
    )
    with_spans = keyed.join(spans_per_doc, ROW_KEY, "left")
    deduplicated = with_spans.select(
        "row",
        remove_spans_udf(struct(_cast_to_binary("row.text"), "spans")).alias("cut"),
    )
    kept_text = make_valid_utf8(col("cut.kept_bytes").cast("string"))
    return unpack_row(deduplicated, col("cut").withField("kept_text", kept_text))


def _cast_to_binary(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias("bytes")


def _find_candidate_pieces(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's ``pieces`` whose anchor occurs at more than one position in the corpus."""
    pieces = stage(
        docs.select(*row_key_columns(), _cast_to_binary("text")).mapInArrow(
            partial(_find_pieces, width), _PIECES_SCHEMA
        )
    )
    anchor_counts = pieces.groupBy("anchor").agg(
        count("*").alias("n_rows"),
        F.sum("n_places").alias("places"),
        F.sum("n_windows").alias("anchor_windows"),
    )
    repeated_anchors = stage(anchor_counts.where("places > 1").drop("places"))
    salt_buckets = SaltBuckets.for_counts(repeated_anchors, ["anchor"], LANE_ROWS)
    candidates = salt_buckets.join(
        pieces.drop("n_places"), repeated_anchors.drop("n_rows")
    )
    piece = struct("start", "n_windows", "anchor", "anchor_windows")
    pieces_per_doc = stage(
        candidates.groupBy(*ROW_KEY).agg(sort_array(collect_set(piece)).alias("pieces"))
    )
    release(pieces, repeated_anchors)
    return pieces_per_doc


def _find_pieces(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slices(batches):
        blocks = [
            (
                row,
                _find_block_pieces(
                    text[offset : offset + BLOCK_WINDOWS + width - 1], offset, width
                ),
            )
            for row, text in enumerate(docs["bytes"].to_pylist())
            for offset in range(0, len(text) - width + 1, BLOCK_WINDOWS)
        ]
        if blocks:
            rows, pieces = zip(*blocks)
            keys = docs.select(ROW_KEY).take(
                np.repeat(rows, [block.shape[1] for block in pieces])
            )
            names = [*ROW_KEY, "start", "n_windows", "anchor", "n_places"]
            yield pa.record_batch([*keys.columns, *np.hstack(pieces)], names)


def _find_block_pieces(block: bytes, offset: int, width: int) -> np.ndarray:
    """Return a block's pieces, one per column: start, window count, anchor, and anchor occurrence count."""
    anchor_bytes = max(1, width // 3)
    hashes = arrays.sliding_hashes(np.frombuffer(block, np.uint8), anchor_bytes).view(
        np.int64
    )
    position_mask = (1 << (BLOCK_WINDOWS + width).bit_length()) - 1
    minima = arrays.sliding_reduce(
        hashes & ~position_mask | np.arange(len(hashes)),
        width - anchor_bytes + 1,
        np.minimum,
    )
    change_points = np.flatnonzero(changes(minima))
    anchors = hashes[minima[change_points] & position_mask]
    bounds = np.append(np.flatnonzero(changes(anchors)), len(change_points))
    starts = np.append(change_points, len(minima))[bounds]
    return np.array(
        [
            offset + starts[:-1],
            starts[1:] - starts[:-1],
            anchors[bounds[:-1]],
            bounds[1:] - bounds[:-1],
        ]
    )


def _extract_regions(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text covered by each run of adjacent pieces within a block."""
    for docs in slices(batches):
        texts, pieces = (
            docs["row"].field("text").cast(pa.binary()).to_pylist(),
            docs["pieces"].flatten(),
        )
        row = segment_ids(docs["pieces"].value_lengths().to_numpy())
        start, n_windows, anchor, _ = (field.to_numpy() for field in pieces.flatten())
        run_starts = np.flatnonzero(
            changes(row, start - segment_offsets(n_windows), start // BLOCK_WINDOWS)
        )
        ends = start[run_starts] + np.add.reduceat(n_windows, run_starts) + width - 1
        yield pa.record_batch(
            {
                **{name: docs[name].take(row[run_starts]) for name in ROW_KEY},
                "start": start[run_starts],
                "least_anchor": np.minimum.reduceat(anchor, run_starts),
                "bytes": [
                    texts[doc][begin:end]
                    for doc, begin, end in zip(row[run_starts], start[run_starts], ends)
                ],
                "pieces": to_list_array(np.diff(run_starts, append=len(row)), pieces),
            }
        )


def _search_shards(
    width: int, shard_bytes: int, lane_windows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_index, regions in enumerate(slices(batches, shard_bytes)):
        # Deduplicate regions so that identical ones share an offset in the shard's text.
        encoded = regions["bytes"].dictionary_encode()
        text, dictionary_offsets = _flatten_binary_array(encoded.dictionary)
        region_offsets = dictionary_offsets[encoded.indices.to_numpy()]
        pieces = regions["pieces"].flatten()
        start, n_windows, anchor, anchor_windows = (
            field.to_numpy() for field in pieces.flatten()
        )
        piece_ids = segment_ids(n_windows)
        region_ids = segment_ids(regions["pieces"].value_lengths().to_numpy())[
            piece_ids
        ]
        id_hash, text_hash, region_start = (
            column[region_ids] for column in numbers(regions, *ROW_KEY, "start")
        )
        doc_offsets = arrays.concat_ranges(start, n_windows)
        shard_offsets = doc_offsets - region_start + region_offsets[region_ids]

        rank = _rank_windows(text, width)[shard_offsets]
        is_repeated = np.bincount(rank)[rank] > 1
        spans = _merge_windows_into_spans(
            id_hash[is_repeated],
            text_hash[is_repeated],
            doc_offsets[is_repeated],
            width,
        )
        yield _build_matches_batch(
            **spans, anchor=spans["id_hash"], lane=spans["start"]
        )

        # Emit each distinct window once for the cross-shard merge, unless its anchor occurs only in this shard.
        anchor_ids = np.unique(anchor, return_inverse=True)[1]
        emitted = np.flatnonzero(
            (np.bincount(anchor_ids, n_windows)[anchor_ids] < anchor_windows)[piece_ids]
        )
        if not len(emitted):
            continue
        emitted = emitted[np.unique(rank[emitted], return_index=True)[1]]
        n_salts = -(-anchor_windows[piece_ids[emitted]] // lane_windows)
        salt = (
            _hash_byte_rows(sliding_window_view(text, width)[shard_offsets[emitted]])
            % n_salts
        )
        order = np.lexsort((emitted, salt, piece_ids[emitted]))
        emitted, salt = emitted[order], salt[order]
        run_starts = np.flatnonzero(changes(piece_ids[emitted], salt))
        lengths, first_windows = (
            np.diff(run_starts, append=len(emitted)),
            emitted[run_starts],
        )
        ends = shard_offsets[emitted[run_starts + lengths - 1]] + width
        yield _build_matches_batch(
            id_hash=id_hash[first_windows],
            text_hash=text_hash[first_windows],
            start=doc_offsets[first_windows],
            anchor=anchor[piece_ids[first_windows]],
            lane=salt[run_starts],
            shard=np.full(
                len(first_windows), TaskContext.get().partitionId() << 32 | shard_index
            ),
            bytes=[
                text[begin:end].tobytes()
                for begin, end in zip(shard_offsets[first_windows], ends)
            ],
            offsets=to_list_array(
                lengths, (emitted - np.repeat(first_windows, lengths)).astype(np.int32)
            ),
            ranks=to_list_array(lengths, rank[emitted].astype(np.int32)),
        )


def _rank_windows(text: np.ndarray, width: int) -> np.ndarray:
    """Return the dense rank of the window starting at each position. Equal windows have the same rank."""
    suffix_array = build_suffix_array(text, width)
    ranks = np.empty(len(text), np.int64)
    ranks[suffix_array] = np.cumsum(build_lcp_array(text, suffix_array, width) < width)
    return ranks


def _merge_shards(
    width: int, slice_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass through the spans repeated within a shard, and add spans for windows that occur in multiple shards.

    Only the distinct windows of the current anchor and salt (``lane``) are carried over to the next slice.
    """
    carryover = np.empty(0, _WINDOW_DTYPE)
    carryover_strings = np.empty((0, width), np.uint8)
    for matches in slices(batches, slice_bytes):
        yield matches.select([*ROW_KEY, "start", "end"]).drop_null()
        packed_windows = matches.filter(matches["bytes"].is_valid())
        if not len(packed_windows):
            continue
        windows, strings = _unpack_sorted_windows(packed_windows, width)
        windows = np.concatenate([carryover, windows])
        strings = np.concatenate([carryover_strings, strings])
        is_group_start = changes(windows["anchor"], windows["lane"])
        group_ids = np.cumsum(is_group_start) - 1
        run_ids = np.cumsum(is_group_start | changes(windows["shard"]))
        distinct, duplicated = merge_runs(
            strings, group_ids, run_ids - run_ids[is_group_start][group_ids]
        )

        repeats = windows[duplicated]
        repeats = repeats[
            np.lexsort((repeats["start"], repeats["id_hash"] ^ repeats["text_hash"]))
        ]
        yield pa.record_batch(
            _merge_windows_into_spans(
                repeats["id_hash"], repeats["text_hash"], repeats["start"], width
            )
        )
        last_group = distinct[group_ids[distinct] == group_ids[-1]]
        carryover = windows[last_group]
        carryover_strings = strings[last_group]
        carryover["shard"] = -1


def _unpack_sorted_windows(
    packed_windows: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the locations and bytes of the emitted windows, in suffix order within each shard."""
    (lengths, offsets), (_, ranks) = flatten_list_array(
        packed_windows["offsets"]
    ), flatten_list_array(packed_windows["ranks"])
    row = segment_ids(lengths)
    run_ids = np.cumsum(changes(*numbers(packed_windows, "anchor", "lane", "shard")))
    order = np.argsort(run_ids[row] << 32 | ranks)
    row = row[order]
    offsets = offsets[order]
    windows = np.empty(len(order), _WINDOW_DTYPE)
    for name in _WINDOW_DTYPE.names:
        windows[name] = packed_windows[name].to_numpy()[row]
    windows["start"] += offsets
    text, row_offsets = _flatten_binary_array(packed_windows["bytes"])
    return windows, sliding_window_view(text, width)[row_offsets[row] + offsets]


def _hash_byte_rows(strings: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each row of bytes."""
    weights = arrays.mix64(np.arange(1, strings.shape[1] + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    return np.einsum("ij,j->i", strings, weights).astype(np.int64)


def _merge_windows_into_spans(
    id_hash: np.ndarray, text_hash: np.ndarray, start: np.ndarray, width: int
) -> dict[str, np.ndarray]:
    """Merge windows at consecutive byte offsets into spans."""
    run_starts = np.flatnonzero(
        changes(id_hash, text_hash, start - np.arange(len(start)))
    )
    ends = start[run_starts] + np.diff(run_starts, append=len(start)) + width - 1
    return {
        "id_hash": id_hash[run_starts],
        "text_hash": text_hash[run_starts],
        "start": start[run_starts],
        "end": ends,
    }


def _build_matches_batch(**columns) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["start"]), field.type)
        for field in _MATCHES_SCHEMA
    }
    return pa.record_batch(null_columns | columns, _MATCHES_SCHEMA)


def _flatten_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a binary column into one byte array and the start offset of each value."""
    lengths = pc.binary_length(column).to_numpy()
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8), segment_offsets(
        lengths
    )


def _remove_spans(docs: pa.StructArray) -> list[tuple]:
    merged = [
        arrays.merge_spans(spans or []) for spans in docs.field("spans").to_pylist()
    ]
    return [
        (spans, b"".join(arrays.split_around_spans(text, spans)))
        for text, spans in zip(docs.field("bytes").to_pylist(), merged)
    ]
