"""Array helpers for vectorized processing of text batches within a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np

# 2**64 divided by the golden ratio: an odd multiplier that spreads its input over the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Intermediate arrays use about 70 bytes per character, so texts longer than this are processed in blocks.
BLOCK_CHARACTERS = 1 << 19


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment in the concatenated array."""
    return np.cumsum(lengths) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the concatenated array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every segment."""
    return np.repeat(starts - segment_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    product = values * _HASH_MULTIPLIER
    product ^= product >> np.uint64(29)
    return product


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable, current_width: int = 1
) -> np.ndarray:
    """Widen sliding-window aggregates from ``current_width`` to ``width`` elements by combining them pairwise."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def sliding_uint64_view(text: np.ndarray) -> np.ndarray:
    """Return a view of every 8-byte window as a little-endian uint64."""
    return np.ndarray(len(text) - 7, "<u8", text, strides=(1,))


def sliding_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every window of ``width`` bytes."""
    units, unit_width = (
        (sliding_uint64_view(text), 8) if width >= 8 else (text.astype(np.uint64), 1)
    )
    return mix64(
        sliding_reduce(
            mix64(units),
            width,
            lambda left, right: left * _HASH_MULTIPLIER + right,
            unit_width,
        )
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    """Return the parts of ``text`` before, between and after the sorted, non-overlapping ``spans``."""
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def block_bounds(text: str) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges of at most ``BLOCK_CHARACTERS``, split at a space or newline near the end if any."""
    start = 0
    while (limit := start + BLOCK_CHARACTERS) < len(text):
        end = (
            max(
                text.rfind(separator, limit - BLOCK_CHARACTERS // 2, limit)
                for separator in " \n"
            )
            + 1
            or limit
        )
        yield start, end
        start = end
    yield start, len(text)


def iter_text_blocks(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Yield row indices and texts: all short texts in one batch, then each long text one block at a time."""
    if short_rows := [
        row for row, text in enumerate(texts) if len(text) <= BLOCK_CHARACTERS
    ]:
        yield short_rows, [texts[row] for row in short_rows]
    for row, text in enumerate(texts):
        if len(text) > BLOCK_CHARACTERS:
            yield from (([row], [text[start:end]]) for start, end in block_bounds(text))


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, each followed by a newline, and each text's start offset."""
    code_points = np.frombuffer(
        "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    return code_points, segment_offsets(
        np.array([len(text) + 1 for text in texts], np.intp)
    )


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through ``func``, calling it once per distinct character."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), dtype)
    distinct_points = np.flatnonzero(counts)
    lookup[distinct_points] = [func(chr(code_point)) for code_point in distinct_points]
    return lookup[code_points]
