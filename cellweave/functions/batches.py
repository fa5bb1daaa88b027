"""Helpers for iterating over a task's Arrow batches in chunks of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def slices(batches: Iterable, max_bytes: int = SLICE_BYTES) -> Iterator:
    """Split Arrow arrays or record batches into non-empty slices of at most ``max_bytes``, or of a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from slices(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over rows as dicts. Intended for tables whose rows are large packed blocks."""
    return (row for chunk in slices(batches) for row in chunk.to_pylist())


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric ``keys`` so no group spans two batches. Each group must fit in memory."""
    pending_group = None
    for batch in slices(batches):
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        last_group_start = np.flatnonzero(changes(*numbers(combined, *keys)))[-1]
        pending_group = combined[last_group_start:]
        if last_group_start:
            yield combined[:last_group_start]
    if pending_group is not None:
        yield pending_group


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by a numeric ``key``. Each group must fit in memory."""
    for batch in align_batches_to_groups(batches, [key]):
        starts = np.flatnonzero(changes(*numbers(batch, key)))
        yield from map(batch.slice, starts, np.diff(starts, append=len(batch)))


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first row and wherever any column differs from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed
