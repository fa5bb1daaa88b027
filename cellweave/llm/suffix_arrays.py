"""Suffix arrays, longest common prefix (LCP) arrays and sorted-run merging for one shard of bytes.

Suffixes are compared on a limited number of bytes, and the text is zero-padded at the end.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cellweave.functions.batches import changes
from cellweave.llm.arrays import sliding_uint64_view

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_TEXT_BYTES = (1 << _POSITION_BITS) - 1
_INITIAL_PREFIX_BYTES = 5
_CHUNK_SIZE = 64


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first ``depth`` bytes (Larsson and Sadakane, 2007).

    Uses prefix doubling: each round sorts only the groups that are still tied, by the rank of the suffix
    that follows their known common prefix. This doubles the sorted depth.
    """
    size = len(text)
    if size > MAX_TEXT_BYTES:
        raise ValueError(f"a shard holds at most {MAX_TEXT_BYTES} bytes")
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + depth, np.int32)
    slots = np.arange(size, dtype=np.int32)
    first_bytes = sliding_uint64_view(np.pad(text, (0, 7))).byteswap() >> np.uint64(
        64 - 8 * _INITIAL_PREFIX_BYTES
    )
    keys = first_bytes.view(np.int64) << _POSITION_BITS | slots
    sorted_depth = _INITIAL_PREFIX_BYTES
    keys.sort()
    while len(keys) and sorted_depth < depth:
        suffixes = keys & MAX_TEXT_BYTES
        is_group_start = changes(keys >> _POSITION_BITS)
        rank[suffixes] = groups = np.maximum.accumulate(slots * is_group_start) + 1
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        suffix_array[slots[is_singleton]], is_tied = (
            suffixes[is_singleton],
            ~is_singleton,
        )
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = groups[is_tied].astype(np.int64)
        for next_bits in (rank[sorted_depth:].take(suffixes), suffixes):
            keys <<= _POSITION_BITS
            keys |= next_bits
        keys.sort()
        sorted_depth *= 2
    suffix_array[slots] = keys & MAX_TEXT_BYTES
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``depth`` bytes (Kasai et al., 2001).

    In text order, the LCP decreases by at most one from one suffix to the next, so each comparison resumes
    from that offset. The scan is vectorized across chunks of the text.
    """
    size = -(-len(text) // _CHUNK_SIZE) * _CHUNK_SIZE
    padded = np.pad(text, (0, _CHUNK_SIZE + 2 * depth + 8))
    words = sliding_uint64_view(padded)
    windows = sliding_window_view(padded, depth)
    rank, predecessor = np.full(size + 1, -1, np.int32), np.zeros(size, np.int32)
    rank[suffix_array], predecessor[suffix_array[1:]] = (
        np.arange(len(text), dtype=np.int32),
        suffix_array[:-1],
    )
    # Suffixes still tied at full depth may swap order one byte later, in which case the LCP cannot be reused.
    can_reuse_lcp = rank[1:].take(predecessor) < rank[1:]
    can_reuse_lcp[suffix_array[:1]] = False

    predecessor, can_reuse_lcp = (
        column.reshape(-1, _CHUNK_SIZE).T.copy()
        for column in (predecessor, can_reuse_lcp)
    )
    lcp = np.empty_like(predecessor)
    n_matched = np.zeros(size // _CHUNK_SIZE, np.intp)
    for step in range(_CHUNK_SIZE):
        suffix_pos = np.arange(step, size, _CHUNK_SIZE) + n_matched
        predecessor_pos = predecessor[step] + n_matched
        diff_bits = words[suffix_pos] ^ words[predecessor_pos]
        n_extra = (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        ).astype(np.intp)
        long_matches = np.flatnonzero((n_extra == 8) & (n_matched < depth - 8))
        mismatches = (
            windows[suffix_pos[long_matches]] != windows[predecessor_pos[long_matches]]
        )
        n_extra[long_matches] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), depth
        )
        lcp[step] = n_matched = np.minimum(n_matched + n_extra, depth)
        n_matched = np.maximum(n_matched - 1, 0) * can_reuse_lcp[step]
    return np.append(0, lcp.T.ravel().take(suffix_array[1:]))


def merge_runs(
    strings: np.ndarray, group_ids: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group's sorted runs of distinct strings pairwise, using binary search.

    ``strings`` has one row of bytes per string, sorted by group, then by ``run_ids`` (0-based within each group),
    then by content. Returns the row indices of the merged runs and a mask of rows duplicated in another run.
    """
    rows, is_duplicate, finished = (
        np.arange(len(strings)),
        np.zeros(len(strings), bool),
        [],
    )
    while len(rows):
        needs_merge = np.isin(group_ids[rows], group_ids[rows[run_ids == 1]])
        finished.append(rows[~needs_merge])
        rows, run_ids = rows[needs_merge], run_ids[needs_merge]
        # Prefix each string with the id of its run pair so that all lookups can use a single sorted array.
        pair_prefix = (
            np.cumsum(changes(group_ids[rows], run_ids >> 1))
            .astype(">u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        left, right = np.flatnonzero(~run_ids & 1), np.flatnonzero(run_ids & 1)
        left_keys, right_keys = (
            np.hstack([pair_prefix[side], strings[rows[side]]])
            .view(f"S{4 + strings.shape[1]}")
            .ravel()
            for side in (left, right)
        )
        insert_idx = np.searchsorted(left_keys, right_keys)
        is_match = left_keys[np.minimum(insert_idx, len(left_keys) - 1)] == right_keys
        is_duplicate[rows[right[is_match]]] = is_duplicate[
            rows[left[insert_idx[is_match]]]
        ] = True
        merged = np.insert(left, insert_idx[~is_match], right[~is_match])
        rows, run_ids = rows[merged], run_ids[merged] >> 1
    return np.concatenate([rows, *finished]), is_duplicate
