"""PartEnum signatures (Arasu, Ganti and Kaushik 2006) of letter multisets.

A multiset is encoded as a binary vector with one dimension for the first "e", one for the second "e", and so on. The
dimensions are hash-partitioned. Vectors within a Hamming distance of two differ in at most two partitions, so
enumerating all ways to exclude two partitions gives each such pair at least one matching projection. A signature is
the hash of a projection.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from cellweave.functions.batches import changes
from cellweave.llm.arrays import mix64, segment_ids


@dataclass(frozen=True)
class PartEnum:
    """Signature generator. A larger ``n_parts`` gives more signatures per multiset and fewer false positives."""

    n_parts: int = 8

    def __post_init__(self):
        if self.n_parts < 3:
            raise ValueError("signatures need at least three parts")

    def signatures(
        self, letters: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two signature matrices with one row per multiset, given their concatenated sorted ``letters``.

        Signatures include the multiset size. The first matrix holds a multiset's own signatures, at least one of
        which matches any multiset with one letter substituted. The second holds probe signatures, at least one of
        which appears in the first matrix for any multiset with one letter deleted.
        """
        element_hashes = _hash_multiset_elements(letters, sizes)
        partition_sums = np.zeros((len(sizes), self.n_parts), np.uint64)
        np.add.at(
            partition_sums,
            (
                segment_ids(sizes),
                (element_hashes >> np.uint64(40)).astype(np.intp) % self.n_parts,
            ),
            element_hashes,
        )
        excluded_pairs = list(combinations(range(self.n_parts), 2))
        first_excluded, second_excluded = np.transpose(excluded_pairs)
        projections = (
            partition_sums.sum(axis=1, keepdims=True)
            - partition_sums[:, first_excluded]
            - partition_sums[:, second_excluded]
        )
        projections = mix64(
            projections + np.arange(len(excluded_pairs), dtype=np.uint64)
        )
        # A deletion affects one partition, so a subset of projections that excludes each partition once is enough.
        covering_indices = [
            excluded_pairs.index((part - 1, part))
            for part in {*range(1, self.n_parts, 2), self.n_parts - 1}
        ]
        size = sizes.astype(np.uint64)[:, None]
        return (projections + size).view(np.int64), (
            projections[:, covering_indices] + size - np.uint64(1)
        ).view(np.int64)


def fold_to_parity_bits(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XOR-fold each binary vector into 64 bits. Folding never increases the Hamming distance between vectors."""
    bits = np.zeros(len(sizes), np.uint64)
    np.bitwise_xor.at(
        bits,
        segment_ids(sizes),
        np.uint64(1) << (_hash_multiset_elements(letters, sizes) & np.uint64(63)),
    )
    return bits.view(np.int64)


def _hash_multiset_elements(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each letter together with its occurrence index within its multiset."""
    positions = np.arange(len(letters))
    occurrence_indices = positions - np.maximum.accumulate(
        positions * changes(segment_ids(sizes), letters)
    )
    return mix64(mix64((letters << 32 | occurrence_indices).astype(np.uint64)))
