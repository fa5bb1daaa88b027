"""Word shingles, MinHash LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import xxhash

from cellweave.functions.arrays import from_matrix
from cellweave.llm.arrays import mix64

SIGNATURE_SCHEMA = "n_shingles long, buckets array<long>, sketch array<long>"
BAND_SAMPLES = 4
SKETCH_SAMPLES = 256
SKETCH_BITS = 1024
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash signature scheme for finding texts with a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` is the approximate false negative rate for a pair exactly at the threshold. It applies
    separately to LSH banding and to the sketch filter. Both rates drop sharply for more similar pairs.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and a shingle needs a word"
            )

    @cached_property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**BAND_SAMPLES))
        )

    @cached_property
    def max_differing_bits(self) -> int:
        """The maximum sketch Hamming distance whose similarity estimate is within the threshold's error margin."""
        sampling_variance = self.threshold * (1 - self.threshold) / SKETCH_SAMPLES
        sketch_variance = 2 * (1 - self.threshold) ** 2 / SKETCH_BITS
        lower_bound = self.threshold + NormalDist().inv_cdf(self.miss_rate) * math.sqrt(
            sampling_variance + sketch_variance
        )
        return int(
            np.count_nonzero(
                estimate_jaccard_similarity(np.arange(SKETCH_BITS // 2)) >= lower_bound
            )
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct n-grams of ``shingle_words`` words, ASCII-lowercased. A shorter text is one shingle."""
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        shingles = self.shingles(text)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, shingles), np.uint64, len(shingles)
        )

    def reaches_threshold(
        self, intersection_size: int | np.ndarray, union_size: int | np.ndarray
    ) -> bool | np.ndarray:
        numerator, denominator = self._threshold_ratio
        return intersection_size * denominator >= union_size * numerator

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's signature (``SIGNATURE_SCHEMA``): shingle count, one bucket per band, and odd sketch."""
        shingle_counts, minhashes = zip(
            *(self._sample(text) for text in texts.cast(pa.binary()).to_pylist())
        )
        minhashes = np.array(minhashes, np.uint64)
        minhashes = mix64(
            mix64(
                minhashes
                | np.arange(minhashes.shape[1], dtype=np.uint64) << np.uint64(32)
            )
        )
        buckets = (
            minhashes[:, : self.n_bands * BAND_SAMPLES]
            .reshape(len(texts), -1, BAND_SAMPLES)
            .sum(axis=2)
        )
        sketches = compute_odd_sketches(minhashes[:, :SKETCH_SAMPLES])
        columns = [
            pa.array(shingle_counts),
            from_matrix(buckets.view(np.int64)),
            from_matrix(sketches.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "buckets", "sketch"])

    def _sample(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return a text's distinct shingle count and its minimum hash under each permutation."""
        hashes = self.shingle_hashes(text).astype(np.uint32) | 1
        minhashes = np.full(len(self._permutations), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = (
                hashes[start : start + _SHINGLES_PER_BATCH, None] * self._permutations
            )
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        return len(hashes), minhashes

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the 32-bit hash space."""
        n_permutations = max(SKETCH_SAMPLES, self.n_bands * BAND_SAMPLES)
        return (
            mix64(mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))).astype(
                np.uint32
            )
            | 1
        )

    @cached_property
    def _threshold_ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()


def compute_odd_sketches(hashed_samples: np.ndarray) -> np.ndarray:
    """Compute a parity bitmap for each row of samples. Each sample flips one bit, so shared samples cancel in an XOR."""
    n_rows = len(hashed_samples)
    bit_indices = (hashed_samples % np.uint64(SKETCH_BITS)).astype(
        np.intp
    ) + SKETCH_BITS * np.arange(n_rows)[:, None]
    parity = np.zeros(n_rows * SKETCH_BITS, np.uint8)
    np.bitwise_xor.at(parity, bit_indices.ravel(), np.uint8(1))
    return np.packbits(parity).view(np.uint64).reshape(n_rows, -1)


def estimate_jaccard_similarity(hamming_distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    parity_bias = np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(0, 1 + SKETCH_BITS / (4 * SKETCH_SAMPLES) * np.log(parity_bias))
