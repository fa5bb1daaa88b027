"""A sharded suffix automaton index for benchmarks whose full automaton may not fit in a task's memory.

An automaton uses about 100 times the memory of its text. A large benchmark is therefore stored as small text shards,
and an inverted index of n-gram hashes selects the shards whose automata must scan a document. Equal n-grams have equal
hashes, so there are no false negatives, and every match is determined by the automata alone.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import xxhash

from cellweave.llm.arrays import mix64, sliding_reduce
from cellweave.llm.suffix_automaton import SuffixAutomaton

WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# The maximum number of shard automata that a task caches for a large benchmark.
MAX_CACHED_SHARDS = 256


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_TRANSLATION_TABLE).split()


class BenchmarkIndex:
    """An index of (id, text) items. Each task caches automata for about ``cache_bytes`` of text at a time."""

    def __init__(
        self,
        items: list[tuple[str | None, bytes]],
        min_words: int,
        min_coverage: float,
        cache_bytes: int,
    ):
        self._min_words = min_words
        self._min_coverage = min_coverage
        size_ratio = sum(len(text) for _, text in items) / cache_bytes
        n_shards = (
            1
            if size_ratio <= 1
            else min(len(items), math.ceil(MAX_CACHED_SHARDS * size_ratio))
        )
        # Short items match most often, so group them into the same shards, which then stay cached.
        sorted_items = sorted(items, key=lambda item: len(item[1]))
        cumulative_bytes = np.cumsum([0, *(len(text) for _, text in sorted_items)])
        ends = np.searchsorted(
            cumulative_bytes, np.linspace(0, cumulative_bytes[-1], n_shards + 1)[1:-1]
        )
        self._shards = [
            sorted_items[start:end]
            for start, end in zip([0, *ends], [*ends, len(items)])
        ]
        self._directory = self._window_hashes() if n_shards > 1 else None

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, set]]:
        """Yield the results of ``SuffixAutomaton.matches`` across all benchmark items."""
        for shard in [0] if self._directory is None else self._shards_met(words):
            yield from self._automaton(shard).matches(words)

    def _windowed(self, shard: int) -> Iterator[tuple[str | None, list[bytes], int]]:
        for item_id, text in self._shards[shard]:
            if words := split_words(text):
                yield item_id, words, min(
                    self._min_words, math.ceil(self._min_coverage * len(words))
                )

    @cached_property
    def _automaton(self) -> Callable[[int], SuffixAutomaton]:
        return lru_cache(MAX_CACHED_SHARDS)(
            lambda shard: SuffixAutomaton(self._windowed(shard))
        )

    def _window_hashes(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Map each n-gram size to the sorted n-gram hashes and the shard that each came from."""
        entries_by_size, index = defaultdict(list), {}
        for shard in range(len(self._shards)):
            for _, words, ngram_size in self._windowed(shard):
                entries_by_size[ngram_size].append(
                    (_hash_ngrams(_hash_words(words), ngram_size), shard)
                )
        for ngram_size in list(entries_by_size):
            item_hashes, shards = zip(*entries_by_size.pop(ngram_size))
            hashes = np.concatenate(item_hashes)
            shards = np.repeat(np.int32(shards), list(map(len, item_hashes)))
            order = np.argsort(hashes)
            index[ngram_size] = hashes[order], shards[order]
        return index

    def _shards_met(self, words: Sequence[bytes]) -> set[int]:
        candidates = set()
        word_hashes = _hash_words(words)
        for ngram_size, (hashes, shards) in self._directory.items():
            probes = _hash_ngrams(word_hashes, ngram_size)
            for hit in np.unique(
                probes[
                    hashes.take(np.searchsorted(hashes, probes), mode="clip") == probes
                ]
            ):
                candidates.update(
                    shards[
                        np.searchsorted(hashes, hit) : np.searchsorted(
                            hashes, hit, "right"
                        )
                    ].tolist()
                )
        return candidates


def _hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    return sliding_reduce(
        word_hashes, ngram_size, lambda left, right: mix64(left) + right
    )
