"""Token counting with a fast path that skips BPE merging for words known to be a single token."""

from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from cellweave.llm.frames import annotate, sliced_udf
from cellweave.llm.vocabularies import Vocabulary


def find_single_token_strings(vocabulary: Vocabulary) -> set[str]:
    """Return the vocabulary strings that can occur as a pre-token and encode to exactly one token.

    Each candidate is verified by encoding it, since BPE merges may not reproduce a vocabulary entry.
    """
    strings = set(vocabulary.token_strings())
    pre_tokenized = (
        vocabulary.pre_tokens(text)
        for string in strings
        for text in (string, f"a{string}")
    )
    candidates = sorted(strings & set().union(*pre_tokenized))
    return {
        string
        for string, ids in zip(candidates, vocabulary.encode_each(candidates))
        if len(ids) == 1
    }


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, matching the count from the vocabulary's own library without adding special tokens.

    Pre-tokens from :func:`find_single_token_strings` count as one. Only the rest are encoded, and their counts
    are cached per task. Null and empty texts have zero tokens. Each row is counted in full and independently
    of its id. Other columns are preserved, an existing ``n_tokens`` is replaced, and empty input stays empty.
    """
    single_token_counts = dict.fromkeys(find_single_token_strings(vocabulary), 1)
    cache = PreTokenCache(
        lambda pre_tokens: map(len, vocabulary.encode_each(pre_tokens)),
        single_token_counts,
    )

    def count(texts: pa.Array) -> list[int]:
        pre_tokenized = [vocabulary.pre_tokens(text) for text in texts.to_pylist()]
        counts = cache.covering(pre_tokenized)
        return [
            sum(map(counts.__getitem__, pre_tokens)) for pre_tokens in pre_tokenized
        ]

    return annotate(
        docs, lambda text: struct(sliced_udf(count, "long")(text).alias("n_tokens"))
    )


class PreTokenCache:
    """Caches a value per pre-token. When full, it evicts everything except the ``pinned`` entries."""

    # An entry's size is estimated as its length plus this overhead.
    _ENTRY_BYTES = 160

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable],
        pinned: Mapping,
        max_bytes: int = 96 << 20,
    ):
        self._compute = compute
        self._permanent = pinned
        self._max_bytes = max_bytes
        self._known = dict(self._permanent)
        self._n_bytes = 0

    def covering(self, texts: list[list[str]]) -> Mapping:
        """Return a mapping containing every pre-token in ``texts``, computing cache misses in a single call."""
        if self._n_bytes > self._max_bytes:
            self._known, self._n_bytes = dict(self._permanent), 0
        missing = list(set().union(*texts).difference(self._known))
        self._known.update(zip(missing, self._compute(missing)))
        self._n_bytes += self._ENTRY_BYTES * len(missing) + sum(map(len, missing))
        return self._known
