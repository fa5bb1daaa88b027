"""Byte-level BPE encoding with a tree merge, and decoding.

A long text is recursively split in half, ignoring word boundaries. The leaves are encoded in separate
tasks, and their tokens are merged pairwise up the tree. A split only affects nearby tokens, so a window
around each boundary is re-encoded, and expanded until both of its ends match the existing tokens.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from cellweave.functions.arrays import to_list_array
from cellweave.llm.frames import (
    ROW_KEY,
    row_key_columns,
    sliced_udf,
    sanitize_text,
    unpack_row,
    pack_row,
)
from cellweave.llm.vocabularies import ByteLevelVocabulary

_TOKEN_IDS_TYPE = "array<int>"


def encode(
    docs: DataFrame, vocabulary: ByteLevelVocabulary, leaf_bytes: int = 1 << 15
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, exactly matching the tokenizers library without added tokens.

    Texts larger than ``leaf_bytes`` are encoded in chunks, which never changes the result. Smaller texts
    are not shuffled. Null and empty texts produce no tokens. Null ids and duplicate rows are allowed. Other
    columns pass through unless named ``token_ids``. Empty input returns an empty DataFrame.
    """
    encoder = TreeEncoder(vocabulary)
    encode_udf = sliced_udf(
        lambda texts: encoder.encode(texts.to_pylist()), _TOKEN_IDS_TYPE
    )
    split_udf = sliced_udf(
        lambda texts: [leaves(text, leaf_bytes) for text in texts.to_pylist()],
        "array<string>",
    )
    merge_udf = sliced_udf(
        lambda trees: [
            encoder.concatenate([leaf.values.to_numpy() for leaf in tree])
            for tree in trees
        ],
        _TOKEN_IDS_TYPE,
    )

    keyed_df = docs.select(
        pack_row().dropFields("text").alias("row"),
        *row_key_columns(),
        sanitize_text().alias("text")
    )
    is_long = octet_length("text") > leaf_bytes
    short_docs_df = keyed_df.where(~is_long).select(
        "row", encode_udf(col("text")).alias("token_ids")
    )

    leaves_df = keyed_df.where(is_long).select(
        *ROW_KEY, posexplode(split_udf(col("text"))).alias("leaf_no", "leaf")
    )
    # This shuffle distributes each text's leaves across tasks and deduplicates the leaves of duplicate rows.
    deduped_df = leaves_df.dropDuplicates([*ROW_KEY, "leaf_no"])
    encoded_df = deduped_df.select(
        *ROW_KEY, struct("leaf_no", encode_udf(col("leaf")).alias("ids")).alias("leaf")
    )
    trees_df = encoded_df.groupBy(*ROW_KEY).agg(
        sort_array(collect_list("leaf")).alias("leaves")
    )
    merged_df = trees_df.select(
        *ROW_KEY, merge_udf(col("leaves.ids")).alias("token_ids")
    )
    long_docs_df = (
        keyed_df.where(is_long).join(merged_df, ROW_KEY).select("row", "token_ids")
    )
    return unpack_row(short_docs_df.union(long_docs_df), struct("token_ids"))


def decode(tokens_df: DataFrame, vocabulary: ByteLevelVocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, including special tokens.

    Invalid UTF-8 is replaced with U+FFFD. Unknown and null ids are skipped, and a null list is treated as empty.
    Other columns pass through unless named ``text``. Empty input returns an empty DataFrame.
    """
    decode_udf = sliced_udf(TreeEncoder(vocabulary).decode, "string")
    return unpack_row(
        tokens_df.select(pack_row()),
        struct(decode_udf(col("row.token_ids")).alias("text")),
    )


def leaves(text: str, leaf_bytes: int) -> list[str]:
    """Split a text into a power-of-two number of chunks that average at most ``leaf_bytes``."""
    n_leaves = 1 << ((len(text.encode()) - 1) // leaf_bytes).bit_length()
    return [
        text[start:end]
        for start, end in pairwise(
            len(text) * i // n_leaves for i in range(n_leaves + 1)
        )
    ]


@dataclass
class TreeEncoder:
    """Executor-side helper that encodes leaves, merges their tokens and decodes token ids."""

    vocabulary: ByteLevelVocabulary

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.vocabulary.encode(text) for text in texts]

    def concatenate(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Recursively merge the token ids of consecutive chunks into the encoding of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._token_bytes) - 1
        tokens = self._token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        joined = pc.binary_join(
            to_list_array(id_lists.value_lengths().fill_null(0).to_numpy(), tokens), b""
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two adjacent chunks by re-encoding a window around their boundary.

        A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent pair.
        The window can therefore be spliced in wherever its tokens match the existing ones, outside the
        context affected by the chunk boundary or the window's edge.
        """
        overlap = self.vocabulary.context_bytes + 1
        while True:
            start = self._character_start(left, len(left) - 2 * overlap, -1)
            end = self._character_start(right, 2 * overlap, 1)
            old_ids = np.concatenate([left[start:], right[:end]])
            [new_ids] = self.encode(self.decode(pa.array([old_ids])))
            left_matches = start == 0 or np.array_equal(
                new_ids[:overlap], old_ids[:overlap]
            )
            right_matches = end == len(right) or np.array_equal(
                new_ids[-overlap:], old_ids[-overlap:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new_ids, right[end:]])
            overlap *= 2

    def _character_start(self, ids: np.ndarray, index: int, step: int) -> int:
        """Return the nearest index in ``ids``, in the direction of ``step``, that is on a UTF-8 character boundary."""
        index = min(max(index, 0), len(ids))
        while (
            0 < index < len(ids)
            and self.vocabulary.token_bytes[ids[index]][0] & 0xC0 == 0x80
        ):
            index += step
        return index

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        return pa.array([*self.vocabulary.token_bytes, b""], pa.binary())
