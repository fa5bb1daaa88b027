"""A common interface for published BPE vocabularies: split text into pre-tokens and encode each separately.

Merges never cross pre-token boundaries, so a text's tokens are the concatenated tokens of its pre-tokens. A
vocabulary holds its file's contents and is serialized with the tasks, so executors don't need access to the file.
"""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, permutations
from pathlib import Path
from typing import Self

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex for byte-level BPE: contractions, words, numbers, other symbols and whitespace.
# The atomic group lets the part without lookahead be matched in one step.
SPLIT_PATTERN = (
    "(?>'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+)"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
_CONTEXT_FLAGS = ("lstrip", "rstrip", "single_word")


@dataclass
class ByteLevelVocabulary:
    """A byte-level BPE in the tokenizers JSON format. Special token strings in a text encode as special tokens.

    ``token_bytes`` maps each token id to its bytes. Texts of moderate length are encoded with tiktoken, which is
    several times faster; :meth:`of` validates the conditions under which its ids match the tokenizers library's.
    """

    definition: str = field(repr=False)
    token_bytes: list[bytes] = field(repr=False)
    special: dict[str, int]
    split_pattern: str = field(repr=False)

    # The split pattern always starts a new match at a space followed by a non-whitespace character.
    _PRE_TOKEN = re.compile(r".[^ ]*+(?: (?!\S)[^ ]*+)*+", re.DOTALL)
    # tiktoken's regex engine overflows its stack on much longer runs of whitespace.
    _MAX_FAST_LENGTH = 1 << 17

    @classmethod
    def of(cls, definition: str) -> Self:
        """Parse a tokenizer, rejecting it if it modifies text, drops bytes, or doesn't merge in token id order."""
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not config["normalizer"]
        )
        if (
            not is_plain
            or pre_tokenizer["add_prefix_space"]
            or sum(len(token) == 1 for token in model["vocab"]) != 256
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        special = {token["content"]: token["id"] for token in added_tokens}
        has_nested = any(token in other for token, other in permutations(special, 2))
        if (
            has_nested
            or " " in "".join(special)
            or any(token[flag] for token in added_tokens for flag in _CONTEXT_FLAGS)
        ):
            raise ValueError(
                "special tokens must not depend on each other or on the text around them"
            )
        merged = [
            "".join(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        ]
        bpe_model = tokenizers.Tokenizer.from_str(definition).model
        sorted_by_id = sorted(
            (token for token in model["vocab"].keys() - special if len(token) > 1),
            key=model["vocab"].get,
        )
        if (
            model.get("dropout")
            or merged != sorted_by_id
            or any(len(bpe_model.tokenize(token)) > 1 for token in merged)
        ):
            raise ValueError(
                "every token must be made by one merge, in the order of the ids, and encode as itself"
            )

        # The file stores printable bytes as is and maps the rest to characters starting at U+0100.
        unprintable = (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        )
        byte_decoder = dict(enumerate(unprintable, 256))
        tokens = {
            id_: token.translate(byte_decoder).encode("latin-1")
            for token, id_ in model["vocab"].items()
        }
        tokens |= {id_: content.encode() for content, id_ in special.items()}
        return cls(
            definition,
            [tokens.get(id_, b"") for id_ in range(max(tokens) + 1)],
            special,
            _build_split_pattern(),
        )

    @property
    def context_bytes(self) -> int:
        """Bytes of context needed around a position by the split pattern (four characters) and special tokens."""
        return 16 + max((len(content.encode()) for content in self.special), default=0)

    def encode(self, text: str) -> np.ndarray:
        if len(text) > self._MAX_FAST_LENGTH:
            return np.array(
                self._library.encode(text, add_special_tokens=False).ids, np.int32
            )
        return self._merger.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )

    def pre_tokens(self, text: str) -> list[str]:
        return self._PRE_TOKEN.findall(text)

    def encode_each(self, pre_tokens: list[str]) -> list[Sequence[int]]:
        return [self.encode(pre_token) for pre_token in pre_tokens]

    def token_strings(self) -> list[str]:
        return [token.decode(errors="replace") for token in self.token_bytes]

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        special_ids = set(self.special.values())
        ranks = {
            token: id_
            for id_, token in enumerate(self.token_bytes)
            if token and id_ not in special_ids
        }
        return tiktoken.Encoding(
            "",
            pat_str=self.split_pattern,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }


def _build_split_pattern() -> str:
    """Expand the character classes of ``SPLIT_PATTERN`` into ranges matching the tokenizers library's Unicode version."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))

    def expand_class(character_class: str) -> str:
        matched = tokenizers.normalizers.Replace(
            tokenizers.Regex(f"[^{character_class}]+"), ""
        ).normalize_str(all_chars)
        runs = (
            list(run)
            for _, run in groupby(
                enumerate(map(ord, matched)), lambda entry: entry[1] - entry[0]
            )
        )
        return "".join(rf"\x{{{run[0][1]:X}}}-\x{{{run[-1][1]:X}}}" for run in runs)

    return SPLIT_PATTERN.format(
        letter=expand_class(r"\p{L}"),
        number=expand_class(r"\p{N}"),
        space=expand_class(r"\s"),
    )


@dataclass
class PieceVocabulary:
    """A SentencePiece BPE model with byte fallback. Special token strings are treated as ordinary text."""

    definition: bytes = field(repr=False)

    _BLANK = "\N{LOWER ONE EIGHTH BLOCK}"
    _PRE_TOKEN = re.compile(r" +[^ ]*")

    @classmethod
    def of(cls, definition: bytes) -> Self:
        """Load a model, rejecting it if it modifies text or has a piece that crosses the start of a word."""
        vocabulary = cls(definition)
        probe = " A\t\N{LATIN SMALL LIGATURE FI}  b "
        if vocabulary._library.normalize(probe) != f" {probe}".replace(" ", cls._BLANK):
            raise ValueError(
                "only models that put a blank before the text and leave it as it is are supported"
            )
        if any(" " in piece.lstrip(" ") for piece in vocabulary.token_strings()):
            raise ValueError("pieces must not reach across the start of a word")
        return vocabulary

    def pre_tokens(self, text: str) -> list[str]:
        return (
            self._PRE_TOKEN.findall(" " + text.replace(self._BLANK, " "))
            if text
            else []
        )

    def encode_each(self, pre_tokens: list[str]) -> list[list[int]]:
        # SentencePiece restores the leading space, except for empty input.
        encoded = self._library.encode(
            [pre_token[1:] for pre_token in pre_tokens], num_threads=1
        )
        return [ids or [self._library.piece_to_id(self._BLANK)] for ids in encoded]

    def token_strings(self) -> list[str]:
        pieces = self._library.id_to_piece(list(range(self._library.get_piece_size())))
        return [piece.replace(self._BLANK, " ") for piece in pieces]

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.definition)

    def __getstate__(self) -> dict:
        return {"definition": self.definition}


Vocabulary = ByteLevelVocabulary | PieceVocabulary


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a ``.json`` or ``.model`` tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
    content = path.read_bytes()
    return (
        ByteLevelVocabulary.of(content.decode())
        if path.suffix == ".json"
        else PieceVocabulary.of(content)
    )
