"""Pre-tokenizers that split text into words for BPE merging, for two tokenizer families.

A text column is first split into *pieces* wherever whitespace is guaranteed to end a word. Pieces
repeat often, so the lexicon caches them, and only a cache miss has to be split into words.
"""

import json
import re
from abc import ABC, abstractmethod
from string import whitespace

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, pre_tokenizers

from tiescape.llm.strings import get_bytes_and_offsets, split_words, to_binary_array

# Prefix for special tokens. Unambiguous because in ordinary words only whitespace can follow it.
SPECIAL_TOKEN_MARKER = "\n"

# Code points below the combining marks (U+0300) never compose and are stable across Unicode versions.
_LATIN_CHARS = "".join(char for char in map(chr, range(0x300)) if not char.isspace())
_NON_LATIN_PATTERN = "[^!-\u02ff]"
_WHITESPACE_CHARS = [char for char in map(chr, range(0x3001)) if char.isspace()]


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a code point from U+0100 up."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    substitutes = iter(sorted(char for char in alphabet if ord(char) > 255))
    return [
        char if char in alphabet else next(substitutes) for char in map(chr, range(256))
    ]


class PreTokenizer(ABC):
    """Base class defining how a tokenizer family splits text into words and decodes tokens."""

    separator: bytes

    def __init__(self, config: dict):
        self._names = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        longest_first = "|".join(map(re.escape, reversed(self._names))) or "(?!)"
        self._special = re.compile(f"({longest_first})")

    @abstractmethod
    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pieces of all texts and per-text offsets. Null texts have no pieces."""

    @abstractmethod
    def spelling(self, token: str) -> bytes:
        """Return the bytes that a token decodes to. Decoded tokens are joined with ``separator``."""

    @abstractmethod
    def _ordinary_words(self, segment: str) -> list[str]:
        """Split a segment that contains no special tokens into words."""

    def words(self, piece: str) -> list[str]:
        words = []
        for i, segment in enumerate(self._special.split(piece)):
            words += (
                [SPECIAL_TOKEN_MARKER + segment]
                if i % 2
                else self._ordinary_words(segment)
            )
        return words


class NormalisingPreTokenizer(PreTokenizer):
    """Normalises text and drops whitespace, so decoding only returns space-separated tokens.

    Non-Latin text goes through the tokenizer's own normaliser and pattern, so that their Unicode
    tables apply rather than Python's.
    """

    separator = b" "

    def __init__(self, config: dict, tokenizer: Tokenizer):
        super().__init__(config)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer[0]
        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._word = regex.compile(pattern)
        only_lowercases = (
            self._normalizer.normalize_str(_LATIN_CHARS) == _LATIN_CHARS.lower()
        )
        slow_path_pattern = f"{_NON_LATIN_PATTERN}|{self._special.pattern}"
        self._needs_care = re.compile(slow_path_pattern if only_lowercases else "")

    @staticmethod
    def suits(config: dict, tokenizer: Tokenizer) -> bool:
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        return bool(
            config["normalizer"]
            and not config["decoder"]
            and not any(token["normalized"] for token in config["added_tokens"])
            and [step["type"] for step in steps] == ["Split", "ByteLevel"]
            and steps[0]["invert"]
            and not steps[1]["use_regex"]
            and [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(" a\nb ")]
            == ["a", "b"]
        )

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return split_words(texts)

    def spelling(self, token: str) -> bytes:
        return token.encode()

    def _ordinary_words(self, segment: str) -> list[str]:
        segment = self._normalizer.normalize_str(segment)
        return [word for word, _ in self._splitter.pre_tokenize_str(segment)]

    def words(self, piece: str) -> list[str]:
        if self._needs_care.search(piece):
            return super().words(piece)
        return self._word.findall(piece.lower())


class LosslessPreTokenizer(PreTokenizer):
    """Keeps each word's leading space and drops nothing, so decoding restores the original text."""

    separator = b""

    def __init__(self, config: dict, tokenizer: Tokenizer):
        super().__init__(config)
        self._splitter = tokenizer.pre_tokenizer
        self._bytes = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        self._is_space = np.isin(np.arange(256), list(whitespace.encode()))
        ambiguous_lead_bytes = [
            text.encode()[0] for text in (*_WHITESPACE_CHARS, *self._names)
        ]
        self._starts_word = ~np.isin(np.arange(256), ambiguous_lead_bytes)

    @staticmethod
    def suits(config: dict, tokenizer: Tokenizer) -> bool:
        splitter = tokenizer.pre_tokenizer
        return (
            not config["normalizer"]
            and (config["decoder"] or {}).get("type") == "ByteLevel"
            and len({token["normalized"] for token in config["added_tokens"]}) < 2
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before the last whitespace byte preceding an ordinary word; it never merges leftwards."""
        data, offsets = get_bytes_and_offsets(texts.fill_null(""))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self._is_space[data[:-1]] & self._starts_word[data[1:]]
        is_boundary[offsets - 1] = (
            False  # The lookahead from a text's last byte reads the next text.
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def spelling(self, token: str) -> bytes:
        byte_values = list(map(self._bytes.get, token))
        return token.encode() if None in byte_values else bytes(byte_values)

    def _ordinary_words(self, segment: str) -> list[str]:
        return [
            segment[start:end]
            for _, (start, end) in self._splitter.pre_tokenize_str(segment)
        ]


def create_pre_tokenizer(tokenizer_json: str) -> PreTokenizer:
    """Create the pre-tokenizer for a ``tokenizers`` JSON config. Raise ValueError if unsupported."""
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for cls in (NormalisingPreTokenizer, LosslessPreTokenizer):
        if cls.suits(config, tokenizer):
            return cls(config, tokenizer)
    raise ValueError(
        "This tokenizer's way of cutting text into words is not supported."
    )
