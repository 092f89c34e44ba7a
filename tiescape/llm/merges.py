"""BPE vocabulary and exact merge algorithms for words missing from the lexicon."""

import heapq
import json
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tiescape.llm.cutters import (
    SPECIAL_TOKEN_MARKER,
    PreTokenizer,
    bytes_to_unicode,
    create_pre_tokenizer,
)
from tiescape.llm.strings import get_bytes_and_offsets, offsets_to_parent_indices
from tiescape.operators.batches import lengths_to_offsets, find_run_starts

LONG_WORD_THRESHOLD = 48
_NO_MERGE = np.iinfo(np.int32).max
_DELETED = -1


def _check_supported(model: dict, added_tokens: list[dict]) -> None:
    unsupported = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
        raise ValueError(f"Only BPE without {', '.join(unsupported)} is supported.")
    for token in added_tokens:
        is_context_sensitive = (
            token["single_word"] or token["lstrip"] or token["rstrip"]
        )
        if is_context_sensitive or re.search(r"\s", token["content"]):
            raise ValueError(
                f"The special token {token['content']!r} is not supported."
            )


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and merges of a byte-level BPE model with an optional end-of-word suffix.

    ``byte_ids`` maps each byte to its token ID: row 0 within a word, row 1 at the end of a word.
    The merge with rank r replaces ``pairs[r]`` with ``merged[r]``.
    """

    ids: dict[str, int]
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_words: pa.Array
    cutter: PreTokenizer

    @classmethod
    def parse(cls, tokenizer_json: str) -> "Vocabulary":
        """Parse ``tokenizers`` JSON, rejecting options that would produce different IDs here."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _check_supported(model, added_tokens)
        ids = model["vocab"] | {token["content"]: token["id"] for token in added_tokens}
        suffixes = "", model.get("end_of_word_suffix") or ""
        byte_ids = [
            [ids.get(char + suffix, _DELETED) for char in bytes_to_unicode()]
            for suffix in suffixes
        ]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        merged = np.array([ids[left + right] for left, right in merges], np.int64)
        is_last = ~pairs.duplicated("last")
        special_words = pa.array(
            [SPECIAL_TOKEN_MARKER + token["content"] for token in added_tokens],
            pa.string(),
        )
        return cls(
            ids,
            np.array(byte_ids),
            pairs[is_last],
            merged[is_last],
            special_words,
            create_pre_tokenizer(tokenizer_json),
        )

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces from the pre-tokenizer, returning token IDs and each ID's piece index."""
        piece_words = list(map(self.cutter.words, pieces))
        words = pa.array(list(chain.from_iterable(piece_words)), pa.string())
        data, offsets = get_bytes_and_offsets(words)
        is_special = np.asarray(pc.is_in(words, self.special_words), bool)
        symbols = self.byte_ids[0, data]
        symbols[offsets[1:] - 1] = self.byte_ids[1, data[offsets[1:] - 1]]
        for word_idx in np.flatnonzero(
            is_special | (np.diff(offsets) > LONG_WORD_THRESHOLD)
        ):
            word_symbols = symbols[offsets[word_idx] : offsets[word_idx + 1]]
            if is_special[word_idx]:
                ids = [
                    self.ids[words[word_idx].as_py().removeprefix(SPECIAL_TOKEN_MARKER)]
                ]
            else:
                ids = self._merge_by_heap(
                    word_symbols[word_symbols != _DELETED].tolist()
                )
            word_symbols[: len(ids)], word_symbols[len(ids) :] = ids, _DELETED
        keep_mask = symbols != _DELETED
        symbols, word_idx = self._merge_in_step(
            symbols[keep_mask], offsets_to_parent_indices(offsets)[keep_mask]
        )
        return (
            symbols,
            offsets_to_parent_indices(lengths_to_offsets(list(map(len, piece_words))))[
                word_idx
            ],
        )

    def _merge_in_step(
        self, symbols: np.ndarray, word_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply merges in vectorized rounds, each merging every word's leftmost best-ranked pair."""

        def lookup_ranks(positions: np.ndarray) -> np.ndarray:
            pair_ranks = self.pairs.get_indexer(
                symbols[positions] << 32 | symbols[positions + 1]
            )
            return np.where(
                (pair_ranks >= 0) & (word_idx[positions] == word_idx[positions + 1]),
                pair_ranks,
                _NO_MERGE,
            )

        ranks = np.full(len(symbols), _NO_MERGE, np.int64)
        ranks[:-1] = lookup_ranks(np.arange(len(symbols) - 1))
        while ranks.min(initial=_NO_MERGE) < _NO_MERGE:
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), find_run_starts(word_idx)
            )
            positions = best[best >> 32 < _NO_MERGE] & 0xFFFFFFFF
            symbols[positions], ranks[positions] = (
                self.merged[ranks[positions]],
                _NO_MERGE,
            )
            symbols, word_idx, ranks = (
                np.delete(arr, positions + 1) for arr in (symbols, word_idx, ranks)
            )
            positions -= np.arange(len(positions))
            changed = np.concatenate(
                [positions[positions > 0] - 1, positions[positions < len(ranks) - 1]]
            )
            ranks[changed] = lookup_ranks(changed)
        return symbols, word_idx

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply the same merges in O(n log n), for a word that would need too many rounds."""
        n_symbols, heap = len(symbols), []
        prev_pos = list(range(-1, n_symbols))
        next_pos = list(range(1, n_symbols + 2))

        def get_pair(pos: int) -> int:
            is_pair = (
                pos >= 0 and next_pos[pos] < n_symbols and symbols[pos] != _DELETED
            )
            return symbols[pos] << 32 | symbols[next_pos[pos]] if is_pair else -1

        def push_candidate(pos: int) -> None:
            if (pair := get_pair(pos)) in self.pairs:
                heapq.heappush(heap, (self.pairs.get_loc(pair), pos, pair))

        for pos in range(n_symbols):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if get_pair(pos) == pair:
                symbols[pos], symbols[next_pos[pos]] = int(self.merged[rank]), _DELETED
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol != _DELETED]
