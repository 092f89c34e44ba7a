"""Batched search for words at edit distance 1, using a bit-sliced position index.

For each position and character, a bitset marks the words that have that character there. A query
scans its characters and maintains four bitsets: the words that match exactly so far, and those that
match with one substitution, one insertion or one deletion. The last two read the index at the next
or previous position. Each step therefore processes 64 words in a few machine instructions.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiescape.llm.strings import get_bytes_and_offsets
from tiescape.operators.batches import lengths_to_offsets, concat_ranges

_LOW_BIT_MASKS = np.array([2**n_bits - 1 for n_bits in range(65)], np.uint64)


class RangeQueries(NamedTuple):
    """A batch of queries. Each compares the word at ``row`` with the rows in [``first``, ``last``)
    and matches only words whose first mismatch is at a position in [``low``, ``high``).
    """

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray


class PositionIndex:
    """Bit-sliced index over words of similar length. Words are right-padded with character code 0."""

    def __init__(self, words: pa.Array):
        text = get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le")
        chars = pa.array(np.frombuffer(text, np.uint32)).dictionary_encode()
        self._lengths = pc.utf8_length(words).to_numpy()
        self._n_letters = len(chars.dictionary)
        char_codes = np.zeros((len(words), self._lengths.max() + 2), np.int32)
        has_char = np.arange(char_codes.shape[1]) < self._lengths[:, None]
        char_codes[has_char] = chars.indices.to_numpy() + 1
        self._letters = np.ascontiguousarray(char_codes.T)
        self._limb, bit_index = np.divmod(np.arange(len(words)), 64)
        self._bit, self._n_limbs = (
            _LOW_BIT_MASKS[bit_index] + np.uint64(1),
            self._limb[-1] + 1,
        )

    def bitsets(self, position: int) -> np.ndarray:
        """Return, per character, the bitset of words that have it at ``position``, in 64-bit limbs."""
        bitsets = np.zeros((self._n_letters + 1) * self._n_limbs, np.uint64)
        np.add.at(
            bitsets, self._letters[position] * self._n_limbs + self._limb, self._bit
        )
        return bitsets.reshape(-1, self._n_limbs)

    def near(self, queries: RangeQueries) -> tuple[np.ndarray, np.ndarray]:
        """Return, per query, the number of words at edit distance 1 and the first matching row."""
        n_limbs = (queries.last - 1) // 64 - queries.first // 64 + 1
        limb = concat_ranges(queries.first // 64, n_limbs)
        row, first, last, low, high = (np.repeat(field, n_limbs) for field in queries)
        start_mask, end_mask = (
            _LOW_BIT_MASKS[(bound - 64 * limb).clip(0, 64)] for bound in (first, last)
        )
        exact = end_mask & ~start_mask
        substituted = inserted = deleted = np.zeros_like(exact)

        prev_bitsets = curr_bitsets = self.bitsets(0)
        for position in range(self._lengths[queries.row].max() + 1):
            next_bitsets = self.bitsets(position + 1)
            flat_index = self._letters[position][row] * self._n_limbs + limb
            char_match = curr_bitsets.take(flat_index)
            first_mismatch = (exact & ~char_match) * (
                (low <= position) & (position < high)
            )
            exact = exact & char_match
            # Past the end of the query word, the only possible edit is an insertion.
            mismatch_in_word = first_mismatch * (position < self._lengths[row])
            substituted = substituted & char_match | mismatch_in_word
            deleted = deleted & prev_bitsets.take(flat_index) | mismatch_in_word
            inserted = (inserted | first_mismatch) & next_bitsets.take(flat_index)
            prev_bitsets = curr_bitsets
            curr_bitsets = next_bitsets

        matches = substituted | inserted | deleted
        starts = lengths_to_offsets(n_limbs)[:-1]
        first_match = 64 * limb + np.bitwise_count(~matches & (matches - np.uint64(1)))
        counts = np.add.reduceat(np.bitwise_count(matches).astype(np.int64), starts)
        return counts, np.minimum.reduceat(
            np.where(matches > 0, first_match, last), starts
        )
