"""Vectorized tokenization and hashing of Arrow text columns within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tiescape.operators.batches import lengths_to_offsets, find_run_starts

# Odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_THRESHOLD = 40
_ASCII_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    empty_idx = np.flatnonzero(~is_word)
    if not len(empty_idx):
        return words, offsets
    return words.filter(pa.array(is_word)), offsets - np.searchsorted(
        empty_idx, offsets
    )


def split_normalised_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, but words are lower-cased runs of Unicode letters, marks and digits."""
    texts = pc.replace_substring_regex(
        texts.fill_null(""), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    normalised = np.frombuffer(
        data.tobytes().translate(_ASCII_NON_ALNUM_TO_SPACE), np.uint8
    )
    return split_words(to_binary_array(normalised, offsets).view(pa.string()))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_to_offsets(parent_indices: np.ndarray, n_lists: int) -> np.ndarray:
    """Return the offsets of ``n_lists`` lists; the inverse of ``offsets_to_parent_indices``."""
    return lengths_to_offsets(np.bincount(parent_indices, minlength=n_lists))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(31))) * multiplier
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset from 0 to ``len(data)``, zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def keep_low_bytes(values: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Zero all but the lowest ``n_bytes`` bytes of each 64-bit integer."""
    return values & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's full contents."""
    data, offsets = get_bytes_and_offsets(words)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    uint64_view = sliding_uint64_view(data)
    hashes = mix64(
        keep_low_bytes(uint64_view[starts], lengths)
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    rows = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _LONG_WORD_THRESHOLD, 8):
        remaining = lengths[rows] - byte_offset
        hashes[rows] = mix64(
            hashes[rows]
            + keep_low_bytes(uint64_view[starts[rows] + byte_offset], remaining)
        )
        rows = rows[remaining > 8]
    for row in rows:
        hashes[row] = xxhash.xxh3_64_intdigest(data[offsets[row] : offsets[row + 1]])
    return hashes


def hash_ngrams(hashes: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Return a hash for each n-gram of ``width`` values spaced ``step`` positions apart."""
    n_ngrams = max(0, len(hashes) - (width - 1) * step)
    ngram_hashes = np.full(n_ngrams, width, np.uint64)
    for offset in range(0, width * step, step):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + n_ngrams]
    return mix64(ngram_hashes)


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    starts = find_run_starts(values)
    return values[starts], np.diff(starts, append=len(values))
