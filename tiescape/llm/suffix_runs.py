"""Group consecutive suffixes that share a minimizer into runs, shuffled and sorted as one record.

Only the first ``length`` bytes of a suffix matter for finding repeats of that length. Its
minimizer (``lead``) is the ``PREFIX_BYTES``-byte window in that range with the smallest hash.
Equal suffixes have equal minimizers, and adjacent suffixes usually select the same window: a run
holds about 18 suffixes for a length of 50.
"""

from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tiescape.llm.strings import GOLDEN_GAMMA, sliding_uint64_view, keep_low_bytes
from tiescape.operators.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

PREFIX_BYTES = 16
_POSITION_BITS = np.uint64(24)
_FIELD_TYPES = np.int64, np.int32, np.int16, np.int16


class Runs(NamedTuple):
    """Columnar batch of runs: location, minimizer offset in the run, suffix count and bytes."""

    doc_id: np.ndarray
    start: np.ndarray
    lead_at: np.ndarray
    n_suffixes: np.ndarray
    content: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Runs":
        return Runs(*(column[rows] for column in self))

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Return doc_id, start and n_suffixes of the selected runs as a (3, n) array."""
        return np.stack([self.doc_id[rows], self.start[rows], self.n_suffixes[rows]])


def concat_runs(parts: list[Runs]) -> Runs:
    return Runs(*map(np.concatenate, zip(*parts)))


class SuffixRunEncoder:
    """Build, key and serialize suffix runs for a fixed repeat ``length``."""

    def __init__(self, length: int):
        if not 1 <= length <= 2**12:
            raise ValueError(f"A repeat is 1 to 4096 bytes long, not {length}.")
        self.length = length
        self.lead = min(PREFIX_BYTES, length)
        self.longest_run = length - self.lead + 1
        self.width = length + self.longest_run - 1
        self._filled = (
            np.arange(self.width) < np.arange(length - 1, self.width + 1)[:, None]
        )

    def lead_places(self, data: np.ndarray) -> np.ndarray:
        """Return the minimizer position in ``data`` (at most 16 MB) for each suffix that fits."""
        positions = np.arange(len(data) - self.lead + 1, dtype=np.uint64)
        minima = (
            keep_low_bytes(sliding_uint64_view(data)[: len(positions)], self.lead)
            * GOLDEN_GAMMA
        )
        minima = minima >> _POSITION_BITS << _POSITION_BITS | positions
        window = 1
        while window < self.longest_run:
            step = min(window, self.longest_run - window)
            minima = np.minimum(minima[:-step], minima[step:])
            window = window + step
        return minima.view(np.int64) & (2 ** int(_POSITION_BITS) - 1)

    def cut(self, doc_ids, data, offsets, begin: int, count: int) -> Runs:
        """Group ``count`` suffixes from ``begin`` into runs; ``data`` holds concatenated texts."""
        data = data[begin : begin + count + self.length - 1]
        minimizers = self.lead_places(data)
        doc_ends = (
            offsets[slice(*np.searchsorted(offsets, [begin, begin + len(data)]))]
            - begin
        )
        cross_doc = (doc_ends[:, None] - np.arange(1, self.length)).ravel()
        minimizers[cross_doc[(cross_doc >= 0) & (cross_doc < len(minimizers))]] = -1
        starts = find_run_starts(minimizers)
        sizes = np.diff(starts, append=len(minimizers))
        is_valid = minimizers[starts] >= 0
        starts, sizes = starts[is_valid], sizes[is_valid]
        doc_idx = np.searchsorted(offsets, starts + begin, "right") - 1
        fields = (
            doc_ids[doc_idx],
            starts + begin - offsets[doc_idx],
            minimizers[starts] - starts,
            sizes,
        )
        return self._runs(fields, data, starts)

    def _runs(self, fields: tuple, data: np.ndarray, starts: np.ndarray) -> Runs:
        padded = np.concatenate([data, np.zeros(self.width, np.uint8)])
        content = (
            sliding_window_view(padded, self.width)[starts] * self._filled[fields[3]]
        )
        return Runs(
            *(field.astype(dtype) for field, dtype in zip(fields, _FIELD_TYPES)),
            content,
        )

    def none(self) -> Runs:
        fields = (np.empty(0, dtype) for dtype in _FIELD_TYPES)
        return Runs(*fields, np.empty((0, self.width), np.uint8))

    def singles(self, runs: Runs, rows: np.ndarray, suffix_idx: np.ndarray) -> Runs:
        """Extract the suffix at ``suffix_idx`` from each of ``rows`` as a single-suffix run."""
        start = runs.start[rows] + suffix_idx
        lead_at = runs.lead_at[rows] - suffix_idx
        fields = runs.doc_id[rows], start, lead_at, np.ones_like(rows)
        return self._runs(fields, runs.content.ravel(), rows * self.width + suffix_idx)

    def all_singles(self, runs: Runs) -> Runs:
        rows = np.repeat(np.arange(len(runs.start)), runs.n_suffixes)
        return self.singles(runs, rows, concat_ranges(0, runs.n_suffixes))

    def leads(self, runs: Runs) -> np.ndarray:
        windows = sliding_window_view(runs.content, self.lead, axis=1)
        return windows[np.arange(len(windows)), runs.lead_at]

    def sort_keys(self, suffixes: Runs) -> np.ndarray:
        """Return byte keys that sort single-suffix runs by minimizer, content, then doc_id."""
        ids = (suffixes.doc_id.view(np.uint64) ^ np.uint64(2**63)).astype(">u8")
        content = suffixes.content[:, : self.length]
        return np.hstack(
            [self.leads(suffixes), content, ids.view(np.uint8).reshape(-1, 8)]
        )

    def pack(self, runs: Runs) -> tuple[bytes, bytes]:
        """Compress the fields (split into byte planes) and the content separately."""
        planes = np.hstack([field[:, None].view(np.uint8) for field in runs[:-1]]).T
        content = runs.content[self._filled[runs.n_suffixes]]
        return zstandard.compress(planes.tobytes(), 1), zstandard.compress(content, 1)

    def unpack(self, fields: bytes, content: bytes) -> Runs:
        offsets = lengths_to_offsets(
            [np.dtype(dtype).itemsize for dtype in _FIELD_TYPES]
        )
        planes = np.frombuffer(zstandard.decompress(fields), np.uint8).reshape(
            offsets[-1], -1
        )
        fields = [
            np.frombuffer(field.T.tobytes(), dtype)
            for field, dtype in zip(np.split(planes, offsets[1:-1]), _FIELD_TYPES)
        ]
        data = np.frombuffer(zstandard.decompress(content), np.uint8)
        return self._runs(
            fields, data, lengths_to_offsets(fields[3] + (self.length - 1))[:-1]
        )
