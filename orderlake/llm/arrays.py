"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

_MERGE_BATCH_SIZE = 4


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value, given the row lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for each i."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row's values along the first axis. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    nonempty = np.flatnonzero(np.diff(offsets))
    if len(nonempty):
        sums[nonempty] = np.add.reduceat(
            values, offsets[nonempty], axis=0, dtype=sums.dtype
        )
    return sums


def row_slices(counts: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with at most ``limit`` values each. An oversized row gets its own slice."""
    offsets, start = counts_to_offsets(counts), 0
    while start < len(counts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sum_counts_by_key(partials: Iterator[tuple]) -> tuple:
    """Merge partial (keys, counts, ...) aggregates into distinct keys and a sum per count array.

    Partials are merged in small batches to avoid holding them all in memory at once.
    """
    totals = []
    while batch := list(islice(partials, _MERGE_BATCH_SIZE)):
        keys, *counts = zip(*totals, *batch, strict=True)
        encoded = pa.concat_arrays(keys).dictionary_encode()
        sums = (
            np.bincount(encoded.indices, np.concatenate(n)).astype(np.int64)
            for n in counts
        )
        totals = [(encoded.dictionary, *sums)]
    return totals[0]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
