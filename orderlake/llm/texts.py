"""Vectorized word tokenization on the UTF-8 bytes of Arrow string arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_slices,
    row_sums,
    splitmix64_mix,
)

# Process text in blocks to bound task memory: intermediate arrays use tens of bytes per input byte.
BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
_IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in order, in blocks of at most ``max_bytes`` bytes or a single text.

    Nulls become empty strings.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in row_slices(sizes, max_bytes):
        # Copy the slice, because some Arrow string functions misread a slice after a cast.
        yield pa.concat_arrays([texts[row_slice]]).fill_null("").cast(pa.large_string())


def as_bytes(texts: pa.Array, terminator: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts, each followed by ``terminator``, and the per-text offsets."""
    suffix, separator = (
        pa.scalar(value, pa.large_binary()) for value in (terminator, b"")
    )
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), suffix, separator
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def read_uint64_le(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data), "<u8", padded, strides=(1,))[starts]
        & _LOW_BYTE_MASKS[sizes]
    )


@dataclass(frozen=True)
class Words:
    """Word boundaries for a block of texts.

    Word i is ``data[starts[i]:ends[i]]``; text t has words ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        sizes = self.sizes
        hashes = splitmix64_mix(
            read_uint64_le(self.data, self.starts, np.minimum(sizes, 8))
        )
        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_indices = long_words[counts_to_row_indices(tail_counts)]
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = read_uint64_le(
            self.data,
            self.starts[word_indices] + byte_offsets,
            np.minimum(sizes[word_indices] - byte_offsets, 8),
        )
        tail_chunks += byte_offsets.astype(np.uint64) * _ODD_MULTIPLIER
        hashes[long_words] += row_sums(
            splitmix64_mix(tail_chunks), counts_to_offsets(tail_counts)
        )
        return hashes


def spaced_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    data, offsets = as_bytes(texts, b" ")
    return _runs(data, offsets, (~_IS_SPACE).view(np.uint8).take(data))


def plain_words(texts: pa.Array, punctuation: bool = False) -> Words:
    """Tokenize texts into lowercase alphanumeric runs and, optionally, punctuation runs."""
    data, offsets = as_bytes(pc.utf8_lower(texts), b" ")
    punct_class = 2 * punctuation
    byte_classes = (
        np.where(_IS_LETTER, 1, np.where(_IS_SPACE, 0, punct_class))
        .astype(np.uint8)
        .take(data)
    )
    # Treat U+0080 to U+00BF and U+2000 to U+2FFF (quotes, dashes and symbols) as punctuation.
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        byte_classes[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = (
            punct_class
        )
    return _runs(data, offsets, byte_classes)


def _runs(data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray) -> Words:
    """Group runs of the same nonzero byte class into words. Every text must end with class 0."""
    boundaries = np.flatnonzero(byte_classes != np.roll(byte_classes, 1))
    start_indices = np.flatnonzero(byte_classes[boundaries] != 0)
    starts = boundaries[start_indices]
    return Words(
        data, starts, boundaries[start_indices + 1], np.searchsorted(starts, offsets)
    )


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Combine word hashes into n-gram hashes within each text; also return per-text offsets."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    num_windows = max(len(hashes) - n + 1, 0)
    rolling_hashes = hashes[:num_windows].copy()
    for shift in range(1, n):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += hashes[shift : shift + num_windows]
    return rolling_hashes[concat_ranges(offsets[:-1], counts)], counts_to_offsets(
        counts
    )
