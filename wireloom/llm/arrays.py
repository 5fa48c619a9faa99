"""Vectorized operations on the UTF-8 bytes of a text column, for use inside Spark tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
# Intermediate arrays are dozens of times the input size, and are fastest when they fit in cache.
CHUNK_BYTES = 2**20

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a lookup table for :meth:`TextBuffer.mask`: 1 for the given bytes, 0 otherwise."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


NOT_WHITE_SPACE = byte_class(set(range(256)) - set(WHITE_SPACE))
CHARACTER_START = byte_class([*range(0x80), *range(0xC0, 0x100)])


class Spans(NamedTuple):
    """Byte ranges in buffer order; ``owners`` holds the index of the text containing each range."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class TextBuffer:
    """Concatenated texts, each newline-terminated so that no word or line spans two texts."""

    def __init__(self, column: pa.Array):
        encoded_texts = column.cast(pa.large_binary()).to_pylist()
        self.raw = b"\n".join([*encoded_texts, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.offsets = sizes_to_offsets([len(text) + 1 for text in encoded_texts])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def mask(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(table), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def total(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count each text's occurrences in ``text_indices``, or sum its ``weights`` if given."""
        return np.bincount(text_indices, weights, len(self)).astype(np.int64)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return Spans(starts, ends, np.repeat(np.arange(len(self)), counts))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(edges[0::2], edges[1::2])

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        lengths = spans.ends - spans.starts
        n_chunks = np.maximum((lengths + 7) // 8, 1)
        span_idx, chunk_idx = expand_group_indices(n_chunks)
        uint64_view = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=1)
        values = uint64_view[spans.starts[span_idx] + 8 * chunk_idx]
        values &= _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - 8 * chunk_idx, 8)]
        sums = np.add.reduceat(
            mix64(values + mix64(chunk_idx)), sizes_to_offsets(n_chunks)[:-1]
        )
        return mix64(sums + lengths.astype(np.uint64))

    def strings(self, spans: Spans) -> pa.Array:
        offsets = np.column_stack([spans.starts, spans.ends]).ravel()
        return slice_strings(self.raw, np.append(offsets, len(self.raw))).take(
            np.arange(0, len(offsets), 2)
        )


def slice_strings(raw: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the strings between consecutive ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(raw)
    )


def iter_chunk_slices(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over row slices, each smaller than ``chunk_bytes`` excluding its last text."""
    starts = sizes_to_offsets(pc.binary_length(column).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // chunk_bytes)) + 1).tolist(),
        len(column),
    ]
    return map(slice, boundaries, boundaries[1:])


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Group consecutive ``values`` into an Arrow list array with the given list ``sizes``."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique integers. Sorting is faster than hashing on large arrays."""
    sorted_values = np.sort(values)
    return np.delete(
        sorted_values, np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
