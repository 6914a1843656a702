"""NumPy views of Arrow batches, for vectorized text processing without creating Python strings."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to uint64 values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range indices and values."""
    lengths = np.maximum(stops - starts, 0)
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_idx],
    )


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array. Requires at least one array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def explode_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into parallel arrays of parent indices and values."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``max_bytes``, to bound a task's memory usage."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // max_bytes, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(texts)])
    )


def concat_utf8_bytes(
    texts: pa.Array, terminator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by ``terminator``, and return the UTF-8 bytes and text offsets."""
    suffix, separator = (pa.scalar(text, texts.type) for text in (terminator, ""))
    joined = pc.binary_join_element_wise(
        texts, suffix, separator, null_handling="replace"
    )
    offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class HashedWords:
    """Byte ``lengths`` and 64-bit ``hashes`` of the words in a batch. ``per_text`` holds each text's slice of both."""

    def __init__(self, texts: pa.Array):
        data, offsets = concat_utf8_bytes(texts, " " * 8)
        boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts = boundaries[::2]
        self.lengths = boundaries[1::2] - starts
        self.hashes = _hash_spans(data, starts, self.lengths)
        self.per_text = [
            slice(*span) for span in pairwise(np.searchsorted(starts, offsets).tolist())
        ]


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each shingle of ``shingle_size`` words. Shorter input yields one shingle, and empty input yields none."""
    shingle_size = max(1, min(shingle_size, len(word_hashes)))
    n_shingles = len(word_hashes) - shingle_size + 1
    hashes = word_hashes[:n_shingles]
    for offset in range(1, shingle_size):
        hashes = hashes * _GOLDEN_GAMMA + word_hashes[offset : offset + n_shingles]
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``numpy.unique`` for integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in eight-byte chunks. ``data`` needs at least seven bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    span_idx, chunk_idx = expand_ranges(np.zeros_like(starts), chunk_counts)
    bytes_left = (lengths[span_idx] - 8 * chunk_idx).astype(np.uint64)
    chunks = uint64_view[starts[span_idx] + 8 * chunk_idx] << (
        64 - 8 * np.minimum(bytes_left, 8)
    )
    return np.add.reduceat(
        mix64(mix64(chunks) + bytes_left), lengths_to_offsets(chunk_counts)[:-1]
    )
