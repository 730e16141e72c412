"""Convert between Arrow batches and flat NumPy arrays within a task, in size-limited chunks."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null binary ``values`` and their offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_ranges_by_size(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` item ranges totalling at most ``max_size``. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield start, stop
        start = stop


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in the binary ``column``, or is a single row."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            flatten_binary(batch[column])[1], max_bytes
        ):
            yield batch.slice(start, stop - start)
        # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(counts)[group_ids]


def generate_flip_masks(num_bits: int, max_flips: int) -> np.ndarray:
    """Return all bitmasks of width ``num_bits`` with at most ``max_flips`` bits set."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(num_bits), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing hash to unsigned 64-bit integers."""
    values = (values ^ values >> 32) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    return values ^ values >> 29


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def build_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any interval. Intervals may overlap."""
    if not len(starts):
        return np.zeros(size, bool)
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:-1]
        > 0
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize binary ``texts`` on ASCII whitespace. Return a flat array of words and each text's offsets into it."""
    data, offsets = flatten_binary(texts)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])[
        : len(data) + 1
    ]
    continues_word[offsets] = False
    first_idx = np.flatnonzero(in_word & ~continues_word[:-1])
    last_idx = np.flatnonzero(in_word & ~continues_word[1:])
    return to_binary_array(
        data[in_word], lengths_to_offsets(last_idx + 1 - first_idx)
    ), np.searchsorted(first_idx, offsets)
