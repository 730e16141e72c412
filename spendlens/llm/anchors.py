"""Split texts into overlapping segments so that identical windows always fall in segments with the same anchor.

A window is any fixed-length substring. Its anchor is its minimizer: the k-gram in it with the lowest
hash (Roberts et al., "Reducing storage requirements for biological sequence comparison").
The anchor depends only on the window's content, and adjacent windows usually share it.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from spendlens.llm.batches import split_batches_by_size, flatten_binary

SEGMENT_SCHEMA = "key binary, first int, size int, copies bigint, anchor bigint, anchor_uses bigint, digest binary"

_MAX_BATCH_BYTES = 1 << 20
_POSITION_BITS = 16
_WINDOWS_PER_BATCH = 1 << 15
# Periodic text has the same anchor throughout. Splitting it after about this many windows yields identical segments.
_WINDOWS_PER_SEGMENT = 128
_HASH_BASE = 0x9E3779B97F4A7C15

MAX_WINDOW_LENGTH = 16_384


def segments(
    length: int, slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield :data:`SEGMENT_SCHEMA` batches for texts with a ``key``, a ``copies`` count and a binary ``body``.

    Every window of ``length`` bytes belongs to exactly one segment. Anchors are ``slack`` bytes
    shorter than windows, and ``anchor_uses`` counts the positions at which the segment has its anchor.
    """
    powers, inverse_powers = (
        np.cumprod(np.full(_WINDOWS_PER_BATCH + length, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    for batch in split_batches_by_size(batches, "body", _MAX_BATCH_BYTES):
        data, offsets = flatten_binary(batch["body"])
        if np.diff(offsets).max() < length:
            continue
        change_points, anchor_hashes = _find_anchor_changes(
            data, length, slack, powers, inverse_powers
        )
        # Discard windows that cross a text boundary.
        window_limits = np.maximum(offsets[:-1], offsets[1:] - length + 1)
        split_points = np.unique(
            np.concatenate([change_points, offsets, window_limits])
        )
        text_idx = np.searchsorted(offsets, split_points[:-1], side="right") - 1
        is_valid = split_points[:-1] < window_limits[text_idx]
        text_idx, starts, stops = (
            text_idx[is_valid],
            split_points[:-1][is_valid],
            split_points[1:][is_valid],
        )
        anchor_hashes = anchor_hashes[
            np.searchsorted(change_points, starts, side="right") - 1
        ].view(np.int64)

        run_keys = np.stack(
            [
                text_idx,
                anchor_hashes,
                (starts - offsets[text_idx]) // _WINDOWS_PER_SEGMENT,
            ]
        )
        run_bounds = np.flatnonzero(
            np.concatenate(
                [[True], (run_keys[:, 1:] != run_keys[:, :-1]).any(axis=0), [True]]
            )
        )
        run_starts = run_bounds[:-1]
        text_idx, starts, ends = (
            text_idx[run_starts],
            starts[run_starts],
            stops[run_bounds[1:] - 1] + length - 1,
        )
        copies, view = batch["copies"].to_numpy()[text_idx], memoryview(data)
        digests = [
            hashlib.sha256(view[start:end]).digest()[:16]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx),
                "first": (starts - offsets[text_idx]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "copies": copies,
                "anchor": anchor_hashes[run_starts],
                "anchor_uses": np.diff(run_bounds) * copies,
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _find_anchor_changes(
    data: np.ndarray,
    length: int,
    slack: int,
    powers: np.ndarray,
    inverse_powers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of windows whose anchor position differs from the previous window's, and the anchor hashes."""
    change_points = []
    anchor_hashes = []
    prev_position = -1
    anchor_length = length - slack
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    positions = np.arange(len(powers), dtype=np.uint64)
    prefix_sums = np.zeros(len(powers), np.uint64)
    for start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        chunk = data[start : start + _WINDOWS_PER_BATCH + length - 1]
        num_hashes = len(chunk) - anchor_length + 1
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1 : len(chunk) + 1])
        hashes = (
            prefix_sums[anchor_length : anchor_length + num_hashes]
            - prefix_sums[:num_hashes]
        ) * inverse_powers[:num_hashes]
        rolling_min = hashes & ~position_mask | positions[:num_hashes]
        span = 0
        while span < slack:
            step = min(span + 1, slack - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        min_positions = (rolling_min & position_mask).view(np.int64)
        change_idx = np.flatnonzero(
            np.concatenate(
                [
                    [min_positions[0] + start != prev_position],
                    min_positions[1:] != min_positions[:-1],
                ]
            )
        )
        change_points.append(change_idx + start)
        anchor_hashes.append(hashes[min_positions[change_idx]])
        prev_position = min_positions[-1] + start
    return np.concatenate(change_points), np.concatenate(anchor_hashes)
