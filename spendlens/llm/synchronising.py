"""Find all runs (maximal repetitions) in a symbol sequence using string synchronising sets.

A synchronising set (Kempa and Kociumaka, "String synchronizing sets") samples anchor positions by the
hashes of the symbols that follow them, so equal substrings have anchors at the same offsets. Inside a run,
the next anchor with the same context is therefore exactly one period later. At scale ``t`` about two in
``t`` positions are anchors, and they yield candidate periods from ``t`` up to ``2t``. Regions with a much
shorter period have no anchors, but their runs were already found at smaller scales. The shortest
periods are found by comparing the sequence with a shifted copy of itself.
"""

from typing import NamedTuple

import numpy as np

from spendlens.llm.batches import (
    build_coverage_mask,
    mix_bits,
    lengths_to_offsets,
    ragged_range,
    find_true_runs,
)

# Minimum length of a run, in periods.
MIN_REPEATS = 4


class Runs(NamedTuple):
    """Half-open ranges from ``start`` to ``stop``, each with its smallest ``period``."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray

    def pick(self, indexer: np.ndarray) -> "Runs":
        """Select runs by index array or boolean mask."""
        return Runs(*(column[indexer] for column in self))


def find_runs(
    symbols: np.ndarray, end_offsets: np.ndarray, first_scale: int = 8
) -> Runs:
    """Return every maximal run of at least :data:`MIN_REPEATS` periods, sorted by start and then period.

    ``symbols`` concatenates several sequences, each terminated by a unique sentinel, and ``end_offsets``
    holds their exclusive ends. Hashes only generate candidates; every result is verified symbol by symbol.
    ``first_scale`` must be a power of two and does not affect the result.
    """
    run_batches = [
        Runs(*np.empty((3, 0), np.intp)),
        *(_find_runs_with_period(symbols, period) for period in range(1, first_scale)),
    ]
    lengths = np.diff(end_offsets, prepend=0)
    positions = np.arange(len(symbols))
    length_by_position = np.repeat(lengths, lengths)
    hashes = mix_bits(symbols.astype(np.uint64))
    scale = 1
    while MIN_REPEATS * scale < lengths.max(initial=0):
        if (
            scale >= first_scale
            and not (is_long_enough := length_by_position > MIN_REPEATS * scale).all()
        ):
            positions = positions[is_long_enough]
            length_by_position = length_by_position[is_long_enough]
            hashes = hashes[is_long_enough]
        # A context that wraps around or crosses into the next sequence contains a sentinel, so it matches no other.
        context_hashes = mix_bits(mix_bits(hashes) + np.roll(hashes, -scale))
        if scale >= first_scale:
            anchors = build_synchronising_set(
                hashes,
                _is_highly_periodic(_concat_runs(run_batches), positions, scale),
                scale,
            )
            run_batches.append(
                _verify_run_candidates(
                    symbols,
                    *_find_run_candidates(
                        positions[anchors], context_hashes[anchors], scale
                    ),
                    2 * scale,
                )
            )
        hashes, scale = context_hashes, 2 * scale

    runs = _concat_runs(run_batches)
    # A run is also found at multiples of its period, so deduplicate by range and keep the smallest period.
    runs = runs.pick(np.lexsort([runs.period, runs.stop, runs.start]))
    runs = runs.pick(
        (np.diff(runs.start, prepend=-1) != 0) | (np.diff(runs.stop, prepend=-1) != 0)
    )
    return runs.pick(np.lexsort([runs.period, runs.start]))


def build_synchronising_set(
    hashes: np.ndarray, is_periodic: np.ndarray, scale: int
) -> np.ndarray:
    """Return the positions ``i`` where the minimum hash from ``i`` to ``i + scale`` is at either endpoint.

    ``hashes`` holds the hash of the ``scale`` symbols starting at each position. Periodic windows are excluded.
    """
    excluded_rank = np.iinfo(np.uint32).max
    ranks = np.where(is_periodic, excluded_rank, (hashes >> 33).astype(np.uint32))
    sliding_min, width = ranks, 0
    while width < scale:
        step = min(width + 1, scale - width)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width = width + step
    return np.flatnonzero(
        (sliding_min == np.minimum(ranks[:-scale], ranks[scale:]))
        & (sliding_min != excluded_rank)
    )


def _concat_runs(run_batches: list[Runs]) -> Runs:
    return Runs(*map(np.concatenate, zip(*run_batches)))


def _find_runs_with_period(symbols: np.ndarray, period: int) -> Runs:
    start, stop = find_true_runs(symbols[period:] == symbols[:-period])
    return Runs(start, stop + period, np.full(len(start), period)).pick(
        stop - start >= (MIN_REPEATS - 1) * period
    )


def _is_highly_periodic(runs: Runs, positions: np.ndarray, scale: int) -> np.ndarray:
    """Flag the ``positions`` whose window spans at least :data:`MIN_REPEATS` periods and so lies within one of ``runs``."""
    runs = runs.pick(
        (MIN_REPEATS * runs.period <= scale) & (runs.stop - runs.start >= scale)
    )
    return build_coverage_mask(
        np.searchsorted(positions, runs.start),
        np.searchsorted(positions, runs.stop - scale + 1),
        len(positions),
    )


def _find_run_candidates(
    anchors: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors whose context recurs at a period in this scale's range, and those periods, sorted by period and anchor."""
    order = np.argsort(context_hashes, kind="stable")
    anchors = anchors[order]
    context_hashes = context_hashes[order]
    periods = np.diff(anchors)
    candidates = np.flatnonzero(
        (context_hashes[1:] == context_hashes[:-1])
        & (periods >= scale)
        & (periods < 2 * scale)
    )
    candidates = candidates[np.lexsort([anchors[candidates], periods[candidates]])]
    return anchors[candidates], periods[candidates]


def _verify_run_candidates(
    symbols: np.ndarray, anchors: np.ndarray, periods: np.ndarray, context_length: int
) -> Runs:
    """Extend candidates to verified runs. A run's candidates overlap and reach to within one period of both its ends."""
    is_group_start = (np.diff(periods, prepend=0) != 0) | (
        np.diff(anchors, prepend=0) > context_length
    )
    periods = periods[is_group_start]
    scan_start = np.maximum(anchors[is_group_start] - periods, 0)
    scan_stop = np.minimum(
        anchors[np.roll(is_group_start, -1)] + context_length + periods,
        len(symbols) - periods,
    )
    group_ids, offsets = ragged_range(scan_stop - scan_start)
    positions = scan_start[group_ids] + offsets
    period = periods[group_ids]
    is_match = symbols[positions] == symbols[positions + period]
    # A group's last comparison lies beyond its run, so clear it to separate the group from the next one.
    is_match[lengths_to_offsets(scan_stop - scan_start)[1:] - 1] = False
    start, end = find_true_runs(is_match)
    runs = Runs(positions[start], positions[end] + period[start], period[start])
    return runs.pick(runs.stop - runs.start >= MIN_REPEATS * runs.period)
