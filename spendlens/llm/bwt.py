"""Build and merge the Burrows-Wheeler transforms (BWTs) of small shards of strings.

The merge refines an interleave of the shards' rows by one symbol per pass, as in Holt and McMillan,
"Merging of multi-string BWTs with applications". The pass that first separates two adjacent rows gives
their longest common prefix (LCP), as in Egidi and Manzini, "Lightweight BWT and LCP merging via the
Gap algorithm". Suffixes are never compared directly.
"""

from collections.abc import Sequence

import numpy as np

from spendlens.llm.batches import lengths_to_offsets

END = 0
# At this size, three ranks and a position fit in one 64-bit sort key, and the keys fit in the CPU cache.
SHARD_SYMBOLS = 1 << 15


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of a shard: strings of 16-bit ``symbols``, each terminated by :data:`END`.

    Terminators sort by position, so all suffixes are distinct.
    """
    size, is_end = len(symbols), symbols == END
    # Padding lets a key read past the end of the shard, where the values no longer affect the order.
    ranks = np.zeros(3 * size, np.uint64)
    ranks[:size] = np.where(is_end, np.cumsum(is_end) - 1, symbols + is_end.sum())
    suffix_array, depth = np.empty(size, np.intp), 1
    tied = positions = np.arange(size)
    while len(tied):
        keys = (
            ranks[tied] << 48
            | ranks[depth:][tied] << 32
            | ranks[2 * depth :][tied] << 16
            | tied.view(np.uint64)
        )
        keys.sort()
        suffix_array[positions] = tied = (keys & 0xFFFF).view(np.int64)
        ranks.view(np.int64)[tied], tied_idx = _find_tied_blocks(keys >> 16, positions)
        tied = tied[tied_idx]
        positions = positions[tied_idx]
        depth = 3 * depth
    return symbols[suffix_array - 1], suffix_array


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs so that their suffixes are sorted by the first ``depth`` symbols.

    Rows are numbered consecutively across the BWTs and keep their relative order within a shard. Returns
    the row indices in merged order and the LCP length of each adjacent pair, capped at ``depth``.

    A block is a group of rows whose prefixes match so far. Each pass buckets rows by their BWT symbol,
    which orders the suffixes extended by that symbol. Extended suffixes can only diverge where the
    shorter ones just did, so each pass processes only the rows moved by the previous one.
    """
    symbols = np.concatenate(bwts)
    symbols = symbols.astype(np.min_scalar_type(symbols.max()))
    lf_mapping = np.empty(len(symbols), np.intp)
    for shard, start in zip(bwts, lengths_to_offsets([len(shard) for shard in bwts])):
        lf_mapping[start + _counting_argsort(shard)] = np.arange(
            start, start + len(shard)
        )

    order = _counting_argsort(symbols)
    moved_rows = lf_mapping.take(order)
    first_symbols = symbols.take(order)
    # Each string terminator gets its own block.
    interleave = _Interleave(
        moved_rows, np.where(first_symbols == END, -1 - order, first_symbols)
    )
    lcp = np.full(len(symbols), depth)
    lcp[interleave.start[: interleave.count]] = 0
    for prefix_length in range(1, depth):
        moved_rows = moved_rows.take(_counting_argsort(symbols.take(moved_rows)))
        moved_rows, boundaries = interleave.refine(
            lf_mapping.take(moved_rows), interleave.block_of.take(moved_rows)
        )
        lcp[boundaries] = prefix_length
        if not len(moved_rows):
            break
    return interleave.rows(), lcp[1:]


class _Interleave:
    """A partition of rows into ``count`` blocks, each with a ``start`` in the merged order and a ``size``.

    When a block splits, one part keeps the block id, and ``is_ahead`` records whether each other part precedes
    it. Splitting one row off a large block of near duplicates therefore costs O(1) rather than O(block size).
    """

    def __init__(self, rows: np.ndarray, keys: np.ndarray):
        starts, sizes = _find_equal_runs(keys)
        self.count = len(starts)
        self._numbers = np.arange(len(rows))
        self.start, self.size = (
            np.pad(values, (0, len(rows) - self.count)) for values in (starts, sizes)
        )
        self.is_ahead = np.zeros(len(rows), bool)
        self.block_of = np.empty_like(rows)
        self.block_of[rows] = self._numbers[: self.count].repeat(sizes)

    def refine(
        self, rows: np.ndarray, source_blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the bucketed ``rows`` by ``source_blocks``. Return the moved rows and the new block boundaries."""
        row_blocks = self.block_of.take(rows)
        run_starts, sizes = _find_equal_runs(row_blocks << 32 | source_blocks)
        block_ids = row_blocks.take(run_starts)
        run_ids = self._numbers[: len(run_starts)]
        group_starts, group_sizes = _find_equal_runs(block_ids)
        group_ids = run_ids[: len(group_starts)].repeat(group_sizes)
        # Rows not bucketed in this pass keep the block id. If there are none, the largest run keeps it.
        num_remaining = self.size.take(block_ids) - np.add.reduceat(
            sizes, group_starts
        ).take(group_ids)
        largest_run = (
            np.maximum.reduceat(sizes << 32 | run_ids, group_starts).take(group_ids)
            & 0xFFFFFFFF
        )
        has_remaining = num_remaining > 0
        is_ahead = has_remaining & self.is_ahead.take(
            source_blocks.take(run_starts)
        ) | ~has_remaining & (run_ids < largest_run)
        starts = (
            self.start.take(block_ids)
            + run_starts
            - run_starts.take(group_starts).take(group_ids)
            + num_remaining * ~is_ahead
        )

        is_moved = has_remaining | (run_ids != largest_run)
        rows, (moved_idx,) = rows.compress(is_moved.repeat(sizes)), is_moved.nonzero()
        block_ids = block_ids.take(moved_idx)
        starts = starts.take(moved_idx)
        sizes = sizes.take(moved_idx)
        is_ahead = is_ahead.take(moved_idx)
        new_blocks, self.count = slice(
            self.count, self.count + len(block_ids)
        ), self.count + len(block_ids)
        self.start[new_blocks], self.size[new_blocks], self.is_ahead[new_blocks] = (
            starts,
            sizes,
            is_ahead,
        )
        self.block_of[rows] = self._numbers[new_blocks].repeat(sizes)
        np.subtract.at(self.size, block_ids, sizes)
        np.add.at(self.start, block_ids, sizes * is_ahead)
        return rows, starts + sizes * is_ahead

    def rows(self) -> np.ndarray:
        """Return all row indices in block order."""
        starts = self.start.take(self.block_of)
        rows = np.full(len(self.block_of), -1)
        is_singleton = self.size.take(self.block_of) == 1
        rows[starts[is_singleton]] = self._numbers[is_singleton]
        rows[rows < 0] = self._numbers[~is_singleton][
            np.argsort(starts[~is_singleton], kind="stable")
        ]
        return rows


def _find_equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal ``keys``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def _counting_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``symbols``. NumPy uses radix sort for small integer types."""
    return symbols.argsort(kind="stable")


def _find_tied_blocks(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For sorted ``keys`` at ``positions``, return each key's first position and the indices of tied keys."""
    is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    return np.maximum.accumulate(positions * is_boundary[:-1]), np.flatnonzero(
        ~(is_boundary[:-1] & is_boundary[1:])
    )
