"""Generate sliding text windows at each benchmark item size, and compute their SimHash fingerprints.

Every position is checked at every size. Most windows can be pruned before fingerprinting with no loss
of recall: a window that meets the similarity threshold for an item must have at least that fraction of
its own weight in shingles that occur in the benchmark. The prefilter, a bounded-size bitmap, tests this.
Hash collisions can cause false positives but never false negatives.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np

from spendlens.llm.batches import mix_bits, lengths_to_offsets

_NON_ASCII_SEPARATOR_RE = re.compile(r"[^\x00-\x7f\w]")
_ASCII_SEPARATOR_TABLE = bytes(
    value if value > 127 or chr(value).isalnum() else ord(" ") for value in range(256)
)
# Fixed-point scale for weight fractions. The threshold is rounded down, so rounding never rejects a window.
_FIXED_POINT_SCALE = 1 << 12


def words_of(text: bytes) -> list[bytes]:
    """Split UTF-8 text into case-folded alphanumeric words."""
    if not text.isascii():
        text = _NON_ASCII_SEPARATOR_RE.sub(
            " ", text.decode(errors="replace").casefold()
        ).encode()
    return text.lower().translate(_ASCII_SEPARATOR_TABLE).split()


class ShinglePrefilter(NamedTuple):
    """Benchmark item ``sizes`` in ascending order, and a bitmap ``bits`` of their shingles with a power-of-two byte length."""

    sizes: Sequence[int]
    bits: np.ndarray
    shingle_words: int
    least_share: float


class WordBatch:
    """The concatenated words of a batch of texts."""

    def __init__(self, texts: Sequence[Sequence[bytes]]):
        self.offsets = lengths_to_offsets([len(words) for words in texts])
        self._hashes = mix_bits(
            mix_bits(
                np.fromiter(map(zlib.crc32, chain.from_iterable(texts)), np.uint64)
            )
        )
        self._places = lengths_to_offsets(
            1 + np.fromiter(map(len, chain.from_iterable(texts)), np.int64)
        )

    def shingles(self, shingle_size: int) -> np.ndarray:
        """Return the hash of every sequence of ``shingle_size`` consecutive words."""
        hashes = self._hashes
        for offset in range(1, shingle_size):
            hashes = mix_bits(hashes[:-1]) + self._hashes[offset:]
        return hashes

    def running_votes(self, max_window_size: int) -> np.ndarray:
        """Return per-bit prefix sums of the word hashes, modulo a number greater than ``max_window_size``."""
        votes = np.zeros(
            (len(self._hashes) + 1, 64), np.min_scalar_type(max_window_size)
        )
        np.cumsum(
            np.unpackbits(self._hashes.view(np.uint8)).reshape(-1, 64),
            axis=0,
            dtype=votes.dtype,
            out=votes[1:],
        )
        return votes

    def windows(
        self, prefilter: ShinglePrefilter, is_whole: np.ndarray | bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each size with the start and stop positions of the windows that pass the prefilter.

        A text flagged ``is_whole`` (not an excerpt) is used as a single window for all sizes larger than its own.
        """
        text_starts = self.offsets[:-1]
        text_ends = self.offsets[1:]
        for shingle_size, sizes in groupby(
            prefilter.sizes, lambda size: min(size, prefilter.shingle_words)
        ):
            sizes = list(sizes)
            surplus = self._surplus(prefilter, shingle_size)
            min_shingles = sizes[0] - shingle_size + 1
            candidate_starts = np.flatnonzero(
                np.maximum.accumulate(surplus[::-1])[::-1][min_shingles:]
                >= surplus[:-min_shingles]
            )
            remaining_words = (
                text_ends[np.searchsorted(text_ends, candidate_starts, side="right")]
                - candidate_starts
            )
            for size in sizes:
                full_starts = candidate_starts[remaining_words >= size]
                is_short = (
                    is_whole
                    & (text_ends - text_starts >= shingle_size)
                    & (text_ends - text_starts < size)
                )
                start = np.concatenate([full_starts, text_starts[is_short]])
                stop = np.concatenate([full_starts + size, text_ends[is_short]])
                passes_filter = surplus[stop - shingle_size + 1] >= surplus[start]
                yield size, start[passes_filter], stop[passes_filter]

    def _surplus(self, prefilter: ShinglePrefilter, shingle_size: int) -> np.ndarray:
        """Return prefix sums of the matched shingle weight minus the required fraction of the total weight."""
        bit_indices = (
            self.shingles(shingle_size) & np.uint64(8 * len(prefilter.bits) - 1)
        ).view(np.int64)
        is_match = prefilter.bits.take(bit_indices >> 3) >> (bit_indices & 7) & 1
        weights = self._places[shingle_size:] - self._places[:-shingle_size] - 1
        return lengths_to_offsets(
            weights
            * (
                is_match * _FIXED_POINT_SCALE
                - int(prefilter.least_share * _FIXED_POINT_SCALE)
            )
        )


def compute_window_fingerprints(
    votes: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash, the bitwise majority of its word hashes, from :meth:`WordBatch.running_votes`."""
    half_size = ((stop - start) // 2).astype(votes.dtype)
    return np.packbits(
        (
            votes.take(stop, axis=0) - votes.take(start, axis=0) > half_size[:, None]
        ).ravel()
    ).view(np.int64)
