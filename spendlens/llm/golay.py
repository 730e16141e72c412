"""Fuzzy hashing with the perfect (23, 12) Golay code, following Berkovich and El-Qawasmeh.

Every 23-bit word is within Hamming distance 3 of exactly one of 4096 codewords. Two words at distance
at most ``2 r`` have a midpoint within distance ``r`` of both. Decoding each word together with its
neighbors within radius ``r`` therefore yields at least one shared codeword.
"""

import numpy as np

from spendlens.llm.batches import generate_flip_masks

WORD_BITS = 23
INDEX_BITS = 12

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. The codewords are the multiples of this polynomial.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS = WORD_BITS - INDEX_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (_CHECK_BITS + shift) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


# Lookup tables: syndrome to its unique error pattern of at most three bits, and codeword index to check bits.
_ERROR_PATTERNS = generate_flip_masks(WORD_BITS, 3)
_ERROR_PATTERNS = _ERROR_PATTERNS[np.argsort(_compute_syndromes(_ERROR_PATTERNS))]
_PARITY_TABLE = _compute_syndromes(
    np.arange(1 << INDEX_BITS, dtype=np.uint64) << _CHECK_BITS
)


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the nearest codeword for each unsigned 23-bit word."""
    syndromes = _PARITY_TABLE[words >> _CHECK_BITS] ^ words & ((1 << _CHECK_BITS) - 1)
    return (words ^ _ERROR_PATTERNS[syndromes]) >> _CHECK_BITS


def compute_lsh_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute LSH keys so that any two unsigned 64-bit ``fingerprints`` within ``max_distance`` bits share a key.

    There are more segments than differing bits, so at least one segment matches exactly. Each key
    combines one unmodified segment with the codeword indices of the two halves of the remaining bits.
    A distance of 2 gives at most 33 keys of 45 bits. Returns parallel arrays of fingerprints and keys.
    """
    num_segments = max(3, max_distance + 1)
    segment_bits = 64 // num_segments
    half_bits = min(WORD_BITS, (64 - segment_bits + 1) // 2)
    flip_masks = generate_flip_masks(
        min(2 * half_bits, 64 - segment_bits), (max_distance + 1) // 2
    )
    keys = []
    for segment in range(num_segments):
        rotated = (
            fingerprints >> (segment * segment_bits)
            | fingerprints << (-segment * segment_bits % 64)
        )[:, None]
        prefix = segment << segment_bits | rotated & ((1 << segment_bits) - 1)
        neighbors = rotated >> segment_bits ^ flip_masks
        low, high = (
            decode(neighbors >> shift & ((1 << half_bits) - 1))
            for shift in (0, half_bits)
        )
        keys.append((prefix << INDEX_BITS | high) << INDEX_BITS | low)
    keys = np.sort(np.hstack(keys), axis=1)
    is_distinct = np.ones(keys.shape, bool)
    is_distinct[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.repeat(fingerprints, is_distinct.sum(axis=1)), keys[is_distinct]
