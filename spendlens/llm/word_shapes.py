"""Vectorised tokenisation and word-shape feature extraction for batches of texts.

A token is a run of letters and digits, a newline, or any other single non-whitespace character.
Its shape encodes its character classes and capitalisation or, for punctuation, the character itself.
Its CRF attributes are: shape and length; shape and link type (separated from, adjacent to or repeating
the previous token); a hash of the shape and link type of this token and the next; and the word itself
if it is one of a small set of cue words, such as a title.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendlens.llm.batches import lengths_to_offsets, ragged_range
from spendlens.llm.crf import Sequences

_DIGIT, _LOWER, _UPPER, _NOT_HEX, _CAPITALISED = (1 << bit for bit in range(5))
_PUNCTUATION_OFFSET = 32
_PUNCTUATION_CHARS = "\n!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_OTHER_PUNCTUATION_SHAPE = _PUNCTUATION_OFFSET + len(_PUNCTUATION_CHARS)
_NUM_SHAPES = _OTHER_PUNCTUATION_SHAPE + 1
_NUM_LENGTH_BUCKETS = 24
_APART, _CLINGS, _REPEATS = _LINKS = range(3)
_NUM_PAIR_BUCKETS = 1021
_PAIR_FEATURE_OFFSET = _NUM_SHAPES * (_NUM_LENGTH_BUCKETS + len(_LINKS))
_CUE_FEATURE_OFFSET = _PAIR_FEATURE_OFFSET + _NUM_PAIR_BUCKETS
_BMP_SIZE = 1 << 16
_HASH_BASE = 0x9E3779B1


class TokenBatch(NamedTuple):
    """Flattened tokens of several texts: token ``counts`` per text, plus each token's offsets and features."""

    counts: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    link: np.ndarray
    word: np.ndarray

    def sequences(self, cue_hashes: np.ndarray) -> Sequences:
        """Encode the tokens as sequences of attribute IDs. :func:`count_attributes` gives the number of IDs."""
        cue = (
            pc.index_in(self.word, value_set=pa.array(cue_hashes))
            .fill_null(len(cue_hashes))
            .to_numpy()
        )
        length = np.minimum(self.end - self.start, _NUM_LENGTH_BUCKETS) - 1
        current_id = (self.shape | _NOT_HEX * (self.shape < _PUNCTUATION_OFFSET)) * len(
            _LINKS
        ) + self.link
        next_id = np.roll(current_id, -1)
        next_id[np.cumsum(self.counts)[self.counts > 0] - 1] = 0
        pair = (current_id * _NUM_SHAPES * len(_LINKS) + next_id) % _NUM_PAIR_BUCKETS
        dims = (
            len(cue_hashes) + 1,
            _NUM_SHAPES,
            _NUM_LENGTH_BUCKETS,
            len(_LINKS),
            _NUM_PAIR_BUCKETS,
        )
        encoded = pa.array(
            np.ravel_multi_index((cue, self.shape, length, self.link, pair), dims)
        ).dictionary_encode()
        cue, shape, length, link, pair = np.unravel_index(
            encoded.dictionary.to_numpy(), dims
        )
        shape_attributes = [
            _NUM_SHAPES * index + shape
            for index in (length, _NUM_LENGTH_BUCKETS + link)
        ]
        attributes = np.stack(
            [*shape_attributes, _PAIR_FEATURE_OFFSET + pair, _CUE_FEATURE_OFFSET + cue],
            axis=1,
        )
        return Sequences(attributes, encoded.indices.to_numpy(), self.counts)

    def commonest_words(self, max_words: int, min_doc_freq: int) -> np.ndarray:
        """Return the hashes of the digit-free words with the highest document frequency, ignoring case."""
        is_word = (self.shape < _PUNCTUATION_OFFSET) & (self.shape & _DIGIT == 0)
        text_word_pairs = np.unique(
            (ragged_range(self.counts)[0] << 32 | self.word)[is_word]
        )
        words, doc_freqs = np.unique(
            text_word_pairs.astype(np.uint32), return_counts=True
        )
        top_indices = np.argsort(-doc_freqs, kind="stable")[:max_words]
        return words[top_indices[doc_freqs[top_indices] >= min_doc_freq]]


def count_attributes(cue_hashes: np.ndarray) -> int:
    """Return the number of possible token attributes for the given cue words."""
    return _CUE_FEATURE_OFFSET + len(cue_hashes) + 1


def build_char_class_table() -> np.ndarray:
    """Build the BMP character class lookup for :func:`tokenise`. The last entry also covers higher code points."""
    return np.array(
        [_classify_char(chr(code_point)) for code_point in range(_BMP_SIZE)], np.uint8
    )


def tokenise(texts: Sequence[str], char_class_table: np.ndarray) -> TokenBatch:
    """Tokenise ``texts``, with offsets measured in code points."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    char_classes = char_class_table.take(code_points, mode="clip")
    in_word = (char_classes > 0) & (char_classes < _PUNCTUATION_OFFSET)
    continues_word = in_word[1:] & in_word[:-1]
    start = np.flatnonzero((char_classes[1:] > 0) & ~continues_word) + 1
    end = np.flatnonzero((char_classes[:-1] > 0) & ~continues_word) + 1
    first_class = char_classes[start]
    shape = np.bitwise_or.reduceat(char_classes, start) + _CAPITALISED * (
        (first_class < _PUNCTUATION_OFFSET) & (first_class & _UPPER > 0)
    )

    # Hash only the length and the first three and last two characters. Setting bit 0x20 case-folds Latin letters.
    word_hash = (end - start).astype(np.uint32)
    for position in (start, start + 1, start + 2, end - 2, end - 1):
        word_hash = (word_hash ^ word_hash >> 15) * np.uint32(_HASH_BASE) + (
            code_points.take(np.clip(position, start, end - 1)) | 0x20
        )

    text_offsets = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(start, text_offsets))
    text_start = np.repeat(text_offsets[:-1], counts)
    is_repeat = (word_hash == np.roll(word_hash, 1)) & (
        np.diff(text_start, prepend=0) == 0
    )
    link = np.where(
        is_repeat, _REPEATS, np.where(char_classes[start - 1] > 0, _CLINGS, _APART)
    )
    return TokenBatch(
        counts, start - text_start, end - text_start, shape, link, word_hash
    )


def _classify_char(character: str) -> int:
    if character in _PUNCTUATION_CHARS:
        return _PUNCTUATION_OFFSET + _PUNCTUATION_CHARS.index(character)
    if character.isspace():
        return 0
    if character.isdecimal():
        return _DIGIT
    if unicodedata.category(character)[0] not in "LM":
        return _OTHER_PUNCTUATION_SHAPE
    return (_UPPER if character.isupper() else _LOWER) | _NOT_HEX * (
        character not in "abcdefABCDEF"
    )
