"""Tokenize texts on executors using any tokenizer file from the ``tokenizers`` library."""

import codecs
import json
import os
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spendlens.llm.batches import to_binary_array, flatten_binary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_CHUNKS = 690_000
_MAX_CACHED_WORD_BYTES = 48


def _build_byte_lookup(members: bytes) -> bytes:
    return bytes(value in members for value in range(256))


_ALPHANUMERIC_LOOKUP = _build_byte_lookup(
    (string.ascii_letters + string.digits).encode()
)
_WORD_TERMINATOR_LOOKUP = _build_byte_lookup(b' \n,.;:!?"()#$%&*')
# ASCII letters, plus the UTF-8 lead bytes that never start a whitespace character.
_WORD_START_LOOKUP = _build_byte_lookup(
    string.ascii_letters.encode() + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)
_LATIN_WORD_RE = re.compile(
    rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc9][\x80-\xbf])++"
)

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    value for value in range(256) if value == ord(" ") or not chr(value).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(value)
        if value in _NON_PRINTABLE_BYTES
        else value
    )
    for value in range(256)
)


class BroadcastTokenizer:
    """A tokenizer whose definition file is read on the driver and broadcast to executors.

    ``path`` defaults to :data:`DEFAULT_TOKENIZER` in the directory given by ``TOKENIZER_DIR``.

    Byte-level BPE never merges across words, so texts are split at word boundaries and each worker
    only tokenizes chunks that are missing from its cache. The ids are identical to those from
    encoding the whole text. Other tokenizer types receive unsplit texts.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        # Workers reuse broadcast values across tasks, so entries added to this dict act as a per-worker cache.
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of binary ``texts`` and their offsets, appending ``end_id`` to each if given."""
        data, offsets = flatten_binary(texts)
        boundaries = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        encoded, chunk_offsets = flatten_binary(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        ids = encoded.view(np.uint32)
        offsets = chunk_offsets[np.searchsorted(boundaries, offsets)] // 4
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``chunks``. The cache uses Arrow arrays, which are far smaller than a dict."""
        state = self._state.value
        if "tokenizer" not in state:
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            state.update(
                tokenizer=tokenizer,
                known=(pa.array([], pa.binary()), pa.array([], pa.large_binary())),
            )
        cached_chunks, cached_ids = state["known"]
        # Build the hash table on the input chunks, which are the smaller side.
        chunk_indices = (
            pc.index_in(cached_chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(chunk_indices >= 0)
        is_new = np.ones(len(chunks), bool)
        is_new[chunk_indices[cache_hits]] = False
        new_chunks = chunks.filter(is_new)
        new_ids = pa.array(
            (
                self._encoded(state["tokenizer"], chunk)
                for chunk in new_chunks.to_pylist()
            ),
            pa.large_binary(),
        )

        cacheable = np.flatnonzero(
            pc.binary_length(new_chunks).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )
        if len(to_cache := cacheable[: _REMEMBERED_CHUNKS - len(cached_chunks)]):
            state["known"] = tuple(
                map(
                    pa.concat_arrays,
                    (
                        [cached_chunks, new_chunks.take(to_cache)],
                        [cached_ids, new_ids.take(to_cache)],
                    ),
                )
            )
        positions = np.concatenate([chunk_indices[cache_hits], np.flatnonzero(is_new)])
        return pa.concat_arrays([cached_ids.take(cache_hits), new_ids]).take(
            np.argsort(positions)
        )

    def _encoded(self, tokenizer: Tokenizer, chunk: bytes) -> bytes:
        if self._by_word and _LATIN_WORD_RE.fullmatch(chunk):
            # A single word needs no pre-tokenization, and calling the model directly is several times faster.
            ids = [
                token.id
                for token in tokenizer.model.tokenize(
                    codecs.charmap_decode(chunk, None, _BYTE_TO_UNICODE)[0]
                )
            ]
        else:
            ids = tokenizer.encode(
                chunk.decode(errors="replace"), add_special_tokens=False
            ).ids
        return array("I", ids).tobytes()


def _supports_per_word_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in definition["added_tokens"]
        )
        and not any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer starts a new word regardless of context."""
    raw = data.tobytes()
    is_alphanumeric, is_terminator, is_word_start = (
        np.frombuffer(raw.translate(lookup), bool)
        for lookup in (
            _ALPHANUMERIC_LOOKUP,
            _WORD_TERMINATOR_LOOKUP,
            _WORD_START_LOOKUP,
        )
    )
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = is_alphanumeric[:-1] & is_terminator[1:]
    is_newline_before_word = (data[:-1] == ord("\n")) & is_word_start[1:]
    boundaries[:-2] |= (
        is_newline_before_word | (data[:-1] == ord(" ")) & is_word_start[1:]
    )
    boundaries[1:-1] |= is_newline_before_word
    return boundaries
