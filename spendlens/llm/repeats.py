"""Exact, byte-level deduplication of long substrings across a corpus.

Sorting all suffixes of a corpus on one node is infeasible, and also unnecessary: identical windows
have the same :mod:`anchor <spendlens.llm.anchors>`. Text segments are therefore hash-partitioned into
buckets by anchor. Segments whose anchor occurs only once are dropped, and identical segments are sent
once with their count. Within each bucket, the shards' Burrows-Wheeler transforms are
:mod:`merged <spendlens.llm.bwt>`, and suffix intervals with a long enough common prefix identify the duplicates.
"""

import math
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import anchors, bwt
from spendlens.llm.batches import (
    split_ranges_by_size,
    flatten_binary,
    lengths_to_offsets,
)
from spendlens.llm.corpus import document_key, let, deduplicate_by, stored, text_bytes
from spendlens.operators.joins import salted_join

_OCCURRENCE_KEYS = ["key", "first"]
_WORD_CODE_BYTES = 3


def remove_duplicate_substrings(
    docs_df: DataFrame,
    length: int = 400,
    passage_words: int | None = None,
    bucket_bytes: int = 1 << 17,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a text. Matches never cross document
    boundaries. Returns each row's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    exclusive ``end``) and the ``kept`` bytes. ``kept`` is binary because a span may split a multi-byte character.

    A passage of many short words may be shorter than ``length`` bytes. If ``passage_words`` is set, an extra
    ``passages`` column holds the spans, in word offsets, covered by repeated sequences of that many words.
    These are reported but not removed. Words are compared by a 24-bit hash, so collisions make about one
    span in millions a word too long.

    Null text is treated as empty, and long texts are split into segments distributed across tasks.
    Duplicate rows count as repeats of each other, regardless of their ids.
    ``bucket_bytes`` controls how much text is merged at a time and does not affect the result.
    """
    texts_df = docs_df.select(
        "doc_id", document_key().alias("key"), text_bytes().alias("body")
    )
    spans_df = _find_duplicate_substrings(texts_df, length, bucket_bytes)
    if passage_words:
        encoded_df = stored(
            texts_df.select("key", _encode_words(F.col("body")).alias("body"))
        )
        encoded_spans_df = _find_duplicate_substrings(
            encoded_df, _WORD_CODE_BYTES * passage_words, bucket_bytes
        )
        passages_df = encoded_spans_df.select(
            "key", F.transform("spans", _to_word_span).alias("passages")
        )
        spans_df = stored(spans_df.join(passages_df, "key", "full"))
    spans = F.coalesce("spans", F.array())
    return texts_df.join(spans_df, "key", "left").select(
        "doc_id",
        F.length("body").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        let(F.col("body"), lambda body: _remove_spans(body, spans)).alias("kept"),
        *(
            [F.coalesce("passages", F.array()).alias("passages")]
            if passage_words
            else []
        ),
    )


def _find_duplicate_substrings(
    texts_df: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    if not 1 <= length <= anchors.MAX_WINDOW_LENGTH:
        raise ValueError(
            f"A repeat must take between 1 and {anchors.MAX_WINDOW_LENGTH} bytes, at {_WORD_CODE_BYTES} a word."
        )
    with_copies_df = texts_df.select(
        "key", F.lit(1).cast("bigint").alias("copies"), "body"
    )
    return stored(
        _find_repeated_spans(with_copies_df, length, 2 * length // 3, bucket_bytes)
    )


def _encode_words(body: Column) -> Column:
    """Encode each word as a fixed-width hash, so that word counts map directly to byte lengths."""

    def encode_text(text: bytes) -> bytes:
        hashes = np.fromiter(map(zlib.crc32, text.split()), "<u4")
        # As in UTF-8, 0xFF never appears, which leaves one byte value free for a string terminator.
        return np.minimum(
            hashes.view(np.uint8).reshape(-1, 4)[:, :_WORD_CODE_BYTES], 254
        ).tobytes()

    @F.arrow_udf("binary")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return pa.array((encode_text(text.as_py()) for text in texts), pa.binary())

    return encode_udf(body)


def _to_word_span(span: Column) -> Column:
    start = F.ceil(span.start / _WORD_CODE_BYTES)
    end = F.floor(span.end / _WORD_CODE_BYTES)
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _find_repeated_spans(
    texts_df: DataFrame, length: int, slack: int, bucket_bytes: int
) -> DataFrame:
    """Return the maximal ``spans`` covered by repeated windows for each ``key`` that has any.

    If an anchor is skewed (its distinct segments exceed one bucket, as at the edge of a very common
    passage), its segments are recursively split using longer anchors. With zero slack, the anchor is
    the whole window.
    """
    segments_df = stored(
        texts_df.mapInArrow(
            partial(anchors.segments, length, slack), anchors.SEGMENT_SCHEMA
        )
    )
    anchor_counts_df = segments_df.groupBy("anchor").agg(
        F.sum("anchor_uses").alias("uses")
    )
    candidates_df = stored(
        salted_join(
            segments_df,
            anchor_counts_df.filter("uses > 1").drop("uses"),
            ["anchor"],
            _OCCURRENCE_KEYS,
        )
    )
    distinct_df = _deduplicate_segments(
        candidates_df, texts_df, bucket_bytes if slack else math.inf
    )

    bytes_by_skew_flag = dict(
        distinct_df.groupBy("crowded").agg(F.sum("size")).collect()
    )
    bucket = F.pmod(
        F.xxhash64("anchor"),
        F.lit(bytes_by_skew_flag.get(False, 0) // bucket_bytes + 1),
    )
    repeats_df = (
        distinct_df.filter("NOT crowded")
        .select(bucket.alias("bucket"), "digest", "copies", "body")
        .groupBy("bucket")
        .applyInArrow(
            lambda segments: _find_repeats_in_bucket(segments, length),
            "digest binary, start int, end int",
        )
    )
    if bytes_by_skew_flag.get(True):
        skewed_df = distinct_df.filter("crowded").select(
            F.col("digest").alias("key"), "copies", "body"
        )
        skewed_spans_df = _find_repeated_spans(
            skewed_df, length, slack // 16, bucket_bytes
        )
        repeats_df = repeats_df.union(skewed_spans_df.select("key", F.inline("spans")))

    intervals_df = salted_join(
        candidates_df, repeats_df, ["digest"], _OCCURRENCE_KEYS
    ).select(
        "key",
        (F.col("first") + F.col("start")).alias("start"),
        (F.col("first") + F.col("end")).alias("end"),
    )
    sorted_intervals = F.sort_array(F.collect_set(F.struct("start", "end")))
    return intervals_df.groupBy("key").agg(
        let(sorted_intervals, _merge_intervals).alias("spans")
    )


def _deduplicate_segments(
    candidates_df: DataFrame, texts_df: DataFrame, skew_threshold_bytes: float
) -> DataFrame:
    """Return each distinct segment with its total ``copies`` and its ``body``, extracted from a single source text."""
    distinct_df = candidates_df.groupBy("anchor", "digest", "size").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct(*_OCCURRENCE_KEYS)).alias("source"),
    )
    distinct_df = stored(distinct_df.select("*", "source.*").drop("source"))
    skew_flags_df = distinct_df.groupBy("anchor").agg(
        (F.sum("size") > skew_threshold_bytes).alias("crowded")
    )
    segments_df = salted_join(distinct_df, skew_flags_df, ["anchor"], ["digest"])
    segments_df = segments_df.groupBy("key").agg(
        F.collect_list(F.struct(*segments_df.drop("key").columns)).alias("wanted")
    )

    def extract_segments(body: Column) -> Column:
        return F.transform(
            "wanted",
            lambda segment: segment.withField(
                "body", body.substr(segment.first + 1, segment.size)
            ),
        )

    return stored(
        deduplicate_by(texts_df.join(segments_df, "key"), "key").select(
            F.inline(let(F.col("body"), extract_segments))
        )
    )


def _find_repeats_in_bucket(segments: pa.Table, length: int) -> pa.Table:
    data, offsets = flatten_binary(segments["body"].combine_chunks())
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], bwt.END)
    offsets = offsets + np.arange(len(offsets))
    transforms, positions = [], []
    for start, stop in split_ranges_by_size(offsets, bwt.SHARD_SYMBOLS):
        transform, suffix_array = bwt.transform(symbols[offsets[start] : offsets[stop]])
        transforms.append(transform)
        positions.append(suffix_array + offsets[start])
    interleave, lcp = bwt.merge(transforms, depth=length)
    positions = np.concatenate(positions).take(interleave)

    # Suffixes in an LCP interval start with the same window, whose frequency is the sum of their segments' copies.
    sizes = np.diff(offsets)
    has_full_window = np.arange(len(symbols)) + length < np.repeat(offsets[1:], sizes)
    occurrences = np.repeat(segments["copies"].to_numpy(), sizes) * has_full_window
    interval_ids = lengths_to_offsets(lcp < length)
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[positions] = (
        np.bincount(interval_ids, occurrences.take(positions)) > 1
    ).take(interval_ids)

    start, stop = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    segment_indices = np.searchsorted(offsets, start, side="right") - 1
    return pa.table(
        {
            "digest": segments["digest"].take(segment_indices),
            "start": (start - offsets[segment_indices]).astype(np.int32),
            "end": (stop - offsets[segment_indices] + length - 1).astype(np.int32),
        }
    )


def _merge_intervals(stretches: Column) -> Column:
    """Merge sorted intervals that overlap or touch. None are nested, so only neighbours need to be compared."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left.end < right.start, F.lit(True))

    group_starts = F.filter(
        stretches, lambda interval, i: has_gap(F.get(stretches, i - 1), interval)
    )
    group_ends = F.filter(
        stretches, lambda interval, i: has_gap(interval, F.get(stretches, i + 1))
    )
    return F.zip_with(
        group_starts,
        group_ends,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_spans(body: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(body))
    # array_join only accepts strings. Casting to string and back preserves the bytes.
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: body.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")
