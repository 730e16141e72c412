"""Detect and redact personal data (PII) using :mod:`regex patterns <spendlens.llm.personal_patterns>` and a trained tagger.

The tagger is a :mod:`conditional random field <spendlens.llm.crf>` over :mod:`word shapes
<spendlens.llm.word_shapes>`. It detects PII that has no fixed format or depends on context: names after a title,
street addresses, dates of birth, account numbers, local phone numbers and obfuscated email addresses.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.batches import (
    split_ranges_by_size,
    flatten_binary,
    lengths_to_offsets,
    ragged_range,
)
from spendlens.llm.corpus import text_bytes
from spendlens.llm.crf import Crf, train_crf
from spendlens.llm.model_files import load_arrays, save_arrays
from spendlens.llm.personal_patterns import PATTERN_KINDS, Span, find_pattern_spans
from spendlens.llm.word_shapes import (
    TokenBatch,
    count_attributes,
    build_char_class_table,
    tokenise,
)

_SPANS_SPARK_TYPE = (
    "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)

# Number of context tokens on each side that a label depends on, and the size of the cue word vocabulary.
_CONTEXT_RADIUS = 4
_MAX_CUE_WORDS = 500
_MIN_CUE_COUNT = 10
_EXAMPLES_PER_BATCH = 100

# Texts are tagged in windows that overlap by twice the margin, so memory use and batch size do not grow with text length.
_WINDOW_SIZE = 2048
_WINDOW_MARGIN = 128
_WINDOWS_PER_BATCH = 512
_MAX_BATCH_BYTES = 4 << 20


class Tagger(NamedTuple):
    """CRF tagger with BIO labels: 0 is outside any span, ``2k + 1`` begins ``kinds[k]`` and ``2k + 2`` continues it."""

    kinds: list[str]
    classes: np.ndarray
    cues: np.ndarray
    crf: Crf

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans in order. A window only emits spans that start in its core, excluding the margins."""
        spans_by_text = [[] for _ in texts]
        cores = (
            (row, core_start)
            for row, text in enumerate(texts)
            for core_start in range(0, len(text), _WINDOW_SIZE)
        )
        for batch in batched(cores, _WINDOWS_PER_BATCH):
            offsets = [max(0, core_start - _WINDOW_MARGIN) for _, core_start in batch]
            windows = [
                texts[row][offset : core_start + _WINDOW_SIZE + _WINDOW_MARGIN]
                for (row, core_start), offset in zip(batch, offsets)
            ]
            for window_index, kind_index, start, end in self._decoded(
                tokenise(windows, self.classes)
            ):
                (row, core_start), offset = batch[window_index], offsets[window_index]
                if core_start <= offset + start < core_start + _WINDOW_SIZE:
                    spans_by_text[row].append(
                        Span(self.kinds[kind_index], offset + start, offset + end)
                    )
        return spans_by_text

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the tagger to a new ``path`` so that jobs can use it without access to the training data."""
        save_arrays(
            spark,
            path,
            "tagger",
            dict(zip(self._fields[:-1], self)) | self.crf._asdict(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tagger":
        """Load a saved tagger from ``path``."""
        arrays = load_arrays(spark, path, "tagger")
        return cls(
            arrays["kinds"].tolist(),
            arrays["classes"],
            arrays["cues"],
            Crf(*map(arrays.get, Crf._fields)),
        )

    def _decoded(self, tokens: TokenBatch) -> Iterator[tuple[int, int, int, int]]:
        labels = self.crf.decode(tokens.sequences(self.cues))
        span_tokens = np.flatnonzero(labels)
        is_begin = labels[span_tokens] % 2 == 1
        first_token = span_tokens[is_begin]
        last_token = span_tokens[np.roll(is_begin, -1)]
        text_index = (
            np.searchsorted(
                lengths_to_offsets(tokens.counts), first_token, side="right"
            )
            - 1
        )
        return zip(
            *(
                column.tolist()
                for column in (
                    text_index,
                    labels[first_token] // 2,
                    tokens.start[first_token],
                    tokens.end[last_token],
                )
            )
        )


def train_tagger(
    labelled: DataFrame, max_examples: int = 5000, max_example_length: int = 5000
) -> Tagger:
    """Train a tagger on a small table of ``text`` and ``spans``, where each span has ``kind``, ``start`` and ``end``.

    Training runs on the driver, using at most ``max_examples`` rows sampled by hash from those with
    at most ``max_example_length`` characters. Rows are deduplicated. Null texts and spans with a
    null field are ignored, and a tagger trained without any spans detects nothing.
    """
    eligible = (
        labelled.filter(F.length("text") <= max_example_length)
        .select("text", _filter_valid_spans())
        .distinct()
    )
    examples = eligible.orderBy(F.xxhash64("text", "spans")).take(max_examples)
    kinds = sorted({span.kind for example in examples for span in example.spans or ()})
    classes = build_char_class_table()
    cues = tokenise([example.text for example in examples], classes).commonest_words(
        _MAX_CUE_WORDS, _MIN_CUE_COUNT
    )

    batches = []
    for batch in batched(examples, _EXAMPLES_PER_BATCH):
        tokens = tokenise([example.text for example in batch], classes)
        if tokens.counts.any():
            batches.append(
                (
                    tokens.sequences(cues),
                    _spans_to_labels(
                        tokens, [example.spans or () for example in batch], kinds
                    ),
                )
            )
    label_ids = np.arange(2 * len(kinds) + 1)
    is_continuation = (label_ids > 0) & (label_ids % 2 == 0)
    allowed_transitions = ~is_continuation | (
        (label_ids[:, None] + 1) // 2 == label_ids // 2
    )
    return Tagger(
        kinds,
        classes,
        cues,
        train_crf(
            batches, count_attributes(cues), allowed_transitions, _CONTEXT_RADIUS
        ),
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with fields ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are in code points and ``end`` is exclusive. The result includes every pattern match and
    every tagger span not contained in one. Spans are sorted by kind (pattern kinds first), then by
    start. No shuffle is required.

    A null or empty text has no spans, and texts are never truncated. Rows with null or duplicate
    ids are preserved.
    """
    return docs.select(
        "doc_id",
        _apply_span_udf(
            docs, tagger, lambda _, spans: spans, _SPANS_SPARK_TYPE, _SPANS_ARROW_TYPE
        ).alias("spans"),
    )


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    All rows and columns are kept. Overlapping spans are merged and use the first span's placeholder.
    Texts with no spans, including nulls, are unchanged.
    """
    return docs.withColumn(
        "text",
        F.coalesce(
            _apply_span_udf(docs, tagger, _redact_text, "string", pa.string()), "text"
        ),
    )


def evaluate_personal_data_detection(labelled: DataFrame, tagger: Tagger) -> DataFrame:
    """Evaluate :func:`find_personal_data` on ``labelled`` texts, which should be held out from training.

    For each ``kind``, returns the number of ground-truth spans (``labelled``), predicted spans (``found``) and
    exact matches (``right``), plus ``precision`` and ``recall``, which are null when the denominator is zero.
    The table and its texts may be of any size, and only spans are shuffled. Null texts and spans with a
    null field are ignored. Duplicate texts count once, with the union of their labels.
    """

    def with_side(spans: str) -> Column:
        side = F.lit(spans).alias("side")
        return F.transform(
            spans,
            lambda span: F.struct(
                *(span[field].alias(field) for field in Span._fields), side
            ),
        )

    texts = labelled.filter(F.col("text").isNotNull())
    predicted = _apply_span_udf(
        texts, tagger, lambda _, spans: spans, _SPANS_SPARK_TYPE, _SPANS_ARROW_TYPE
    )
    spans_by_text = texts.select(
        F.unhex(F.md5("text")).alias("text_key"),
        _filter_valid_spans(),
        predicted.alias("found"),
    )
    spans = spans_by_text.select(
        "text_key",
        F.inline(
            F.concat(F.coalesce(with_side("spans"), F.array()), with_side("found"))
        ),
    )
    span_flags = spans.groupBy("text_key", *Span._fields).agg(
        F.expr("bool_or(side = 'spans') AS is_labelled"),
        F.expr("bool_or(side = 'found') AS is_found"),
    )
    counts = span_flags.groupBy("kind").agg(
        F.count_if("is_labelled").alias("labelled"),
        F.count_if("is_found").alias("found"),
        F.count_if(F.expr("is_labelled AND is_found")).alias("right"),
    )
    metrics = {
        "precision": F.try_divide("right", "found"),
        "recall": F.try_divide("right", "labelled"),
    }
    return counts.withColumns(metrics)


def _filter_valid_spans() -> Column:
    return F.filter(
        "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
    ).alias("spans")


def _spans_to_labels(
    tokens: TokenBatch, spans_by_text: Sequence[Sequence[Span]], kinds: list[str]
) -> np.ndarray:
    labels, (text_indices, _) = np.zeros(len(tokens.start), np.intp), ragged_range(
        tokens.counts
    )
    for text_index, spans in enumerate(spans_by_text):
        for span in spans:
            span_tokens = np.flatnonzero(
                (text_indices == text_index)
                & (tokens.start < span.end)
                & (tokens.end > span.start)
            )
            if not labels[span_tokens].any():
                labels[span_tokens] = 2 * kinds.index(span.kind) + 2
                labels[span_tokens[:1]] -= 1
    return labels


def _apply_span_udf(
    docs: DataFrame,
    tagger: Tagger,
    result_fn: Callable,
    spark_type: str,
    arrow_type: pa.DataType,
) -> Column:
    """Return a column that detects the spans in each text and applies ``result_fn(text, spans)``."""
    # Broadcast plain containers so workers can unpickle the tagger without this package. Its size is independent of the data.
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(
        (*tagger[:-1], tuple(tagger.crf))
    )

    @F.arrow_udf(spark_type)
    def span_udf(bodies: pa.Array) -> pa.Array:
        *tagger_fields, crf_fields = broadcast_tagger.value
        results = []
        for start, stop in split_ranges_by_size(
            flatten_binary(bodies)[1], _MAX_BATCH_BYTES
        ):
            texts = [
                body.decode(errors="replace") for body in bodies[start:stop].to_pylist()
            ]
            for text, tagger_spans in zip(
                texts, Tagger(*tagger_fields, Crf(*crf_fields)).tag(texts)
            ):
                results.append(
                    result_fn(
                        text, _combine_spans(find_pattern_spans(text), tagger_spans)
                    )
                )
        return pa.array(results, arrow_type)

    return span_udf(text_bytes())


def _combine_spans(
    pattern_spans: list[Span], tagger_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans, max_pattern_end = [], 0
    candidates = [
        *((*span, True) for span in pattern_spans),
        *((*span, False) for span in tagger_spans),
    ]
    for kind, start, end, by_pattern in sorted(candidates, key=lambda span: span[1]):
        if by_pattern or end > max_pattern_end:
            spans.append((kind, start, end, by_pattern))
        if by_pattern:
            max_pattern_end = max(max_pattern_end, end)
    return sorted(
        spans, key=lambda span: ((*PATTERN_KINDS, span[0]).index(span[0]), span)
    )


def _redact_text(text: str, spans: list[tuple[str, int, int, bool]]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None
