"""Detect and collapse periodic runs of repeated words, which are typical of degenerate model output and spam."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.batches import (
    split_batches_by_size,
    build_coverage_mask,
    lengths_to_offsets,
    split_words,
)
from spendlens.llm.corpus import text_bytes
from spendlens.llm.synchronising import MIN_REPEATS, find_runs

_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    collapsed binary"""
_MAX_BATCH_BYTES = 1 << 19
# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_SPACED_WORD_RE = re.compile(rb"\s*+\S+|\s+")


def find_periodic_runs(
    docs: DataFrame, least_words: int = 6, least_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text, without a shuffle.

    Text is split into words on ASCII whitespace. A run is a span of words that is maximal for its
    smallest ``period`` and whose ``length`` is at least ``least_words`` words and ``least_repeats``
    periods. Runs may overlap and are sorted by ``start``, then by period. ``collapsed`` omits the
    words after the first period of each run and joins the rest with single spaces.

    A null or empty text has no words or runs and collapses to an empty string. Texts are never
    truncated, and the search takes O(n log n) time in the number of words. Rows with null or
    duplicate ids are preserved.
    """
    _validate_min_repeats(least_repeats)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("body"))
    result = texts.mapInArrow(
        partial(_find_runs_in_batches, least_words, least_repeats), _RESULT_SCHEMA
    )
    return result.withColumn("collapsed", F.col("collapsed").cast("string"))


def collapse_periodic_runs(
    docs: DataFrame, least_words: int = 6, least_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Collapse each run found by :func:`find_periodic_runs` to its first period, keeping all rows and columns.

    Each dropped word is removed with its leading whitespace. All other whitespace is kept, which preserves
    line breaks and indentation. Texts with no runs, including null and empty ones, are unchanged.
    Texts are searched in full, duplicate rows are preserved, and no shuffle is required.
    """
    _validate_min_repeats(least_repeats)

    @F.arrow_udf("binary")
    def collapse_udf(bodies: pa.Array) -> pa.Array:
        input_batch = pa.record_batch(
            {"doc_id": np.arange(len(bodies)), "body": bodies}
        )
        runs_per_doc = (
            runs
            for batch in _find_runs_in_batches(
                least_words, least_repeats, iter([input_batch])
            )
            for runs in batch["runs"]
        )
        return pa.array(
            [
                _collapse_repeats(body.as_py(), runs.values) if len(runs) else None
                for body, runs in zip(bodies, runs_per_doc)
            ],
            pa.binary(),
        )

    return docs.withColumn(
        "text", F.coalesce(collapse_udf(text_bytes()).cast("string"), "text")
    )


def get_most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _validate_min_repeats(least_repeats: int) -> None:
    if least_repeats < MIN_REPEATS:
        raise ValueError(f"least_repeats must be at least {MIN_REPEATS}.")


def _collapse_repeats(body: bytes, runs: pa.StructArray) -> bytes:
    tokens = _SPACED_WORD_RE.findall(body)
    start, length, period = (field.to_numpy() for field in runs.flatten())
    return b"".join(
        compress(
            tokens, ~build_coverage_mask(start + period, start + length, len(tokens))
        )
    )


def _find_runs_in_batches(
    least_words: int, least_repeats: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "body", _MAX_BATCH_BYTES):
        words, word_offsets = split_words(batch["body"])
        sentinels = -1 - np.arange(len(batch))
        symbols = np.insert(
            words.dictionary_encode().indices.to_numpy(), word_offsets[1:], sentinels
        )
        symbol_offsets = word_offsets + np.arange(len(word_offsets))
        runs = find_runs(symbols, symbol_offsets[1:])
        runs = runs.pick(
            runs.stop - runs.start
            >= np.maximum(least_words, least_repeats * runs.period)
        )

        doc_index = np.searchsorted(symbol_offsets, runs.start, side="right") - 1
        run_fields = {
            "start": runs.start - symbol_offsets[doc_index],
            "length": runs.stop - runs.start,
            "period": runs.period,
        }
        keep_mask = ~build_coverage_mask(
            runs.start + runs.period - doc_index, runs.stop - doc_index, len(words)
        )
        retained_words = pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[word_offsets], words.filter(keep_mask)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(word_offsets),
                "runs": pa.ListArray.from_arrays(
                    np.searchsorted(runs.start, symbol_offsets),
                    pa.record_batch(run_fields).to_struct_array(),
                ),
                "collapsed": pc.binary_join(retained_words, b" "),
            }
        )
