"""Detect benchmark contamination with SimHash windows, multi-index Hamming search and exact verification.

Texts are compared as case-folded words, ignoring whitespace and punctuation. A single pass over the
corpus extracts the excerpts in which an :mod:`item-sized window <spendlens.llm.windows>` could match.
Window and item fingerprints are then joined on bit blocks (Norouzi, Punjani and Fleet, "Fast search in
Hamming space with multi-index hashing"), and each candidate pair is verified by comparing shingles.
The benchmark stays distributed throughout, so it can be of any size.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.batches import (
    generate_flip_masks,
    split_batches_by_size,
    build_coverage_mask,
    ragged_range,
    find_true_runs,
)
from spendlens.llm.corpus import document_key, to_keyed_rows, stored, text_bytes
from spendlens.llm.windows import (
    ShinglePrefilter,
    WordBatch,
    compute_window_fingerprints,
    words_of,
)
from spendlens.operators.joins import salted_join

_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_PREFILTER_BYTES_PER_WORD = 16
_MAX_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a benchmark item against document windows with the same word count.

    Attributes:
        radius: Maximum Hamming distance between the fingerprints. A verbatim copy has distance 0.
        least_similarity: Minimum weighted Jaccard similarity, with each shingle weighted by its
            length. The default tolerates about one changed word in thirteen.
        shingle_words: Number of words per shingle. A shorter item forms a single shingle.
        screen_bytes: Maximum size of the broadcast prefilter that skips windows that cannot match. 0 disables it.
        broadcast_keys: Maximum row count for broadcasting the Hamming index. A larger index is shuffled.

    The last two affect only performance, not the result.
    """

    radius: int = 11
    least_similarity: float = 0.6
    shingle_words: int = 3
    screen_bytes: int = 16 << 20
    broadcast_keys: int = 500_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.radius <= 15
            or not 0 < self.least_similarity <= 1
        ):
            raise ValueError(
                "A shingle needs a word, the radius is at most 15, and the similarity lies in (0, 1]."
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its ``matches`` against ``benchmark``.

    Each match holds the ``item_id`` and the ``first_word`` and ``similarity`` of the best window, with
    ties going to the earliest. Verbatim copies are always found, regardless of position or of item and
    text length. A text with fewer words than an item is compared in full. Texts and items that are null
    or have no words never match. Duplicate documents each get a row; duplicate items are deduplicated.
    """
    best_window = F.max(F.struct("similarity", -F.col("first_word"), "first_word"))
    match = F.struct("item_id", "best.first_word", "best.similarity")
    best_per_item = (
        _find_verified_matches(docs, benchmark, config)
        .groupBy("key", "item", "item_id")
        .agg(best_window.alias("best"))
    )
    doc_matches = best_per_item.groupBy("key").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    return (
        docs.select("doc_id", document_key().alias("key"))
        .join(doc_matches, "key", "left")
        .selectExpr(
            "doc_id",
            "matches IS NOT NULL AS contaminated",
            "coalesce(matches, array()) AS matches",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    contaminated_keys = stored(
        _find_verified_matches(docs, benchmark, config).select("key").distinct()
    )
    return to_keyed_rows(docs).join(contaminated_keys, "key", "anti").select("row.*")


def weighted_similarity(
    left: Sequence[bytes], right: Sequence[bytes], shingle_words: int
) -> float:
    """Compute the length-weighted Jaccard similarity between the shingle multisets of two word sequences."""
    counts = [
        Counter(
            map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        )
        for words in (left, right)
    ]
    intersection, *totals = (
        sum(len(shingle) * n for shingle, n in counter.items())
        for counter in (counts[0] & counts[1], *counts)
    )
    return intersection / (sum(totals) - intersection)


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join ``windows`` to materialized ``items`` of the same ``size`` with a ``fingerprint`` within the radius.

    By the pigeonhole principle, a matching pair has a block that differs in at most a quarter of the
    radius, so each item is indexed under all values within that distance of its blocks. A pair is
    returned once per matching block.
    """
    flip_masks = generate_flip_masks(_BLOCK_BITS, config.radius // _NUM_BLOCKS)
    flip_col = F.explode(F.expr(f"array({', '.join(map(str, flip_masks))})"))
    index = items.select(
        "item", F.col("fingerprint").alias("indexed"), _explode_block_keys()
    ).withColumn("flip", flip_col)
    index = index.select(
        "item", "indexed", F.col("block").bitwiseXOR(F.col("flip")).alias("block")
    )
    probes = windows.select("*", _explode_block_keys())
    if items.count() * _NUM_BLOCKS * len(flip_masks) <= config.broadcast_keys:
        joined = probes.join(F.broadcast(index), "block")
    else:
        joined = salted_join(probes.hint("merge"), index, ["block"], windows.columns)
    return joined.filter(
        F.expr("bit_count(fingerprint ^ indexed)") <= config.radius
    ).select(*windows.columns, "item")


def _explode_block_keys() -> Column:
    def build_block_key(block: int) -> Column:
        value = F.shiftrightunsigned("fingerprint", block * _BLOCK_BITS).bitwiseAND(
            (1 << _BLOCK_BITS) - 1
        )
        return (
            F.shiftleft(F.col("size").cast("bigint") * _NUM_BLOCKS + block, _BLOCK_BITS)
            + value
        )

    return F.explode(F.array(*map(build_block_key, range(_NUM_BLOCKS)))).alias("block")


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the best verified match for each item and excerpt, along with the document ``key``."""
    texts = benchmark.select(
        F.col("item_id").cast("bigint"), text_bytes().alias("body")
    ).distinct()
    fingerprinted = texts.mapInArrow(
        _fingerprint_items,
        "item_id bigint, item_words binary, size int, fingerprint bigint",
    )
    items = _with_row_id(fingerprinted, "item")
    screen = _broadcast_prefilter(items, config)

    texts = docs.select(document_key().alias("key"), text_bytes().alias("body"))
    raw_excerpts = texts.mapInArrow(
        partial(_extract_candidate_excerpts, screen),
        "key binary, first_word int, is_whole boolean, words binary",
    )
    excerpts = _with_row_id(raw_excerpts, "excerpt")
    windows = excerpts.mapInArrow(
        partial(_fingerprint_windows, screen),
        "excerpt bigint, start int, size int, fingerprint bigint",
    )
    hamming_matches = join_within_hamming_radius(windows, items, config)
    candidates = stored(
        hamming_matches.groupBy("excerpt", "item").agg(
            F.sort_array(F.collect_set("start")).alias("starts")
        )
    )
    candidate_texts = salted_join(candidates, items, ["item"], ["excerpt"]).join(
        excerpts, "excerpt"
    )
    match_schema = (
        "key binary, item bigint, item_id bigint, first_word int, similarity double"
    )
    return candidate_texts.mapInArrow(
        partial(_select_best_windows, config.shingle_words), match_schema
    ).filter(F.col("similarity") >= config.least_similarity)


def _with_row_id(df: DataFrame, id_col: str) -> DataFrame:
    return stored(df.withColumn(id_col, F.monotonically_increasing_id()))


def _broadcast_prefilter(
    items: DataFrame, config: MatchConfig
) -> Callable[[], ShinglePrefilter]:
    """Broadcast the shingle prefilter and return a factory that loads it on executors.

    The distinct item sizes are safe to collect: there are fewer than ``sqrt(2 * total_words)`` of them.
    """
    sizes, total_words = items.agg(
        F.sort_array(F.collect_set("size")), F.sum("size")
    ).first()
    num_bytes = 1 << (
        max(
            8, min(config.screen_bytes, _PREFILTER_BYTES_PER_WORD * (total_words or 0))
        ).bit_length()
        - 1
    )

    def hash_to_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "item_words", _MAX_BATCH_BYTES):
            texts = (text.split() for text in batch["item_words"].to_pylist())
            hashes = np.concatenate(
                [
                    WordBatch([text]).shingles(min(len(text), config.shingle_words))
                    for text in texts
                ]
            )
            yield pa.record_batch(
                {"slot": (hashes & np.uint64(8 * num_bytes - 1)).view(np.int64)}
            )

    grouped_slots = items.mapInArrow(hash_to_slots, "slot bigint").groupBy(
        F.expr("slot DIV 64")
    )
    indices, masks = (
        grouped_slots.agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
        .columns
    )
    bitmap = np.full(num_bytes // 8, 0 if config.screen_bytes else -1, "<i8")
    bitmap[indices.to_numpy()] |= masks.to_numpy()
    broadcast_bitmap = items.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))
    return lambda: ShinglePrefilter(
        sizes, broadcast_bitmap.value, config.shingle_words, config.least_similarity
    )


def _fingerprint_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "body", _MAX_BATCH_BYTES):
        texts = list(map(words_of, batch["body"].to_pylist()))
        words = WordBatch(texts)
        sizes = np.diff(words.offsets).astype(np.int32)
        columns = {
            "item_id": batch["item_id"],
            "item_words": pa.array(map(b" ".join, texts), pa.binary()),
            "size": sizes,
            "fingerprint": compute_window_fingerprints(
                words.running_votes(sizes.max()), words.offsets[:-1], words.offsets[1:]
            ),
        }
        yield pa.record_batch(columns).filter(sizes > 0)


def _extract_candidate_excerpts(
    screen: Callable[[], ShinglePrefilter], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "body", _MAX_BATCH_BYTES):
        texts = list(map(words_of, batch["body"].to_pylist()))
        words = WordBatch(texts)
        max_stop = np.zeros(words.offsets[-1], np.intp)
        for _, start, stop in words.windows(screen(), is_whole=True):
            max_stop[start] = stop
        if len(start := np.flatnonzero(max_stop)):
            # Pad each text by one position so that excerpts never merge across documents.
            text_index, word_index = ragged_range(np.diff(words.offsets) + 1)
            rows = np.searchsorted(words.offsets, start, side="right") - 1
            first, stop = find_true_runs(
                build_coverage_mask(
                    start + rows, max_stop[start] + rows, len(text_index)
                )
            )
            rows, first, stop = text_index[first], word_index[first], word_index[stop]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "first_word": first.astype(np.int32),
                    "is_whole": stop - first == np.diff(words.offsets)[rows],
                    "words": pa.array(
                        (
                            b" ".join(texts[row][lo:hi])
                            for row, lo, hi in zip(rows, first, stop)
                        ),
                        pa.binary(),
                    ),
                }
            )


def _fingerprint_windows(
    screen: Callable[[], ShinglePrefilter], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "words", _MAX_BATCH_BYTES):
        words = WordBatch([text.split() for text in batch["words"].to_pylist()])
        votes, (text_index, word_index) = words.running_votes(
            screen().sizes[-1]
        ), ragged_range(np.diff(words.offsets))
        for size, start, stop in words.windows(
            screen(), batch["is_whole"].to_numpy(zero_copy_only=False)
        ):
            yield pa.record_batch(
                {
                    "excerpt": batch["excerpt"].take(text_index[start]),
                    "start": word_index[start].astype(np.int32),
                    "size": np.full(len(start), size, np.int32),
                    "fingerprint": compute_window_fingerprints(votes, start, stop),
                }
            )


def _select_best_windows(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_best_window(row: dict) -> tuple[int, float]:
        item_words = row["item_words"].split()
        words = row["words"].split()
        best_match = (0, 0.0)
        for start in row["starts"]:
            similarity = weighted_similarity(
                item_words,
                words[start : start + len(item_words)],
                min(len(item_words), shingle_words),
            )
            if similarity > best_match[1]:
                best_match = (row["first_word"] + start, similarity)
            if similarity == 1:
                break
        return best_match

    for batch in split_batches_by_size(batches, "words", _MAX_BATCH_BYTES):
        first_words, similarities = zip(*map(find_best_window, batch.to_pylist()))
        matches = batch.select(["key", "item", "item_id"]).append_column(
            "first_word", pa.array(first_words, pa.int32())
        )
        yield matches.append_column("similarity", pa.array(similarities))
