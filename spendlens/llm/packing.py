"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.batches import (
    to_binary_array,
    split_batches_by_size,
    lengths_to_offsets,
    ragged_range,
)
from spendlens.llm.corpus import stored, text_bytes
from spendlens.llm.tokens import BroadcastTokenizer

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
_MAX_BATCH_BYTES = 2 << 20
_SEQUENCES_PER_PARTITION = 1 << 36
_MIN_FILL_RATIO = 0.998


class BestFitPacker:
    """Best-fit bin packer with at most ``max_open_bins`` partially filled bins, indexed by free space in a bitset.

    Each item goes into the bin with the least free space that can hold it. If none can, a new bin
    is opened, closing the fullest bin first if the limit has been reached.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._spaces = 0
        self._with_space = defaultdict(list)
        self.open = 0
        self.opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Add an item and return its bin index and its offset within that bin."""
        if self._spaces >> size:
            free_space, bin_index = self._take_tightest(size)
        else:
            if self.open == self._limit and size < self._capacity:
                self._take_tightest(1)
            free_space = self._capacity
            bin_index = self.opened
            self.opened += 1
        if remaining := free_space - size:
            self._with_space[remaining].append(bin_index)
            self._spaces |= 1 << remaining
            self.open += 1
        return bin_index, self._capacity - free_space

    def _take_tightest(self, size: int) -> tuple[int, int]:
        candidate_bits = self._spaces >> size
        free_space = size + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_index = self._with_space[free_space].pop()
        if not self._with_space[free_space]:
            self._spaces ^= 1 << free_space
        self.open -= 1
        return free_space, bin_index


def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    open_bins: int = 4096,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack it into sequences of at most ``capacity`` tokens.

    Only documents that exceed ``capacity`` are split: the first chunk holds the remainder and the rest are full.
    Returns one row per chunk: ``doc_id``, zero-based ``piece``, ``start`` within the document, ``length``,
    ``ids`` as little-endian 32-bit integers, ``sequence_id`` and ``offset`` within the sequence.

    Partitions are packed independently, without a shuffle. Each task looks ahead ``open_bins`` chunks
    and places the longest first. Rows are sorted within each partition so task retries are deterministic.

    A null or empty text yields only ``end_id``. Rows with null or duplicate ids are packed like any other.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be at least 1.")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("body"))
    sorted_texts = texts.sortWithinPartitions("doc_id", "body").withColumn(
        "partition", F.spark_partition_id()
    )
    return sorted_texts.mapInArrow(
        partial(_pack_partition, tokenizer, capacity, end_id, open_bins), _CHUNK_SCHEMA
    )


def repack_underfilled_sequences(
    chunks: DataFrame, capacity: int, open_bins: int = 4096
) -> DataFrame:
    """Reclaim the unused capacity that :func:`pack_documents` leaves in the last sequences of each partition.

    Sequences less than 99.8% full are hashed into pools of about ``open_bins`` sequences, and each pool's
    chunks are repacked with best-fit. A pool that would not shrink is left unchanged, so the sequence
    count never increases. Only ``sequence_id`` and ``offset`` change; other columns, nulls and
    duplicate documents pass through, and empty input yields empty output.

    All chunks are shuffled and materialized once. This is worthwhile when partitions are small or ``ids`` is dropped.
    """
    sequence_length = F.sum("length").over(Window.partitionBy("sequence_id"))
    flagged = stored(
        chunks.select(
            F.struct("*").alias("row"),
            (sequence_length < _MIN_FILL_RATIO * capacity).alias("loose"),
        )
    )
    filled, underfilled = (
        flagged.filter(condition).select("row.*")
        for condition in ("NOT loose", "loose")
    )
    num_pools = underfilled.filter(F.col("offset") == 0).count() // open_bins + 1
    pools = underfilled.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(num_pools)))
    return filled.union(
        pools.applyInArrow(
            lambda pool: _repack_pool(pool, capacity, open_bins), underfilled.schema
        )
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pack_partition(
    tokenizer: BroadcastTokenizer,
    capacity: int,
    end_id: int,
    open_bins: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    packer = BestFitPacker(capacity, open_bins)
    pending = []
    for batch in split_batches_by_size(batches, "body", _MAX_BATCH_BYTES):
        base_sequence_id = batch["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
        pending.append(
            _split_into_chunks(
                batch["doc_id"], *tokenizer.encode(batch["body"], end_id), capacity
            )
        )
        if sum(map(len, pending)) >= open_bins:
            yield from _assign_to_bins(
                pa.Table.from_batches(pending), packer, open_bins, base_sequence_id
            )
            pending = []
    if pending:
        yield from _assign_to_bins(
            pa.Table.from_batches(pending), packer, open_bins, base_sequence_id
        )


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    num_full_chunks, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
    doc_index, chunk_index = ragged_range(num_full_chunks + 1)
    lengths = np.where(chunk_index == 0, remainder[doc_index] + 1, capacity)
    chunk_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": chunk_offsets[:-1] - doc_offsets[doc_index],
            "length": lengths,
            "ids": to_binary_array(token_ids, chunk_offsets),
        }
    )


def _assign_to_bins(
    chunks: pa.Table, packer: BestFitPacker, lookahead: int, base_sequence_id: int
) -> list[pa.RecordBatch]:
    lengths = chunks["length"].to_numpy()
    order = np.lexsort([-lengths, np.arange(len(lengths)) // lookahead])
    placements = np.empty((len(lengths), 2), np.int64)
    placements[order] = [packer.place(length) for length in lengths[order].tolist()]
    sequence_ids = base_sequence_id + placements[:, 0]
    return (
        chunks.append_column("sequence_id", [sequence_ids])
        .append_column("offset", [placements[:, 1]])
        .to_batches()
    )


def _repack_pool(pool: pa.Table, capacity: int, open_bins: int) -> pa.Table:
    """Repack a pool into fewer sequences if possible, reusing its lowest sequence ids. Input row order does not matter."""
    pool = pool.sort_by(
        [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
    )
    packer = BestFitPacker(capacity, open_bins)
    sequence_ids = np.unique(pool["sequence_id"].to_numpy())
    bin_indices, offsets = np.array(
        [packer.place(length) for length in pool["length"].to_pylist()]
    ).T
    if packer.opened >= len(sequence_ids):
        return pool
    updated_columns = {"sequence_id": sequence_ids[bin_indices], "offset": offsets}
    return pa.table(
        {name: updated_columns.get(name, pool[name]) for name in pool.column_names}
    )
