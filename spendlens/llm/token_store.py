"""Store a corpus as grammar-compressed token ids, with random access to any token range.

A store is a directory of two Parquet tables, so Spark handles the file commits and any file system works:

``shards``
    One row per group of consecutive documents, sorted by ``doc_id`` within and across files. Each row
    has its file number ``part``, its ``start`` token offset within that file, its document ids and
    lengths, and a :class:`~spendlens.llm.grammar.Grammar` serialised as little-endian unsigned integers:
    four bytes each for ``alphabet`` and ``lengths``, and ``symbol_bytes`` each for ``rules`` and ``symbols``.
``shards/parts``
    One row per file with ``part_start``, the total token count of all preceding files. It is deleted when
    the shards are overwritten and is written last, so an incomplete store cannot be read by mistake.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendlens.llm.batches import (
    to_binary_array,
    split_batches_by_size,
    lengths_to_offsets,
)
from spendlens.llm.corpus import text_bytes
from spendlens.llm.grammar import Grammar, compress
from spendlens.llm.tokens import BroadcastTokenizer

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "symbol_bytes": pa.int32(),
        **dict.fromkeys(Grammar._fields, pa.binary()),
    }
)
# Rows are about 1 MB each, so Parquet must check the row group size after every row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_TEXT_BYTES_PER_PARTITION = 256 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_bytes: int = 2 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to ``path``, overwriting any existing store.

    Each shard holds whole documents totalling about ``shard_bytes`` of text and has its own grammar.
    A null or empty text is encoded as just ``end_id``. Null document ids sort first, ties are
    broken by a hash of the text, and duplicate rows are preserved.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    texts_df = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("body"))
    # Use a hash of the text so range partitioning can split a skewed doc_id without sampling full texts.
    sort_keys = ["doc_id", F.xxhash64("body")]
    num_partitions = (
        texts_df.agg(F.sum(F.length("body"))).first()[0] or 0
    ) // _TEXT_BYTES_PER_PARTITION + 1
    # Only set the partition count if it exceeds the session default, so Spark can otherwise coalesce small partitions.
    partition_args = (
        [num_partitions]
        if num_partitions
        > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else []
    )
    sorted_df = texts_df.repartitionByRange(
        *partition_args, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards_df = sorted_df.mapInArrow(
        partial(_compress_shards, tokenizer, end_id, shard_bytes),
        from_arrow_schema(_SHARD_SCHEMA),
    )
    shards_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
        f"{path}/shards", "overwrite"
    )

    part_sizes_df = (
        _shards(docs.sparkSession, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/shards/parts"
    )


def read_token_store(
    spark: SparkSession, path: str, start: int = 0, stop: int = 2**62
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, and ``ids`` as little-endian 32-bit integers.

    Only tokens in the range from ``start`` to ``stop`` are decoded, and documents that cross
    its boundaries are truncated.
    """
    shards_df = _shards(spark, path).join(
        spark.read.parquet(f"{path}/shards/parts"), "part"
    )
    shards_df = shards_df.withColumn("start", F.col("part_start") + F.col("start"))
    overlapping_df = shards_df.where(
        (F.col("start") < stop)
        & (F.col("start") + F.col("n_tokens") > start)
        & F.lit(start < stop)
    )
    return overlapping_df.mapInArrow(
        partial(_decompress_shards, start, stop),
        "doc_id bigint, start bigint, ids binary",
    )


def _shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _compress_shards(
    tokenizer: BroadcastTokenizer,
    end_id: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    start = 0
    for batch in split_batches_by_size(batches, "body", shard_bytes):
        ids, offsets = tokenizer.encode(batch["body"], end_id)
        grammar = compress(ids)
        shard = {
            "part": TaskContext.get().partitionId(),
            "start": start,
            "n_tokens": len(ids),
            "doc_ids": batch["doc_id"].to_pylist(),
            "doc_lengths": np.diff(offsets),
            "symbol_bytes": grammar.symbols.itemsize,
            **{name: values.tobytes() for name, values in grammar._asdict().items()},
        }
        yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)
        start += len(ids)


def _decompress_shards(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        symbol_dtype = f"<u{shard['symbol_bytes']}"
        grammar = Grammar(
            alphabet=np.frombuffer(shard["alphabet"], "<u4"),
            rules=np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
            lengths=np.frombuffer(shard["lengths"], "<u4"),
            symbols=np.frombuffer(shard["symbols"], symbol_dtype),
        )
        bounds = np.clip(
            shard["start"] + lengths_to_offsets(shard["doc_lengths"]), start, stop
        )
        ids = grammar.expand(bounds[0] - shard["start"], bounds[-1] - shard["start"])
        docs = pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": bounds[:-1],
                "ids": to_binary_array(ids, bounds - bounds[0]),
            }
        )
        in_range = np.flatnonzero(np.diff(bounds))
        yield docs.slice(in_range[0], len(in_range))
