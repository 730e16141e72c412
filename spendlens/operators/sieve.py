"""Separate rows with a unique key from possible duplicates, using a Bloom-style bitmap filter.

Few feed rows are ever duplicated or restated, yet grouping by key shuffles all of them, long names
included. Here only the key hashes are counted. Each duplicate hash sets one bit in a fixed-size bitmap,
which is broadcast. A row whose bit is unset is guaranteed to have a unique key. Hash or bit collisions
only send a unique row down the slow path (a false positive), so results never depend on the hash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.measures import zero_if_null
from spendlens.operators.joins import sources_fit_broadcast_threshold

# At most 2^20 64-bit words. Each million duplicate keys adds about 1.5% to the false positive rate.
_WORD_NUMBER_BITS = 20


def split_by_key_uniqueness(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` is certainly unique and possible duplicates. Null keys compare equal.

    Neither output is shuffled. ``rows`` is read three times, so it should be materialised. Small
    tables do not justify that cost, so all their rows are returned as possible duplicates.
    """
    if sources_fit_broadcast_threshold(rows):
        return rows.limit(0), rows
    key_hash = F.xxhash64(*key)
    key_hash_col = F.col("key_hash")
    duplicate_hashes = (
        rows.groupBy(key_hash.alias("key_hash")).count().filter("count > 1")
    )
    # Few hashes within a task share a word, so partial aggregation before the shuffle would only use more memory.
    bits_by_word = duplicate_hashes.select(
        _bitmap_word_index(key_hash_col).alias("sieve_word"),
        _bitmap_bit_mask(key_hash_col).alias("bit"),
    ).repartition("sieve_word")
    bitmap = bits_by_word.groupBy("sieve_word").agg(F.bit_or("bit").alias("sieve_bits"))
    joined = rows.join(
        F.broadcast(bitmap), _bitmap_word_index(key_hash) == F.col("sieve_word"), "left"
    )
    is_unique = zero_if_null("sieve_bits").bitwiseAND(_bitmap_bit_mask(key_hash)) == 0
    return joined.filter(is_unique).drop(*bitmap.columns), joined.filter(
        ~is_unique
    ).drop(*bitmap.columns)


def _bitmap_word_index(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 64 - _WORD_NUMBER_BITS)


def _bitmap_bit_mask(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
