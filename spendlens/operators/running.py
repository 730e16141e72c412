"""Running aggregates over groups of any size.

A window sorts each whole group in a single task. Here each group is split into consecutive blocks
that are scanned independently, and only one summary row per block is combined across the group.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import ColumnOrName, as_column
from spendlens.functions.measures import zero_if_null
from spendlens.operators.joins import join_matching_nulls
from spendlens.workspace import checkpointed

_BLOCKS_PER_DOUBLING = 256


class RunningAggregate(NamedTuple):
    """An aggregate function that can be reapplied to its partial results, a function to merge two, and the input."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    value: ColumnOrName


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a running sum of ``value``, treating nulls as 0."""
    return RunningAggregate(
        F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right), value
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum of ``value``, ignoring nulls."""
    return RunningAggregate(F.max, F.greatest, value)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a running minimum of ``value``, ignoring nulls."""
    return RunningAggregate(F.min, F.least, value)


def log_scale_block(value: ColumnOrName) -> Column:
    """Return a block ID for a non-negative number of unknown range, using narrow log-scale buckets."""
    return F.coalesce(
        F.floor(F.log2(as_column(value)) * _BLOCKS_PER_DOUBLING), F.lit(-(2**62))
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    block: Column,
    inclusive: bool = True,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add ``columns`` as running aggregates, partitioned by ``keys`` and ordered by ``order``.

    Rows that tie on ``order`` are aggregated together. If ``inclusive`` is False, the current row is
    excluded and ``order`` must be unique. ``block`` must be non-decreasing in ``order``, and neither
    it nor the keys may be null.
    """
    rows = rows.withColumn("block", block)
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(order)
    if not inclusive:
        block_window = block_window.rowsBetween(Window.unboundedPreceding, -1)

    block_prefixes = (
        rows.groupBy(*keys, "block")
        .agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )
        .withColumns(
            {
                name: spec.aggregate(name).over(preceding_blocks_window)
                for name, spec in columns.items()
            }
        )
    )
    running_columns = {
        name: spec.combine(F.col(name), spec.aggregate(spec.value).over(block_window))
        for name, spec in columns.items()
    }
    return (
        rows.join(block_prefixes, [*keys, "block"], "left")
        .withColumns(running_columns)
        .drop("block")
    )


def with_group_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` as the 1-based row number within each ``keys`` group, sorted by ``order`` with nulls last.

    Range partitioning replaces caller-supplied blocks, so any ordering works. Spark would sample
    different range boundaries on recomputation, so the rows are checkpointed. Null keys form their
    own group. Ties are broken deterministically by a row hash. If ``num_partitions`` is omitted,
    Spark chooses the partition count from the compressed data size.
    """
    sort_cols = list(map(F.asc_nulls_last, [*keys, *order, name]))
    hashed = rows.withColumn(name, F.xxhash64(F.struct("*")))
    partitioned = (
        hashed.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else hashed.repartitionByRange(*sort_cols)
    )
    indexed = checkpointed(
        partitioned.sortWithinPartitions(*sort_cols).select(
            *keys,
            F.spark_partition_id().alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.struct("*").alias("row"),
        )
    )
    block_stats = indexed.groupBy(*keys, "block").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy(*keys).orderBy("block"))
    offsets = block_stats.select(
        *keys, "block", (cumulative_size - F.col("last_serial")).alias("shift")
    )
    joined = join_matching_nulls(indexed, offsets, [*keys, "block"], "inner")
    return joined.select(
        F.col("row").withField(name, F.expr("serial + shift")).alias("row")
    ).select("row.*")
