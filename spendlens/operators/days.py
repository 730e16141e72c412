"""Pack daily metrics so that a block of days is shuffled as a single row.

Most placements have one feed row per day, so grouping by day would shuffle the whole feed, with the
keys repeated on every row. Blocks are exploded only after the shuffle, where daily rows are needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from spendlens.operators.delivery import CODE_KEYS, filter_attributable

BLOCK_DAYS = 7
_DAYS_PER_MASK = 64


def group_by_day_block(
    df: DataFrame, keys: Sequence[str], block_days: int
) -> GroupedData:
    """Group dated rows by ``keys`` and the block's ``first_day``. ``offset`` is a row's day index within its block."""
    with_offset = df.withColumn(
        "offset", F.pmod(F.unix_date("report_date"), F.lit(block_days))
    )
    return with_offset.groupBy(
        *keys, F.date_sub("report_date", "offset").alias("first_day")
    )


def pack_daily_sums(
    df: DataFrame, keys: Sequence[str], measure: str, block_days: int = BLOCK_DAYS
) -> DataFrame:
    """Return one row per ``keys`` and block, with daily sums in ``by_day``. Only days without rows are null."""
    sum_exprs = ", ".join(
        f"sum(IF(offset = {day}, coalesce({measure}, 0), NULL))"
        for day in range(block_days)
    )
    return group_by_day_block(df, keys, block_days).agg(
        F.expr(f"array({sum_exprs}) AS by_day")
    )


def explode_daily_sums(blocks: DataFrame, measure: str) -> DataFrame:
    """Explode :func:`pack_daily_sums` output by day with data, adding ``offset``, ``report_date`` and ``measure``."""
    return (
        blocks.select("*", F.posexplode("by_day").alias("offset", measure))
        .filter(F.col(measure).isNotNull())
        .withColumn("report_date", F.date_add("first_day", "offset"))
    )


def collect_days_by_code(df: DataFrame) -> DataFrame:
    """Collect the sorted, distinct ``days`` per advertiser and code. The date range bounds the array size."""
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(_DAYS_PER_MASK - 1)),
        lambda offset: F.getbit("seen", offset) == 1,
    )
    days = F.transform(offsets, lambda offset: F.date_add("first_day", offset))
    return (
        group_by_day_block(filter_attributable(df), CODE_KEYS, _DAYS_PER_MASK)
        .agg(F.expr("bit_or(shiftleft(1L, offset)) AS seen"))
        .groupBy(*CODE_KEYS)
        .agg(F.sort_array(F.flatten(F.collect_list(days))).alias("days"))
    )
