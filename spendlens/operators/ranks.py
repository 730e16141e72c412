"""Exact ranks and medians for groups of any size. Spark's built-in median holds a whole group in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.frames import shared
from spendlens.operators.joins import salted_join
from spendlens.operators.running import (
    log_scale_block,
    running_sum,
    with_running_aggregates,
)


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-negative values, with ``rows_at``, ``rows_below`` and ``group_rows`` counts."""
    histogram = shared(df.groupBy(*keys, value_col).agg(F.count("*").alias("rows_at")))
    group_sizes = histogram.groupBy(*keys).agg(F.sum("rows_at").alias("group_rows"))
    cumulative = with_running_aggregates(
        histogram,
        keys,
        value_col,
        log_scale_block(value_col),
        rows_so_far=running_sum("rows_at"),
    )
    return salted_join(cumulative, group_sizes, keys, spread_by=[value_col]).select(
        *histogram.columns, F.expr("rows_so_far - rows_at AS rows_below"), "group_rows"
    )


def compute_medians(
    ranked_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``median`` from :func:`rank_distinct_values`, averaging the middle two for even counts."""
    is_middle_value = (
        "2 * rows_below <= group_rows AND 2 * (rows_below + rows_at) >= group_rows"
    )
    return (
        ranked_df.filter(is_middle_value)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )
