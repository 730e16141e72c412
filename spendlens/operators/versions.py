"""Deduplicate versioned records, keeping one complete row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_precedence(
    df: DataFrame,
    key_cols: Sequence[str],
    precedence_cols: Sequence[str],
    **aggregations: Column
) -> DataFrame:
    """Keep the row with the greatest ``precedence_cols`` per key. Nulls sort lowest; other columns break ties.

    Columns named in ``aggregations`` are aggregated over all versions instead. Using an aggregate
    rather than a window lets partial aggregation reduce hot keys before the shuffle, and the result
    can be merged with further versions in the same way.
    """
    payload_cols = [
        name
        for name in df.columns
        if name not in (*key_cols, *precedence_cols, *aggregations)
    ]
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return (
        df.groupBy(*key_cols)
        .agg(
            F.max(F.struct(*precedence_cols, *payload_cols)).alias("version"),
            *agg_exprs
        )
        .select(*key_cols, "version.*", *aggregations)
        .select(*df.columns)
    )
