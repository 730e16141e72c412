"""Schema-agnostic DataFrame utilities."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 10_000


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "The input"
) -> None:
    """Raise :class:`MissingColumnError`, naming ``source`` and every missing column, if ``df`` lacks any ``columns``."""
    present = df.columns
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnError(
            f"{source} lacks {', '.join(missing)}; it has {', '.join(present)}."
        )


def rename_columns_strict(
    df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Rename columns to their canonical names, raising on a missing column instead of ignoring it."""
    require_columns(df, column_mapping)
    return df.withColumnsRenamed(dict(column_mapping))


def drop_leading(df: DataFrame, num_columns: int) -> DataFrame:
    """Drop the first ``num_columns`` columns, regardless of their names."""
    return df.drop(*df.columns[:num_columns])


def stack(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``pad``, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def repeated(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its value in ``count_col``. Large counts are exploded in chunks across many tasks."""
    last_in_chunk = F.least(F.col("first_copy") + _COPIES_PER_CHUNK - 1, count_col)
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(1), count_col, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "first_copy", *df.columns
        )
        .withColumn("copy", F.explode(F.sequence("first_copy", last_in_chunk)))
        .drop(count_col, "first_copy", "copy")
    )


def rows_digest(df: DataFrame) -> Column:
    """Return an aggregate that computes an order-independent hex digest of a group's rows."""
    # xxhash64 skips nulls, so hash the null flags too to detect a value that moved to an adjacent column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return F.hex(F.xxhash64(F.count("*"), F.sum(row_hash.cast("decimal(28)"))))


def checksum(df: DataFrame) -> str:
    """Compute the :func:`rows_digest` of an entire DataFrame."""
    return df.agg(rows_digest(df)).first()[0]


def shared(df: DataFrame) -> DataFrame:
    """Let several branches of one query reuse a shuffle, so that its input is scanned only once.

    Spark reuses an exchange only between branches with identical subplans, and per-branch column
    pruning or predicate pushdown makes them differ. Neither optimisation crosses a generator, so
    a no-op generator is added as a barrier. Select and filter before calling this.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
