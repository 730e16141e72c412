"""Helpers for functions that accept either a Column or a column name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(col) if isinstance(col, str) else col


def with_optimizer_barrier(col: Column) -> Column:
    """Wrap ``col`` so that it is evaluated once per row, however often it is referenced downstream.

    Predicate pushdown inlines an expression into every pushed filter, which multiplies the cost
    of string parsing. Spark does not push filters below a generator, and exploding a single-element
    array is a no-op generator. Use this only as a top-level select expression.
    """
    return F.explode(F.array(col))
