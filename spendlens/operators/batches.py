"""Split a feed into batches by the month in which its rows landed."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import to_year_month
from spendlens.operators.frames import rows_digest

LANDED_MONTH = "landed_month"


class Batch(NamedTuple):
    """A landing month and a content digest of its rows."""

    month: int
    digest: str

    @property
    def name(self) -> str:
        """The batch identifier. It includes the digest, so a month with added or corrected rows is a new batch."""
        return f"{self.month}-{self.digest}"


def with_landed_month(df: DataFrame) -> DataFrame:
    """Add the month of ``landed_at`` as a yyyyMM integer, such as 201710."""
    return df.withColumn(LANDED_MONTH, to_year_month("landed_at"))


def list_monthly_batches(df: DataFrame) -> list[Batch]:
    """List the batches in ``df``, oldest first. Only one row per month and task is shuffled."""
    return sorted(
        Batch(*row) for row in df.groupBy(LANDED_MONTH).agg(rows_digest(df)).collect()
    )


def is_in_batches(batches: Sequence[Batch]) -> Column:
    """Return a predicate for rows that belong to one of ``batches``."""
    return F.col(LANDED_MONTH).isin([batch.month for batch in batches])
