"""Filter a run by advertiser or date range, using predicates that are pushed down to the file scans."""

import datetime
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_IN_LIST_SIZE = 100


@dataclass(frozen=True)
class Selection:
    """The advertisers and inclusive date range that a run covers. A field left as None applies no filter."""

    advertisers: Sequence[int] | None = None
    first_day: datetime.date | None = None
    last_day: datetime.date | None = None

    def __post_init__(self) -> None:
        if self.first_day and self.last_day and self.last_day < self.first_day:
            raise ValueError(
                f"The period ends on {self.last_day}, before it starts on {self.first_day}."
            )

    def of_advertisers(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected advertisers."""
        return (
            df
            if self.advertisers is None
            else df.filter(F.col("advertiser_id").isin(list(self.advertisers)))
        )

    def of_feed(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` by advertiser and ``report_date``. Setting either date bound excludes null dates."""
        if self.first_day:
            df = df.filter(F.col("report_date") >= F.lit(self.first_day))
        if self.last_day:
            df = df.filter(F.col("report_date") <= F.lit(self.last_day))
        return self.of_advertisers(df)

    @property
    def subfolder(self) -> str:
        """A relative path unique to this selection."""
        advertiser_suffix = (
            "all"
            if self.advertisers is None
            else "_".join(map(str, sorted(set(self.advertisers))))
        )
        if len(advertiser_suffix) > _MAX_IN_LIST_SIZE:
            advertiser_suffix = hashlib.sha256(advertiser_suffix.encode()).hexdigest()
        return f"{self.first_day or 'start'}_to_{self.last_day or 'end'}/advertisers_{advertiser_suffix}"


SELECT_ALL = Selection()
