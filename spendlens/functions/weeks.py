"""Column expressions for reporting weeks.

A week is a seven-day block counted from 1 January. Every year has 53 weeks, and the last is one or two
days long. A week is always identified by the composite key ``week_year`` and ``week``.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.columns import ColumnOrName, as_column

WEEK_COLUMNS = ("week_year", "week")
WEEKS_PER_YEAR = 53


def week_number(day: ColumnOrName) -> Column:
    """Return the reporting week number of a date, from 1 to 53."""
    return ((F.dayofyear(day) + 6) / 7).cast("int")


def week_of(day: ColumnOrName) -> dict[str, Column]:
    """Return the ``week_year`` and ``week`` columns of a date, for use with ``withColumns``."""
    return {"week_year": F.year(day), "week": week_number(day)}


def iso_week_of(day: ColumnOrName) -> dict[str, Column]:
    """Return the ISO 8601 ``week_year`` and ``week`` columns of a date. ISO weeks start on Monday."""
    return {"week_year": F.extract(F.lit("YEAROFWEEK"), day), "week": F.weekofyear(day)}


def week_index(
    week_year: ColumnOrName = "week_year", week: ColumnOrName = "week"
) -> Column:
    """Return a sequential week index that is contiguous across year boundaries."""
    return as_column(week_year) * WEEKS_PER_YEAR + as_column(week) - 1


def date_to_week_index(day: ColumnOrName) -> Column:
    """Convert a date to its week index."""
    return week_index(**week_of(day))


def week_index_to_columns(index: ColumnOrName) -> dict[str, Column]:
    """Convert a week index back to ``week_year`` and ``week`` columns."""
    index = as_column(index)
    return {
        "week_year": (index / WEEKS_PER_YEAR).cast("int"),
        "week": index % WEEKS_PER_YEAR + 1,
    }


def week_start(
    week_year: ColumnOrName = "week_year", week: ColumnOrName = "week"
) -> Column:
    """Return the first day of a week."""
    return F.date_add(
        F.make_date(week_year, F.lit(1), F.lit(1)), (as_column(week) - 1) * 7
    )


def week_end(
    week_year: ColumnOrName = "week_year", week: ColumnOrName = "week"
) -> Column:
    """Return the last day of a week, which is 31 December for week 53."""
    return F.least(
        F.date_add(week_start(week_year, week), 6),
        F.make_date(week_year, F.lit(12), F.lit(31)),
    )


def week_dates() -> dict[str, Column]:
    """Return the ``start_date`` and ``end_date`` of each row's week, for use with ``withColumns``."""
    return {"start_date": week_start(), "end_date": week_end()}


def iso_week_dates() -> dict[str, Column]:
    """Return the Monday and Sunday of each row's ISO week. Week 1 is the week containing 4 January."""
    first_monday = F.trunc(F.make_date("week_year", F.lit(1), F.lit(4)), "week")
    monday = F.date_add(first_monday, (F.col("week") - 1) * 7)
    return {"start_date": monday, "end_date": F.date_add(monday, 6)}


class WeekScheme(NamedTuple):
    """A week numbering scheme: ``of`` maps a date to its week, and ``dates`` gives a week's start and end dates."""

    of: Callable[[ColumnOrName], dict[str, Column]]
    dates: Callable[[], dict[str, Column]]


BLOCK_WEEKS = WeekScheme(week_of, week_dates)
ISO_WEEKS = WeekScheme(iso_week_of, iso_week_dates)
