"""Parse the date formats used in feeds and plans. Malformed strings and invalid dates return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.columns import ColumnOrName, as_column

# Supported formats: 10/1/17 or 10-01-2017; 2017/10/1 or 2017-10-01; 20171001.
_MONTH_FIRST_PATTERN = r"^ *\d{1,2}[/-]\d{1,2}[/-](?:\d{2}|(?!0000)\d{4}) *\z"
_YEAR_FIRST_PATTERN = r"^ *(?!0000)\d{4}[/-]\d{1,2}[/-]\d{1,2} *\z"
_COMPACT_DATE_PATTERN = r"^ *(?!0000)(\d{4})(\d{2})(\d{2}) *\z"

# Month-first date with a 12-hour time: 10/9/17 1:05 PM.
_DATETIME_12H_PATTERN = (
    r"^ *(\d{1,2}/\d{1,2}/\d{2}) (0?[1-9]|1[0-2]):([0-5]\d) ([AP]M) *\z"
)


def _normalize_date_separators(text: Column) -> Column:
    return F.replace(F.trim(text), F.lit("/"), F.lit("-"))


def parse_month_first(text: ColumnOrName) -> Column:
    """Parse a month-day-year date separated by ``/`` or ``-``. Two-digit years are interpreted as 20xx."""
    text = as_column(text)
    normalized = _normalize_date_separators(text)
    year = F.lpad(F.substring_index(normalized, "-", -1), 4, "20")
    year_first = F.concat_ws("-", year, F.substring_index(normalized, "-", 2))
    return F.when(text.rlike(_MONTH_FIRST_PATTERN), year_first).try_cast("date")


def parse_year_first(text: ColumnOrName) -> Column:
    """Parse a year-month-day date with a four-digit year, separated by ``/`` or ``-`` or formatted as ``yyyyMMdd``."""
    text = as_column(text)
    return (
        F.when(text.rlike(_YEAR_FIRST_PATTERN), _normalize_date_separators(text))
        .when(
            text.rlike(_COMPACT_DATE_PATTERN),
            F.regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
        )
        .try_cast("date")
    )


def parse_either_order(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a month-first or year-first date. With ``strict``, an unparseable non-null value fails the job."""
    text = as_column(text)
    candidates = [parse_month_first(text), parse_year_first(text)]
    if strict:
        candidates.append(
            F.when(
                text.isNotNull(),
                F.raise_error(F.concat(F.lit("Unreadable date: "), text)),
            )
        )
    return F.coalesce(*candidates)


def parse_clock_time(text: ColumnOrName) -> Column:
    """Parse a string such as ``10/9/17 1:05 PM`` into a ``timestamp_ntz``."""
    date_str, hour, minute, am_pm = (
        F.regexp_extract(text, _DATETIME_12H_PATTERN, group) for group in (1, 2, 3, 4)
    )
    hour_of_day = hour.try_cast("int") % 12 + F.when(am_pm == "PM", 12).otherwise(0)
    time_of_day = F.make_dt_interval(F.lit(0), hour_of_day, minute.try_cast("int"))
    return parse_month_first(date_str).cast("timestamp_ntz") + time_of_day


def month_start(col: ColumnOrName) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(as_column(col).cast("date"), "month")


def to_year_month(col: ColumnOrName) -> Column:
    """Convert a date or ``timestamp_ntz`` to a ``yyyyMM`` integer, such as 201710."""
    return F.year(col) * 100 + F.month(col)


def to_epoch_hours(col: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to whole hours since the Unix epoch."""
    return F.unix_date(as_column(col).cast("date")) * 24 + F.hour(col)


def count_days_inclusive(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return F.datediff(end, start) + 1


def count_overlap_days(
    start: ColumnOrName,
    end: ColumnOrName,
    other_start: ColumnOrName,
    other_end: ColumnOrName,
) -> Column:
    """Count the overlapping days of two date ranges with non-null bounds, or 0 if they are disjoint."""
    return F.greatest(
        count_days_inclusive(F.greatest(start, other_start), F.least(end, other_end)),
        F.lit(0),
    )
