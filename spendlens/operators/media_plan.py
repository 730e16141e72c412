"""Derive the codes, flight dates and budgets of media plan lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import parse_year_first
from spendlens.functions.names import code_of
from spendlens.functions.weeks import date_to_week_index, week_number
from spendlens.operators.delivery import CODE_KEYS
from spendlens.operators.joins import Salts, salted_join
from spendlens.operators.running import running_max, with_running_aggregates

SHEET_KEY = ("advertiser_id", "source_file", "sheet")
WEEKS_PER_BUDGET = 4
_ROWS_PER_BLOCK = 4096


def parse_plan_lines(plan: DataFrame) -> DataFrame:
    """Add each line's ``code`` and parse its flight, given as strings or dates, into ``start_date`` and ``end_date``.

    ``weeks_touched`` counts the weeks that overlap the flight. ``flight_weeks`` is just the absolute
    difference between the two week numbers, ignoring the year. ``fee_divisor``, which flat fees are
    divided by, is ``flight_weeks``, or 1 if that is 0.
    """
    flight_weeks = F.abs(week_number("end_date") - week_number("start_date"))
    fee_divisor = F.when(flight_weeks == 0, 1).otherwise(flight_weeks)
    weeks_touched = (
        F.abs(date_to_week_index("end_date") - date_to_week_index("start_date")) + 1
    )
    return plan.withColumns(
        {
            "code": code_of("line_name"),
            "start_date": parse_year_first(F.col("flight_start").cast("string")),
            "end_date": parse_year_first(F.col("flight_end").cast("string")),
        }
    ).withColumns(
        {
            "flight_weeks": flight_weeks,
            "fee_divisor": fee_divisor,
            "weeks_touched": weeks_touched,
        }
    )


def has_valid_flight() -> Column:
    """Return a predicate for parsed lines whose flight dates are non-null and do not end before they start."""
    return F.col("start_date") <= F.col("end_date")


def get_valid_flight_lines(plan: DataFrame) -> DataFrame:
    """Parse the plan lines and keep those with a valid flight."""
    return parse_plan_lines(plan).filter(has_valid_flight())


def join_by_code(
    lines: DataFrame,
    per_code_df: DataFrame,
    how: str = "inner",
    salts: Salts | None = None,
) -> DataFrame:
    """Join parsed plan lines to their code's weekly or daily data, salted in case many lines share a code."""
    return salted_join(
        lines, per_code_df, CODE_KEYS, ["line_id"], how, match_nulls=True, salts=salts
    )


def with_weekly_budget(
    plan: DataFrame, weeks_per_budget: int = WEEKS_PER_BUDGET
) -> DataFrame:
    """Add ``weekly_budget`` and ``budget_source``, the line that the budget comes from.

    Buyers enter a monthly cost once and leave the cells below it blank, so the cost is forward-filled:
    a blank line inherits the full amount of the nearest cost above it on its sheet, even another
    supplier's. Only filter the plan after this step.
    """
    own_budget = F.when(
        F.col("month_cost").isNotNull(),
        F.struct("row_ord", "line_id", "supplier", "month_cost"),
    )
    block = F.floor(F.col("row_ord") / _ROWS_PER_BLOCK)
    return (
        with_running_aggregates(
            plan, SHEET_KEY, "row_ord", block, budget_source=running_max(own_budget)
        )
        .withColumn("budget_source", F.coalesce(own_budget, "budget_source"))
        .withColumn(
            "weekly_budget", F.col("budget_source.month_cost") / weeks_per_budget
        )
    )
