"""Data quality checks that need only the media plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import parse_year_first
from spendlens.functions.names import CODE_LENGTH, is_blank
from spendlens.operators.media_plan import (
    parse_plan_lines,
    has_valid_flight,
    with_weekly_budget,
)
from spendlens.operators.pricing import RATE_METHODS, PriceList
from spendlens.sinks.tables import write_table
from spendlens.sources.tables import read_table
from spendlens.workspace import get_job_folder


def trace_budget_sources(plan: DataFrame) -> DataFrame:
    """Return each line's weekly budget and the source line on which the budget was entered."""
    budget_source = F.col("budget_source")
    return with_weekly_budget(plan).select(
        "line_id",
        "advertiser_id",
        "weekly_budget",
        budget_source["line_id"].alias("source_line_id"),
        (
            budget_source.isNotNull()
            & ~budget_source["supplier"].eqNullSafe(F.col("supplier"))
        ).alias("from_other_supplier"),
    )


def plan_weekly_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill monthly budgets within each sheet as weekly budgets, recording each value's source line."""
    return trace_budget_sources(read_table(spark, data_dir, "plan_lines"))


def compute_flight_lengths(plan: DataFrame) -> DataFrame:
    """Return each line's flight dates, three measures of its length, and whether it falls within its campaign."""
    campaign_start, campaign_end = (
        parse_year_first(F.col(name).cast("string"))
        for name in ("campaign_start", "campaign_end")
    )
    all_dates_parsed = (
        F.size(
            F.array_compact(
                F.array("start_date", "end_date", campaign_start, campaign_end)
            )
        )
        == 4
    )
    is_within_campaign = F.col("start_date").between(
        campaign_start, campaign_end
    ) & F.col("end_date").between(campaign_start, campaign_end)
    return parse_plan_lines(plan).select(
        "line_id",
        "advertiser_id",
        "code",
        "start_date",
        "end_date",
        F.abs(F.datediff("end_date", "start_date")).alias("flight_days"),
        "flight_weeks",
        "weeks_touched",
        F.when(all_dates_parsed, is_within_campaign).alias("inside_campaign"),
    )


def plan_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each flight's length in days, as the flat-fee divisor, and as the number of weeks it spans."""
    return compute_flight_lengths(read_table(spark, data_dir, "plan_lines"))


def validate_plan(plan: DataFrame) -> DataFrame:
    """Return one row per line and ``problem``, with the source file, sheet and row to correct."""
    has_code = F.length("code").eqNullSafe(CODE_LENGTH)
    failure_conditions = {
        "no_code": ~has_code,
        "number_mismatch": has_code
        & ~F.col("placement_number").eqNullSafe(F.col("code")),
        "no_supplier": is_blank("supplier"),
        "unknown_method": ~PriceList.standard().has_rule(),
        "bad_rate": F.col("cost_method").isin(*RATE_METHODS)
        & F.expr("rate IS NULL OR rate <= 0"),
        "bad_planned_cost": F.expr("planned_cost IS NULL OR planned_cost < 0"),
        "unreadable_flight": has_valid_flight().isNull(),
        "reversed_flight": ~has_valid_flight(),
    }
    problem = F.explode(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    return (
        parse_plan_lines(plan)
        .select(
            "line_id",
            problem.alias("problem"),
            "advertiser_id",
            "source_file",
            "sheet",
            "row_ord",
        )
        .filter("problem IS NOT NULL")
    )


def validate_plan_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the validation errors that make a line's spend null, wrong or unattributable. Writes ``findings``."""
    findings = validate_plan(read_table(spark, data_dir, "plan_lines"))
    return write_table(
        findings, get_job_folder(spark, output_dir, "validate_plan_lines"), "findings"
    )
