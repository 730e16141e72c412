"""Date parsing and week assignment steps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import parse_either_order, parse_month_first
from spendlens.functions.weeks import WEEK_COLUMNS, iso_week_of, week_dates, week_of
from spendlens.operators.delivery import feed_rows
from spendlens.operators.media_plan import parse_plan_lines
from spendlens.plans.audit.plan_checks import plan_flights
from spendlens.sources.tables import (
    DELIVERY_FEEDS,
    read_tables_without_landed_at,
    read_table,
)


def _parse_distinct_dates(verification: DataFrame, parsed_date: Column) -> DataFrame:
    return (
        verification.groupBy("date_text")
        .agg(F.count("*").alias("row_count"))
        .withColumn("report_date", parsed_date)
    )


def _days(ad_server: DataFrame) -> DataFrame:
    return ad_server.groupBy("report_date").agg(F.count("*").alias("row_count"))


def parse_mdy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string in the verification feed as month-first and count its rows."""
    return _parse_distinct_dates(
        read_table(spark, data_dir, "verification_daily"),
        parse_month_first("date_text"),
    )


def parse_any_date(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each distinct date string in the verification feed in either field order. ``strict`` fails on invalid dates."""
    return _parse_distinct_dates(
        read_table(spark, data_dir, "verification_daily"),
        parse_either_order("date_text", strict),
    )


def parse_ymd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's flight dates, both as raw strings and parsed as year-first."""
    lines = parse_plan_lines(read_table(spark, data_dir, "plan_lines"))
    return lines.select(
        "line_id", "flight_start", "flight_end", "start_date", "end_date"
    )


def ordinal_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date in the ad-server feed with its ordinal week, counted in seven-day blocks from 1 January."""
    return _days(read_table(spark, data_dir, "ad_server_daily")).withColumns(
        week_of("report_date")
    )


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date in the ad-server feed with its ISO week, as used by the package report."""
    return _days(read_table(spark, data_dir, "ad_server_daily")).withColumns(
        iso_week_of("report_date")
    )


def distinct_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's distinct weeks across both feeds. Undated rows produce a null week."""
    daily_delivery = feed_rows(
        *read_tables_without_landed_at(spark, data_dir, *DELIVERY_FEEDS)
    ).withColumns(week_of("report_date"))
    return daily_delivery.select("advertiser_id", *WEEK_COLUMNS).distinct()


def week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's observed weeks with their start and end dates."""
    return distinct_weeks(spark, data_dir).withColumns(week_dates())


def flight_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference between each flight's start and end week numbers, used to prorate flat fees."""
    return plan_flights(spark, data_dir).select(
        "line_id", "start_date", "end_date", "flight_weeks"
    )


def flight_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute number of days between each flight's start and end dates."""
    return plan_flights(spark, data_dir).select(
        "line_id", "start_date", "end_date", "flight_days"
    )
