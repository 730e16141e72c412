"""Input preparation steps: selecting, filtering, renaming and unioning the source data."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.weeks import week_of
from spendlens.operators.delivery import prepare_verification_rows
from spendlens.operators.frames import rename_columns_strict, drop_leading, stack
from spendlens.operators.joins import salted_join
from spendlens.operators.search import (
    ACCOUNT_KEY,
    ENGINE_B_COLUMN_MAPPING,
    get_local_accounts,
    union_search_feeds,
)
from spendlens.sources.inbox import Inbox
from spendlens.sources.landed import filter_usable_rows
from spendlens.sources.tables import SEARCH_FEEDS, read_table, read_tables
from spendlens.sources.workbooks import PLAN_COLUMNS, cast_cell, decode_workbooks


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each plan line's billing terms: supplier, cost method, rate and planned cost."""
    plan = read_table(spark, data_dir, "plan_lines")
    return plan.select(
        "line_id", "placement_number", "supplier", "cost_method", "rate", "planned_cost"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the verification feed columns that are not used to compute spend."""
    return read_table(spark, data_dir, "verification_daily").drop(
        "campaign", "media_property", "landed_at"
    )


def drop_leading_columns(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Drop the first ``count`` columns of the ad-server feed, leaving the name and metric columns."""
    return drop_leading(read_table(spark, data_dir, "ad_server_daily"), count)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename engine B's columns to match engine A's schema."""
    return rename_columns_strict(
        read_table(spark, data_dir, "search_b_daily"), ENGINE_B_COLUMN_MAPPING
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the derived date, code and week columns used by the reports to the verification feed."""
    verification = prepare_verification_rows(
        read_table(spark, data_dir, "verification_daily")
    )
    return verification.withColumns(week_of("report_date")).drop("feed")


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows used by the account report. Null accounts never match."""
    engine_a, advertisers = read_tables(
        spark, data_dir, "search_a_daily", "advertisers"
    )
    return salted_join(
        engine_a,
        get_local_accounts(advertisers),
        ACCOUNT_KEY,
        ["campaign", "report_date"],
        "left_semi",
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan row's monthly cost cell as raw text and cast to a double. ``NA`` becomes null."""
    inbox = Inbox(spark, data_dir)
    cost_header, name_header = (
        PLAN_COLUMNS[column].header for column in ("month_cost", "line_name")
    )
    cells = decode_workbooks(
        inbox.files("plan_workbooks"),
        [cost_header],
        name_header,
        inbox.aliases["plan_workbooks"],
    )
    return filter_usable_rows(cells).select(
        "file_id",
        "sheet",
        "row_ord",
        cast_cell(0, "string").alias("cell_text"),
        cast_cell(0, "double").alias("month_cost"),
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both engines' feeds on their common columns, keeping duplicates."""
    engine_a, engine_b = read_tables(spark, data_dir, *SEARCH_FEEDS)
    return stack(
        [
            engine_a.drop("account"),
            rename_columns_strict(engine_b, ENGINE_B_COLUMN_MAPPING),
        ]
    )


def union_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both engines' feeds with all columns, leaving ``account`` null for engine B."""
    return union_search_feeds(*read_tables(spark, data_dir, *SEARCH_FEEDS))
