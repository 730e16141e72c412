"""Steps that aggregate delivery and join it to plan lines."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.measures import ratio_or_zero
from spendlens.functions.weeks import WEEK_COLUMNS
from spendlens.operators.delivery import (
    CODE_KEYS,
    MEASURES,
    feed_rows,
    served_rows,
    prepare_verification_rows,
    aggregate_weekly_delivery,
)
from spendlens.operators.media_plan import parse_plan_lines, join_by_code
from spendlens.operators.spend import spend_ledger
from spendlens.sources.tables import (
    DELIVERY_FEEDS,
    SPEND_INPUTS,
    read_tables_without_landed_at,
    read_table,
)


def placement_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's name and the code used as its join key."""
    return parse_plan_lines(read_table(spark, data_dir, "plan_lines")).select(
        "line_id", "line_name", "code"
    )


def ad_server_weekly(
    spark: SparkSession, data_dir: str, strict: bool = True
) -> DataFrame:
    """Sum ad-server metrics by code and week. If ``strict``, any null daily value makes the weekly sum null."""
    daily_delivery = served_rows(read_table(spark, data_dir, "ad_server_daily"))
    return aggregate_weekly_delivery(
        daily_delivery, ["impressions", "clicks", "video_completions"], strict=strict
    )


def verification_weekly(
    spark: SparkSession, data_dir: str, strict: bool = True
) -> DataFrame:
    """Sum billable impressions by code and week. If ``strict``, any null daily value makes the weekly sum null."""
    daily_delivery = prepare_verification_rows(
        read_table(spark, data_dir, "verification_daily")
    )
    return aggregate_weekly_delivery(
        daily_delivery, ["billable_impressions"], strict=strict
    )


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both feeds by code and week, filling missing measures with 0."""
    daily_delivery = feed_rows(
        *read_tables_without_landed_at(spark, data_dir, *DELIVERY_FEEDS)
    )
    return aggregate_weekly_delivery(daily_delivery, list(MEASURES)).fillna(
        0, list(MEASURES)
    )


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable share of impressions by code and week, or 0 where no impressions were served."""
    billable_share = ratio_or_zero("billable_impressions", "impressions")
    return fill_zero(spark, data_dir).select(
        *CODE_KEYS, *WEEK_COLUMNS, billable_share.alias("billable_share")
    )


def attach_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join plan lines to weekly delivery by code, keeping undelivered lines and dropping unplanned delivery."""
    plan, ad_server, verification = read_tables_without_landed_at(
        spark, data_dir, *SPEND_INPUTS
    )
    delivery = aggregate_weekly_delivery(
        feed_rows(ad_server, verification), list(MEASURES)
    )
    return join_by_code(
        parse_plan_lines(plan).select("line_id", *CODE_KEYS), delivery, "left"
    )


def expand_plan_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each line to one row per observed week of its advertiser, with a ``delivered`` flag."""
    return spend_ledger(
        *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
    ).select("line_id", *CODE_KEYS, *WEEK_COLUMNS, "delivered")
