"""Reconcile the ad server and verification feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import ratio_or_zero, sum_columns, totals
from spendlens.functions.weeks import (
    WEEK_COLUMNS,
    week_index_to_columns,
    week_dates,
    date_to_week_index,
    week_of,
)
from spendlens.operators.delivery import (
    AD_SERVER,
    CODE_KEYS,
    MEASURES,
    VERIFICATION,
    feed_rows,
    count_feed_rows,
)
from spendlens.sources.tables import DELIVERY_FEEDS, read_tables_without_landed_at

_FEEDS = (AD_SERVER, VERIFICATION)
_RATE_NUMERATORS = {
    "click_rate": "clicks",
    "completion_rate": "video_completions",
    "billable_share": "billable_impressions",
}


def reconcile_feeds(delivery: DataFrame) -> DataFrame:
    """Aggregate both feeds by code and week. Null codes and weeks form their own groups, so no rows are dropped."""
    seen_in = (
        F.when(F.col("verification_rows") == 0, AD_SERVER)
        .when(F.col("ad_server_rows") == 0, VERIFICATION)
        .otherwise("both")
    )
    return (
        delivery.withColumns(week_of("report_date"))
        .groupBy(*CODE_KEYS, *WEEK_COLUMNS)
        .agg(
            *sum_columns(*MEASURES),
            *(count_feed_rows(feed).alias(f"{feed}_rows") for feed in _FEEDS),
        )
        .withColumn("seen_in", seen_in)
    )


def reconcile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll both feeds up to placement code and week, keeping delivery that appears in only one feed."""
    return reconcile_feeds(
        feed_rows(*read_tables_without_landed_at(spark, data_dir, *DELIVERY_FEEDS))
    )


def compute_rates_by_code(delivery: DataFrame) -> DataFrame:
    """Sum each code's measures over all dates and compute their rates per impression."""
    return (
        delivery.filter("code IS NOT NULL")
        .groupBy(*CODE_KEYS)
        .agg(*totals(*MEASURES))
        .withColumns(
            {
                rate: ratio_or_zero(measure, "impressions")
                for rate, measure in _RATE_NUMERATORS.items()
            }
        )
    )


def delivery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each placement's click rate, completion rate and billable share, or 0 if it has no impressions."""
    return compute_rates_by_code(
        feed_rows(*read_tables_without_landed_at(spark, data_dir, *DELIVERY_FEEDS))
    )


def build_week_calendar(delivery: DataFrame) -> DataFrame:
    """List every week from an advertiser's first delivery to its last, with the number of days each feed covers."""
    day_count_columns = [f"{feed}_days" for feed in _FEEDS]
    # Each date in a week has a unique weekday, so a bitmask counts the days without a distinct aggregate.
    weekday_bit = F.expr("shiftleft(1, weekday(report_date))")
    observed_weeks = (
        delivery.filter("report_date IS NOT NULL")
        .groupBy(
            "advertiser_id", date_to_week_index("report_date").alias("observed_index")
        )
        .agg(
            *(
                F.bit_count(
                    F.bit_or(F.when(F.col("feed") == feed, weekday_bit).otherwise(0))
                ).alias(name)
                for feed, name in zip(_FEEDS, day_count_columns)
            )
        )
    )
    next_observed_index = F.lead("observed_index").over(
        Window.partitionBy("advertiser_id").orderBy("observed_index")
    )
    return (
        observed_weeks.withColumn(
            "until", F.coalesce(next_observed_index - 1, "observed_index")
        )
        .withColumn("index", F.explode(F.sequence("observed_index", "until")))
        .withColumns(
            {
                "observed": F.col("index") == F.col("observed_index"),
                **week_index_to_columns("index"),
            }
        )
        .withColumns(
            {
                name: F.when(F.col("observed"), F.col(name)).otherwise(0)
                for name in day_count_columns
            }
        )
        .withColumns(week_dates())
        .select(
            "advertiser_id",
            *WEEK_COLUMNS,
            "start_date",
            "end_date",
            *day_count_columns,
            "observed",
        )
    )


def delivery_week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each advertiser's week calendar, showing weeks missing from a feed or omitted from the spend reports."""
    return build_week_calendar(
        feed_rows(*read_tables_without_landed_at(spark, data_dir, *DELIVERY_FEEDS))
    )
