"""Weekly spend trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import money_sum, money_sum_or_zero
from spendlens.functions.weeks import WEEK_COLUMNS, week_index, week_of
from spendlens.operators.frames import shared, stack
from spendlens.operators.joins import join_matching_nulls
from spendlens.operators.search import union_search_feeds
from spendlens.operators.spend import SUPPLIER_KEY, build_spend_report
from spendlens.sources.tables import (
    SEARCH_FEEDS,
    SPEND_INPUTS,
    read_tables_without_landed_at,
)

_ADVERTISER_WEEK_KEY = ("advertiser_id", *WEEK_COLUMNS)


def with_trend_metrics(report: DataFrame) -> DataFrame:
    """Add each supplier's rolling metrics and share of weekly spend. Windows span calendar weeks, not rows."""
    report = shared(report.select(*SUPPLIER_KEY, *WEEK_COLUMNS, "spend"))
    week_totals = report.groupBy(*_ADVERTISER_WEEK_KEY).agg(
        money_sum("spend").alias("week_spend")
    )
    supplier_window = Window.partitionBy(*SUPPLIER_KEY).orderBy("index")
    previous_spend = F.max("spend").over(supplier_window.rangeBetween(-1, -1))
    return (
        join_matching_nulls(report, week_totals, _ADVERTISER_WEEK_KEY, "inner")
        .withColumn("index", week_index())
        .select(
            *report.columns,
            previous_spend.alias("previous_spend"),
            F.try_divide("spend", previous_spend).alias("growth_factor"),
            F.avg("spend")
            .over(supplier_window.rangeBetween(-3, 0))
            .alias("four_week_mean"),
            F.try_divide("spend", "week_spend").alias("week_share"),
        )
    )


def spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's week-over-week growth, four-week moving average and share of weekly spend."""
    return with_trend_metrics(
        build_spend_report(
            *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
        )
    )


def aggregate_cross_channel_spend(report: DataFrame, search: DataFrame) -> DataFrame:
    """Aggregate a spend report and daily search costs by advertiser and week."""
    cost_dfs = [
        report.select(
            *_ADVERTISER_WEEK_KEY,
            F.lit("media_spend").alias("channel"),
            F.col("spend").alias("cost"),
        ),
        search.filter("report_date IS NOT NULL")
        .withColumns(week_of("report_date"))
        .select(
            *_ADVERTISER_WEEK_KEY,
            F.expr("'search_' || engine || '_cost' AS channel"),
            "cost",
        ),
    ]
    channels = ("media_spend", "search_a_cost", "search_b_cost")
    ytd_window = Window.partitionBy("advertiser_id", "week_year").orderBy("week")
    return (
        stack(cost_dfs)
        .groupBy(*_ADVERTISER_WEEK_KEY)
        .agg(
            *(
                money_sum_or_zero(
                    F.when(F.col("channel") == name, F.col("cost"))
                ).alias(name)
                for name in channels
            ),
            money_sum_or_zero("cost").alias("total_cost"),
        )
        .withColumn(
            "search_share",
            F.try_divide(F.col("search_a_cost") + F.col("search_b_cost"), "total_cost"),
        )
        .withColumn("year_to_date", F.sum("total_cost").over(ytd_window))
    )


def cross_channel_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each advertiser's weekly cost across planned media and both search engines."""
    report = build_spend_report(
        *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
    )
    return aggregate_cross_channel_spend(
        report,
        union_search_feeds(
            *read_tables_without_landed_at(spark, data_dir, *SEARCH_FEEDS)
        ),
    )
