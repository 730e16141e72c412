"""Combine the feeds of the two paid-search engines and report performance by tactic or account."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.measures import money_sum, strict_sum
from spendlens.functions.weeks import WEEK_COLUMNS, week_dates, week_of
from spendlens.operators.frames import rename_columns_strict, stack
from spendlens.operators.joins import join_matching_nulls

CAMPAIGN_KEY = ("advertiser_id", "campaign")
ACCOUNT_KEY = ("advertiser_id", "account")

# Maps engine B's measure names to engine A's.
ENGINE_B_COLUMN_MAPPING = {"impr": "impressions", "spend": "cost"}


def union_search_feeds(engine_a: DataFrame, engine_b: DataFrame) -> DataFrame:
    """Union both feeds using engine A's column names, with ``engine`` identifying each row's source."""
    engines = {
        "a": engine_a,
        "b": rename_columns_strict(engine_b, ENGINE_B_COLUMN_MAPPING),
    }
    return stack(
        (df.withColumn("engine", F.lit(name)) for name, df in engines.items()), pad=True
    )


def cpc() -> Column:
    """Return a row's cost per click, or null if it has no clicks."""
    return F.try_divide("cost", "clicks")


def with_infinite_cpc(report: DataFrame) -> DataFrame:
    """Where clicks are 0, set ``cpc`` to infinity with the sign of the cost, or to NaN if the cost is also 0."""
    return report.withColumn(
        "cpc",
        F.when(F.col("clicks") == 0, F.col("cost") * math.inf).otherwise(F.col("cpc")),
    )


def aggregate_performance(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum impressions, clicks and cost by ``keys`` and compute ``cpc``. Any null input makes its sum null."""
    return (
        df.groupBy(*keys)
        .agg(
            strict_sum("impressions").alias("impressions"),
            strict_sum("clicks").alias("clicks"),
            strict_sum("cost", money_sum).alias("cost"),
        )
        .withColumn("cpc", cpc())
    )


def aggregate_weekly_performance(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply :func:`aggregate_performance` to daily rows by ``keys`` and week. Undated rows form a null week."""
    return aggregate_performance(
        df.withColumns(week_of("report_date")), [*keys, *WEEK_COLUMNS]
    )


def join_campaign_tactics(
    df: DataFrame, campaign_map: DataFrame, campaign_key: Sequence[str] = CAMPAIGN_KEY
) -> DataFrame:
    """Join each row to every ``tactic`` of its campaign. ``times`` counts the matching map rows, or is 1 if unmapped."""
    mapping_counts = campaign_map.groupBy(*campaign_key, "tactic").agg(
        F.count("*").alias("times")
    )
    return join_matching_nulls(df, mapping_counts, campaign_key, "left").fillna(
        {"times": 1}
    )


def build_tactic_report(
    df: DataFrame, campaign_map: DataFrame, scope: Sequence[str] = ("advertiser_id",)
) -> DataFrame:
    """Build the weekly performance report, grouped by the ``scope`` columns and tactic.

    A campaign is counted once per matching map row. Both sides are aggregated before the join, and
    duplicate map rows become a multiplier, so duplicates never cause join fan-out.
    """
    campaign_key = [*scope, "campaign"]
    weighted = join_campaign_tactics(
        aggregate_weekly_performance(df, campaign_key), campaign_map, campaign_key
    ).withColumns(
        {
            name: F.col(name) * F.col("times")
            for name in ("impressions", "clicks", "cost")
        }
    )
    return aggregate_performance(
        weighted, [*scope, *WEEK_COLUMNS, "tactic"]
    ).withColumns(week_dates())


def get_local_accounts(advertisers: DataFrame) -> DataFrame:
    """Return each advertiser's local ``account``, which is reported separately."""
    return advertisers.select("advertiser_id", F.col("local_account").alias("account"))


def build_account_report(engine_a: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Build the weekly performance report for each advertiser's local account.

    Accounts are filtered after aggregation, so daily rows are never shuffled by advertiser. Spark
    pushes the semi join below the aggregation when the advertiser table is small enough to broadcast.
    """
    return (
        aggregate_weekly_performance(engine_a, ACCOUNT_KEY)
        .join(get_local_accounts(advertisers), list(ACCOUNT_KEY), "left_semi")
        .select(
            "advertiser_id",
            *WEEK_COLUMNS,
            "account",
            "impressions",
            "clicks",
            "cost",
            "cpc"
        )
    )


def deduplicate_campaign_map(campaign_map: DataFrame) -> DataFrame:
    """Keep only the minimum ``tactic`` for each non-null campaign, to avoid double counting."""
    return (
        campaign_map.filter("campaign IS NOT NULL")
        .groupBy(*CAMPAIGN_KEY)
        .agg(F.min("tactic").alias("tactic"))
    )


def with_single_tactic(df: DataFrame, campaign_map: DataFrame) -> DataFrame:
    """Add the ``tactic`` chosen by :func:`deduplicate_campaign_map` to campaign-level aggregates."""
    return join_matching_nulls(
        df, deduplicate_campaign_map(campaign_map), CAMPAIGN_KEY, "left"
    )
