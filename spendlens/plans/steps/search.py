"""Jobs that aggregate search data and map campaigns to tactics."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.frames import repeated
from spendlens.operators.search import (
    CAMPAIGN_KEY,
    union_search_feeds,
    aggregate_weekly_performance,
    join_campaign_tactics,
)
from spendlens.sources.tables import (
    SEARCH_FEEDS,
    read_tables_without_landed_at,
    read_table,
)


def campaign_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly metrics per campaign and search engine."""
    return aggregate_weekly_performance(
        union_search_feeds(
            *read_tables_without_landed_at(spark, data_dir, *SEARCH_FEEDS)
        ),
        [*CAMPAIGN_KEY, "engine"],
    )


def lookup_tactic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign-week once per matching tactic mapping row, or once with a null tactic if unmatched."""
    campaign_tactics_df = read_table(spark, data_dir, "campaign_tactics")
    return repeated(
        join_campaign_tactics(campaign_weekly(spark, data_dir), campaign_tactics_df),
        "times",
    )


def cost_per_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cost per click for each account on engine A, as a ratio of sums."""
    return aggregate_weekly_performance(
        read_table(spark, data_dir, "search_a_daily"), ["advertiser_id", "account"]
    )
