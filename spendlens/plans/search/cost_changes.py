"""Price-volume-mix analysis of week-over-week changes in search cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import money_sum_or_zero, zero_if_null, totals
from spendlens.functions.weeks import (
    WEEK_COLUMNS,
    week_index_to_columns,
    date_to_week_index,
)
from spendlens.operators.frames import shared
from spendlens.operators.joins import with_group_aggregates
from spendlens.operators.search import (
    CAMPAIGN_KEY,
    union_search_feeds,
    with_single_tactic,
)
from spendlens.sources.tables import SEARCH_FEEDS, read_tables_without_landed_at

_METRIC_COLUMNS = ("previous_clicks", "clicks", "previous_cost", "cost")


def _with_previous_week(search_df: DataFrame) -> DataFrame:
    """Return each campaign's weekly clicks and cost with the previous week's values, null for weeks with no rows."""
    group_keys = [*CAMPAIGN_KEY, "engine"]
    is_current_week = F.col("index") == F.col("own_index")
    return (
        search_df.filter("report_date IS NOT NULL")
        .groupBy(*group_keys, date_to_week_index("report_date").alias("own_index"))
        .agg(*totals("clicks"), money_sum_or_zero("cost").alias("cost"))
        .withColumn("index", F.explode(F.array("own_index", F.col("own_index") + 1)))
        .groupBy(*group_keys, "index")
        .agg(
            *(
                F.max(F.when(is_current_week, F.col(name))).alias(name)
                for name in ("clicks", "cost")
            ),
            *(
                F.max(F.when(~is_current_week, F.col(name))).alias(f"previous_{name}")
                for name in ("clicks", "cost")
            ),
        )
    )


def decompose_cost_changes(
    search_df: DataFrame, campaign_map_df: DataFrame
) -> DataFrame:
    """Decompose each tactic's week-over-week cost change into price, volume and mix effects.

    Missing weeks between the advertiser's first and last week of data are treated as 0.
    """
    previous_cpc = F.when(
        F.col("previous_clicks") > 0, F.try_divide("previous_cost", "previous_clicks")
    )
    price_effect = F.when(
        F.col("clicks") > 0, F.col("cost") - F.col("clicks") * previous_cpc
    )
    tactic_weekly_df = shared(
        with_single_tactic(_with_previous_week(search_df), campaign_map_df)
        .withColumn("price_effect", price_effect)
        .groupBy("advertiser_id", "tactic", "index")
        .agg(
            *totals("previous_clicks", "clicks"),
            *(
                money_sum_or_zero(name).alias(name)
                for name in ("previous_cost", "cost", "price_effect")
            ),
        )
    )
    return (
        with_group_aggregates(
            tactic_weekly_df,
            ["advertiser_id"],
            ["tactic"],
            first=F.min("index"),
            after_last=F.max("index"),
        )
        .filter("index > first AND index < after_last")
        .withColumns(week_index_to_columns("index"))
        .select(
            "advertiser_id", "tactic", *WEEK_COLUMNS, *_METRIC_COLUMNS, "price_effect"
        )
        .withColumn(
            "volume_effect",
            zero_if_null((F.col("clicks") - F.col("previous_clicks")) * previous_cpc),
        )
        .withColumn(
            "mix_effect", F.expr("cost - previous_cost - price_effect - volume_effect")
        )
    )


def search_cost_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tactic's week-over-week cost change into additive price, volume and mix effects.

    Price is the cost change from each continuing campaign's change in CPC since the previous week.
    Volume is the tactic's change in clicks valued at its previous CPC. Mix is the residual: clicks
    shifting between low- and high-CPC campaigns, and campaigns that started or stopped. Tactics that
    start or stop are included, so an advertiser's rows sum to its total cost change.
    """
    engine_a_df, engine_b_df, campaign_map_df = read_tables_without_landed_at(
        spark, data_dir, *SEARCH_FEEDS, "campaign_tactics"
    )
    return decompose_cost_changes(
        union_search_feeds(engine_a_df, engine_b_df), campaign_map_df
    )
