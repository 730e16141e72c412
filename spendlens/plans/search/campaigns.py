"""Campaign-level search performance and an audit of the manually maintained campaign map."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import money_sum, money_sum_or_zero, totals
from spendlens.functions.weeks import WEEK_COLUMNS, week_of
from spendlens.operators.frames import stack
from spendlens.operators.search import CAMPAIGN_KEY, union_search_feeds
from spendlens.sources.tables import SEARCH_FEEDS, read_tables_without_landed_at


def _engine_aggregates(engine: str) -> list[Column]:
    """Build one engine's sum and CPC aggregates. A sum is null if the engine has no rows or any input is null."""
    is_engine = F.col("engine") == engine
    metrics = {}
    for name, sum_func in (
        ("impressions", F.sum),
        ("clicks", F.sum),
        ("cost", money_sum),
    ):
        value = F.when(is_engine, F.col(name))
        metrics[name] = F.when(F.count(value) == F.count_if(is_engine), sum_func(value))
    metrics["cpc"] = F.try_divide(metrics["cost"], metrics["clicks"])
    return [metric.alias(f"{engine}_{name}") for name, metric in metrics.items()]


def pivot_by_engine(search_df: DataFrame) -> DataFrame:
    """Pivot to one row per advertiser, campaign and week, with a set of metric columns for each engine."""
    has_engine_a, has_engine_b = (
        F.bool_or(F.col("engine") == engine) for engine in "ab"
    )
    engines = (
        F.when(has_engine_a & has_engine_b, "both")
        .when(has_engine_a, "a")
        .otherwise("b")
    )
    return (
        search_df.withColumns(week_of("report_date"))
        .groupBy(*CAMPAIGN_KEY, *WEEK_COLUMNS)
        .agg(
            engines.alias("engines"), *_engine_aggregates("a"), *_engine_aggregates("b")
        )
    )


def search_campaign_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly metrics for every search campaign, with the two engines side by side."""
    return pivot_by_engine(
        union_search_feeds(
            *read_tables_without_landed_at(spark, data_dir, *SEARCH_FEEDS)
        )
    )


def audit_campaign_map(search_df: DataFrame, campaign_map_df: DataFrame) -> DataFrame:
    """Return each campaign in the feeds or the map with its mapping ``status`` and the cost shown in reports."""
    is_map_row = F.col("engine").isNull()
    status = (
        F.when(F.col("map_rows") == 0, "unmapped")
        .when(F.col("feed_rows") == 0, "unused")
        .when(F.col("tactics") > 1, "conflict")
        .when(F.col("map_rows") > 1, "repeated")
        .when(F.col("tactics") == 0, "no_tactic")
        .otherwise("ok")
    )
    reported_cost = F.col("cost") * F.greatest("map_rows", F.lit(1))
    return (
        stack([search_df, campaign_map_df], pad=True)
        .withColumns(
            {"map_rows": is_map_row.cast("int"), "feed_rows": (~is_map_row).cast("int")}
        )
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            *totals("map_rows", "feed_rows"),
            F.count_distinct("tactic").alias("tactics"),
            money_sum_or_zero("cost").alias("cost"),
        )
        .select(
            *CAMPAIGN_KEY,
            status.alias("status"),
            "map_rows",
            "tactics",
            "cost",
            reported_cost.alias("reported_cost"),
        )
    )


def campaign_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate, conflicting and unused map entries, and the cost they misattribute."""
    engine_a_df, engine_b_df, campaign_map_df = read_tables_without_landed_at(
        spark, data_dir, *SEARCH_FEEDS, "campaign_tactics"
    )
    return audit_campaign_map(
        union_search_feeds(engine_a_df, engine_b_df), campaign_map_df
    )
