"""Search cost-per-click (CPC) benchmarks across all advertisers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import month_start
from spendlens.operators.joins import salted_join
from spendlens.operators.search import (
    CAMPAIGN_KEY,
    cpc,
    union_search_feeds,
    deduplicate_campaign_map,
)
from spendlens.sources.tables import SEARCH_FEEDS, read_tables

PERCENTILES = (10, 50, 90, 99)

# The relative rank error of an estimate is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


def estimate_cpc_quantiles(search: DataFrame, campaign_map: DataFrame) -> DataFrame:
    """Estimate daily CPC percentiles per engine, tactic and month using mergeable sketches."""
    valid_rows = search.filter("report_date IS NOT NULL AND clicks > 0 AND cost > 0")
    quantiles = F.percentile_approx(
        cpc(), [percentile / 100 for percentile in PERCENTILES], _SKETCH_ACCURACY
    )
    return (
        salted_join(
            valid_rows,
            deduplicate_campaign_map(campaign_map),
            CAMPAIGN_KEY,
            ["report_date", "cost"],
            "left",
            match_nulls=True,
        )
        .groupBy("engine", "tactic", month_start("report_date").alias("month_start"))
        .agg(
            F.count("*").alias("value_count"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def approx_cpc_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the distribution of daily cost per click by engine, tactic and month."""
    engine_a, engine_b, campaign_map = read_tables(
        spark, data_dir, *SEARCH_FEEDS, "campaign_tactics"
    )
    return estimate_cpc_quantiles(union_search_feeds(engine_a, engine_b), campaign_map)
