"""Fit cost-to-click response curves for search campaigns.

The fits use Spark's regression aggregates, so a single aggregation can fit millions of curves
without holding any group in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import money_sum_or_zero, totals
from spendlens.operators.search import union_search_feeds
from spendlens.sources.tables import SEARCH_FEEDS, read_tables


def fit_response_curves(search_df: DataFrame, min_days: int) -> DataFrame:
    """Fit a log-log regression of daily clicks on daily cost for each campaign and engine."""
    group_keys = ["advertiser_id", "engine", "campaign"]
    y, x = F.log("clicks"), F.log("cost")
    return (
        search_df.dropna(subset=["report_date", "campaign"])
        .groupBy(*group_keys, "report_date")
        .agg(*totals("clicks"), F.round(money_sum_or_zero("cost"), 2).alias("cost"))
        .filter("clicks > 0 AND cost > 0")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("day_count"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_slope(y, x).alias("elasticity"),
            F.try_divide(
                F.pow(F.covar_pop(y, x), 2), F.var_pop(y) * F.var_pop(x)
            ).alias("r_squared"),
            F.expr("min(cost) < max(cost) AND min(clicks) < max(clicks)").alias(
                "both_vary"
            ),
        )
        .filter(F.col("both_vary") & (F.col("day_count") >= min_days))
        .withColumn("r_squared", F.least("r_squared", F.lit(1.0)))
        .drop("both_vary")
    )


def search_response_curves(
    spark: SparkSession, data_dir: str, min_days: int = 14
) -> DataFrame:
    """Estimate each campaign's click response to daily cost. Elasticity below 1 means diminishing returns."""
    return fit_response_curves(
        union_search_feeds(*read_tables(spark, data_dir, *SEARCH_FEEDS)), min_days
    )
