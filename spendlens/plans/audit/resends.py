"""Measure overbilling from resent or restated feed rows, which the spend reports do not deduplicate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import sum_columns
from spendlens.operators.delivery import (
    CODE_KEYS,
    MEASURES,
    filter_attributable,
    feed_rows,
)
from spendlens.operators.spend import compute_spend_scenarios
from spendlens.sources.tables import SPEND_INPUTS, read_tables

_SPEND_TOLERANCE = 0.005


def compare_deduplicated_spend(
    plan: DataFrame, ad_server: DataFrame, verification: DataFrame
) -> DataFrame:
    """Compute weekly supplier spend from all feed rows and from the latest row per feed, placement, site and day."""
    daily_delivery = (
        filter_attributable(feed_rows(ad_server, verification))
        .groupBy("feed", *CODE_KEYS, "placement", "site", "report_date")
        .agg(
            *sum_columns(*MEASURES),
            F.max(F.struct("landed_at", *MEASURES)).alias("newest")
        )
    )
    return compute_spend_scenarios(
        plan,
        daily_delivery,
        reported_spend=F.col,
        corrected_spend=F.col("newest").getField,
    )


def resend_overbilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the supplier weeks whose spend changes when feed rows are deduplicated to their latest version."""
    return (
        compare_deduplicated_spend(*read_tables(spark, data_dir, *SPEND_INPUTS))
        .withColumn(
            "overbilled", F.round(F.col("reported_spend") - F.col("corrected_spend"), 9)
        )
        .filter(F.abs("overbilled") >= _SPEND_TOLERANCE)
    )
