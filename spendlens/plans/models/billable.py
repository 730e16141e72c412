"""Estimate billable impressions from served impressions.

The billable share is a stable property of a placement and, to a lesser extent, of its site. The model
uses hierarchical shrinkage: a code's share is the weighted mean of its verified days, shrunk towards
its site's share when data is sparse, and a site's share is in turn shrunk towards the overall share.
A code with no verification data falls back to its site's share.
"""

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import clamp, zero_if_null, sum_columns
from spendlens.operators.delivery import (
    AD_SERVER,
    CODE_KEYS,
    filter_attributable,
    feed_rows,
    total_if_reported,
)
from spendlens.operators.joins import compute_salt_counts, salted_join
from spendlens.plans.models.evaluation import evaluate_and_save
from spendlens.sinks.tables import write_table
from spendlens.sources.tables import DELIVERY_FEEDS, read_tables
from spendlens.workspace import get_job_folder

TRAINING_CUTOFF = datetime.date(2017, 11, 30)

# Prior strength at each level: the weight of the parent level's estimate, in full-weight days.
_PRIOR_DAYS = {"site": 5.0, "code": 0.5}


def code_days(delivery: DataFrame) -> DataFrame:
    """Aggregate both feeds per code and day, with a ``site_key`` for one of the sites that served the code."""
    site_key = F.min(
        F.when(
            (F.col("feed") == AD_SERVER) & F.col("site").isNotNull(), F.xxhash64("site")
        )
    )
    return (
        filter_attributable(delivery)
        .groupBy(*CODE_KEYS, "report_date")
        .agg(
            total_if_reported("impressions"),
            total_if_reported("billable_impressions"),
            site_key.alias("site_key"),
        )
    )


def _filter_training_days(daily_totals: DataFrame, cutoff: datetime.date) -> DataFrame:
    return daily_totals.filter(F.col("report_date") <= F.lit(cutoff)).dropna(
        subset=["impressions", "billable_impressions"]
    )


def _robust_weight_and_share(training_days: DataFrame) -> tuple[Column, Column]:
    """Return daily weight and share columns that are robust to low-volume days and spikes.

    The weight is 0.5 at the lower quartile of impressions. The share is clipped to Tukey's fences,
    and capped at the greater of 1 and its upper quartile. Quartiles are computed on rounded
    logarithms, which keeps cardinality low regardless of the number of days.
    """
    impressions = F.col("impressions")
    share = F.expr("greatest(billable_impressions / impressions, 0)")
    quartiles = (
        F.percentile(F.round(F.log1p(value), 3), [0.25, 0.75])
        for value in (impressions, share)
    )
    (impressions_q1, _), (share_q1, share_q3) = (
        map(math.expm1, log_quartiles or (0, 0))
        for log_quartiles in training_days.agg(*quartiles).first()
    )
    fence_margin = 1.5 * (share_q3 - share_q1)
    upper_bound = min(share_q3 + fence_margin, max(1.0, share_q3))
    return impressions / (impressions + impressions_q1), clamp(
        share, max(0.0, share_q1 - fence_margin), upper_bound
    )


def with_estimated_billable(
    daily_totals: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Return the served :func:`code_days` rows after ``cutoff``, with ``estimated_billable`` fitted on rows up to it."""
    training_days = _filter_training_days(daily_totals, cutoff).filter(
        "impressions > 0"
    )
    weight, share = _robust_weight_and_share(training_days)
    weighted_days = training_days.withColumns(
        {"weight": weight, "shares": weight * share}
    )
    overall_share = weighted_days.agg(
        F.coalesce(F.try_divide(F.sum("shares"), F.sum("weight")), F.lit(1.0))
    ).scalar()

    scoring_days = daily_totals.filter(
        (F.col("report_date") > F.lit(cutoff)) & (F.col("impressions") > 0)
    )
    estimates = scoring_days.withColumn("share", overall_share)
    for level, keys in (("site", ["site_key"]), ("code", CODE_KEYS)):
        prior_weight = _PRIOR_DAYS[level]
        level_totals = weighted_days.groupBy(*keys).agg(
            *sum_columns("shares", "weight")
        )
        salt_counts = compute_salt_counts(scoring_days, keys)
        estimates = (
            salted_join(
                estimates,
                level_totals,
                keys,
                [*CODE_KEYS, "report_date"],
                "left",
                match_nulls=True,
                salts=salt_counts,
            )
            .withColumn(
                "share",
                (zero_if_null("shares") + prior_weight * F.col("share"))
                / (zero_if_null("weight") + prior_weight),
            )
            .drop("shares", "weight")
        )
    return estimates.withColumn(
        "estimated_billable", F.col("impressions") * F.round("share", 6)
    ).drop("site_key", "share")


def estimate_billable_impressions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = TRAINING_CUTOFF,
) -> DataFrame:
    """Estimate billable impressions after ``cutoff``, so spend can be accrued while verification is late.

    Writes ``predictions``, and ``evaluation`` with the absolute error of the model and of an overall-share baseline.
    """
    folder = get_job_folder(spark, output_dir, "estimate_billable_impressions")
    daily_totals = write_table(
        code_days(feed_rows(*read_tables(spark, data_dir, *DELIVERY_FEEDS))),
        folder,
        "code_days",
    )
    pooled_share = F.try_divide(F.sum("billable_impressions"), F.sum("impressions"))
    (baseline_share,) = (
        _filter_training_days(daily_totals, cutoff).agg(pooled_share).first()
    )
    billable = F.col("billable_impressions")
    return evaluate_and_save(
        with_estimated_billable(daily_totals, cutoff),
        folder,
        model_error=F.sum(F.abs(billable - F.col("estimated_billable"))),
        baseline_error=F.sum(
            F.abs(
                billable - F.col("impressions") * F.lit(baseline_share).cast("double")
            )
        ),
    )
