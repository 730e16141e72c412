"""Score placements on each site for signs of invalid traffic.

Bot traffic shows up as a high click rate, a high video completion rate or failed verification. Each
rate gets a robust z-score against the other placements in its channel, with the statistics of small
channels shrunk towards those of all channels. Sampling variance is added to the peer variance to
avoid false positives on low-volume placements.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import sum_columns
from spendlens.functions.names import get_name_field, split_placement_name
from spendlens.functions.weeks import date_to_week_index
from spendlens.operators.delivery import (
    CODE_KEYS,
    MEASURES,
    filter_attributable,
    feed_rows,
)
from spendlens.operators.frames import shared
from spendlens.operators.joins import with_group_aggregates
from spendlens.sources.tables import DELIVERY_FEEDS, read_tables
from spendlens.workspace import checkpointed

# Weight of the all-channel quartiles as a prior, in equivalent placements from the row's own channel.
_PRIOR_PEERS = 8
# A peer gets half weight at this expected event count and approaches full weight as the count grows.
_HALF_WEIGHT_EVENTS = 5
_FULL_WEIGHT = 1000
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_MIN_SPREAD = 0.05


class Signal(NamedTuple):
    """A rate of ``events`` per ``base``, and the ``direction`` (1 for high, -1 for low) that is suspicious."""

    name: str
    events: str
    base: str
    direction: int

    def log_rate(self) -> Column:
        """Return the log rate, adding 0.5 to the event count to avoid log(0)."""
        events = F.col(self.events)
        return F.log(
            F.try_divide(F.when(events < 0, 0).otherwise(events) + 0.5, self.base)
        )

    def peers(self, pooled_rate: float) -> Column:
        """Aggregate the log rate into its weighted ``quartiles`` and the effective peer count, ``weight``.

        Rounding limits the percentile input to a few thousand distinct values, regardless of row count.
        """
        expected_events = F.when(
            self.log_rate().isNotNull(), F.col(self.base) * pooled_rate
        ).otherwise(0)
        weight = F.ceil(
            _FULL_WEIGHT * expected_events / (expected_events + _HALF_WEIGHT_EVENTS)
        )
        quartiles = F.percentile(F.round(self.log_rate(), 2), [0.25, 0.5, 0.75], weight)
        return F.struct(
            quartiles.alias("quartiles"), (F.sum(weight) / _FULL_WEIGHT).alias("weight")
        )

    def z_score(self, global_quartiles: list[float]) -> Column:
        """Return the robust z-score against the peer median, signed so that positive is suspicious."""
        channel_stats = F.col(self.name)
        q1, median, q3 = (
            (
                channel_stats.weight * channel_stats.quartiles[i]
                + _PRIOR_PEERS * quartile
            )
            / (channel_stats.weight + _PRIOR_PEERS)
            for i, quartile in enumerate(global_quartiles)
        )
        robust_stddev = F.greatest((q3 - q1) / _IQR_PER_STDDEV, F.lit(_MIN_SPREAD))
        sampling_variance = F.try_divide(F.lit(1.0), F.exp(median) * F.col(self.base))
        return self.direction * F.try_divide(
            self.log_rate() - median,
            F.sqrt(robust_stddev * robust_stddev + sampling_variance),
        )


SIGNALS = (
    Signal("high_click_rate", "clicks", "impressions", 1),
    Signal("high_completion_rate", "video_completions", "video_impressions", 1),
    Signal("low_billable_share", "billable_impressions", "checked_impressions", -1),
)


def aggregate_site_placements(delivery_df: DataFrame) -> DataFrame:
    """Aggregate delivery by code and site. Completion and billable rates cover only weeks that report them."""
    impressions = F.col("impressions")
    is_verified = impressions.isNotNull() & F.col("billable_impressions").isNotNull()
    return (
        filter_attributable(delivery_df)
        .groupBy(
            *CODE_KEYS,
            "site",
            "placement",
            date_to_week_index("report_date"),
            is_verified,
        )
        .agg(*sum_columns(*MEASURES))
        .groupBy(*CODE_KEYS, "site")
        .agg(
            F.coalesce(
                get_name_field(split_placement_name(F.min("placement")), "channel"),
                F.lit("unknown"),
            ).alias("channel"),
            *sum_columns("impressions", "clicks", "video_completions"),
            F.sum(F.when(is_verified, F.col("billable_impressions"))).alias(
                "billable_impressions"
            ),
            F.sum(F.when(F.col("video_completions") > 0, impressions)).alias(
                "video_impressions"
            ),
            F.sum(F.when(is_verified, impressions)).alias("checked_impressions"),
        )
        .filter("impressions > 0")
    )


def with_anomaly_scores(placements_df: DataFrame) -> DataFrame:
    """Add a z-score per signal, their maximum (floored at 0) as ``score``, and the top signal as ``reason``.

    Rows that cannot be scored get a null ``score`` and a ``reason`` of ``no_rates`` or ``no_peers``.
    """
    placements_df = checkpointed(placements_df)
    pooled_rates_df = placements_df.agg(
        *(
            F.struct(F.count(s.log_rate()), F.exp(F.round(F.avg(s.log_rate()), 3)))
            for s in SIGNALS
        )
    )
    peer_aggs = {
        signal.name: signal.peers(rate)
        for signal, (row_count, rate) in zip(SIGNALS, pooled_rates_df.first())
        if row_count > 1
    }
    global_quartiles = placements_df.agg(
        F.count("*"),
        *(stats.quartiles.alias(name) for name, stats in peer_aggs.items()),
    ).first()
    z_scores = {
        signal.name: (
            signal.z_score(global_quartiles[signal.name])
            if signal.name in peer_aggs
            else F.lit(None).cast("double")
        )
        for signal in SIGNALS
    }
    max_z_score = F.greatest(*z_scores)
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("z"), F.lit(name).alias("name"))
            for name in z_scores
        )
    )
    unscored_reason = F.when(F.col("has_rate"), "no_peers").otherwise("no_rates")
    return (
        with_group_aggregates(
            placements_df, ["channel"], [*CODE_KEYS, "site"], **peer_aggs
        )
        .withColumns(
            {
                **z_scores,
                "has_rate": F.coalesce(
                    *(signal.log_rate() for signal in SIGNALS)
                ).isNotNull(),
            }
        )
        .withColumn("score", F.when(max_z_score < 0, 0.0).otherwise(max_z_score))
        .withColumn(
            "reason",
            F.when(max_z_score > 0, top_signal["name"]).when(
                max_z_score.isNull(), unscored_reason
            ),
        )
        .select(*CODE_KEYS, "site", "channel", *MEASURES, *z_scores, "score", "reason")
    )


def with_site_scores(scored_df: DataFrame) -> DataFrame:
    """Add per-site ``site_score`` and ``site_withheld_share``, weighted by scored impressions across advertisers."""
    scored_impressions = F.when(F.col("score").isNotNull(), F.col("impressions"))
    return with_group_aggregates(
        shared(scored_df),
        ["site"],
        spread_by=CODE_KEYS,
        site_score=F.sum(F.col("score") * scored_impressions)
        / F.sum(scored_impressions),
        site_withheld_share=F.sum(F.col("withhold").cast("int") * scored_impressions)
        / F.sum(scored_impressions),
    )


def suspect_traffic_scores(
    spark: SparkSession, data_dir: str, withhold_threshold: float = 4.0
) -> DataFrame:
    """Score each placement on each site, and each site as a whole, for likely invalid traffic."""
    placements_df = aggregate_site_placements(
        feed_rows(*read_tables(spark, data_dir, *DELIVERY_FEEDS))
    )
    return with_site_scores(
        with_anomaly_scores(placements_df).withColumn(
            "withhold", F.col("score") >= withhold_threshold
        )
    )
