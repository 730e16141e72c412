"""Estimate the lift in an advertiser's brand search clicks attributable to media spend.

Spend is transformed with geometric adstock (weekly carry-over) and a saturation curve. Demand
confounds spend, so the regression controls for a trend, annual seasonality, generic clicks in the
same market and the brand clicks of all other advertisers. The decay and half-saturation parameters
are selected by a cross-validated grid search.

Each market's time series is bounded by the calendar and is reduced to sufficient statistics on its
executor. Spark then sums these per advertiser, which scales to any number of markets.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import money_sum_or_zero, zero_if_null, sum_columns
from spendlens.functions.names import fold_case
from spendlens.functions.weeks import week_index, date_to_week_index
from spendlens.operators.frames import stack
from spendlens.operators.joins import join_matching_nulls, with_group_aggregates
from spendlens.operators.search import CAMPAIGN_KEY, union_search_feeds
from spendlens.operators.spend import build_spend_report
from spendlens.operators.versions import deduplicate_by_precedence
from spendlens.sources.tables import (
    SEARCH_FEEDS,
    SPEND_INPUTS,
    read_tables_without_landed_at,
    read_tables,
)
from spendlens.workspace import checkpointed

MARKET_KEY = ("advertiser_id", "market")

# Hyperparameter grids: the fraction of adstock carried over to the next week, and the adstock at
# which half the maximum lift is reached, as a multiple of the market's mean adstock.
ADSTOCK_DECAY_GRID = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)
HALF_SATURATION_GRID = (0.25, 0.5, 1.0, 2.0, 4.0)

_NUM_FOLDS = 4
# Adjacent weeks are autocorrelated, so they are held out in blocks.
_WEEKS_PER_BLOCK = 3
_WEEKS_PER_YEAR = 365.25 / 7
_MOMENT_COLUMNS = [
    f"{moment}_{fold}" for moment in ("xx", "xy", "yy") for fold in range(_NUM_FOLDS)
]
_STAT_COLUMNS = (
    "week_count",
    "freedom",
    "brand_clicks",
    "half_saturation_spend",
    "level",
    "exposed_level",
    "exposed_clicks",
)


def build_lift_input_from_feeds(
    spend_report_df: DataFrame, search_df: DataFrame, campaign_map_df: DataFrame
) -> DataFrame:
    """Build the :func:`fit_lift_models` input from a spend report and search feeds, with one market per advertiser."""
    is_brand = F.bool_or(fold_case("tactic") == "brand").alias("is_brand")
    campaigns_df = (
        campaign_map_df.filter("campaign IS NOT NULL")
        .groupBy(*CAMPAIGN_KEY)
        .agg(is_brand)
    )
    weekday_bitmask = F.expr("bit_or(shiftleft(1, weekday(report_date))) AS weekdays")
    weekly_df = (
        search_df.dropna(subset=["report_date", "clicks"])
        .groupBy(*CAMPAIGN_KEY, date_to_week_index("report_date").alias("index"))
        .agg(*sum_columns("clicks"), weekday_bitmask)
    )
    clicks_by_type_df = (
        join_matching_nulls(weekly_df, campaigns_df, CAMPAIGN_KEY, "left")
        .groupBy("advertiser_id", "index", F.expr("is_brand IS TRUE AS is_brand"))
        .agg(*sum_columns("clicks"), F.bit_count(F.bit_or("weekdays")).alias("days"))
        .selectExpr(
            "advertiser_id",
            "index",
            "IF(is_brand, clicks, NULL) AS brand_clicks",
            "IF(is_brand, days, NULL) AS days",
            "IF(is_brand, NULL, clicks / days) AS generic_clicks",
        )
    )
    spend_df = spend_report_df.select(
        "advertiser_id", week_index().alias("index"), "spend"
    )
    return stack([spend_df, clicks_by_type_df], pad=True).withColumn(
        "market", F.lit("")
    )


def build_lift_input_from_markets(
    media_df: DataFrame, search_df: DataFrame
) -> DataFrame:
    """Build the :func:`fit_lift_models` input from market histories, deduplicating media rows and case-folding markets."""
    combined_df = stack(
        [media_df.distinct(), search_df.withColumn("days", F.lit(7))], pad=True
    )
    index = F.floor(F.unix_date("week_start") / 7)
    return combined_df.dropna(subset=["market", "week_start"]).withColumns(
        {"market": fold_case("market"), "index": index}
    )


def fit_lift_models(weekly_df: DataFrame) -> DataFrame:
    """Fit a lift model per advertiser and return one row each, with a ``status`` describing the outcome.

    ``weekly_df`` has a ``market``, a week ``index``, and any of ``spend``, ``generic_clicks`` and
    ``brand_clicks`` observed over ``days`` days. The statuses are:

    - ``too_few_weeks``: there are too few residual degrees of freedom.
    - ``no_variation``: spend or clicks do not vary.
    - ``no_evidence``: spend does not significantly improve held-out predictions; lift is 0.
    - ``negative``: spend is associated with fewer clicks; lift is 0.
    - ``implausible``: the estimated lift exceeds total brand clicks; lift is null.
    - ``fitted``: the lift was estimated successfully.
    """
    metric_columns = [*_STAT_COLUMNS, *_MOMENT_COLUMNS]
    schema = "advertiser_id bigint, " + ", ".join(
        f"{name} double" for name in ("carry_over", "multiple", *metric_columns)
    )
    xx, xy, yy = (
        [F.col(f"{moment}_{fold}") for fold in range(_NUM_FOLDS)]
        for moment in ("xx", "xy", "yy")
    )
    train_slopes = [
        zero_if_null(F.try_divide(sum(xy) - xy[fold], sum(xx) - xx[fold]))
        for fold in range(_NUM_FOLDS)
    ]
    sse_reduction = sum(
        2 * slope * xy[fold] - slope**2 * xx[fold]
        for fold, slope in enumerate(train_slopes)
    )
    candidates_df = (
        _collect_market_series(weekly_df)
        .mapInArrow(_compute_market_stats_batches, schema)
        .groupBy("advertiser_id", "carry_over", "multiple")
        .agg(*sum_columns(*metric_columns))
        .select(
            "advertiser_id",
            "carry_over",
            *_STAT_COLUMNS,
            F.try_divide(sum(xy), sum(xx)).alias("slope"),
            F.round(F.try_divide(sum(xy) ** 2, sum(xx) * sum(yy)), 9).alias(
                "r_squared"
            ),
            F.round(F.try_divide(sse_reduction, sum(yy)), 9).alias(
                "held_out_r_squared"
            ),
        )
    )
    # Picking the best of many candidates inflates the score, so require an effect of two standard errors.
    status = F.expr("""CASE
        WHEN freedom < 3 THEN 'too_few_weeks'
        WHEN r_squared IS NULL THEN 'no_variation'
        WHEN held_out_r_squared * freedom < 4 * (1 - held_out_r_squared) THEN 'no_evidence'
        WHEN slope < 0 THEN 'negative'
        WHEN slope * exposed_clicks > brand_clicks THEN 'implausible'
        ELSE 'fitted' END""")
    accepted_slope = F.expr(
        "CASE WHEN status = 'fitted' THEN slope WHEN status IN ('no_evidence', 'negative') THEN 0 END"
    )
    return (
        deduplicate_by_precedence(
            candidates_df, ["advertiser_id"], ["held_out_r_squared"]
        )
        .withColumn("status", status)
        .withColumn("slope", accepted_slope)
        .selectExpr(
            "advertiser_id",
            "status",
            "bigint(week_count) AS week_count",
            "bigint(round(brand_clicks)) AS brand_clicks",
            *(
                f"IF(status = 'fitted', {name}, NULL) AS {name}"
                for name in ("carry_over", "half_saturation_spend")
            ),
            "level - slope * exposed_level AS base_daily_clicks",
            "slope * level AS saturated_daily_lift",
            "slope * exposed_clicks AS lift_clicks",
            "try_divide(slope * exposed_clicks, brand_clicks) AS lift_share",
            "r_squared",
            "held_out_r_squared",
        )
    )


def media_search_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how media spend, with carry-over and saturation, lifts each advertiser's brand clicks.

    Uses the spend report and the search feeds. Returns one row per advertiser, with a ``status`` indicating
    whether lift could be estimated. A few months of single-market data is rarely enough; see ``market_search_lift``.
    """
    engine_a_df, engine_b_df, campaign_map_df = read_tables(
        spark, data_dir, *SEARCH_FEEDS, "campaign_tactics"
    )
    spend_report_df = build_spend_report(
        *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
    )
    return fit_lift_models(
        build_lift_input_from_feeds(
            spend_report_df,
            union_search_feeds(engine_a_df, engine_b_df),
            campaign_map_df,
        )
    )


def market_search_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each advertiser's lift in brand clicks from the long-term weekly history of all its sales markets."""
    return fit_lift_models(
        build_lift_input_from_markets(
            *read_tables(spark, data_dir, "market_media_weekly", "market_search_weekly")
        )
    )


def _collect_market_series(weekly_df: DataFrame) -> DataFrame:
    """Collect a sorted ``weeks`` array per market. ``others`` is the other advertisers' mean normalized brand clicks."""
    weekly_df = weekly_df.groupBy(*MARKET_KEY, "index").agg(
        F.greatest(money_sum_or_zero("spend"), F.lit(0.0)).alias("spend"),
        F.avg(
            F.when(F.col("brand_clicks") >= 0, F.col("brand_clicks") / F.col("days"))
        ).alias("daily"),
        F.max("days").alias("days"),
        F.avg("generic_clicks").alias("generic"),
    )
    weekly_df = checkpointed(
        weekly_df.withColumn(
            "busy",
            F.try_divide("daily", F.avg("daily").over(Window.partitionBy(*MARKET_KEY))),
        )
    )
    advertiser_demand_df = weekly_df.groupBy("advertiser_id", "index").agg(
        F.avg("busy").alias("own")
    )
    total_demand_df = with_group_aggregates(
        advertiser_demand_df,
        ["index"],
        ["advertiser_id"],
        total=F.sum("own"),
        brands=F.count("own"),
    )
    peer_demand_df = total_demand_df.selectExpr(
        "advertiser_id",
        "index",
        "round(try_divide(total - own, brands - 1), 9) AS others",
    )
    week_struct = F.struct(
        *(
            F.col(name).cast("double")
            for name in ("index", "spend", "daily", "days", "generic", "others")
        )
    )
    return (
        join_matching_nulls(
            weekly_df, peer_demand_df, ["advertiser_id", "index"], "inner"
        )
        .groupBy(*MARKET_KEY)
        .agg(F.sort_array(F.collect_list(week_struct)).alias("weeks"))
    )


def _compute_market_stats_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    decay_rates, saturation_multiples = np.array(
        list(product(ADSTOCK_DECAY_GRID, HALF_SATURATION_GRID))
    ).T
    for batch in batches:
        for advertiser_id, weeks in zip(
            batch["advertiser_id"].to_pylist(), batch["weeks"]
        ):
            stats = _compute_sufficient_stats(
                *(
                    column.to_numpy(zero_copy_only=False)
                    for column in weeks.values.flatten()
                )
            )
            key_columns = {
                "advertiser_id": [advertiser_id] * len(saturation_multiples),
                "carry_over": decay_rates,
                "multiple": saturation_multiples,
            }
            yield pa.record_batch(
                key_columns
                | {
                    name: 0 * saturation_multiples + stats.get(name, 0)
                    for name in (*_STAT_COLUMNS, *_MOMENT_COLUMNS)
                }
            )


def _compute_sufficient_stats(
    index: np.ndarray,
    spend: np.ndarray,
    daily_clicks: np.ndarray,
    days: np.ndarray,
    *demand_controls: np.ndarray,
) -> dict:
    """Compute one market's sufficient statistics, as scalars or per-candidate arrays. Omitted keys default to 0."""
    adstock = np.zeros((len(index), len(ADSTOCK_DECAY_GRID)))
    for week, gap in enumerate(np.diff(index, prepend=index[0])):
        adstock[week] = spend[week] + adstock[week - 1] * np.power(
            ADSTOCK_DECAY_GRID, gap
        )
    is_observed = ~np.isnan(daily_clicks)
    index, adstock, daily_clicks, days = (
        index[is_observed],
        adstock[is_observed],
        daily_clicks[is_observed],
        days[is_observed],
    )
    stats = {"week_count": len(daily_clicks), "brand_clicks": daily_clicks @ days}
    if not daily_clicks.any():
        return stats

    mean_clicks = daily_clicks.mean()
    half_saturation = np.outer(adstock.mean(axis=0), HALF_SATURATION_GRID).ravel()
    adstock = np.repeat(adstock, len(HALF_SATURATION_GRID), axis=1)
    exposure = adstock / np.where(half_saturation > 0, adstock + half_saturation, 1)
    angle = 2 * np.pi * (index - index[0]) / _WEEKS_PER_YEAR
    controls = np.column_stack(
        [
            angle**0,
            angle,
            np.sin(angle),
            np.cos(angle),
            *(
                _interpolate_missing(index, control[is_observed])
                for control in demand_controls
            ),
        ]
    )
    targets = np.column_stack([daily_clicks / mean_clicks, exposure])
    coefficients, _, rank, _ = np.linalg.lstsq(controls, targets)
    y, x = np.hsplit(np.round(targets - controls @ coefficients, 9), [1])
    residual_dof = len(daily_clicks) - rank
    # Weight each market by its inverse residual variance; the estimate needs more than two degrees of freedom.
    weight = max(0, residual_dof - 2) / (y**2).sum() if y.any() else 0
    fold_weights = weight * (
        np.arange(len(daily_clicks)) // _WEEKS_PER_BLOCK % _NUM_FOLDS
        == np.arange(_NUM_FOLDS)[:, None]
    )
    return stats | {
        "freedom": residual_dof,
        "half_saturation_spend": half_saturation,
        "level": mean_clicks,
        "exposed_level": mean_clicks * exposure.mean(axis=0),
        "exposed_clicks": mean_clicks * (days @ exposure),
        **dict(
            zip(
                _MOMENT_COLUMNS,
                [*fold_weights @ x**2, *fold_weights @ (x * y), *fold_weights @ y**2],
            )
        ),
    }


def _interpolate_missing(index: np.ndarray, values: np.ndarray) -> np.ndarray:
    is_observed = ~np.isnan(values)
    return (
        np.interp(index, index[is_observed], values[is_observed])
        if is_observed.any()
        else np.zeros(len(index))
    )
