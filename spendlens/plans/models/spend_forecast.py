"""Bottom-up forecast of supplier spend.

Spend changes sharply when flights start and end. Those dates are known from the plan but cannot be
inferred from a supplier's spend history, so each line is forecast over its remaining flight days
and the results are aggregated by supplier.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import count_overlap_days, count_days_inclusive
from spendlens.functions.measures import money_sum_or_zero, zero_if_null
from spendlens.functions.weeks import (
    WEEK_COLUMNS,
    week_index_to_columns,
    week_end,
    week_index,
    date_to_week_index,
    week_start,
)
from spendlens.operators.frames import stack
from spendlens.operators.joins import join_matching_nulls
from spendlens.operators.media_plan import has_valid_flight
from spendlens.operators.pricing import RATE_METHODS
from spendlens.operators.selection import Selection
from spendlens.operators.spend import (
    SUPPLIER_KEY,
    build_delivered_ledger,
    aggregate_spend,
)
from spendlens.operators.variants import COMBINED
from spendlens.plans.models.evaluation import evaluate_and_save
from spendlens.sources.tables import SPEND_INPUTS, read_tables
from spendlens.workspace import checkpointed, get_job_folder

CUTOFF = datetime.date(2017, 12, 2)
# Exponential decay factor: the weight of a week's delivery relative to the following week.
_WEEKLY_DECAY = 0.3
# Weight of the plan-based prior, in equivalent days of the most recent delivery.
_PRIOR_DAYS = 0.1


def _flight_days_between(range_start: Column, range_end: Column) -> Column:
    return F.when(
        has_valid_flight(),
        count_overlap_days("start_date", "end_date", range_start, range_end),
    )


def _compute_recent_run_rate(
    lines_df: DataFrame, delivery_df: DataFrame, last_week: Column
) -> DataFrame:
    """Compute each line's exponentially weighted spend and flight days to date, and its planned daily cost."""

    def decay_weight(index: Column) -> Column:
        return F.pow(F.lit(_WEEKLY_DECAY), last_week - index)

    def add_weighted_flight_days(acc: Column, index: Column) -> Column:
        return acc + decay_weight(index) * _flight_days_between(
            week_start(**week_index_to_columns(index)),
            week_end(**week_index_to_columns(index)),
        )

    elapsed_weeks = F.sequence(
        *(
            F.least(date_to_week_index(date_column), last_week)
            for date_column in ("start_date", "end_date")
        )
    )
    recent_spend_df = (
        build_delivered_ledger(lines_df, delivery_df.filter(week_index() <= last_week))
        .groupBy("line_id")
        .agg(
            money_sum_or_zero(decay_weight(week_index()) * F.col("spend")).alias(
                "recent_spend"
            ),
            F.max(F.when(week_index() == last_week, zero_if_null("spend"))).alias(
                "last_spend"
            ),
        )
    )
    return lines_df.join(recent_spend_df, "line_id", "left").select(
        *SUPPLIER_KEY,
        "cost_method",
        "start_date",
        "end_date",
        "weekly_budget",
        "last_spend",
        zero_if_null("recent_spend").alias("recent_spend"),
        F.aggregate(elapsed_weeks, F.lit(0.0), add_weighted_flight_days).alias(
            "recent_days"
        ),
        F.try_divide(
            "planned_cost", count_days_inclusive("start_date", "end_date")
        ).alias("planned_daily"),
        (F.col("planned_cost") / F.col("fee_divisor")).alias("weekly_fee"),
    )


def _median_pacing_ratio(run_rate_df: DataFrame) -> Column:
    """Return the median ratio of actual to planned daily spend, weighting each line by ``recent_days``."""
    delivered_df = run_rate_df.filter(F.col("cost_method").isin(*RATE_METHODS)).filter(
        "recent_spend > 0 AND recent_days > 0 AND planned_daily > 0"
    )
    # Rounding the log ratio keeps the percentile's input cardinality low, regardless of the number of lines.
    log_pacing_ratio = F.expr(
        "round(ln(recent_spend) - ln(recent_days) - ln(planned_daily), 2)"
    )
    return delivered_df.agg(
        F.exp(
            zero_if_null(
                F.percentile(log_pacing_ratio, 0.5, F.ceil(1000 * F.col("recent_days")))
            )
        )
    ).scalar()


def forecast(
    lines_df: DataFrame, delivery_df: DataFrame, last_week: Column, weeks: int
) -> DataFrame:
    """Compute each supplier's ``forecast_spend`` for the ``weeks`` weeks after the week index ``last_week``.

    An active line continues at its recency-weighted spend per flight day. The less history it has,
    the more this rate shrinks towards its planned rate scaled by the median pacing ratio. Flat fees
    recur until the flight ends. A line that has stopped delivering is forecast at zero, and one with
    invalid flight dates repeats its last week's spend. Weekly budgets are charged in weeks when any
    of the advertiser's lines is expected to be active. Delivery after ``last_week`` is ignored.
    """
    run_rate_df = checkpointed(
        _compute_recent_run_rate(lines_df, delivery_df, last_week)
    )
    cost_method = F.col("cost_method")
    flight_days = F.col("days")
    prior_daily_spend = F.col("planned_daily") * _median_pacing_ratio(run_rate_df)
    smoothed_daily_spend = (F.col("recent_spend") + _PRIOR_DAYS * prior_daily_spend) / (
        F.col("recent_days") + _PRIOR_DAYS
    )
    is_stalled = F.expr("recent_days >= 2 AND coalesce(last_spend, 0) = 0")
    daily_spend = F.when(is_stalled, 0.0).otherwise(
        F.coalesce(smoothed_daily_spend, F.try_divide("recent_spend", "recent_days"))
    )
    is_unbilled = F.expr(
        "recent_days >= 2 AND abs(recent_spend) < abs(weekly_fee) * recent_days / 7 / 5"
    )
    metered_spend = (
        F.when(cost_method == "CPA", 0.0)
        .when(flight_days.isNull(), F.col("last_spend"))
        .when(cost_method.isin(*RATE_METHODS), daily_spend * flight_days)
        .when(
            (cost_method == "Flat") & (flight_days > 0) & ~is_unbilled,
            F.col("weekly_fee"),
        )
    )
    line_weeks_df = (
        run_rate_df.withColumn(
            "index", F.explode(F.sequence(last_week + 1, last_week + weeks))
        )
        .withColumns(week_index_to_columns("index"))
        .withColumn("days", _flight_days_between(week_start(), week_end()))
    )
    advertiser_week_keys = ["advertiser_id", *WEEK_COLUMNS]
    is_active = F.coalesce(flight_days > 0, F.col("last_spend").isNotNull())
    activity_df = line_weeks_df.groupBy(*advertiser_week_keys).agg(
        F.bool_or(is_active).alias("active")
    )
    supplier_spend_df = (
        line_weeks_df.withColumn("metered", metered_spend)
        .groupBy(*SUPPLIER_KEY, *WEEK_COLUMNS)
        .agg(
            money_sum_or_zero("metered").alias("metered"),
            money_sum_or_zero(
                F.when(cost_method == "CPA", F.col("weekly_budget"))
            ).alias("budgeted"),
        )
    )
    return join_matching_nulls(
        supplier_spend_df, activity_df, advertiser_week_keys, "inner"
    ).select(
        *SUPPLIER_KEY,
        *WEEK_COLUMNS,
        F.expr("greatest(metered + IF(active, budgeted, 0), 0) AS forecast_spend"),
    )


def backtest(
    plan_df: DataFrame,
    ad_server_df: DataFrame,
    verification_df: DataFrame,
    cutoff: datetime.date,
    weeks: int,
) -> DataFrame:
    """Forecast from the last complete week as of ``cutoff``, alongside actuals and a naive last-week baseline."""
    last_week = date_to_week_index(F.date_add(F.lit(cutoff), 1)) - 1
    lines_df = COMBINED.lines(plan_df)
    selection = Selection(last_day=cutoff + datetime.timedelta(weeks=weeks))
    delivery_df = COMBINED.delivery(ad_server_df, verification_df, selection=selection)
    delivery_df = checkpointed(delivery_df.filter(week_index() <= last_week + weeks))

    group_keys = [*SUPPLIER_KEY, *WEEK_COLUMNS]
    is_last_week = week_index() == last_week
    target_weeks = F.when(
        is_last_week, F.sequence(last_week + 1, last_week + weeks)
    ).otherwise(F.array(week_index()))
    observed_df = (
        aggregate_spend(lines_df, delivery_df.filter(week_index() >= last_week))
        .withColumns(
            {
                "naive_spend": F.when(is_last_week, F.col("spend")),
                "actual_spend": F.when(~is_last_week, F.col("spend")),
            }
        )
        .withColumn("index", F.explode(target_weeks))
        .withColumns(week_index_to_columns("index"))
    )
    return (
        stack(
            [forecast(lines_df, delivery_df, last_week, weeks), observed_df], pad=True
        )
        .groupBy(*group_keys)
        .agg(
            *(
                zero_if_null(F.max(name)).alias(name)
                for name in ("actual_spend", "naive_spend", "forecast_spend")
            )
        )
    )


def total_log_error(prediction_column: str) -> Column:
    """Sum the absolute error against actual spend, on a log scale so that large suppliers do not dominate."""
    log_predicted, log_actual = (
        F.log1p(F.greatest(name, F.lit(0.0)))
        for name in (prediction_column, "actual_spend")
    )
    return F.sum(F.abs(log_predicted - log_actual))


def forecast_supplier_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
    weeks: int = 4,
) -> DataFrame:
    """Forecast each supplier's spend for the weeks after ``cutoff``, from the plan and delivery to date.

    Writes ``predictions`` and ``evaluation``, which compares the model's error with a naive last-week baseline.
    """
    return evaluate_and_save(
        backtest(*read_tables(spark, data_dir, *SPEND_INPUTS), cutoff, weeks),
        get_job_folder(spark, output_dir, "forecast_supplier_spend"),
        model_error=total_log_error("forecast_spend"),
        baseline_error=total_log_error("naive_spend"),
    )
