"""Reallocate search budget across campaigns based on clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import clamp, money_sum_or_zero, totals
from spendlens.operators.frames import shared
from spendlens.operators.joins import salted_join
from spendlens.operators.running import (
    log_scale_block,
    running_sum,
    with_running_aggregates,
)
from spendlens.operators.search import CAMPAIGN_KEY, union_search_feeds
from spendlens.sources.tables import SEARCH_FEEDS, read_tables_without_landed_at

MIN_BUDGET_RATIO = 0.5
MAX_BUDGET_RATIO = 1.5


def rebalance_budgets(
    search_df: DataFrame,
    least: float = MIN_BUDGET_RATIO,
    greatest: float = MAX_BUDGET_RATIO,
) -> DataFrame:
    """Budget each campaign at an advertiser-wide CPC, clamped between ``least`` and ``greatest`` times its cost."""
    if not 0 <= least <= 1 <= greatest:
        raise ValueError(
            "The limits must allow a campaign to keep its cost: 0 <= least <= 1 <= greatest."
        )
    campaigns_df = shared(
        search_df.filter("campaign IS NOT NULL")
        .groupBy(*CAMPAIGN_KEY)
        .agg(money_sum_or_zero("cost").alias("cost"), *totals("clicks"))
        .filter("cost > 0 AND clicks > 0")
    )
    cost = F.col("cost")
    new_budget = clamp(F.col("clicks") * F.col("price"), cost * least, cost * greatest)
    priced_df = salted_join(
        campaigns_df,
        _solve_budget_neutral_prices(campaigns_df, least, greatest),
        ["advertiser_id"],
        ["campaign"],
    )
    return priced_df.select(*campaigns_df.columns, new_budget.alias("new_budget"))


def _solve_budget_neutral_prices(
    campaigns_df: DataFrame, min_ratio: float, max_ratio: float
) -> DataFrame:
    """Solve for the ``price`` per click that leaves each advertiser's total budget unchanged.

    The difference between the new and old totals is ``offset + slope * price``, a non-decreasing
    piecewise linear function with a breakpoint wherever a campaign leaves its floor or reaches its
    cap. Running sums over the breakpoints give each segment's coefficients, and the last segment
    starting at or below zero contains the root. The solution is exact and needs no iterative search.
    """
    cost, clicks = F.col("cost"), F.col("clicks")
    breakpoints = [
        (F.lit(0.0), (min_ratio - 1) * cost, F.lit(0)),
        (min_ratio * cost / clicks, -min_ratio * cost, clicks),
        (max_ratio * cost / clicks, max_ratio * cost, -clicks),
    ]
    breakpoint_structs = [
        F.struct(
            price.alias("price"), offset_delta.alias("step"), slope_delta.alias("turn")
        )
        for price, offset_delta, slope_delta in breakpoints
    ]
    deltas_df = shared(
        campaigns_df.select("advertiser_id", F.inline(F.array(*breakpoint_structs)))
        .groupBy("advertiser_id", "price")
        .agg(money_sum_or_zero("step").alias("step"), *totals("turn"))
    )
    segments_df = with_running_aggregates(
        deltas_df,
        ["advertiser_id"],
        "price",
        log_scale_block("price"),
        offset=running_sum("step"),
        slope=running_sum("turn"),
    )
    root = F.coalesce(F.try_divide(-F.col("offset"), "slope"), "price")
    return (
        segments_df.filter("offset + slope * price <= 0")
        .groupBy("advertiser_id")
        .agg(F.max_by(root, "price").alias("price"))
    )


def rebalance_search_budget(
    spark: SparkSession,
    data_dir: str,
    least: float = MIN_BUDGET_RATIO,
    greatest: float = MAX_BUDGET_RATIO,
) -> DataFrame:
    """Reallocate each advertiser's search budget by clicks, within per-campaign limits, preserving the total."""
    return rebalance_budgets(
        union_search_feeds(
            *read_tables_without_landed_at(spark, data_dir, *SEARCH_FEEDS)
        ),
        least,
        greatest,
    )
