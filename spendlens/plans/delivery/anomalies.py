"""Detect outages and spikes in daily placement delivery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import with_optimizer_barrier
from spendlens.functions.dates import count_days_inclusive
from spendlens.operators.days import (
    collect_days_by_code,
    pack_daily_sums,
    explode_daily_sums,
)
from spendlens.operators.delivery import CODE_KEYS, filter_attributable, served_rows
from spendlens.operators.media_plan import get_valid_flight_lines, join_by_code
from spendlens.sources.tables import read_tables_without_landed_at, read_table


def detect_outages(
    plan: DataFrame, ad_server: DataFrame, min_gap_days: int
) -> DataFrame:
    """Return the delivery gaps in each line's flight, up to the feed's latest report date.

    A gap runs from the day after one active day to the day before the next, so the work scales
    with the number of active days rather than the flight length.
    """
    max_report_date = ad_server.agg(F.max("report_date")).scalar()
    active_days = collect_days_by_code(served_rows(ad_server).filter("impressions > 0"))
    gap_starts = F.concat(
        F.array("start_date"), F.transform("days", lambda day: F.date_add(day, 1))
    )
    gap_ends = F.concat(
        F.transform("days", lambda day: F.date_sub(day, 1)), F.array("end_date")
    )
    outage_kind = (
        F.when(F.col("gap_start") == F.col("start_date"), "late_start")
        .when(F.col("gap_end") == F.col("end_date"), "early_stop")
        .otherwise("interruption")
    )
    return (
        join_by_code(get_valid_flight_lines(plan), active_days)
        .withColumn(
            "days",
            F.filter(
                "days", lambda day: day.between(F.col("start_date"), F.col("end_date"))
            ),
        )
        .filter(F.size("days") > 0)
        .withColumn("end_date", F.least("end_date", max_report_date))
        .select(
            "*",
            F.inline(F.arrays_zip(gap_starts, gap_ends)).alias("gap_start", "gap_end"),
        )
        .withColumn("gap_days", count_days_inclusive("gap_start", "gap_end"))
        .filter(F.col("gap_days") >= min_gap_days)
        .select(
            "line_id",
            "gap_start",
            "advertiser_id",
            "gap_end",
            "gap_days",
            outage_kind.alias("kind"),
        )
    )


def delivery_outages(
    spark: SparkSession, data_dir: str, min_gap_days: int = 3
) -> DataFrame:
    """Find consecutive days on which an otherwise active placement had no impressions during its flight."""
    return detect_outages(
        *read_tables_without_landed_at(
            spark, data_dir, "plan_lines", "ad_server_daily"
        ),
        min_gap_days,
    )


def detect_spikes(
    ad_server: DataFrame, factor: float, lookback_days: int, min_history_days: int
) -> DataFrame:
    """Return the days whose impressions exceed ``factor`` times the code's trailing median.

    Days are packed into blocks of ``lookback_days``, so each day's lookback window is a slice of
    its own block and the previous one.
    """
    block_window = Window.partitionBy(*CODE_KEYS).orderBy("first_day")
    is_contiguous = (
        F.datediff("first_day", F.lag("first_day").over(block_window)) == lookback_days
    )
    previous_block = F.when(
        is_contiguous, F.lag("by_day").over(block_window)
    ).otherwise(F.array_repeat(F.lit(None), lookback_days))
    # A descending sort puts nulls (days without rows) last, so the median can be indexed by the non-null count.
    history = F.sort_array(
        F.slice(F.concat("before", "by_day"), F.col("offset") + 1, lookback_days),
        asc=False,
    )
    history_days = F.expr(
        " + ".join(f"int(history[{i}] IS NOT NULL)" for i in range(lookback_days))
    )
    median_high, median_low = (
        F.get("history", F.shiftright(F.col("history_days") - delta, 1))
        for delta in (1, 0)
    )

    blocks = pack_daily_sums(
        filter_attributable(served_rows(ad_server)),
        CODE_KEYS,
        "impressions",
        lookback_days,
    )
    return (
        explode_daily_sums(blocks.withColumn("before", previous_block), "impressions")
        .withColumn("history", with_optimizer_barrier(history))
        .withColumn("history_days", with_optimizer_barrier(history_days))
        .select(
            *CODE_KEYS,
            "report_date",
            "impressions",
            "history_days",
            (median_low / 2 + median_high / 2).alias("baseline"),
        )
        .filter(F.col("history_days") >= min_history_days)
        .filter(
            (F.col("baseline") > 0)
            & (F.col("impressions") > factor * F.col("baseline"))
        )
        .withColumn("spike_factor", F.try_divide("impressions", "baseline"))
    )


def delivery_spikes(
    spark: SparkSession,
    data_dir: str,
    factor: float = 5.0,
    lookback_days: int = 14,
    min_history_days: int = 7,
) -> DataFrame:
    """Flag days on which a placement's impressions far exceed its recent baseline, for review before billing."""
    return detect_spikes(
        read_table(spark, data_dir, "ad_server_daily"),
        factor,
        lookback_days,
        min_history_days,
    )
