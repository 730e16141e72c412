"""Streaming jobs that reconcile daily delivery and track delivery runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import zero_if_null, sum_columns
from spendlens.operators.days import group_by_day_block
from spendlens.operators.delivery import (
    AD_SERVER,
    CODE_KEYS,
    filter_attributable,
    feed_rows,
    served_rows,
)
from spendlens.sinks.incremental import MergeOnReadTable, pin_settings
from spendlens.sources.tables import DELIVERY_FEEDS, read_table_stream
from spendlens.streaming.runner import merge_stream
from spendlens.workspace import get_job_folder

_MATCHES_SCHEMA = """
    advertiser_id bigint, code string, report_date date, impressions bigint, billable_impressions bigint,
    served_at timestamp_ntz, verified_at timestamp_ntz"""
_RUNS_SCHEMA = "advertiser_id bigint, code string, run_start date, run_end date, days array<date>, impressions bigint"


def _aggregate_feed_matches(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CODE_KEYS, "report_date").agg(
        *sum_columns("impressions", "billable_impressions"),
        F.min("served_at").alias("served_at"),
        F.min("verified_at").alias("verified_at"),
    )


def stream_reconcile_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Reconcile the two delivery streams by code and day, flagging rows that are still missing from one feed."""
    rows = filter_attributable(
        feed_rows(
            *(
                read_table_stream(spark, data_dir, feed, files_per_batch)
                for feed in DELIVERY_FEEDS
            )
        )
    )
    is_ad_server = F.col("feed") == AD_SERVER
    stream_df = rows.select(
        *CODE_KEYS,
        "report_date",
        F.when(is_ad_server, zero_if_null("impressions")).alias("impressions"),
        F.when(~is_ad_server, zero_if_null("billable_impressions")).alias(
            "billable_impressions"
        ),
        F.when(is_ad_server, F.col("landed_at")).alias("served_at"),
        F.when(~is_ad_server, F.col("landed_at")).alias("verified_at"),
    )
    job_dir = get_job_folder(spark, output_dir, "stream_reconcile_delivery")
    table = MergeOnReadTable(spark, job_dir, _MATCHES_SCHEMA, _aggregate_feed_matches)
    matches_df = merge_stream(stream_df, table)
    status = (
        F.when(F.col("verified_at").isNull(), "awaiting_verification")
        .when(F.col("served_at").isNull(), "awaiting_ad_server")
        .otherwise("matched")
    )
    matched_at = F.when(status == "matched", F.greatest("served_at", "verified_at"))
    return matches_df.withColumns({"status": status, "matched_at": matched_at}).drop(
        "served_at", "verified_at"
    )


def _build_partial_runs(rows: DataFrame, max_step_days: int) -> DataFrame:
    """Pre-aggregate feed rows into one run per block of days. Blocks are too short to contain a gap that ends a run."""
    block_days = max_step_days + 1
    active_dates = F.array(
        *(
            F.max(F.when(F.col("offset") == offset, F.col("report_date")))
            for offset in range(block_days)
        )
    )
    runs = group_by_day_block(rows, CODE_KEYS, block_days).agg(
        F.array_compact(active_dates).alias("days"), *sum_columns("impressions")
    )
    return runs.withColumns(
        {"run_start": F.array_min("days"), "run_end": F.array_max("days")}
    )


def joined_runs(runs: DataFrame, max_step_days: int) -> DataFrame:
    """Merge a code's runs wherever one starts at most ``max_step_days`` after another ends (gaps and islands)."""
    window = Window.partitionBy(*CODE_KEYS).orderBy("run_start")
    max_prior_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "after_break", F.datediff("run_start", max_prior_end) > max_step_days
        )
        .withColumn("breaks", F.count_if("after_break").over(window))
        .groupBy(*CODE_KEYS, "breaks")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
            *sum_columns("impressions"),
        )
        .drop("breaks")
    )


def stream_delivery_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    max_step_days: int = 3,
) -> DataFrame:
    """Sessionize each placement's delivery into runs, merging runs when late-arriving rows fill the gap between them.

    By default, a weekend gap does not end a run. Runs store their distinct dates, so a resent date counts as one active day.
    """
    feed_df = read_table_stream(spark, data_dir, "ad_server_daily", files_per_batch)
    stream_df = filter_attributable(
        served_rows(feed_df.filter("impressions > 0"))
    ).select(*CODE_KEYS, "report_date", "impressions")
    job_dir = get_job_folder(spark, output_dir, "stream_delivery_runs")
    pin_settings(spark, job_dir, max_step_days=max_step_days)
    merge_runs = partial(joined_runs, max_step_days=max_step_days)
    table = MergeOnReadTable(spark, job_dir, _RUNS_SCHEMA, merge_runs)
    runs = merge_stream(
        stream_df, table, partial(_build_partial_runs, max_step_days=max_step_days)
    )
    return runs.select(
        *CODE_KEYS,
        "run_start",
        "run_end",
        F.size("days").alias("active_days"),
        "impressions",
    )
