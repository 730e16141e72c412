"""Incrementally refresh the combined spend report with late-arriving delivery data.

Spend is not additive across batches: a flat fee is charged once, however many batches add to its
week. Delivery is additive, so each batch's weekly sums are stored and the affected weeks are
repriced from the cumulative sums. The report is never derived from its own previous state, so
every step is idempotent and can be retried after an interruption.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import to_year_month, month_start
from spendlens.functions.measures import sum_columns
from spendlens.functions.weeks import WEEK_COLUMNS
from spendlens.operators.batches import (
    LANDED_MONTH,
    Batch,
    is_in_batches,
    list_monthly_batches,
)
from spendlens.operators.delivery import CODE_KEYS
from spendlens.operators.frames import checksum
from spendlens.operators.joins import join_matching_nulls
from spendlens.operators.spend import SUPPLIER_KEY, aggregate_spend
from spendlens.operators.variants import COMBINED
from spendlens.plans.history.arrivals import IncrementalDeliveryStore
from spendlens.sinks.incremental import BatchLog, pin_settings, read_or_empty
from spendlens.sinks.tables import write_table, write_weekly_table
from spendlens.sources.tables import read_table
from spendlens.workspace import checkpointed, get_job_folder

_REPORT_SCHEMA = """
    advertiser_id bigint, supplier string, week_year int, week int, spend double, unpriced_lines bigint,
    last_landed_at timestamp_ntz"""


def _get_cumulative_batch_sums(
    pending_batches: Sequence[Batch], batch_sums: DataFrame
) -> DataFrame:
    """For each pending batch, return all sums to date for the weeks it affects, labeled with the batch's month."""
    affected_weeks = (
        batch_sums.filter(is_in_batches(pending_batches))
        .select(F.col(LANDED_MONTH).alias("batch"), *WEEK_COLUMNS)
        .distinct()
    )
    # Safe to broadcast: there is at most one row per month and week, regardless of feed size.
    return (
        batch_sums.join(F.broadcast(affected_weeks), list(WEEK_COLUMNS))
        .filter(
            ~is_in_batches(pending_batches) | (F.col(LANDED_MONTH) <= F.col("batch"))
        )
        .withColumn(LANDED_MONTH, F.col("batch"))
    )


def _reprice_affected_weeks(plan: DataFrame, cumulative_sums: DataFrame) -> DataFrame:
    """Compute each batch's replacement report rows in a single query, regardless of backlog size."""
    batch_week_key = [LANDED_MONTH, "advertiser_id", *WEEK_COLUMNS]
    delivery = cumulative_sums.groupBy(LANDED_MONTH, *CODE_KEYS, *WEEK_COLUMNS).agg(
        *sum_columns(*COMBINED.prices.measures)
    )
    report = aggregate_spend(COMBINED.lines(plan), delivery, versions=[LANDED_MONTH])
    last_arrivals = cumulative_sums.groupBy(*batch_week_key).agg(
        F.max("last_landed_at").alias("last_landed_at")
    )
    return join_matching_nulls(report, last_arrivals, batch_week_key, "inner").select(
        LANDED_MONTH,
        *SUPPLIER_KEY,
        *WEEK_COLUMNS,
        "spend",
        "unpriced_lines",
        "last_landed_at",
    )


def _apply_changed_months(plan: DataFrame, batch_sums: DataFrame, folder: str) -> None:
    batch_log = BatchLog(plan.sparkSession, f"{folder}/applied_batches")
    if pending_batches := batch_log.missing(list_monthly_batches(batch_sums)):
        repriced_rows = _reprice_affected_weeks(
            plan, _get_cumulative_batch_sums(pending_batches, batch_sums)
        )
        staged_rows = write_table(repriced_rows, folder, "staging", [LANDED_MONTH])
        for batch in pending_batches:
            batch_rows = staged_rows.filter(is_in_batches([batch])).drop(LANDED_MONTH)
            write_weekly_table(batch_rows, folder, "report", keep_other_weeks=True)
            batch_log.record(batch.name)


def refresh_spend_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply monthly batches to the stored spend report, overwriting only the affected weeks.

    Writes ``report``, partitioned by week, and ``delivery``, the sums it is priced from.
    Rerunning with the same ``output_dir`` reads only new and changed feed files, and applies the
    affected months. Fails if the plan has changed, since unaffected weeks would keep
    stale prices.
    """
    folder = get_job_folder(spark, output_dir, "refresh_spend_incrementally")
    plan = read_table(spark, data_dir, "plan_lines")
    pin_settings(spark, folder, plan=checksum(plan))
    delivery_store = IncrementalDeliveryStore(
        spark, data_dir, folder, month_start("landed_at")
    )
    if delivery_store.files.has_new:
        batch_sums = delivery_store.weekly_sums().withColumn(
            LANDED_MONTH, to_year_month("period")
        )
        _apply_changed_months(plan, checkpointed(batch_sums), folder)
        delivery_store.files.record()
    return read_or_empty(spark, f"{folder}/report", _REPORT_SCHEMA)
