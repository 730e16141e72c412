"""Alert when a CPMV line's verified spend first reaches a percentage of its planned cost.

Alerts are timestamped by ``landed_at``, regardless of file processing order. Batches normally arrive
in order, so each code continues from its stored balance. If a batch contains out-of-order rows,
the affected codes are recomputed from the full arrival log.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import to_epoch_hours
from spendlens.functions.measures import totals
from spendlens.operators.delivery import CODE_KEYS, prepare_verification_rows
from spendlens.operators.frames import stack
from spendlens.operators.joins import join_matching_nulls
from spendlens.operators.media_plan import parse_plan_lines
from spendlens.operators.running import (
    log_scale_block,
    running_min,
    running_sum,
    with_running_aggregates,
)
from spendlens.sinks.incremental import (
    MergeOnReadTable,
    append_batch,
    pin_settings,
    read_appended_batches,
)
from spendlens.sources.tables import read_table, read_table_stream
from spendlens.streaming.runner import process_available_batches
from spendlens.workspace import get_job_folder

_UNITS_SCHEMA = (
    "advertiser_id bigint, code string, landed_at timestamp_ntz, units bigint"
)
_THRESHOLD_KEY = ("line_id", "threshold_pct", "advertiser_id", "planned_cost")
_ALERTS_SCHEMA = """
    line_id bigint, threshold_pct int, advertiser_id bigint, alert_at timestamp_ntz, spend_at_alert double,
    planned_cost double, reworked boolean, batch_id bigint"""


def build_alert_thresholds(plan_df: DataFrame, percentages: Sequence[int]) -> DataFrame:
    """Return one row per monitored line and percentage, with the impression count that triggers it as ``level``."""
    return (
        parse_plan_lines(plan_df)
        .filter(
            "cost_method = 'CPMV' AND rate > 0 AND planned_cost > 0 AND code IS NOT NULL"
        )
        .withColumn("threshold_pct", F.explode(F.lit(list(percentages))))
        .select(
            *_THRESHOLD_KEY,
            "code",
            "rate",
            F.expr("round(planned_cost * threshold_pct * 10 / rate, 6) AS level"),
        )
    )


def find_first_crossings(thresholds_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Add ``alert_at`` and ``spend_at_alert`` to each threshold. Both are null if it is never reached.

    Running totals and thresholds are unioned and ordered by descending ``level``. The running minimum
    timestamp at each threshold is its first crossing, which avoids a range join against the running totals.
    """
    running_totals_df = with_running_aggregates(
        arrivals_df,
        CODE_KEYS,
        "landed_at",
        to_epoch_hours("landed_at"),
        level=running_sum("units"),
    )
    min_thresholds_df = thresholds_df.groupBy(*CODE_KEYS).agg(
        F.min("level").alias("lowest")
    )
    candidates_df = (
        join_matching_nulls(running_totals_df, min_thresholds_df, CODE_KEYS, "inner")
        .filter("level > 0 AND level >= lowest")
        .select(*CODE_KEYS, "level", F.struct("landed_at", "level").alias("moment"))
    )
    combined_df = stack([thresholds_df, candidates_df], pad=True)
    return (
        with_running_aggregates(
            combined_df,
            CODE_KEYS,
            -F.col("level"),
            -log_scale_block("level"),
            first=running_min("moment"),
        )
        .filter("line_id IS NOT NULL")
        .withColumns(
            {
                "alert_at": F.col("first.landed_at"),
                "spend_at_alert": F.expr("first.level / 1000 * rate"),
            }
        )
    )


def _get_active_alerts(rows: DataFrame) -> DataFrame:
    """Return each threshold's earliest alert since it was last recomputed. A threshold has at most one row per layer."""
    last_recompute_batch_id = F.max(F.when(F.col("reworked"), F.col("batch_id"))).over(
        Window.partitionBy(*_THRESHOLD_KEY)
    )
    earliest_alert = F.min(
        F.when(F.col("alert_at").isNotNull(), F.struct("alert_at", "spend_at_alert"))
    )
    return (
        rows.withColumn("last_rework", last_recompute_batch_id)
        .filter("last_rework IS NULL OR batch_id >= last_rework")
        .groupBy(*_THRESHOLD_KEY)
        .agg(
            earliest_alert.alias("earliest"),
            F.bool_or("reworked").alias("reworked"),
            F.max("batch_id").alias("batch_id"),
        )
        .select(*_THRESHOLD_KEY, "earliest.*", "reworked", "batch_id")
    )


def _aggregate_balances(rows: DataFrame) -> DataFrame:
    """Aggregate arrivals into one row per code, with total units and the latest ``landed_at``."""
    return rows.groupBy(*CODE_KEYS).agg(
        F.max("landed_at").alias("landed_at"), *totals("units")
    )


def _compute_batch_alerts(
    thresholds_df: DataFrame,
    new_arrivals_df: DataFrame,
    balances_df: DataFrame,
    prior_arrivals_df: DataFrame,
) -> DataFrame:
    """Evaluate each threshold whose code has rows in the current batch."""
    affected_codes_df = (
        new_arrivals_df.groupBy(*CODE_KEYS)
        .agg(F.min("landed_at").alias("first_new"))
        .join(balances_df, list(CODE_KEYS), "left")
        .withColumn("reworked", F.expr("(first_new <= landed_at) IS TRUE"))
    )
    history_dfs = [
        new_arrivals_df,
        affected_codes_df.filter("first_new > landed_at").select(
            *new_arrivals_df.columns
        ),
    ]
    if not affected_codes_df.filter("reworked").isEmpty():
        history_dfs.append(
            join_matching_nulls(
                prior_arrivals_df,
                affected_codes_df.filter("reworked").select(*CODE_KEYS),
                CODE_KEYS,
                "left_semi",
            )
        )
    affected_thresholds_df = join_matching_nulls(
        thresholds_df,
        affected_codes_df.select(*CODE_KEYS, "reworked"),
        CODE_KEYS,
        "inner",
    )
    return find_first_crossings(affected_thresholds_df, stack(history_dfs)).filter(
        "reworked OR alert_at IS NOT NULL"
    )


def stream_budget_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    percentages: Sequence[int] = (80, 100),
) -> DataFrame:
    """Emit one alert per line and percentage of planned cost reached. Later credits do not retract alerts."""
    job_dir = get_job_folder(spark, output_dir, "stream_budget_alerts")
    pin_settings(spark, job_dir, percentages="-".join(map(str, sorted(percentages))))
    thresholds_df = build_alert_thresholds(
        read_table(spark, data_dir, "plan_lines"), percentages
    )
    alerts_table = MergeOnReadTable(spark, job_dir, _ALERTS_SCHEMA, _get_active_alerts)
    balances_table = MergeOnReadTable(
        spark, f"{job_dir}/balances", _UNITS_SCHEMA, _aggregate_balances
    )
    arrival_log_dir = f"{job_dir}/arrivals"

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        units_df = rows.groupBy(*CODE_KEYS, "landed_at").agg(*totals("units"))
        new_arrivals_df = append_batch(
            units_df.join(thresholds_df, list(CODE_KEYS), "left_semi"),
            arrival_log_dir,
            batch_id,
        )
        prior_arrivals_df = read_appended_batches(
            spark, arrival_log_dir, _UNITS_SCHEMA, batch_id
        )
        batch_alerts_df = _compute_batch_alerts(
            thresholds_df,
            new_arrivals_df,
            balances_table.read(new_arrivals_df.select(*CODE_KEYS).distinct()),
            prior_arrivals_df,
        )
        # Commit alerts first: a batch replayed after a restart must still see the pre-batch balances.
        alerts_table.merge(
            str(batch_id), batch_alerts_df.withColumn("batch_id", F.lit(batch_id))
        )
        balances_table.merge(str(batch_id), new_arrivals_df)

    feed_df = prepare_verification_rows(
        read_table_stream(spark, data_dir, "verification_daily", files_per_batch)
    )
    process_available_batches(
        feed_df.select(
            *CODE_KEYS, "landed_at", F.col("billable_impressions").alias("units")
        ),
        job_dir,
        process_batch,
    )
    return (
        alerts_table.read().filter("alert_at IS NOT NULL").drop("reworked", "batch_id")
    )
