"""Generate the configured kind of spend report for selected advertisers, optionally for a date range."""

import datetime
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.weeks import WEEK_COLUMNS
from spendlens.operators.frames import shared, stack
from spendlens.operators.joins import salted_join
from spendlens.operators.selection import Selection
from spendlens.operators.spend import (
    SUPPLIER_KEY,
    build_supplier_report,
    rollup_total_spend,
)
from spendlens.operators.variants import SpendVariant
from spendlens.plans.spend.reports import REPORT_KINDS
from spendlens.sinks.reports import SPEND_LAYOUT, publish_report
from spendlens.sinks.tables import write_table
from spendlens.sources.tables import SPEND_INPUTS, read_tables_without_landed_at
from spendlens.workspace import run_concurrently, get_job_folder

# Maps each report kind whose weekly delivery is aggregated to all the kinds that can be priced from that aggregate.
ROLLUPS = {"video": ("display", "budgeted", "video"), "package": ("package",)}

# Weeks 36 to 42 of 2017.
DEFAULT_START_DATE = datetime.date(2017, 9, 3)
DEFAULT_END_DATE = datetime.date(2017, 10, 21)

_OUTPUT_COLUMNS = (
    *SUPPLIER_KEY,
    *WEEK_COLUMNS,
    "report_kind",
    "spend",
    "start_date",
    "end_date",
    "matched_week",
    "unknown_lines",
)


def filter_by_report_kind(
    kinds: Sequence[str], df: DataFrame, report_requests: DataFrame, spread_by: str
) -> DataFrame:
    """Filter ``df`` to the advertisers whose ``report_kind`` in ``report_requests`` is one of ``kinds``."""
    advertiser_ids = report_requests.filter(
        F.col("report_kind").isin(list(kinds))
    ).select("advertiser_id")
    return salted_join(df, advertiser_ids, ["advertiser_id"], [spread_by], "left_semi")


def publish_by_kind(
    report_requests: DataFrame,
    plan: DataFrame,
    build_delivery: Callable[[SpendVariant], DataFrame],
    folder: str,
    sheets: Sequence[str] | None = None,
) -> DataFrame:
    """Write each advertiser's requested report under ``folder/<kind>`` and return the union of all reports.

    Columns that do not apply to a report kind are null. ``sheets`` overrides each kind's default sheets.
    """

    def publish_kind(kind: str, delivery: DataFrame) -> DataFrame:
        variant, formats = REPORT_KINDS[kind]
        if sheets is not None:
            variant = replace(variant, sheets=F.col("sheet").isin(list(sheets)))
        lines = variant.lines(
            filter_by_report_kind([kind], plan, report_requests, "line_id")
        )
        report = publish_report(
            build_supplier_report(lines, delivery, variant),
            f"{folder}/{kind}",
            SPEND_LAYOUT,
            formats,
        )
        if kind == "package":
            write_table(rollup_total_spend(report), f"{folder}/{kind}", "totals")
        return report.withColumn("report_kind", F.lit(kind))

    def publish_rollup(rollup: str, kinds: Sequence[str]) -> DataFrame:
        weekly_delivery = filter_by_report_kind(
            kinds,
            shared(build_delivery(REPORT_KINDS[rollup].variant)),
            report_requests,
            "code",
        )
        delivery = write_table(
            weekly_delivery, f"{folder}/staging", f"{rollup}_delivery"
        )
        tasks = [partial(publish_kind, kind, delivery) for kind in kinds]
        return stack(run_concurrently(plan.sparkSession, tasks), pad=True)

    reports = run_concurrently(
        plan.sparkSession,
        [partial(publish_rollup, *rollup) for rollup in ROLLUPS.items()],
    )
    return stack(reports, pad=True).select(*_OUTPUT_COLUMNS)


def run_selected_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    advertisers: Sequence[int] | None = None,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Write the selected advertisers' configured spend reports for a date range. Both filters default to all data.

    The date range filters delivery only, not plan lines, and partial weeks keep their full fees and
    budgets. Each combination of date range and advertisers is written to its own folder, so a rerun
    overwrites that folder and leaves all other reports unchanged.
    """
    selection = Selection(advertisers, first_day, last_day)
    folder = f"{get_job_folder(spark, output_dir, 'run_selected_reports')}/{selection.subfolder}"
    report_requests, plan, *feeds = read_tables_without_landed_at(
        spark, data_dir, "advertisers", *SPEND_INPUTS
    )
    return publish_by_kind(
        selection.of_advertisers(report_requests),
        selection.of_advertisers(plan),
        lambda variant: variant.delivery(*feeds, selection=selection),
        folder,
    )


def run_reports_for_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    advertisers: Sequence[int] | None = None,
    first_day: datetime.date | None = DEFAULT_START_DATE,
    last_day: datetime.date | None = DEFAULT_END_DATE,
) -> DataFrame:
    """Run the weekly job: ``run_selected_reports`` with the date range defaulting to the weeks still open."""
    return run_selected_reports(
        spark, data_dir, output_dir, advertisers, first_day, last_day
    )
