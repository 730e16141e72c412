"""Weekly supplier spend reports.

Each report prices every plan line for every week in which its advertiser had delivery, then aggregates by
supplier. Reports differ in their input sheets, supported cost methods and handling of missing values; see
:mod:`spendlens.operators.variants`. A ``selection`` filters a report by advertiser or date. A filtered run
still overwrites all of the job's previous output; use ``run_selected_reports`` for separate output per selection.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.delivery import (
    VERIFICATION,
    feed_rows,
    aggregate_weekly_delivery,
)
from spendlens.operators.joins import salted_join
from spendlens.operators.selection import SELECT_ALL, Selection
from spendlens.operators.spend import (
    build_spend_report,
    build_supplier_report,
    rollup_total_spend,
)
from spendlens.operators.variants import (
    BUDGETED,
    COMBINED,
    DISPLAY,
    PACKAGE,
    VIDEO,
    SpendVariant,
)
from spendlens.sinks.reports import CSV, SPEND_LAYOUT, WORKBOOKS, publish_report
from spendlens.sinks.tables import write_table, write_weekly_table
from spendlens.sources.tables import SPEND_INPUTS, read_tables_without_landed_at
from spendlens.workspace import checkpointed, run_concurrently, get_job_folder

log = logging.getLogger(__name__)

_MAX_IN_LIST_SPELLINGS = 1000


class ReportKind(NamedTuple):
    """The spend calculation variant and output formats of a report."""

    variant: SpendVariant
    formats: tuple[str, ...]


# Supported values of an advertiser's report_kind.
REPORT_KINDS = {
    "display": ReportKind(DISPLAY, (CSV, WORKBOOKS)),
    "budgeted": ReportKind(BUDGETED, (CSV, WORKBOOKS)),
    "video": ReportKind(VIDEO, (WORKBOOKS,)),
    "package": ReportKind(PACKAGE, (CSV,)),
}


def _publish_report(report: DataFrame, folder: str, kind: str) -> DataFrame:
    return publish_report(report, folder, SPEND_LAYOUT, REPORT_KINDS[kind].formats)


def _build_report(
    spark: SparkSession, data_dir: str, variant: SpendVariant, selection: Selection
) -> DataFrame:
    return build_spend_report(
        *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS),
        variant,
        selection,
    )


def spend_combined(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Report weekly supplier spend for all advertisers and sheets, using all six cost methods.

    Lines that cannot be priced are excluded from ``spend`` and counted in ``unpriced_lines``.
    Writes the ``report`` table, partitioned by week.
    """
    folder = get_job_folder(spark, output_dir, "spend_combined")
    return write_weekly_table(
        _build_report(spark, data_dir, COMBINED, selection), folder, "report"
    )


def spend_display(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Report weekly supplier spend for sheets ``2h`` and ``q4``, priced as CPMV, Flat or Free.

    A supplier's weekly spend is null if any of its lines cannot be priced. Writes CSV files and workbooks.
    """
    folder = get_job_folder(spark, output_dir, "spend_display")
    return _publish_report(
        _build_report(spark, data_dir, DISPLAY, selection), folder, "display"
    )


def spend_budgeted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Report weekly supplier spend for each plan's first sheet, charging CPA lines from their budget.

    A supplier's weekly spend is null if any of its lines cannot be priced. Writes CSV files and workbooks.
    """
    folder = get_job_folder(spark, output_dir, "spend_budgeted")
    return _publish_report(
        _build_report(spark, data_dir, BUDGETED, selection), folder, "budgeted"
    )


def spend_video(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Report weekly supplier spend for each plan's first sheet, pricing served impressions and completed views.

    A supplier's weekly spend is null if any of its CPCV lines has no reported completions. Writes workbooks.
    """
    folder = get_job_folder(spark, output_dir, "spend_video")
    return _publish_report(
        _build_report(spark, data_dir, VIDEO, selection), folder, "video"
    )


def spend_package(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Report supplier spend per ISO week, joining placement numbers to package codes.

    Writes CSV files, ``totals`` (see :func:`spend_totals`) and ``undated_rows``, which holds the feed
    rows excluded because their date cannot be parsed.
    """
    folder = get_job_folder(spark, output_dir, "spend_package")
    plan, ad_server, verification = map(
        selection.of_advertisers,
        read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS),
    )
    daily_delivery = PACKAGE.feed_rows(ad_server, verification, selection)
    daily_delivery = daily_delivery.withColumn(
        "unread", F.when(F.col("report_date").isNull(), F.struct("feed", "date_text"))
    )
    weekly_delivery = checkpointed(
        aggregate_weekly_delivery(
            daily_delivery, PACKAGE.prices.measures, PACKAGE.weeks, also_by=["unread"]
        )
    )

    def write_report() -> DataFrame:
        delivery = weekly_delivery.filter("unread IS NULL AND code IS NOT NULL").drop(
            "unread"
        )
        report = _publish_report(
            build_supplier_report(PACKAGE.lines(plan), delivery, PACKAGE),
            folder,
            "package",
        )
        write_table(rollup_total_spend(report), folder, "totals")
        return report

    def quarantine_undated_rows() -> None:
        invalid_dates = (
            weekly_delivery.filter(F.col("unread.feed") == VERIFICATION)
            .select("unread.date_text")
            .distinct()
        )
        undated_verification = _filter_by_date_text(
            verification, invalid_dates
        ).withColumn("report_date", F.lit(None).cast("date"))
        undated_rows = selection.of_feed(
            feed_rows(
                ad_server.filter("report_date IS NULL"), undated_verification, "package"
            )
        )
        if undated_count := write_table(undated_rows, folder, "undated_rows").count():
            log.warning(
                "%d feed rows have no readable date; see %s/undated_rows",
                undated_count,
                folder,
            )

    return run_concurrently(spark, [write_report, quarantine_undated_rows])[0]


def _filter_by_date_text(verification: DataFrame, date_strings: DataFrame) -> DataFrame:
    """Return rows whose ``date_text`` is null or in ``date_strings``. Short lists use ``isin`` for predicate pushdown."""
    date_values = [
        row.date_text for row in date_strings.dropna().take(_MAX_IN_LIST_SPELLINGS + 1)
    ]
    if len(date_values) <= _MAX_IN_LIST_SPELLINGS:
        return verification.filter(
            F.col("date_text").isNull() | F.col("date_text").isin(date_values)
        )
    matched_rows = salted_join(
        verification,
        date_strings,
        ["date_text"],
        ["placement", "media_property"],
        "left_semi",
    )
    return verification.filter("date_text IS NULL").unionByName(matched_rows)


def spend_totals(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Roll up the package report's spend across all weeks into supplier, advertiser and grand totals."""
    return rollup_total_spend(_build_report(spark, data_dir, PACKAGE, selection))
