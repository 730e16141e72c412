"""Publish reports as CSV files, workbooks or both."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from spendlens.functions.weeks import WEEK_COLUMNS
from spendlens.sinks.csv_reports import write_csv
from spendlens.sinks.tables import write_table
from spendlens.sinks.workbooks import Sheet, write_workbooks
from spendlens.workspace import run_concurrently

CSV = "csv"
WORKBOOKS = "workbooks"


class ReportLayout(NamedTuple):
    """The sheet name, sort columns and amount column for a report type.

    Reports that may exceed the sheet row limit set ``rows_per_volume`` to split into multiple workbooks.
    """

    sheet: str
    order: tuple[str, ...]
    amount: str
    rows_per_volume: int | None = None

    def as_sheet(self, report_df: DataFrame) -> Sheet:
        """Wrap a materialized report in a workbook sheet with this layout."""
        return Sheet(self.sheet, report_df, self.order, self.amount)


SPEND_LAYOUT = ReportLayout("spend", (*WEEK_COLUMNS, "supplier"), "spend")
SEARCH_TACTIC_LAYOUT = ReportLayout("search", (*WEEK_COLUMNS, "tactic"), "cost")
SEARCH_ACCOUNT_LAYOUT = ReportLayout("search", WEEK_COLUMNS, "cost")


def publish_report(
    report_df: DataFrame,
    folder: str,
    layout: ReportLayout,
    formats: Collection[str],
    workbook_per: str = "advertiser_id",
) -> DataFrame:
    """Materialize a report as the table ``folder/report``, export it in each format and return the table."""
    materialized_df = write_table(report_df, folder, "report")
    write_report_files(materialized_df, folder, layout, formats, workbook_per)
    return materialized_df


def write_report_files(
    report_df: DataFrame,
    folder: str,
    layout: ReportLayout,
    formats: Collection[str],
    workbook_per: str = "advertiser_id",
    keep_others: bool = False,
) -> None:
    """Write a materialized report in each format. ``keep_others`` preserves the files of advertisers not in the report."""
    sheets = [layout.as_sheet(report_df)]
    writers = {
        CSV: lambda: write_csv(report_df, folder, layout.order, keep_others),
        WORKBOOKS: lambda: write_workbooks(
            sheets, folder, workbook_per, keep_others, layout.rows_per_volume
        ),
    }
    run_concurrently(
        report_df.sparkSession, [writers[format_name] for format_name in formats]
    )
