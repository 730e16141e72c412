"""Export the agency-wide reports as per-advertiser files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.search import union_search_feeds, build_tactic_report
from spendlens.operators.spend import build_spend_report
from spendlens.sinks.csv_reports import read_csv, with_row_numbers, write_csv
from spendlens.sinks.reports import SPEND_LAYOUT, SEARCH_TACTIC_LAYOUT
from spendlens.sinks.tables import write_table
from spendlens.sinks.workbooks import write_workbooks
from spendlens.sources.tables import (
    SEARCH_FEEDS,
    SPEND_INPUTS,
    read_tables_without_landed_at,
)
from spendlens.workspace import run_concurrently, get_job_folder


def export_spend_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the combined spend report as sorted CSV files and return the rows read back from them.

    ``row_no`` is each row's position in its advertiser's files, so it can be used to verify the sort order.
    """
    folder = get_job_folder(spark, output_dir, "export_spend_csv")
    report = build_spend_report(
        *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
    ).drop("unpriced_lines")
    saved_report = write_table(report, folder, "report")
    csv_rows = with_row_numbers(
        read_csv(
            spark,
            write_csv(saved_report, folder, SPEND_LAYOUT.order),
            saved_report.schema,
        )
    )
    return csv_rows.select(
        "advertiser_id", "row_no", *saved_report.drop("advertiser_id").columns
    )


def export_report_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one workbook per advertiser with ``spend`` and ``search`` sheets, and return the manifest."""
    folder = get_job_folder(spark, output_dir, "export_report_workbooks")
    engine_a, engine_b, campaign_map = read_tables_without_landed_at(
        spark, data_dir, *SEARCH_FEEDS, "campaign_tactics"
    )
    reports = {
        SPEND_LAYOUT: build_spend_report(
            *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
        ),
        SEARCH_TACTIC_LAYOUT: build_tactic_report(
            union_search_feeds(engine_a, engine_b), campaign_map
        ),
    }
    saved_reports = run_concurrently(
        spark,
        [
            partial(write_table, df, folder, layout.sheet)
            for layout, df in reports.items()
        ],
    )
    return write_workbooks(
        [layout.as_sheet(df) for layout, df in zip(reports, saved_reports)], folder
    )
