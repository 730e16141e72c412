"""Weekly paid-search reports.

Cost per click is always a ratio of sums, never a mean of ratios. It is null when there are no clicks,
unless ``infinite_cpc`` is set, in which case it follows floating-point division by zero.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.weeks import WEEK_COLUMNS
from spendlens.operators.search import (
    ACCOUNT_KEY,
    build_account_report,
    get_local_accounts,
    union_search_feeds,
    build_tactic_report,
    aggregate_weekly_performance,
    with_infinite_cpc,
)
from spendlens.operators.selection import SELECT_ALL, Selection
from spendlens.plans.ingest.loads import load_search_workbooks
from spendlens.sinks.reports import (
    SEARCH_ACCOUNT_LAYOUT,
    SEARCH_TACTIC_LAYOUT,
    WORKBOOKS,
    ReportLayout,
    publish_report,
)
from spendlens.sinks.tables import write_table
from spendlens.sources.inbox import Inbox
from spendlens.sources.tables import (
    SEARCH_FEEDS,
    read_tables_without_landed_at,
    read_table,
)
from spendlens.sources.workbooks import (
    SEARCH_SHEETS,
    get_latest_workbook_rows,
    find_layout_errors,
)
from spendlens.workspace import run_concurrently, get_job_folder


def search_by_tactic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = SELECT_ALL,
    infinite_cpc: bool = False,
) -> DataFrame:
    """Report weekly impressions, clicks, cost and cost per click by tactic across both engines.

    Unmapped campaigns appear under a null tactic, and a campaign mapped twice is counted twice. Writes
    one workbook per advertiser.
    """
    engine_a, engine_b, campaign_map = read_tables_without_landed_at(
        spark, data_dir, *SEARCH_FEEDS, "campaign_tactics"
    )
    report = build_tactic_report(
        selection.of_feed(union_search_feeds(engine_a, engine_b)),
        selection.of_advertisers(campaign_map),
    )
    report = with_infinite_cpc(report) if infinite_cpc else report
    return publish_report(
        report,
        get_job_folder(spark, output_dir, "search_by_tactic"),
        SEARCH_TACTIC_LAYOUT,
        [WORKBOOKS],
    )


def search_by_account(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = SELECT_ALL,
    infinite_cpc: bool = False,
) -> DataFrame:
    """Report the weekly performance of each advertiser's local account on engine A.

    Writes one workbook per advertiser.
    """
    engine_a, advertisers = read_tables_without_landed_at(
        spark, data_dir, "search_a_daily", "advertisers"
    )
    report = build_account_report(selection.of_feed(engine_a), advertisers)
    report = with_infinite_cpc(report) if infinite_cpc else report
    return publish_report(
        report,
        get_job_folder(spark, output_dir, "search_by_account"),
        SEARCH_ACCOUNT_LAYOUT,
        [WORKBOOKS],
    )


def build_workbook_reports(records: DataFrame) -> DataFrame:
    """Build the tactic report for each workbook's latest readable revision, using its own campaign mapping."""
    latest_rows = get_latest_workbook_rows(records)
    report = build_tactic_report(
        latest_rows.filter("engine IS NOT NULL").drop("tactic"),
        latest_rows.filter("sheet = 'all'"),
        ["file_id", "advertiser_id"],
    )
    key_columns = ["file_id", *WEEK_COLUMNS, "tactic"]
    return report.select(*key_columns, *report.drop(*key_columns).columns)


def _publish_per_workbook(
    report: DataFrame,
    records: DataFrame,
    folder: str,
    layout: ReportLayout,
    *required_sheets: str
) -> DataFrame:
    layout_errors = find_layout_errors(
        records, {name: SEARCH_SHEETS[name] for name in required_sheets}
    )
    tasks = [
        lambda: publish_report(
            report, folder, layout, [WORKBOOKS], workbook_per="file_id"
        ),
        lambda: write_table(
            layout_errors.filter("problem = 'missing_sheet'").drop("header"),
            folder,
            "missing_sheets",
        ),
    ]
    return run_concurrently(report.sparkSession, tasks)[0]


def search_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    advertiser_folders: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build a weekly report by tactic from each three-sheet search workbook.

    Writes one report workbook per input workbook and quarantines unreadable inputs. Missing sheets
    are treated as empty and recorded in ``missing_sheets``.
    """
    folder = get_job_folder(spark, output_dir, "search_from_workbooks")
    records = load_search_workbooks(Inbox(spark, data_dir, advertiser_folders), folder)
    return _publish_per_workbook(
        build_workbook_reports(records),
        records,
        folder,
        SEARCH_TACTIC_LAYOUT,
        *SEARCH_SHEETS
    )


def search_account_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str | None = None,
    infinite_cpc: bool = False,
    advertiser_folders: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build a weekly report for one engine A account from each search workbook.

    ``account`` defaults to each advertiser's local account. Writes one report workbook per input
    workbook that has rows for the account, quarantines invalid inputs and records missing sheets in
    ``missing_sheets``.
    """
    folder = get_job_folder(spark, output_dir, "search_account_from_workbooks")
    records = load_search_workbooks(Inbox(spark, data_dir, advertiser_folders), folder)
    weekly_metrics = aggregate_weekly_performance(
        get_latest_workbook_rows(records).filter("engine = 'a'"),
        ["file_id", *ACCOUNT_KEY],
    )
    if account is None:
        weekly_metrics = weekly_metrics.join(
            get_local_accounts(read_table(spark, data_dir, "advertisers")),
            list(ACCOUNT_KEY),
            "left_semi",
        )
    else:
        weekly_metrics = weekly_metrics.filter(F.col("account") == account)
    report = weekly_metrics.select(
        "file_id", *WEEK_COLUMNS, *ACCOUNT_KEY, "impressions", "clicks", "cost", "cpc"
    )
    report = with_infinite_cpc(report) if infinite_cpc else report
    return _publish_per_workbook(
        report, records, folder, SEARCH_ACCOUNT_LAYOUT, "Engine A"
    )
