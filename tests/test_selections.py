"""Tests for runs filtered by advertiser or date range: result rows, output files and table scans."""

import re

import pytest

from spendlens import cli
from spendlens.operators.spend import build_spend_report
from spendlens.plans.spend.by_kind import run_reports_for_period, run_selected_reports
from spendlens.sources.tables import SPEND_INPUTS, read_tables
from tests.comparison import assert_records, assert_rows, run_reference_sql
from tests.inputs import day, write_tables
from tests.plans import get_physical_plan, get_scanned_columns
from tests.test_reports import PLAN, VERIFIED
from tests.test_restarts import get_file_mtimes


def get_pushed_filters(df, table: str) -> list[str]:
    return re.findall(
        rf"{table}\.parquet.*PushedFilters: \[(.*?)\], ReadSchema",
        get_physical_plan(df),
    )


def test_plan_lines_are_scanned_at_most_once(spark, sample_dir):
    report_df = build_spend_report(*read_tables(spark, sample_dir, *SPEND_INPUTS))
    report_df.collect()
    assert (
        sum("cost_method" in columns for columns in get_scanned_columns(report_df)) <= 1
    )


def test_filtered_run_counts_only_days_in_range_and_preserves_other_outputs(
    spark, tmp_path, output_dir
):
    verification_rows = [
        *VERIFIED,
        *(VERIFIED[0] | {"date_text": text} for text in ("2017-10-07", "soon")),
    ]
    data_dir = write_tables(
        tmp_path,
        advertisers=[
            {"advertiser_id": 1, "report_kind": "budgeted"},
            {"advertiser_id": 2, "report_kind": "package"},
        ],
        plan_lines=[
            line | {"advertiser_id": advertiser_id}
            for advertiser_id in (1, 2, 3)
            for line in PLAN[:2]
        ],
        verification_daily=[
            row | {"advertiser_id": advertiser_id}
            for advertiser_id in (1, 2, 3)
            for row in verification_rows
        ],
    )

    def run_reports(*advertiser_ids: int):
        report_df = run_selected_reports(
            spark,
            data_dir,
            output_dir,
            advertiser_ids,
            day("2017-10-07"),
            day("2017-10-07"),
        )
        return report_df.select(
            "advertiser_id", "week", "spend", "start_date", "unknown_lines"
        )

    assert_rows(run_reports(1), [(1, 40, 105, day("2017-10-01"), None)])
    mtimes_before = get_file_mtimes(output_dir)
    assert_rows(run_reports(2, 3), [(2, 40, 25, None, 1)])
    assert (
        any(path.suffix == ".xlsx" for path in mtimes_before)
        and mtimes_before.items() < get_file_mtimes(output_dir).items()
    )


def test_rejects_end_date_before_start_date(spark, empty_dir):
    with pytest.raises(ValueError, match="ends on 2017-09-02, before it starts"):
        run_reports_for_period(spark, empty_dir, last_day=day("2017-09-02"))


def test_cli_applies_advertiser_and_date_filters(spark, awkward_dir, output_dir):
    cli.main(
        [
            "search_by_tactic",
            awkward_dir,
            str(output_dir),
            "--advertisers",
            "1",
            "2",
            "--first-day",
            "2018-01-01",
        ]
    )
    reference_rows = run_reference_sql("search_by_tactic", awkward_dir)
    expected = [
        row
        for row in reference_rows
        if row["advertiser_id"] in (1, 2) and row["week_year"] == 2018
    ]
    assert_records(
        spark.read.parquet(str(output_dir / "search_by_tactic/report")), expected
    )
