"""Tests for the spend journal: hand-computed cases, invariants and crash recovery. All data is synthetic."""

import csv

from pyspark.sql import functions as F

from spendlens.plans.finance.journal import JOURNAL_ACCOUNT_KEY, post_spend_journal
from tests.comparison import (
    assert_matches_reference_sql,
    assert_rows,
    run_reference_sql,
)
from tests.inputs import (
    add_parquet_file,
    day,
    corrupt_files,
    moment,
    records,
    write_tables,
)
from tests.test_files import sheet_to_records
from tests.test_restarts import get_file_mtimes, crash_before_commit
from tests.workbook_files import open_workbook

PLAN = records(
    "line_name supplier cost_method rate planned_cost flight_start flight_end month_cost",
    ("AAAAA1", "rated", "CPMV", 10, None, None, None, None),
    ("AAAAA1", "flat", "Flat", None, 500, "20171001", "20171002", None),
    ("AAAAA1", "unpriced", "CPC", 1, None, None, None, None),
    ("BBBBB1", None, "CPA", None, None, None, None, 400),
)


def verified(*rows: tuple) -> list[dict]:
    """Build verification rows dated 2017-10-01 from (placement, impressions, October landing day and time) tuples."""
    dated_rows = (
        ("10/1/17", placement, count, moment(f"2017-10-{landed_at}"))
        for placement, count, landed_at in rows
    )
    return records("date_text placement billable_impressions landed_at", *dated_rows)


def select_journal_columns(journal):
    return journal.select("supplier", F.day("run_date"), "kind", "amount", "balance")


def test_late_data_and_credits_are_written_as_adjustments_on_remote_storage(
    spark, tmp_path, output_dir, on_store
):
    verification_rows = verified(
        ("ZZZZZ9", 1, "01T23:59:59.999999"),
        ("AAAAA1", 2000, "02T00:00"),
        *[("AAAAA1", 500, "10T08:00")] * 2,
        ("AAAAA1", 0, "17T08:00"),
        (None, 700, "17T08:00"),
        ("AAAAA1", -3000, "24T08:00"),
    )
    data_dir = write_tables(
        tmp_path, plan_lines=PLAN, verification_daily=verification_rows
    )
    expected = [
        (None, 2, "original", 100, 100),
        ("flat", 9, "original", 500, 500),
        ("rated", 9, "original", 20, 20),
        ("rated", 16, "adjustment", 10, 30),
        ("flat", 30, "adjustment", -500, 0),
        ("rated", 30, "adjustment", -30, 0),
    ]
    assert_rows(
        select_journal_columns(
            post_spend_journal(spark, on_store(data_dir), on_store(output_dir))
        ),
        expected,
    )

    folder = output_dir / "post_spend_journal"
    amounts = [entry[3] for entry in expected]
    sheet = open_workbook((folder / "workbooks/advertiser_id=1.xlsx").read_bytes())[
        "journal"
    ]
    assert [row["amount"] for row in sheet_to_records(sheet)] == amounts
    (csv_path,) = folder.glob("csv/advertiser_id=1/*.csv")
    assert [
        float(line["amount"])
        for line in csv.DictReader(csv_path.read_text().splitlines())
    ] == amounts
    assert_rows(
        spark.read.parquet(str(folder / "journal/run_date=2017-10-16")).select(
            "amount"
        ),
        [(10,)],
    )


def test_resume_after_crash_matches_reference_without_rewriting_posted_runs(
    spark, awkward_dir, output_dir
):
    run_dates = sorted(
        {
            row["run_date"]
            for row in run_reference_sql("post_spend_journal", awkward_dir)
        }
    )
    partial_journal = post_spend_journal(
        spark, awkward_dir, output_dir, last_run=run_dates[1]
    )
    assert_rows(
        partial_journal.select("run_date").distinct(),
        [(run_dates[0],), (run_dates[1],)],
    )
    posted_mtimes = {
        run_dir: get_file_mtimes(run_dir)
        for run_dir in output_dir.glob("*/journal/run_date=*")
    }

    with crash_before_commit("posted_runs", str(run_dates[3])):
        post_spend_journal(spark, awkward_dir, output_dir)
    journal = post_spend_journal(spark, awkward_dir, output_dir)
    assert_matches_reference_sql(journal, "post_spend_journal", awkward_dir)
    assert len(posted_mtimes) == 2 and all(
        get_file_mtimes(run_dir) == mtimes for run_dir, mtimes in posted_mtimes.items()
    )

    totals = journal.groupBy(*JOURNAL_ACCOUNT_KEY).agg(F.sum("amount")).collect()
    balances = {tuple(account): total for *account, total in totals}
    for row in run_reference_sql("spend_combined", awkward_dir):
        assert (
            abs(
                balances.pop(tuple(row[name] for name in JOURNAL_ACCOUNT_KEY), 0)
                - (row["spend"] or 0)
            )
            < 1e-4
        )
    assert not balances


def test_incremental_posting_reads_only_new_files_and_posts_backdated_rows_in_next_run(
    spark, tmp_path, output_dir
):
    def append_and_post(*new_rows: tuple, **options):
        if new_rows:
            add_parquet_file(tmp_path, "verification_daily", verified(*new_rows))
        journal = post_spend_journal(spark, str(tmp_path), output_dir, **options)
        corrupt_files(*tmp_path.glob("*_daily.parquet"))
        return select_journal_columns(journal)

    add_parquet_file(tmp_path, "plan_lines", PLAN[:1])
    add_parquet_file(tmp_path, "ad_server_daily", [])
    original_entry = ("rated", 9, "original", 20, 20)
    assert_rows(
        append_and_post(("AAAAA1", 2000, "03T08:00"), last_run=day("2017-10-08")), []
    )
    assert_rows(append_and_post(), [original_entry])
    assert_rows(append_and_post(), [original_entry])
    assert_rows(
        append_and_post(("AAAAA1", 100, "04T08:00")),
        [original_entry, ("rated", 16, "adjustment", 1, 21)],
    )


def test_changes_below_six_decimal_places_do_not_accumulate_between_calls(
    spark, tmp_path, output_dir
):
    verification_rows = verified(
        ("AAAAA1", 4, "03T08:00"), ("AAAAA1", 4, "10T08:00"), ("AAAAA1", 10, "17T08:00")
    )
    data_dir = write_tables(
        tmp_path,
        plan_lines=[PLAN[0] | {"rate": 0.0001}],
        verification_daily=verification_rows,
    )
    assert post_spend_journal(
        spark, data_dir, output_dir, last_run=day("2017-10-09")
    ).isEmpty()
    journal = post_spend_journal(spark, data_dir, output_dir)
    assert list(map(tuple, select_journal_columns(journal).collect())) == [
        ("rated", 23, "original", 1e-6, 1.8e-6)
    ]
