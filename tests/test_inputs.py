"""Tests that bad input is reported: files with missing columns, files with no advertiser, and empty files."""

import json

import pyarrow.parquet as pq
import pytest

from spendlens.operators.frames import MissingColumnError
from spendlens.plans.ingest.columns import audit_input_columns
from spendlens.plans.search.reports import search_account_from_workbooks
from spendlens.plans.spend.landed import run_reports_from_files, spend_from_landed_files
from spendlens.plans.spend.reports import spend_combined
from spendlens.sources.inbox import ALIASES_FILE
from spendlens.sources.tables import (
    DELIVERY_FEEDS,
    SEARCH_FEEDS,
    read_tables_without_landed_at,
    read_table,
)
from spendlens.streaming.delivery import stream_reconcile_delivery
from spendlens.streaming.ingest import stream_report_ingest
from tests.comparison import assert_rows
from tests.inputs import (
    add_parquet_file,
    to_arrow_table,
    day,
    write_raw_files,
    write_tables,
)
from tests.test_reports import PLAN, VERIFIED
from tests.workbook_files import make_workbook

VERIFICATION_FILE = "Date,Placement Name,Billable Impressions\n10/1/17,AAAAA1,1000"


def make_plan_workbook(rate: int) -> bytes:
    return make_workbook(
        {"2h": [["Name", "Cost method", "Rate"], ["AAAAA1", "CPMV", rate]]}
    )


@pytest.mark.parametrize("faulty", ["a [first] 100%+.parquet", "z last.parquet"])
def test_missing_column_error_names_column_and_file(spark, tmp_path, address, faulty):
    for name, rows in {
        "plan_lines": PLAN,
        "ad_server_daily": [],
        "verification_daily": VERIFIED,
    }.items():
        add_parquet_file(tmp_path, name, rows)
    incomplete_table = to_arrow_table("verification_daily", VERIFIED).drop_columns(
        "billable_impressions"
    )
    pq.write_table(incomplete_table, tmp_path / "verification_daily.parquet" / faulty)
    for job in (spend_combined, stream_reconcile_delivery):
        with pytest.raises(
            MissingColumnError, match="verification_daily lacks billable_impressions in"
        ) as exc_info:
            job(spark, address(tmp_path))
        assert faulty in str(exc_info.value)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("plan_lines", "sheet_no"),
        ("plan_lines", "rate"),
        ("plan_lines", "supplier"),
        ("ad_server_daily", "report_date"),
        ("ad_server_daily", "landed_at"),
        ("plan_workbooks", "body"),
    ],
)
def test_missing_column_is_distinguished_from_all_null_column(
    spark, tmp_path, name, column
):
    add_parquet_file(tmp_path, name, [{column: None}])
    assert read_table(spark, str(tmp_path), name).count() == 1
    pq.write_table(
        to_arrow_table(name, [{}]).drop_columns(column),
        tmp_path / f"{name}.parquet" / "short.parquet",
    )
    with pytest.raises(MissingColumnError, match=f"lacks {column} in .*short.parquet"):
        read_table(spark, str(tmp_path), name)


def test_remote_schema_check_runs_one_job_regardless_of_file_count(
    spark, tmp_path, on_store
):
    def count_jobs(num_files: int) -> int:
        for _ in range(num_files):
            add_parquet_file(tmp_path / str(num_files), "verification_daily", VERIFIED)
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"checking {num_files} files"
        )
        read_table(spark, on_store(tmp_path / str(num_files)), "verification_daily")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"checking {num_files} files"
            )
        )

    assert count_jobs(2) == count_jobs(200) == 1


def test_single_file_schema_check_runs_no_job_even_for_empty_table(
    spark, tmp_path, address
):
    data_dir = address(write_tables(tmp_path / "all 100%"))
    pq.write_table(
        to_arrow_table("plan_lines", []).drop_columns("rate"),
        next(tmp_path.glob("*/plan_lines.parquet")),
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", data_dir)
    read_table(spark, data_dir, "verification_daily")
    with pytest.raises(
        MissingColumnError, match="plan_lines lacks rate in .*plan_lines.parquet"
    ):
        read_table(spark, data_dir, "plan_lines")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(data_dir)


def test_audit_reports_files_with_missing_or_all_null_columns(
    spark, tmp_path, output_dir, address
):
    counts = {
        "sound": [5, None, 7],
        "padded 5%": [None, None],
        "short": [1],
        "also short": [1, 2],
        "no rows": [],
    }
    for advertiser_id, (name, values) in enumerate(counts.items()):
        table = to_arrow_table(
            "verification_daily", [{"billable_impressions": value} for value in values]
        )
        folder = (
            tmp_path / "verification_daily.parquet" / f"advertiser_id={advertiser_id}"
        )
        folder.mkdir(parents=True)
        columns_to_drop = [
            "advertiser_id",
            *["billable_impressions"] * name.endswith("short"),
        ]
        pq.write_table(table.drop_columns(columns_to_drop), folder / name)

    audit = audit_input_columns(
        spark, address(tmp_path), output_dir, tables=["verification_daily"] * 2
    )
    assert_rows(
        audit.filter(
            "column_name IN ('advertiser_id', 'billable_impressions', 'placement')"
        ).drop("table_name"),
        [
            ("advertiser_id", 8, 0, 4, 0, 0),
            ("billable_impressions", 8, 6, 1, 1, 2),
            ("placement", 8, 8, 0, 4, 0),
        ],
    )
    files = spark.read.parquet(str(output_dir / "audit_input_columns/file_columns"))
    assert_rows(
        files.filter("column_name = 'billable_impressions'").selectExpr(
            "substring_index(file, '/', -1)", "status"
        ),
        [
            ("sound", "filled"),
            ("padded 5%", "blank"),
            ("short", "absent"),
            ("also short", "absent"),
        ],
    )


def test_audit_rejects_unknown_table(spark, empty_dir):
    with pytest.raises(ValueError, match="no input table mistyped"):
        audit_input_columns(spark, empty_dir, tables=["mistyped"])


def corrupt_all_but_footer(data_dir, table_name: str) -> None:
    (path,) = (data_dir / f"{table_name}.parquet").iterdir()
    body = path.read_bytes()
    footer = body[-pq.read_metadata(path).serialized_size - 8 :]
    # Deliberately zero out everything except the Parquet footer, so reading row data fails.
    path.write_bytes(bytes(len(body) - len(footer)) + footer)


def test_schema_check_reads_no_rows_from_valid_files(spark, tmp_path):
    rows = {
        "plan_lines": PLAN,
        "exchange_daily": [{"report_date": day("2017-10-01"), "site": "é"}, {}],
    }
    for name in rows:
        add_parquet_file(tmp_path, name, rows[name])
        corrupt_all_but_footer(tmp_path, name)
        read_table(spark, str(tmp_path), name)


def test_report_feed_schema_check_reads_only_parquet_footers(spark, tmp_path, address):
    feeds = (*DELIVERY_FEEDS, *SEARCH_FEEDS)
    for name in feeds:
        add_parquet_file(tmp_path, name, [{"advertiser_id": 1}, {"advertiser_id": 2}])
        corrupt_all_but_footer(tmp_path, name)
    assert not any(
        "landed_at" in feed.columns
        for feed in read_tables_without_landed_at(spark, address(tmp_path), *feeds)
    )


def test_folders_map_to_advertisers_and_unmapped_or_empty_files_are_quarantined(
    spark, tmp_path, output_dir
):
    data_dir = write_raw_files(
        tmp_path / "in box",
        {
            ALIASES_FILE: json.dumps({"advertiser_folders": {"north": 1}}),
            **{
                f"plan_workbooks/{name}/plan.xlsx": make_plan_workbook(rate)
                for name, rate in {"north": 1, "so uth": 2, "who": 3}.items()
            },
            **{
                f"verification_files/{name}week.csv": VERIFICATION_FILE
                for name in ("north/", "so uth/", "")
            },
            **dict.fromkeys(
                [
                    "plan_workbooks/north/é 5%.xlsx",
                    "verification_files/1/none.csv",
                    "report_files/1/none.csv",
                ],
                "",
            ),
            "report_files/who/download.csv": "Report Fields\nPlacement,Impressions,Clicks\nGrand Total:,0,0",
        },
    )
    report = spend_from_landed_files(
        spark, data_dir, output_dir, advertiser_folders={"so uth": 2}
    )
    assert_rows(report.select("advertiser_id", "spend"), [(1, 1), (2, 2)])

    def read_quarantine(relative_path: str, reason_column: str = "reason"):
        return spark.read.parquet(str(output_dir / relative_path)).select(
            "advertiser_id", "file_name", reason_column
        )

    rejected_plans = [
        (None, "plan.xlsx", "no_advertiser"),
        (1, "é 5%.xlsx", "unreadable: the file is empty"),
    ]
    assert_rows(
        read_quarantine("spend_from_landed_files/plan_records/record=rejected"),
        rejected_plans,
    )
    rejected_verification = [
        (None, "week.csv", "no_advertiser"),
        (1, "none.csv", "no_header"),
    ]
    assert_rows(
        read_quarantine("spend_from_landed_files/verification_lines/record=rejected"),
        rejected_verification,
    )
    rejected_reports = [
        (None, "download.csv", "no_advertiser"),
        (1, "none.csv", "no_header"),
    ]
    assert_rows(
        read_quarantine(
            "spend_from_landed_files/report_checks/outcome=quarantined", "status"
        ),
        rejected_reports,
    )
    stream_report_ingest(spark, data_dir, output_dir)
    assert_rows(
        read_quarantine("stream_report_ingest/quarantine", "status"), rejected_reports
    )


def test_sheets_and_budget_month_are_configurable(spark, tmp_path):
    header = [
        "Name",
        "Supplier",
        "Cost method",
        "2017-10 - Planned Cost",
        "2018-03 - Planned Cost",
    ]
    sheets = {
        "autumn": [header, ["A", "first", "CPA", 40, 80]],
        "it's spring": [header, ["A", "second", "CPA", 400, 800]],
    }
    data_dir = write_tables(
        tmp_path,
        advertisers=[{"report_kind": "budgeted"}],
        plan_workbooks=[{"body": make_workbook(sheets)}],
        verification_files=[{"body": VERIFICATION_FILE}],
    )
    report = run_reports_from_files(
        spark, data_dir, sheets=["it's spring"], budget_month="2018-03"
    )
    assert_rows(report.select("supplier", "spend"), [("second", 200)])
    with pytest.raises(ValueError, match="budget month"):
        run_reports_from_files(spark, data_dir, budget_month="March")


def test_account_and_infinite_cpc_are_configurable(spark, tmp_path, output_dir):
    rows = [
        [day(f"2017-10-{n:02}"), "Stores", 0, cost]
        for n, cost in ((1, 2), (8, -2), (15, 0), (22, None))
    ]
    engine_a = [
        ["Day", "Account", "Clicks", "Cost"],
        *rows,
        [day("2017-10-01"), "stores", 1, 1],
    ]
    files = {"a.xlsx": {"Engine A": engine_a}, "b.xlsx": {"Engine B": engine_a}}
    data_dir = write_raw_files(
        tmp_path / "in",
        {
            f"search_workbooks/7/{name}": make_workbook(sheets)
            for name, sheets in files.items()
        },
    )
    report = search_account_from_workbooks(
        spark, data_dir, output_dir, account="Stores", infinite_cpc=True
    )
    assert_rows(
        report.selectExpr("week", "string(cpc)"),
        [(40, "Infinity"), (41, "-Infinity"), (42, "NaN"), (43, None)],
    )
    folder = output_dir / "search_account_from_workbooks"
    assert len(list(folder.glob("workbooks/*.xlsx"))) == 1
    assert_rows(
        spark.read.parquet(str(folder / "missing_sheets")).select("sheet"),
        [("Engine A",)],
    )
