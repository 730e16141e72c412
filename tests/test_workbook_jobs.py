"""Compare workbook ingestion jobs against row-by-row Python reference implementations."""

import datetime
import re
from collections import defaultdict
from itertools import pairwise

from spendlens.plans.history.plan_revisions import (
    TERM_COLUMNS,
    merge_plan_revisions,
    plan_revision_changes,
)
from spendlens.plans.search.reports import (
    search_account_from_workbooks,
    search_from_workbooks,
)
from spendlens.sources.workbooks import PLAN_COLUMNS, PLAN_SHEETS, SEARCH_SHEETS
from tests.comparison import assert_records, assert_rows, run_reference_sql
from tests.inputs import read_input_rows, write_tables
from tests.workbook_files import open_workbook


def cast_value(value, data_type: str):
    if data_type == "string" or value is None:
        return value
    if data_type == "date":
        if isinstance(value, datetime.date):
            return value
        match = re.fullmatch(
            r"(\d{4})[/-](\d\d?)[/-](\d\d?)|(\d{4})(\d\d)(\d\d)",
            value.strip(" "),
            re.ASCII,
        )
        try:
            return match and datetime.date(
                *(int(part) for part in match.groups() if part)
            )
        except ValueError:
            return None
    if isinstance(value, str) and not re.fullmatch(r"-?\d+(\.\d+)?", value):
        return None
    number = float(value)
    if data_type == "double":
        return number
    return int(number) if number.is_integer() else None


def parse_sheet_rows(sheet: dict, schema: dict) -> list[dict]:
    letter_by_header = {}
    for letter, header in sheet.get(1, {}).items():
        letter_by_header.setdefault(header, letter)
    return [
        {"row_ord": row_number}
        | {
            name: cast_value(cells.get(letter_by_header.get(header)), data_type)
            for name, (header, data_type) in schema.items()
        }
        for row_number, cells in sheet.items()
        if row_number > 1
    ]


def opened(data_dir: str, table: str) -> list[dict]:
    """Return a table's file records, oldest first, each with its parsed ``sheets`` (None if unreadable)."""
    files = sorted(
        read_input_rows(data_dir, table),
        key=lambda file: (file["landed_at"], file["file_id"]),
    )
    return [
        file | {"sheets": open_workbook(file["body"], skip_empty=True)}
        for file in files
    ]


def load_revisions(data_dir: str, table: str) -> list[list[dict]]:
    revisions_by_workbook = defaultdict(list)
    for file in opened(data_dir, table):
        if file["sheets"] is not None:
            revisions_by_workbook[file["advertiser_id"], file["file_name"]].append(file)
    return list(revisions_by_workbook.values())


def parse_plan_rows(file: dict) -> list[dict]:
    return [
        file | {"sheet": name, "sheet_no": sheet_no} | row
        for sheet_no, (name, sheet) in enumerate(
            (file["sheets"] or {}).items(), start=1
        )
        if "Name" in sheet.get(1, {}).values()
        for row in parse_sheet_rows(sheet, PLAN_COLUMNS)
    ]


def index_by_placement_number(file: dict) -> dict[tuple, dict]:
    return {
        (row["sheet"], row["placement_number"]): row
        for row in parse_plan_rows(file)
        if row["placement_number"]
    }


def parse_search_sheet(file: dict, sheet_name: str) -> list[dict]:
    return parse_sheet_rows(
        (file["sheets"] or {}).get(sheet_name, {}), SEARCH_SHEETS[sheet_name]
    )


def parse_engine_rows(file: dict) -> list[dict]:
    return [
        file | {"engine": engine, "account": None} | row
        for engine in "ab"
        for row in parse_search_sheet(file, f"Engine {engine.upper()}")
    ]


def select_keys(row: dict, *keys: str) -> dict:
    return {key: row[key] for key in keys}


def test_merged_plan_matches_sequential_upsert_of_revisions(
    spark, data_dir, output_dir
):
    expected = []
    for revisions in load_revisions(data_dir, "plan_workbooks"):
        merged_lines = {}
        for file in revisions:
            for key, line in index_by_placement_number(file).items():
                merged_lines[key] = (
                    merged_lines.get(key, {"first_landed_at": file["landed_at"]}) | line
                )
        expected += [
            line | {"is_deleted": key not in index_by_placement_number(revisions[-1])}
            for key, line in merged_lines.items()
        ]

    assert_records(merge_plan_revisions(spark, data_dir, output_dir), expected)
    assert_records(merge_plan_revisions(spark, data_dir, output_dir), expected)
    all_rows = [
        row
        for file in opened(data_dir, "plan_workbooks")
        for row in parse_plan_rows(file)
    ]
    unnumbered_df = spark.read.parquet(
        str(output_dir / "merge_plan_revisions/unnumbered_lines")
    )
    assert unnumbered_df.count() == sum(
        row["placement_number"] is None for row in all_rows
    )


def test_revision_changes_match_diff_of_consecutive_revisions(spark, data_dir):
    expected = []
    for old_file, new_file in (
        pair
        for revisions in load_revisions(data_dir, "plan_workbooks")
        for pair in pairwise(revisions)
    ):
        old_lines = index_by_placement_number(old_file)
        new_lines = index_by_placement_number(new_file)
        for key in old_lines | new_lines:
            old, new = old_lines.get(key, {}), new_lines.get(key, {})
            changed_fields = (
                ",".join(
                    name for name in sorted(TERM_COLUMNS) if old[name] != new[name]
                )
                if old and new
                else None
            )
            change_type = "changed" if old and new else "added" if new else "removed"
            costs = old.get("planned_cost"), new.get("planned_cost")
            if changed_fields != "":
                line_key = (new_file["file_id"], *key, new_file["advertiser_id"])
                expected.append(
                    (
                        *line_key,
                        old_file["file_id"],
                        change_type,
                        changed_fields,
                        *costs,
                    )
                )
    assert_rows(plan_revision_changes(spark, data_dir), expected)


def test_builds_tactic_report_per_latest_search_workbook(
    spark, data_dir, tmp_path, output_dir
):
    latest_files = {
        revisions[-1]["file_id"]: revisions[-1]
        for revisions in load_revisions(data_dir, "search_workbooks")
    }
    # Use file_id as advertiser_id so the tactic report's reference SQL aggregates each workbook separately.
    reference_dir = write_tables(
        tmp_path,
        search_a_daily=[
            select_keys(row, "report_date", "campaign", "impressions", "clicks", "cost")
            | {"advertiser_id": file_id}
            for file_id, file in latest_files.items()
            for row in parse_engine_rows(file)
        ],
        campaign_tactics=[
            select_keys(row, "campaign", "tactic") | {"advertiser_id": file_id}
            for file_id, file in latest_files.items()
            for row in parse_search_sheet(file, "all")
        ],
    )
    expected = [
        row | latest_files[row["advertiser_id"]]
        for row in run_reference_sql("search_by_tactic", reference_dir)
    ]

    assert_records(search_from_workbooks(spark, data_dir, output_dir), expected)
    job_dir = output_dir / "search_from_workbooks"
    written_files = {path.name for path in job_dir.glob("workbooks/*.xlsx")}
    assert written_files == {f"file_id={row['file_id']}.xlsx" for row in expected}
    missing_sheets = [
        (file["file_id"], name)
        for file in opened(data_dir, "search_workbooks")
        for name in SEARCH_SHEETS
        if file["sheets"] is not None and name not in file["sheets"]
    ]
    assert_rows(
        spark.read.parquet(str(job_dir / "missing_sheets")).select("file_id", "sheet"),
        missing_sheets,
    )


def test_builds_account_report_per_latest_search_workbook(spark, data_dir, tmp_path):
    latest_files = {
        revisions[-1]["file_id"]: revisions[-1]
        for revisions in load_revisions(data_dir, "search_workbooks")
    }
    accounts = {
        row["advertiser_id"]: row["local_account"]
        for row in read_input_rows(data_dir, "advertisers")
    }
    reference_dir = write_tables(
        tmp_path,
        advertisers=[
            {
                "advertiser_id": file_id,
                "local_account": accounts.get(file["advertiser_id"]),
            }
            for file_id, file in latest_files.items()
        ],
        search_a_daily=[
            select_keys(row, *SEARCH_SHEETS["Engine A"]) | {"advertiser_id": file_id}
            for file_id, file in latest_files.items()
            for row in parse_search_sheet(file, "Engine A")
        ],
    )
    expected = [
        row | latest_files[row["advertiser_id"]]
        for row in run_reference_sql("search_by_account", reference_dir)
    ]
    assert_records(search_account_from_workbooks(spark, data_dir), expected)


def keep_latest_file_rows(rows: list[dict], files: list[dict]) -> list[dict]:
    file_sort_keys = {
        file["file_id"]: (file["landed_at"], file["file_id"]) for file in files
    }
    rows_by_key = defaultdict(lambda: defaultdict(list))
    for row in rows:
        rows_by_key[row["advertiser_id"], row["report_date"], row["placement"]][
            file_sort_keys[row["file_id"]]
        ].append(row)
    return [
        row
        for rows_by_file in rows_by_key.values()
        for row in rows_by_file[max(rows_by_file)]
    ]


def to_plan_line(row: dict) -> dict:
    dates = {
        name: row[name] and row[name].isoformat()
        for name in ("flight_start", "flight_end")
    }
    terms = select_keys(
        row,
        "line_name",
        "placement_number",
        "supplier",
        "cost_method",
        "rate",
        "planned_cost",
        "month_cost",
    )
    source_location = select_keys(
        row, "advertiser_id", "sheet", "sheet_no", "row_ord"
    ) | {"source_file": row["file_name"]}
    return source_location | terms | dates


def get_latest_plan_lines(data_dir: str) -> list[dict]:
    return [
        to_plan_line(row)
        for revisions in load_revisions(data_dir, "plan_workbooks")
        for row in parse_plan_rows(revisions[-1])
    ]
