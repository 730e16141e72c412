"""Tests for file I/O: raw file directories, CSV reports, workbooks and quarantine output."""

import csv
import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendlens.plans.ingest.feeds import validate_feed_rows, with_validation_status
from spendlens.plans.spend.exports import export_report_workbooks
from spendlens.plans.spend.landed import spend_from_landed_files
from spendlens.plans.spend.reports import spend_budgeted, spend_combined
from spendlens.sinks.csv_reports import (
    ROWS_PER_FILE,
    read_csv,
    with_row_numbers,
    write_csv,
)
from spendlens.sinks.workbooks import (
    MAX_SHEET_ROWS,
    Sheet,
    SheetTooLongError,
    write_workbooks,
)
from spendlens.sources.landed import read_landed_files
from spendlens.streaming.ingest import stream_report_ingest
from tests.comparison import assert_records, assert_rows, run_reference_sql
from tests.inputs import day, moment, read_input_rows, write_tables
from tests.workbook_files import make_workbook, open_workbook

EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        " pad ",
        "a,b",
        '"',
        'say "hi"',
        "back\\",
        "\\N",
        "NA",
        "null",
        "#note",
        "007",
        "=1+1",
        "<&>",
    ],
    *[
        "two\nlines",
        "cr\rlf\r\n",
        "tab\t",
        "bell\x07",
        "_x0041_",
        "_x0041\x07",
        "é冬😀",
        "\N{BYTE ORDER MARK}x",
    ],
]

# Synthetic ad server report whose fifth line is deliberately malformed.
MALFORMED_DOWNLOAD = """Title
Report Fields
Date,Placement,Impressions,Clicks
10/1/17,"AAAAA1_a, b",1000,4
10/2/17,cut off
Grand Total:,---,1000,4
"""


def sort_in_report_order(rows: list[dict], sort_column: str) -> list[dict]:
    return sorted(
        rows,
        key=lambda row: [
            (row[key] is None, row[key]) for key in ("week_year", "week", sort_column)
        ],
    )


def sheet_to_records(sheet: dict) -> list[dict]:
    header, *rows = sheet.values()
    return [
        {name: cells.get(letter) for letter, name in header.items()} for cells in rows
    ]


def assert_sheet_matches(sheet: dict, expected_rows: list[dict]) -> None:
    for actual, expected in zip(sheet_to_records(sheet), expected_rows, strict=True):
        assert actual | {"advertiser_id": expected["advertiser_id"]} == pytest.approx(
            expected, abs=1e-7
        )


@pytest.mark.parametrize("rows_per_file", [2, ROWS_PER_FILE])
def test_csv_round_trip_preserves_values_and_row_order(
    spark, output_dir, rows_per_file
):
    rows = [
        (1, text, index / 3) for index, text in enumerate(sorted(EDGE_CASE_TEXTS))
    ] + [(1, None, None)]
    report = spark.createDataFrame(
        rows[::-1], "advertiser_id bigint, supplier string, spend double"
    )
    path = write_csv(report, output_dir, ["supplier"], rows_per_file=rows_per_file)
    assert (len(list(output_dir.rglob("*.csv"))) == 1) == (len(rows) <= rows_per_file)
    actual_df = with_row_numbers(read_csv(spark, path, report.schema)).select(
        "row_no", *report.columns
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (row_no, *row) for row_no, row in enumerate(rows, start=1)
    ]


def test_large_advertiser_does_not_split_small_advertiser_files(spark, output_dir):
    report = spark.range(6000).selectExpr(
        "IF(id < 2000, 0, id % 40 + 1) AS advertiser_id", "id"
    )
    write_csv(report, output_dir, ["id"], rows_per_file=1000)
    large_count, *small_counts = (
        len(list(output_dir.glob(f"csv/advertiser_id={i}/*.csv"))) for i in range(41)
    )
    assert large_count > 1 and set(small_counts) == {1}


def test_sheet_over_row_limit_fails_before_writing(spark, output_dir):
    report = spark.range(MAX_SHEET_ROWS).select(F.lit(7).alias("advertiser_id"), "id")
    with pytest.raises(SheetTooLongError, match="advertiser_id 7 needs 1,048,577 rows"):
        write_workbooks([Sheet("spend", report, ["id"], "id")], output_dir)
    assert not output_dir.exists()


def test_remote_workbooks_match_local_and_overwrite_only_matching_advertisers(
    spark, output_dir, on_store
):
    def write_and_read_back(folder: Path, to_uri) -> dict[str, bytes]:
        for first_id, row_count in ((0, 3), (2, 20_000)):
            report = spark.range(3 * row_count).selectExpr(
                f"id % 3 + {first_id} AS advertiser_id", "id", "hash(id)"
            )
            manifest = write_workbooks(
                [Sheet("spend", report, ["id"], "id")], to_uri(folder), keep_others=True
            )
        assert (
            spark.read.load(
                [entry.path for entry in manifest.collect()], format="binaryFile"
            ).count()
            >= 5
        )
        assert not [path for path in (folder / "workbooks").iterdir() if path.is_dir()]
        return {
            path.name: path.read_bytes() for path in folder.glob("workbooks/*.xlsx")
        }

    remote_files = write_and_read_back(output_dir / "store", on_store)
    assert remote_files == write_and_read_back(output_dir / "mounted", str)
    sheets = [
        open_workbook(remote_files[f"advertiser_id={i}.xlsx"])["spend"] for i in (1, 2)
    ]
    assert len(remote_files) == 5 and list(map(len, sheets)) == [4, 20_001]


def test_rerun_replaces_previous_reports_with_sorted_output(
    spark, sample_dir, awkward_dir, output_dir, address
):
    spend_budgeted(spark, sample_dir, address(output_dir))
    (output_dir / "notes.txt").write_text("not ours")
    spend_budgeted(spark, awkward_dir, address(output_dir))

    expected = sort_in_report_order(
        run_reference_sql("spend_budgeted", awkward_dir), "supplier"
    )
    partitions = {
        f"advertiser_id={row['advertiser_id']}": row["advertiser_id"]
        for row in expected
    }
    folder = output_dir / "spend_budgeted"
    assert {path.name for path in folder.glob("csv/*/")} == set(partitions)
    assert {path.stem for path in folder.glob("workbooks/*.xlsx")} == set(partitions)
    assert (output_dir / "notes.txt").exists() and not list(folder.rglob("*.draft"))
    for partition, advertiser_id in partitions.items():
        expected_rows = [
            row for row in expected if row["advertiser_id"] == advertiser_id
        ]
        assert_sheet_matches(
            open_workbook((folder / f"workbooks/{partition}.xlsx").read_bytes())[
                "spend"
            ],
            expected_rows,
        )
        part_files = sorted(folder.glob(f"csv/{partition}/*.csv"))
        lines = [
            line
            for path in part_files
            for line in csv.DictReader(path.read_text("utf-8").splitlines())
        ]
        assert [(line["week"], line["supplier"]) for line in lines] == [
            (str(row["week"] or ""), row["supplier"] or "") for row in expected_rows
        ]


def test_null_suppliers_and_null_weeks_sort_last(spark, tmp_path, output_dir):
    plan = [
        {"supplier": name, "cost_method": "Free"} for name in (None, "alpha", "Zeta")
    ]
    verification = [{"date_text": text} for text in ("no week", "1/1/18", "10/1/17")]
    spend_budgeted(
        spark,
        write_tables(tmp_path, plan_lines=plan, verification_daily=verification),
        output_dir,
    )

    expected = [
        (week, supplier)
        for week in (40, 1, None)
        for supplier in ("Zeta", "alpha", None)
    ]
    (workbook_path,), (csv_path,) = output_dir.rglob("*.xlsx"), output_dir.rglob(
        "*.csv"
    )
    rows = sheet_to_records(open_workbook(workbook_path.read_bytes())["spend"])
    assert [(row["week"], row["supplier"]) for row in rows] == expected
    lines = csv.DictReader(csv_path.read_text().splitlines())
    assert [
        (int(line["week"]) if line["week"] else None, line["supplier"] or None)
        for line in lines
    ] == expected


def test_manifest_matches_exported_workbooks(spark, data_dir, output_dir):
    reports = {
        "spend": (
            sort_in_report_order(
                run_reference_sql("spend_combined", data_dir), "supplier"
            ),
            "spend",
        ),
        "search": (
            sort_in_report_order(
                run_reference_sql("search_by_tactic", data_dir), "tactic"
            ),
            "cost",
        ),
    }
    manifest = export_report_workbooks(spark, data_dir, output_dir).collect()
    assert sorted((entry.advertiser_id, entry.sheet) for entry in manifest) == sorted(
        {
            (row["advertiser_id"], sheet)
            for sheet, (rows, _) in reports.items()
            for row in rows
        }
    )
    for entry in manifest:
        report, amount_column = reports[entry.sheet]
        rows = [row for row in report if row["advertiser_id"] == entry.advertiser_id]
        amounts = [row[amount_column] for row in rows if row[amount_column] is not None]
        assert (entry.data_rows, entry.blank_amounts) == (
            len(rows),
            len(rows) - len(amounts),
        )
        assert entry.total_amount == (pytest.approx(sum(amounts)) if amounts else None)
        sheets = open_workbook(Path(entry.path.removeprefix("file:")).read_bytes())
        assert set(sheets) == {
            other.sheet
            for other in manifest
            if other.advertiser_id == entry.advertiser_id
        }
        assert_sheet_matches(sheets[entry.sheet], rows)


def test_combined_report_is_partitioned_by_week(spark, awkward_dir, output_dir):
    spend_combined(spark, awkward_dir, output_dir)
    week_df = spark.read.parquet(
        str(output_dir / "spend_combined/report/week_year=2016/week=53")
    )
    rows = run_reference_sql("spend_combined", awkward_dir)
    assert_records(
        week_df, [row for row in rows if (row["week_year"], row["week"]) == (2016, 53)]
    )


def test_spend_from_landed_files_uses_latest_version_of_resent_file(spark, tmp_path):
    def write_file(relative_path: str, body: str | bytes, mtime: int = 0) -> None:
        path = tmp_path / "in box" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode() if isinstance(body, str) else body)
        os.utime(path, (mtime, mtime))

    plan = [
        ["Name", "Supplier", "Cost method", "Rate"],
        ["AAAAA1", "É", "CPMV", 10],
        ["AAAAA1", "B", "CPM", 2],
    ]
    write_file(
        "plan_workbooks/advertiser_id=17/media plan 100%.xlsx",
        make_workbook({"2h": plan}),
    )
    write_file(
        "report_files/17/sound.csv", MALFORMED_DOWNLOAD.replace("10/2/17,cut off\n", "")
    )
    write_file("report_files/17/not text.csv", b"\xff\xfe\x00")
    write_file(
        "verification_files/17/week.csv",
        "Date,Placement Name,Billable Impressions\n10/1/17,AAAAA1,500",
    )
    write_file(
        "verification_files/17/resent/week.csv",
        "Date,Placement Name,Billable Impressions\n10/1/17,AAAAA1,700",
        60,
    )

    data_dir = str(tmp_path / "in box")
    files = read_landed_files(spark, data_dir, "plan_workbooks").select(
        "advertiser_id", "file_name", "landed_at"
    )
    assert_rows(files, [(17, "media plan 100%.xlsx", moment("1970-01-01"))])
    report = spend_from_landed_files(spark, data_dir).select(
        "advertiser_id", "supplier", "week", "spend"
    )
    assert_rows(report, [(17, "É", 40, 7), (17, "B", 40, 2)])


def test_stream_ingests_new_report_files_incrementally(spark, tmp_path, output_dir):
    def write_and_ingest(file_name: str, body: str, mtime: int):
        path = tmp_path / "in box/report_files/17" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
        os.utime(path, (mtime, mtime))
        return stream_report_ingest(spark, str(tmp_path / "in box"), output_dir).select(
            "advertiser_id", "impressions"
        )

    valid_csv = MALFORMED_DOWNLOAD.replace("10/2/17,cut off\n", "")
    assert_rows(write_and_ingest("first.csv", valid_csv, 60), [(17, 1000)])
    assert_rows(
        write_and_ingest("restated.csv", valid_csv.replace("1000", "1200"), 120),
        [(17, 1200)],
    )
    assert_rows(write_and_ingest("damaged.csv", MALFORMED_DOWNLOAD, 180), [(17, 1200)])


def test_validation_writes_every_row_unchanged(spark, awkward_dir, output_dir):
    validate_feed_rows(spark, awkward_dir, output_dir)
    output_df = spark.read.parquet(str(output_dir / "validate_feed_rows/search_b"))
    assert_records(
        output_df.drop("verdict", "outcome"),
        read_input_rows(awkward_dir, "search_b_daily"),
    )
    clean_df = output_df.filter("outcome = 'clean'")
    assert (
        clean_df.count()
        == clean_df.distinct().count()
        == output_df.filter("verdict = 'ok'").count()
        > 0
    )


def test_heavily_duplicated_row_is_accepted_once_and_all_duplicates_are_flagged(spark):
    duplicates = spark.range(25_001).selectExpr(
        "DATE '2017-10-01' AS report_date", "'sale' AS campaign", "1.5 AS cost"
    )
    assert_rows(
        with_validation_status(duplicates).groupBy("verdict").count(),
        [("ok", 1), ("repeat", 25_000)],
    )
