"""Tests for CSV files split across many tasks. All exports are synthetic, and some are deliberately malformed."""

import bz2
import csv
import gzip
import io
import json
from collections import defaultdict
from datetime import timedelta
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from spendlens.plans.ingest.bulk_exports import (
    compute_control_totals,
    load_bulk_exports,
)
from spendlens.plans.ingest.catalog import (
    build_download_catalog,
    report_coverage_gaps,
    report_file_catalog,
)
from spendlens.sinks import tables
from spendlens.sources import csv_splits
from spendlens.sources.ad_server_reports import WholeFileReports, report_lines
from spendlens.sources.inbox import ALIASES_FILE, Inbox
from spendlens.sources.landed import read_landed_files
from spendlens.sources.verification_files import verification_lines
from spendlens.streaming.ingest import stream_report_ingest
from spendlens.workspace import run_concurrently
from tests.comparison import assert_rows
from tests.inputs import day, write_raw_files, read_input_rows
from tests.plans import get_output_row_counts, get_physical_plan
from tests.test_scale import CLUSTER_LIKE_CONFIG, share_of_largest_task

BOM = "\N{BYTE ORDER MARK}"
READERS = {
    "report_files": (Inbox.report_lines, report_lines),
    "verification_files": (Inbox.verification_lines, verification_lines),
}
ALIASES = {
    "report_files": {'The "slot"': "Placement"},
    "verification_files": {"Agreed": "Billable Impressions"},
}

AD_SERVER_CSV = (
    f'{BOM}Grand Total: a title\r\nPlacement,Impressions,Clicks\r\n"Report Fields",,\r\n"The ""slot""",Clicks,'
    '"Impre"ssions\r\n"é, 冬",1,2\r\n\r\nReport Fields\r\nb\rc,3,4\r\nGrand Total:,4,6\r\n'
    "after,9,9\r\nGrand Total:,0,0\r\n"
)
VERIFICATION_CSV = f"{BOM}{BOM}Agreed,Placement Name,Date\r\n5,😀,10/1/17\r\n\nGrand Total:,NA,1/1/18\r\n{BOM}7,,x\r\n"
EDGE_CASE_FILES = {
    "report_files": AD_SERVER_CSV.encode(),
    "verification_files": VERIFICATION_CSV.encode(),
}


def split_size_config(size: int) -> dict:
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.files.openCostInBytes": 0,
    }


def to_csv(rows) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def history(num_rows: int) -> list[tuple]:
    rng = Random(num_rows)
    names = ["plain", 'a "quoted", name', "é冬😀", "", "NA", "x" * 3000]
    dates = sorted(
        rng.choices(["", *(f"2017-10-{n:02}" for n in range(1, 29))], k=num_rows)
    )
    return [
        (date, rng.choices(names, [9, 9, 9, 1, 1, 0.1])[0], rng.randint(-5, 900), 1)
        for date in dates
    ]


def make_ad_server_report(rows: list[tuple], extra: int = 0) -> str:
    total_row = ["Grand Total:", "---", sum(row[2] for row in rows) + extra, len(rows)]
    preamble = [["Notes", "long " * 500]] * 7 + [[], [], ["Report Fields"]]
    return to_csv(
        [*preamble, ["Date", "Placement", "Impressions", "Clicks"], *rows, total_row]
    )


@pytest.mark.parametrize("kind", READERS)
def test_split_reader_matches_whole_file_reader(
    spark, configure, awkward_dir, tmp_path, kind
):
    truncated = [
        EDGE_CASE_FILES[kind][:size]
        for size in range(4, len(EDGE_CASE_FILES[kind]) + 1)
    ]
    bodies = [
        *(row["body"] or "" for row in read_input_rows(awkward_dir, kind)),
        *truncated,
        "",
        "\n",
        b"\xff\x00",
    ]
    files = {f"{kind}/1/{i} 5%+.csv": body for i, body in enumerate(bodies)}
    files |= {
        f"{kind}/nobody/sound.csv": EDGE_CASE_FILES[kind],
        ALIASES_FILE: json.dumps(ALIASES),
    }
    data_dir = write_raw_files(tmp_path / "in box", files)
    split_reader, whole_file_reader = READERS[kind]
    expected_df = whole_file_reader(
        read_landed_files(spark, data_dir, kind), ALIASES[kind]
    )
    expected_rows = expected_df.collect()

    configure(split_size_config(37) | {"spark.sql.files.maxPartitionNum": 8})
    assert_rows(
        split_reader(Inbox(spark, data_dir)).select(*expected_df.columns), expected_rows
    )


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONFIG], ids=["outline broadcast", "lines shuffled"]
)
def test_single_file_is_read_in_parallel_even_if_split_size_changes(
    spark, configure, tmp_path, monkeypatch, settings
):
    def checkpoint_and_resize_splits(df):
        checkpoints.append(original_checkpointed(df))
        configure(split_size_config(9000))
        return checkpoints[-1]

    rows = history(20_000)
    checkpoints = []
    original_checkpointed = csv_splits.checkpointed
    inbox = Inbox(
        spark,
        write_raw_files(
            tmp_path, {"report_files/7/all.csv": make_ad_server_report(rows)}
        ),
    )
    configure(split_size_config(16_000) | settings)
    monkeypatch.setattr(csv_splits, "checkpointed", checkpoint_and_resize_splits)
    lines = inbox.report_lines().filter("record = 'row'")

    assert len(checkpoints[0].inputFiles()) > 30 and share_of_largest_task(lines) < 0.25
    expected = [
        (line_no, name or None, impressions)
        for line_no, (_, name, impressions, _) in enumerate(rows, start=12)
    ]
    assert_rows(lines.select("line_no", "placement", "impressions"), expected)


def test_small_files_are_coalesced_while_large_and_compressed_files_keep_partitions(
    spark, configure, tmp_path, address
):
    cores = spark.sparkContext.defaultParallelism
    rows_by_file = {f"{i}.csv": history(i % 7) for i in range(6 * cores)} | {
        "all.csv": history(20_000)
    }
    bodies = {
        name: make_ad_server_report(rows).encode()
        for name, rows in rows_by_file.items()
    }
    for i in range(2 * cores):
        rows_by_file[f"{i}.gz"], bodies[f"{i}.gz"] = history(1), gzip.compress(
            bodies["1.csv"]
        )
    data_dir = address(
        write_raw_files(
            tmp_path, {f"report_files/7/{name}": body for name, body in bodies.items()}
        )
    )
    configure({"spark.sql.files.maxPartitionBytes": 64_000})

    scan = csv_splits.read_split_lines(spark.read, f"{data_dir}/report_files")
    kind_sql = "CASE WHEN address LIKE '%.gz' THEN 'compressed' WHEN address LIKE '%all.csv' THEN 'long' ELSE 'short' END"
    task_assignments = scan.selectExpr(
        f"{kind_sql} AS kind", "spark_partition_id() AS task"
    ).distinct()
    task_counts = dict(task_assignments.groupBy("kind").count().collect())
    assert task_counts == {
        "short": cores,
        "compressed": 2 * cores,
        "long": len(bodies["all.csv"]) // 64_000 + 1,
    }

    lines = Inbox(spark, data_dir).report_lines().filter("record = 'row'")
    expected = [
        (name, line_no, row[2])
        for name, rows in rows_by_file.items()
        for line_no, row in enumerate(rows, start=12)
    ]
    assert_rows(lines.select("file_name", "line_no", "impressions"), expected)


def gzip_to_size(size: int, body: bytes) -> bytes:
    """Gzip ``body``, padding the file name in the header so the result is exactly ``size`` bytes."""
    buffer = io.BytesIO()
    with gzip.GzipFile(
        "n" * (size - len(gzip.compress(body)) - 1), "wb", fileobj=buffer
    ) as archive:
        archive.write(body)
    assert buffer.tell() == size
    return buffer.getvalue()


def test_compressed_exports_match_uncompressed_regardless_of_size(
    spark, configure, tmp_path
):
    rows = history(12_000)
    body = make_ad_server_report(rows).encode()
    bodies = {
        "csv": body,
        "csv.bz2": bz2.compress(body, 1),
        "csv.gz": gzip_to_size(len(body) - 1, body),
    }
    inbox = Inbox(
        spark,
        write_raw_files(
            tmp_path,
            {f"report_files/7/all.{ext}": data for ext, data in bodies.items()},
        ),
    )
    configure(split_size_config(len(bodies["csv.bz2"]) // 4))
    lines = inbox.report_lines().filter("record IN ('row', 'total')")

    clicks = [*enumerate([1] * len(rows) + [len(rows)], start=12)]
    expected = [(f"all.{ext}", *line) for ext in bodies for line in clicks]
    assert_rows(lines.select("file_name", "line_no", "clicks"), expected)


def test_exports_are_validated_loaded_and_aggregated_across_splits(
    spark, configure, tmp_path, output_dir, on_store
):
    rows = history(5000)
    verification = [
        ("Placement Name", "Date", "Billable Impressions"),
        ("A", "10/1/17", 5),
        ("cut",),
        ("NA", "soon", "NA"),
    ]
    files = {
        "report_files/north/all.csv": make_ad_server_report(rows),
        "report_files/2/one short.csv": make_ad_server_report(rows, extra=1),
        "report_files/3/cut off.csv": make_ad_server_report(rows).partition(
            "Grand Total:"
        )[0],
        "report_files/4/stray line.csv": make_ad_server_report(
            [("10/1/17", "A", 5, 1)]
        ).replace("Grand", "page 2\r\nGrand"),
        "report_files/5/login page.csv": "Session expired\n" * 2000,
        "verification_files/north/all.csv": to_csv(verification),
    }
    configure(split_size_config(12_000))
    data_dir = on_store(write_raw_files(tmp_path / "exports", files))
    totals = load_bulk_exports(
        spark, data_dir, on_store(output_dir), advertiser_folders={"north": 1}
    )

    lines_by_date = defaultdict(list)
    for line_no, (date, *row) in enumerate(rows, start=12):
        lines_by_date[day(date) if date else None].append((line_no, *row))
    expected = [
        ("ad_server", 4, day("2017-10-01"), 1, 12, 12, 1, 5, 1, None, None),
        ("verification", 1, day("2017-10-01"), 1, 2, 2, 1, None, None, None, 5),
        ("verification", 1, None, 1, 4, 4, 0, None, None, None, None),
    ]
    for date, lines in lines_by_date.items():
        line_nos, names, impressions, clicks = zip(*lines)
        metrics = (
            len(lines),
            line_nos[0],
            line_nos[-1],
            len(set(names) - {"", "NA"}),
            sum(impressions),
            sum(clicks),
        )
        expected.append(("ad_server", 1, date, *metrics, None, None))
    assert_rows(totals, expected)

    def summarize_quarantine(feed: str):
        quarantined_df = spark.read.parquet(
            str(output_dir / "load_bulk_exports" / feed / "outcome=quarantined")
        )
        return quarantined_df.groupBy("file_name", "reason").agg(
            F.count("*"), F.max("damaged_line")
        )

    assert_rows(
        summarize_quarantine("verification"),
        [("all.csv", "wrong_field_count", 1, "cut")],
    )
    assert_rows(
        summarize_quarantine("ad_server"),
        [
            ("one short.csv", "mismatch", 5000, None),
            ("cut off.csv", "no_total", 5000, None),
            ("stray line.csv", "wrong_field_count", 1, "page 2"),
            ("login page.csv", "no_header", 1, None),
        ],
    )


def test_file_catalog_and_coverage_gaps_are_computed_across_splits(
    spark, configure, tmp_path
):
    def make_download(date_range: str, extra: int = 0) -> str:
        settings = [
            ["Date Range", date_range],
            ["Campaign", "Equals:Fall, é"],
            ["Campaign", "not the first"],
        ]
        body = make_ad_server_report(history(300), extra).replace(
            "Report Fields", f"{to_csv(settings)}Report Fields"
        )
        return f"{BOM}Report Time Zone,UTC\n{body}Date/Time Generated,1/1/18 1:00 AM"

    first = make_download("10/1/17 - 10/7/17")
    bodies = [
        first,
        first,
        first.replace("\r", ""),
        make_download("10/8/17 - 10/9/17", 1),
        make_download("10/15/17 - 10/21/17"),
    ]
    data_dir = write_raw_files(
        tmp_path,
        {f"report_files/1/{i}.csv": body for i, body in enumerate([*bodies, "", ""])},
    )
    expected = build_download_catalog(
        WholeFileReports(read_landed_files(spark, data_dir, "report_files")).settings()
    ).collect()
    assert sum(row.copy_of is not None for row in expected) == 2

    configure(split_size_config(5000))
    assert_rows(report_file_catalog(spark, data_dir), expected)
    assert_rows(
        report_coverage_gaps(spark, data_dir),
        [(1, "Fall, é", day("2017-10-08"), day("2017-10-14"), 7, 1)],
    )


def test_stream_validates_each_report_file_across_splits(
    spark, configure, tmp_path, output_dir
):
    rows = history(3000)
    files = {
        "sound": make_ad_server_report(rows),
        "one short": make_ad_server_report(rows, extra=1),
        "no lines": BOM,
    }
    configure(split_size_config(9000))
    data_dir = write_raw_files(
        tmp_path / "in",
        {f"report_files/1/{name}": body for name, body in files.items()},
    )
    delivery = stream_report_ingest(spark, data_dir, output_dir)
    assert_rows(
        delivery.agg(F.sum("impressions")),
        [(sum(count for date, name, count, _ in rows if date and name),)],
    )
    quarantined_df = spark.read.parquet(
        str(output_dir / "stream_report_ingest/quarantine")
    )
    assert_rows(
        quarantined_df.select("file_name", "status"),
        [("one short", "mismatch"), ("no lines", "no_header")],
    )


def test_rerun_overwrites_loaded_tables(spark, tmp_path, output_dir):
    for impressions, extra in ((5, 1), (8, 0)):
        report_csv = make_ad_server_report([("10/1/17", "A", impressions, 1)], extra)
        files = {"report_files/1/a.csv": report_csv, "verification_files/1/b.csv": ""}
        load_bulk_exports(
            spark, write_raw_files(tmp_path / "exports", files), output_dir
        )
    output_df = spark.read.parquet(str(output_dir / "load_bulk_exports/ad_server"))
    assert_rows(
        output_df.select("outcome", "file_name", "line_no", "impressions"),
        [("clean", "a.csv", 12, 8)],
    )


def test_join_with_small_file_metadata_does_not_shuffle_lines(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    lines = Inbox(
        spark,
        write_raw_files(
            tmp_path, {"report_files/7/all.csv": make_ad_server_report(history(50))}
        ),
    ).report_lines()
    assert "Exchange hashpartitioning" not in get_physical_plan(lines)


@pytest.mark.parametrize("kind", READERS)
def test_edge_case_file_metadata_is_built_in_one_scan_of_checkpointed_lines(
    spark, configure, tmp_path, monkeypatch, kind
):
    def checkpoint_spy(df):
        captured_dfs.append(df)
        return original_checkpointed(df)

    bodies = {
        "1/once": EDGE_CASE_FILES[kind],
        "1/thrice": EDGE_CASE_FILES[kind] * 3,
        "1/empty": "",
        "1/blank": "\n\n",
        "nobody/a": "a",
    }
    data_dir = write_raw_files(
        tmp_path, {f"{kind}/{name}.csv": body for name, body in bodies.items()}
    )
    write_raw_files(tmp_path, {ALIASES_FILE: json.dumps(ALIASES)})
    split_reader, whole_file_reader = READERS[kind]
    expected_df = whole_file_reader(
        read_landed_files(spark, data_dir, kind), ALIASES[kind]
    )
    expected_rows = expected_df.collect()
    captured_dfs = []
    original_checkpointed = csv_splits.checkpointed

    configure(split_size_config(300))
    monkeypatch.setattr(csv_splits, "checkpointed", checkpoint_spy)
    assert_rows(
        split_reader(Inbox(spark, data_dir)).select(*expected_df.columns), expected_rows
    )
    _, metadata_df = captured_dfs
    metadata_df.collect()
    assert len(get_output_row_counts(metadata_df, "Scan parquet ")) == 1


def test_distinct_placement_count_avoids_shuffling_each_placement_per_day(spark):
    df = spark.range(0, 131 * 50, 1, 1).selectExpr(
        "'ad_server' AS feed",
        "1L AS advertiser_id",
        "IF(id < 50, NULL, date_from_unix_date(int(id DIV 50) - 66)) AS report_date",
        "id AS line_no",
        "CASE id % 50 WHEN 0 THEN 'NA' WHEN 1 THEN NULL ELSE string(id % 50 DIV 2) END AS placement",
        *(
            f"1L AS {name}"
            for name in (
                "impressions",
                "clicks",
                "video_completions",
                "billable_impressions",
            )
        ),
    )
    totals = compute_control_totals(df)
    dates = [
        None,
        *(day("1970-01-01") + timedelta(offset) for offset in range(-65, 65)),
    ]
    expected = {
        ("ad_server", 1, date, 50, 50 * n, 50 * n + 49, 24, 50, 50, 50, 50)
        for n, date in enumerate(dates)
    }
    assert sorted(map(tuple, totals.collect()), key=repr) == sorted(expected, key=repr)
    assert max(get_output_row_counts(totals, "HashAggregate")) < 1000


def test_parallel_writes_keep_concurrent_writers_enabled_and_restore_session_config(
    spark, output_dir, monkeypatch
):
    def write_table_spy(*args):
        output_df = original_write_table(*args)
        writer_limits.append(int(spark.conf.get(config_key)))
        return output_df

    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_write_table = tables.write_table
    monkeypatch.setattr(tables, "write_table", write_table_spy)
    write_output = partial(
        tables.write_with_quarantine,
        spark.range(0, 4, 1, 1),
        F.expr("id % 2 = 0"),
        str(output_dir),
    )
    for output_df in run_concurrently(
        spark, [partial(write_output, name) for name in "abc"]
    ):
        assert_rows(
            output_df,
            [(0, "clean"), (1, "quarantined"), (2, "clean"), (3, "quarantined")],
        )
    assert min(writer_limits) > 2 and spark.conf.get(config_key) == "0"
