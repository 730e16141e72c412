"""Tests for splitting large reports into multiple workbooks (volumes) and the row numbering used to do so."""

from itertools import groupby
from operator import itemgetter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from spendlens.definitions import build_sql_query
from spendlens.operators import running
from spendlens.operators.running import with_group_row_number
from spendlens.plans.spend.ledger import export_ledger_volumes
from spendlens.sinks import workbooks
from spendlens.sinks.workbooks import MAX_SHEET_ROWS, Sheet, write_workbooks
from tests.comparison import assert_matches_sql, assert_rows, run_reference_sql
from tests.test_files import (
    assert_sheet_matches,
    sort_in_report_order,
    sheet_to_records,
)
from tests.test_scale import CLUSTER_LIKE_CONFIG
from tests.workbook_files import open_workbook


def read_volumes(folder: Path, advertiser_id: int) -> list[dict]:
    """Return an advertiser's parsed workbooks in volume order."""
    extra_volume_count = len(
        list(folder.glob(f"workbooks/advertiser_id={advertiser_id}.volume-*.xlsx"))
    )
    suffixes = ["", *(f".volume-{i + 2}" for i in range(extra_volume_count))]
    paths = (
        folder / f"workbooks/advertiser_id={advertiser_id}{suffix}.xlsx"
        for suffix in suffixes
    )
    return [open_workbook(path.read_bytes()) for path in paths]


def test_row_numbers_handle_nulls_ties_and_duplicates_regardless_of_partitioning(
    spark, configure
):
    rng = Random(1)
    rows = [
        (rng.choice([None, 1, 2]), rng.choice([None, *"aBé"]), rng.randrange(40))
        for _ in range(600)
    ]
    df = spark.createDataFrame(rows, "owner int, block string, `row.x` int")
    numbered_rows = (
        with_group_row_number(df, ["owner"], ["block"], "place")
        .orderBy("owner", "place")
        .collect()
    )

    assert sorted((tuple(row[:3]) for row in numbered_rows), key=repr) == sorted(
        rows, key=repr
    )
    for _, group_rows in groupby(numbered_rows, itemgetter(0)):
        _, sort_keys, _, row_numbers = zip(*group_rows)
        assert list(row_numbers) == list(range(1, len(row_numbers) + 1))
        assert list(sort_keys) == sorted(
            sort_keys, key=lambda value: (value is None, value)
        )
    configure(CLUSTER_LIKE_CONFIG)
    assert_rows(
        with_group_row_number(df.repartition(5), ["owner"], ["block"], "place"),
        numbered_rows,
    )


def test_row_numbering_distributes_single_group_with_tied_sort_keys(
    spark, configure, monkeypatch
):
    def checkpoint_spy(df):
        checkpointed_dfs.append(original_checkpointed(df))
        return checkpointed_dfs[-1]

    checkpointed_dfs = []
    original_checkpointed = running.checkpointed
    monkeypatch.setattr(running, "checkpointed", checkpoint_spy)
    configure(CLUSTER_LIKE_CONFIG)
    numbered_df = with_group_row_number(
        spark.range(20_000).selectExpr("7 AS owner", "40 AS week", "id"),
        ["owner"],
        ["week"],
        "place",
    )
    assert_rows(numbered_df.select("place"), zip(range(1, 20_001)))
    assert (
        max(
            count for _, count in checkpointed_dfs[0].groupBy("block").count().collect()
        )
        < 5000
    )


def test_sheets_overflow_to_next_volume_and_rerun_removes_stale_volumes(
    spark, output_dir, address
):
    def make_sheet(name: str, first_advertiser_row_count: int) -> Sheet:
        df = spark.range(first_advertiser_row_count + 2).selectExpr(
            f"IF(id < {first_advertiser_row_count}, 1, 2) AS advertiser_id",
            "id AS volume",
        )
        return Sheet(name, df, ["volume"], "volume")

    manifest_df = write_workbooks(
        [make_sheet("long", 7), make_sheet("short", 3)],
        address(output_dir),
        rows_per_volume=3,
    )
    assert_rows(
        manifest_df.select("advertiser_id", "volume", "sheet", "total_amount"),
        [(1, 1, "long", 3), (1, 2, "long", 12), (1, 3, "long", 6), (1, 1, "short", 3)]
        + [(2, 1, "long", 15), (2, 1, "short", 7)],
    )
    contents = [
        {
            name: [row["volume"] for row in sheet_to_records(cells)]
            for name, cells in volume.items()
        }
        for volume in read_volumes(output_dir, 1)
    ]
    assert contents == [
        {"long": [0, 1, 2], "short": [0, 1, 2]},
        {"long": [3, 4, 5]},
        {"long": [6]},
    ]

    write_workbooks([make_sheet("long", 3)], address(output_dir), rows_per_volume=3)
    assert {path.stem for path in output_dir.glob("workbooks/*.xlsx")} == {
        "advertiser_id=1",
        "advertiser_id=2",
    }


def test_report_exceeding_sheet_row_limit_is_written_in_full(spark, output_dir):
    report_df = spark.range(MAX_SHEET_ROWS).selectExpr("7 AS advertiser_id", "id")
    manifest_df = write_workbooks(
        [Sheet("spend", report_df, ["id"], "id")], output_dir, rows_per_volume=100_000
    )
    chunks = (
        range(MAX_SHEET_ROWS)[start : start + 100_000]
        for start in range(0, MAX_SHEET_ROWS, 100_000)
    )
    expected = [
        (volume, len(chunk), sum(chunk)) for volume, chunk in enumerate(chunks, start=1)
    ]
    assert_rows(manifest_df.select("volume", "data_rows", "total_amount"), expected)


@pytest.mark.parametrize(
    ("size", "keep_others"), [(0, False), (MAX_SHEET_ROWS, False), (10, True)]
)
def test_rejects_invalid_volume_options(spark, output_dir, size, keep_others):
    sheet = Sheet(
        "spend", spark.range(1).selectExpr("id AS advertiser_id", "id"), ["id"], "id"
    )
    with pytest.raises(ValueError, match="(?i)volume"):
        write_workbooks(
            [sheet], output_dir, keep_others=keep_others, rows_per_volume=size
        )
    assert not output_dir.exists()


def test_ledger_volumes_contain_all_rows_in_order(spark, awkward_dir, output_dir):
    manifest_df = export_ledger_volumes(
        spark, awkward_dir, output_dir, rows_per_volume=150
    )
    assert_matches_sql(
        manifest_df,
        build_sql_query("export_ledger_volumes").replace("// 100000", "// 150"),
        awkward_dir,
    )

    max_volume_row = manifest_df.orderBy(manifest_df.volume.desc()).first()
    expected_rows = [
        row
        for row in run_reference_sql("line_spend_weekly", awkward_dir)
        if row["advertiser_id"] == max_volume_row[0]
    ]
    volumes = read_volumes(
        output_dir / "export_ledger_volumes", max_volume_row.advertiser_id
    )
    assert len(volumes) == max_volume_row.volume > 1
    for i, volume in enumerate(volumes):
        assert_sheet_matches(
            volume["ledger"],
            sort_in_report_order(expected_rows, "line_id")[150 * i :][:150],
        )


@pytest.mark.parametrize("rows_per_volume", [None, 3])
def test_write_parallelism_scales_with_row_count(
    spark, output_dir, monkeypatch, rows_per_volume
):
    monkeypatch.setattr(workbooks, "_ROWS_PER_TASK", 100)
    row_count = 400 * spark.sparkContext.defaultParallelism
    sheet = Sheet(
        "spend",
        spark.range(row_count).selectExpr("id DIV 4 AS advertiser_id", "id"),
        ["id"],
        "id",
    )
    manifest_df = write_workbooks([sheet], output_dir, rows_per_volume=rows_per_volume)
    # Each task writes one manifest file, so grouping by file gives per-task row counts.
    task_row_counts = [
        count
        for _, count in manifest_df.groupBy(F.input_file_name())
        .sum("data_rows")
        .collect()
    ]
    assert sum(task_row_counts) == row_count and max(task_row_counts) < 200
