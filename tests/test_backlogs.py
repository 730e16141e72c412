"""Test that a multi-month delivery backlog is applied in monthly batches but merged only once."""

import re
from unittest.mock import Mock

import pytest

from spendlens.plans.history import delivery
from spendlens.plans.history.delivery import upsert_restated_delivery
from spendlens.sources.tables import get_declared_schema
from tests.comparison import assert_matches_reference_sql, assert_rows
from tests.inputs import add_parquet_file, day, moment
from tests.plans import get_physical_plan, get_scanned_columns
from tests.test_restarts import crash_before_commit
from tests.test_sieve import NO_BROADCAST_CONFIG


def make_versions(
    *versions: tuple[str, int | None], placement: str = "A"
) -> list[dict]:
    key = {"report_date": day("2017-01-01"), "site": None, "placement": placement}
    return [
        key | {"landed_at": moment(landed_at), "impressions": impressions}
        for landed_at, impressions in versions
    ]


def get_applied_months(output_dir) -> list[str]:
    markers = output_dir.glob("upsert_restated_delivery/applied_batches/[0-9]*")
    return sorted(marker.name.partition("-")[0] for marker in markers)


def quarantined(spark, output_dir):
    return spark.read.parquet(str(output_dir / "upsert_restated_delivery/quarantine"))


@pytest.fixture
def quarantine_plans(monkeypatch) -> list:
    """Record the physical plan and input files of each quarantine write."""

    def spy_write_table(df, *args, **kwargs):
        calls.append((get_physical_plan(df), df.inputFiles()))
        return original_write_table(df, *args, **kwargs)

    calls = []
    original_write_table = delivery.write_table
    monkeypatch.setattr(delivery, "write_table", spy_write_table)
    return calls


@pytest.fixture
def merges(monkeypatch) -> list:
    """Record the input DataFrame of each delivery table merge."""

    def spy_merge(df):
        calls.append(df)
        return original_merge(df)

    calls = []
    original_merge = delivery.newest_delivery
    monkeypatch.setattr(delivery, "newest_delivery", spy_merge)
    return calls


def test_backlog_with_nulls_and_duplicates_is_merged_once(
    spark, configure, awkward_dir, output_dir, merges
):
    configure(NO_BROADCAST_CONFIG)
    result_df = upsert_restated_delivery(spark, awkward_dir, output_dir)
    assert len(get_applied_months(output_dir)) > 1
    assert len(merges) == len(get_scanned_columns(result_df)) == 1
    assert_matches_reference_sql(result_df, "upsert_restated_delivery", awkward_dir)


def test_long_backlog_is_merged_one_year_at_a_time(spark, tmp_path, output_dir, merges):
    add_parquet_file(
        tmp_path,
        "ad_server_daily",
        make_versions(
            *((f"{2017 + n // 12}-{n % 12 + 1:02}-05", n) for n in range(36))
        ),
    )
    result_df = upsert_restated_delivery(spark, str(tmp_path), output_dir)
    assert_rows(
        result_df.select("impressions", "first_landed_at"), [(35, moment("2017-01-05"))]
    )
    assert len(get_applied_months(output_dir)) == 36 and len(merges) <= 4


@pytest.mark.parametrize(("month", "so_far"), [("201702", 2), ("201703", None)])
def test_committed_months_are_readable_after_crash_and_preserved_on_resume(
    spark, tmp_path, output_dir, month, so_far
):
    restated_rows = make_versions(
        ("2017-01-02", 1), ("2017-01-03", 2), ("2017-01-03", 2), ("2017-02-01", None)
    )
    add_parquet_file(
        tmp_path,
        "ad_server_daily",
        restated_rows + make_versions(("2017-03-01", 7), placement="B"),
    )
    with crash_before_commit("applied_batches", month):
        upsert_restated_delivery(spark, str(tmp_path), output_dir)
    table_path = str(output_dir / "upsert_restated_delivery")
    table = delivery.MergeOnReadTable(
        spark, table_path, delivery._DELIVERY_SCHEMA, delivery.newest_delivery
    )
    assert_rows(table.read().select("placement", "impressions"), [("A", so_far)])

    for batch in ("resumed", "201703"):
        with crash_before_commit("applied_batches", batch):
            upsert_restated_delivery(spark, str(tmp_path), output_dir)
    result_df = upsert_restated_delivery(spark, str(tmp_path), output_dir)
    expected = [("A", None, moment("2017-01-02")), ("B", 7, moment("2017-03-01"))]
    assert_rows(
        result_df.select("placement", "impressions", "first_landed_at"), expected
    )
    assert get_applied_months(output_dir) == ["201701", "201702", "201703"]


def test_invalid_rows_are_quarantined_without_rescanning_source(
    spark, tmp_path, output_dir, quarantine_plans
):
    (valid_row,) = make_versions(("2017-01-02", 1))
    null_placement_rows = make_versions(
        ("2017-01-03", 2), ("2017-01-03", 2), ("2017-02-01", None), placement=None
    )
    add_parquet_file(tmp_path, "ad_server_daily", [valid_row, *null_placement_rows])
    add_parquet_file(
        tmp_path,
        "ad_server_daily",
        [valid_row | {"report_date": None, "placement": None}],
    )
    assert_rows(
        upsert_restated_delivery(spark, str(tmp_path), output_dir).select(
            "impressions"
        ),
        [(1,)],
    )
    assert get_applied_months(output_dir) == ["201701"]

    quarantine_df = quarantined(spark, output_dir)
    expected = [
        ("no_placement", 2),
        ("no_placement", 2),
        ("no_placement", None),
        ("no_date", 1),
    ]
    assert_rows(quarantine_df.select("reason", "impressions"), expected)
    assert quarantine_df.columns == [
        *get_declared_schema("ad_server_daily").names,
        "reason",
        "source_id",
    ]
    assert quarantine_df.select("source_id").distinct().count() == 2
    ((plan, input_files),) = quarantine_plans
    assert all("/incoming/" in file for file in input_files) and re.search(
        r"PartitionFilters: \[.*= 0\)\]", plan
    )


def test_invalid_rows_are_quarantined_once_when_no_month_is_pending(
    spark, tmp_path, output_dir, monkeypatch
):
    add_parquet_file(
        tmp_path,
        "ad_server_daily",
        make_versions(("2017-01-02", 1))
        + make_versions(("2017-01-03", 2), placement=None),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(delivery, "write_table", Mock(side_effect=InterruptedError))
        upsert_restated_delivery(spark, str(tmp_path), output_dir)
    upsert_restated_delivery(spark, str(tmp_path), output_dir)
    add_parquet_file(
        tmp_path, "ad_server_daily", make_versions(("2017-02-01", 3), placement=None)
    )
    assert_rows(
        upsert_restated_delivery(spark, str(tmp_path), output_dir).select(
            "impressions"
        ),
        [(1,)],
    )
    assert_rows(quarantined(spark, output_dir).select("impressions"), [(2,), (3,)])
    assert get_applied_months(output_dir) == ["201701"]
