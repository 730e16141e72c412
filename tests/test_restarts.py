"""Tests for stateful jobs: incremental batches, out-of-order data and crash recovery."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spendlens.jobs import get_all_jobs
from spendlens.plans.history.delivery import upsert_restated_delivery
from spendlens.plans.history.plan_revisions import merge_plan_revisions
from spendlens.plans.history.refresh import refresh_spend_incrementally
from spendlens.sinks.incremental import (
    BatchLog,
    SettingsMismatchError,
    MergeOnReadTable,
)
from spendlens.sources.tables import DELIVERY_FEEDS, SCHEMAS, read_table, get_table_path
from spendlens.streaming import ingest
from spendlens.streaming.budget_alerts import stream_budget_alerts
from spendlens.streaming.delivery import stream_delivery_runs
from tests.comparison import (
    assert_matches_reference_sql,
    assert_records,
    assert_rows,
    run_reference_sql,
)
from tests.inputs import (
    add_parquet_file,
    day,
    write_raw_files,
    corrupt_files,
    moment,
    read_input_rows,
    write_tables,
)
from tests.workbook_files import make_workbook

STREAMS = {
    name: job for name, job in get_all_jobs().items() if name.startswith("stream_")
}
STREAMED_TABLES = [
    name for name in SCHEMAS if name.endswith("_daily") or name == "report_files"
]


class SimulatedCrashError(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopped_at(owner, function: str, when, after: bool = False):
    """Inject a crash into ``owner.function`` and assert that the enclosed block fails with it.

    The crash occurs just before a call whose positional arguments satisfy ``when``, or just after it if ``after`` is set.
    """
    original = getattr(owner, function)

    def crashing_wrapper(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrashError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, function, crashing_wrapper)
        with pytest.raises(
            (SimulatedCrashError, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def crash_before_commit(log_suffix: str, batch_prefix: str):
    return stopped_at(
        BatchLog,
        "record",
        lambda log, name: log.folder.endswith(log_suffix)
        and name.startswith(batch_prefix),
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def make_running_sum_table(spark, directory: Path) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        str(directory),
        "key int, n bigint",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )


@pytest.mark.parametrize("batch", ["a", "b"])
def test_additive_merge_applies_crashed_batch_exactly_once(spark, output_dir, batch):
    table = make_running_sum_table(spark, output_dir)
    batches = {
        "a": [(1, 1), (2, 1)],
        "b": [(2, 10), (3, 10)],
        "c": [(2, 100)],
        "empty": [],
    }

    def merge_batches(*names: str) -> None:
        for name in names:
            table.merge(name, spark.createDataFrame(batches[name], "key int, n bigint"))

    with crash_before_commit("applied_batches", batch):
        merge_batches("a", "b")
    merge_batches("c", "empty", "b", "a", "b")
    assert_rows(table.read(), [(1, 1), (2, 111), (3, 10)])


def test_small_batches_are_compacted_despite_crashes_without_rewriting_large_layer(
    spark, output_dir
):
    table = make_running_sum_table(spark, output_dir)
    table.merge("history", spark.range(200_000).selectExpr("int(id) AS key", "id AS n"))
    mtimes_before = get_file_mtimes(output_dir / "layers")
    small_batch_df = spark.range(0, 40, 1, 1).selectExpr("int(id) AS key", "1L AS n")
    for name in "abcdefghijklmno":
        with crash_before_commit("applied_batches", name):
            table.merge(name, small_batch_df)
        table.merge(name, small_batch_df)

    mtimes_after = get_file_mtimes(output_dir / "layers")
    assert (
        mtimes_before.items() <= mtimes_after.items()
        and len(list((output_dir / "layers").iterdir())) <= 9
    )
    assert sum(path.stat().st_size for path in mtimes_after) < 1.05 * sum(
        path.stat().st_size for path in mtimes_before
    )
    assert_rows(table.read().filter("n <> key"), [(key, key + 15) for key in range(40)])


def test_restated_month_with_same_row_count_is_applied(spark, tmp_path, output_dir):
    for impressions, landed_at in ((1, "2017-10-02"), (99, "2017-10-03")):
        row = {
            "report_date": day("2017-10-01"),
            "placement": "A",
            "impressions": impressions,
            "landed_at": moment(landed_at),
        }
        data_dir = write_tables(
            tmp_path,
            ad_server_daily=[row],
            plan_lines=[{"line_name": "A", "cost_method": "CPM", "rate": 1000}],
        )
        assert (
            upsert_restated_delivery(spark, data_dir, output_dir).first().impressions
            == impressions
        )
        assert (
            refresh_spend_incrementally(spark, data_dir, output_dir).first().spend
            == impressions
        )


@pytest.mark.parametrize(
    ("job", "figure"),
    [(upsert_restated_delivery, "impressions"), (refresh_spend_incrementally, "spend")],
)
def test_incremental_run_reads_only_new_feed_files(
    spark, tmp_path, output_dir, job, figure
):
    def ingest_and_sum(*days: int):
        for day_of_month in days:
            row = {
                "report_date": day(f"2017-10-{day_of_month:02}"),
                "placement": "A",
                "impressions": day_of_month,
            }
            add_parquet_file(tmp_path, "ad_server_daily", [row])
        (total,) = job(spark, str(tmp_path), output_dir).agg(F.sum(figure)).first()
        corrupt_files(*tmp_path.glob("*_daily.parquet"))
        return total

    add_parquet_file(
        tmp_path, "plan_lines", [{"line_name": "A", "cost_method": "CPM", "rate": 1000}]
    )
    add_parquet_file(tmp_path, "verification_daily", [])
    assert [ingest_and_sum(1, 20), ingest_and_sum(), ingest_and_sum(2)] == [21, 21, 23]


def test_incremental_merge_reads_only_new_workbooks(spark, tmp_path, output_dir):
    def merge_workbook(relative_path: str, *lines: list):
        workbook = make_workbook(
            {
                "2h": [
                    ["Name", "Placement number", "Rate"],
                    *(["line", *line] for line in lines),
                ]
            }
        )
        data_dir = write_raw_files(
            tmp_path, {f"plan_workbooks/7/{relative_path}": workbook}
        )
        plan = merge_plan_revisions(spark, data_dir, output_dir).select(
            "placement_number", "rate", "is_deleted"
        )
        corrupt_files(tmp_path / "plan_workbooks")
        return plan

    assert_rows(
        merge_workbook("plan.xlsx", ["A", 1], ["B", 2]),
        [("A", 1, False), ("B", 2, False)],
    )
    assert_rows(
        merge_workbook("revised/plan.xlsx", ["A", 3]), [("A", 3, False), ("B", 2, True)]
    )
    assert not list(output_dir.rglob("record=rejected"))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_after_empty_start_incremental_input_and_crash(
    spark, awkward_dir, tmp_path, output_dir, name
):
    def add_input_chunk(chunk_index: int) -> None:
        for table in STREAMED_TABLES:
            add_parquet_file(
                tmp_path, table, read_input_rows(awkward_dir, table)[chunk_index::3]
            )

    def run_stream():
        return STREAMS[name](spark, str(tmp_path), output_dir, files_per_batch=1)

    for table in SCHEMAS.keys() - STREAMED_TABLES:
        add_parquet_file(tmp_path, table, read_input_rows(awkward_dir, table))
    for table in STREAMED_TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
    assert run_stream().isEmpty()
    add_input_chunk(0)
    add_input_chunk(1)
    # Crash after the second batch is written to the table but before the stream commits it to the checkpoint.
    if name == "stream_verification_dedup":
        crash = stopped_at(
            ingest,
            "append_batch",
            lambda _, path, batch_id, *__: path.endswith("table") and batch_id,
            after=True,
        )
    else:
        crash = crash_before_commit("applied_batches", "1")
    with crash:
        run_stream()
    add_input_chunk(2)
    assert_matches_reference_sql(run_stream(), name, awkward_dir)


def test_stream_reads_partitioned_table(spark, awkward_dir, tmp_path):
    feed = read_table(spark, awkward_dir, "ad_server_daily")
    feed.write.partitionBy("advertiser_id").parquet(
        get_table_path(tmp_path, "ad_server_daily")
    )
    assert_matches_reference_sql(
        stream_delivery_runs(spark, str(tmp_path)), "stream_delivery_runs", awkward_dir
    )


def test_stream_rejects_restart_with_incompatible_settings(
    spark, empty_dir, output_dir
):
    stream_delivery_runs(spark, empty_dir, output_dir)
    with pytest.raises(
        SettingsMismatchError, match="max_step_days=3, not max_step_days=5"
    ):
        stream_delivery_runs(spark, empty_dir, output_dir, max_step_days=5)
    stream_delivery_runs(spark, empty_dir, output_dir, files_per_batch=2)


def test_refresh_rejects_changed_plan(spark, tmp_path, output_dir):
    refresh_spend_incrementally(
        spark, write_tables(tmp_path, plan_lines=[{"rate": 1}]), output_dir
    )
    with pytest.raises(SettingsMismatchError, match="plan="):
        refresh_spend_incrementally(
            spark, write_tables(tmp_path, plan_lines=[{"planned_cost": 1}]), output_dir
        )


def test_late_arriving_day_merges_two_delivery_runs(spark, tmp_path, output_dir):
    def ingest_and_get_runs(*dates: str):
        rows = [
            {"placement": "AAAAA1", "report_date": day(date_text), "impressions": 5}
            for date_text in dates
        ]
        add_parquet_file(tmp_path, "ad_server_daily", rows)
        runs = stream_delivery_runs(spark, str(tmp_path), output_dir)
        return runs.select(F.day("run_start"), "active_days", "impressions")

    assert_rows(
        ingest_and_get_runs("2017-10-06", "2017-10-10"), [(6, 1, 5), (10, 1, 5)]
    )
    assert_rows(ingest_and_get_runs("2017-10-09", "2017-10-10"), [(6, 3, 20)])


def test_alerts_follow_landing_time_not_processing_order(spark, tmp_path, output_dir):
    add_parquet_file(
        tmp_path,
        "plan_lines",
        [
            {
                "line_name": "AAAAA1",
                "cost_method": "CPMV",
                "rate": 10,
                "planned_cost": 100,
            }
        ],
    )

    def ingest_and_get_alerts(**units_by_hour: int):
        rows = [
            {
                "placement": "AAAAA1",
                "billable_impressions": units,
                "landed_at": moment(f"2017-10-01T{hour[-2:]}:00"),
            }
            for hour, units in units_by_hour.items()
        ]
        add_parquet_file(tmp_path, "verification_daily", rows)
        alerts = stream_budget_alerts(spark, str(tmp_path), output_dir)
        return alerts.select("threshold_pct", F.hour("alert_at"), "spend_at_alert")

    assert_rows(
        ingest_and_get_alerts(at_10=5000, at_11=3000, at_12=-4000), [(80, 11, 80)]
    )
    assert_rows(ingest_and_get_alerts(at_13=7000), [(80, 11, 80), (100, 13, 110)])
    assert_rows(ingest_and_get_alerts(at_09=-2000), [(80, 13, 90)])


def test_upsert_resumes_after_crash_and_picks_up_new_rows_in_existing_month(
    spark, awkward_dir, tmp_path, output_dir
):
    rows = read_input_rows(awkward_dir, "ad_server_daily")
    add_parquet_file(tmp_path, "ad_server_daily", rows[::2])
    with crash_before_commit("applied_batches", "201710"):
        upsert_restated_delivery(spark, str(tmp_path), output_dir)
    add_parquet_file(tmp_path, "ad_server_daily", rows[1::2])

    table = upsert_restated_delivery(spark, str(tmp_path), output_dir)
    assert_matches_reference_sql(table, "upsert_restated_delivery", awkward_dir)
    quarantine = spark.read.parquet(
        str(output_dir / "upsert_restated_delivery/quarantine")
    )
    assert quarantine.count() == sum(
        row["report_date"] is None or row["placement"] is None for row in rows
    )


def test_refresh_resumes_after_crash_and_rewrites_only_affected_week_partitions(
    spark, tmp_path, output_dir
):
    def run_refresh(*arrivals: tuple[str, str]):
        rows = [
            {
                "placement": "AAAAA1",
                "billable_impressions": 1000,
                "date_text": date_text,
                "landed_at": moment(landed_at),
            }
            for date_text, landed_at in arrivals
        ]
        flight = {
            "line_name": "AAAAA1",
            "flight_start": "20171001",
            "flight_end": "20171002",
            "planned_cost": 500,
        }
        plan = [
            flight | {"cost_method": "Flat"},
            flight | {"cost_method": "CPMV", "rate": 1},
        ]
        data_dir = write_tables(tmp_path, plan_lines=plan, verification_daily=rows)
        report = refresh_spend_incrementally(spark, data_dir, output_dir)
        return report.select("week", "spend", F.month("last_landed_at"))

    october_arrivals = [("10/1/17", "2017-10-02"), ("10/8/17", "2017-10-09")]
    assert_rows(run_refresh(*october_arrivals), [(40, 501, 10), (41, 501, 10)])
    week_41_dir = (
        output_dir / "refresh_spend_incrementally/report/week_year=2017/week=41"
    )
    mtimes_before = get_file_mtimes(week_41_dir)

    with crash_before_commit("applied_batches", "201712"):
        run_refresh(*october_arrivals, ("10/2/17", "2017-12-24"))
    assert_rows(
        run_refresh(*october_arrivals, ("10/2/17", "2017-12-24")),
        [(40, 502, 12), (41, 501, 10)],
    )
    assert mtimes_before and get_file_mtimes(week_41_dir) == mtimes_before


def test_refresh_crash_mid_backlog_leaves_report_consistent_with_processed_batches(
    spark, awkward_dir, tmp_path, output_dir
):
    with crash_before_commit("applied_batches", "201711"):
        refresh_spend_incrementally(spark, awkward_dir, output_dir)

    landed_rows_by_feed = {
        feed: [
            row
            for row in read_input_rows(awkward_dir, feed)
            if row["landed_at"] < moment("2017-12-01")
        ]
        for feed in DELIVERY_FEEDS
    }
    november_snapshot_dir = write_tables(
        tmp_path,
        plan_lines=read_input_rows(awkward_dir, "plan_lines"),
        **landed_rows_by_feed,
    )
    stored_df = spark.read.parquet(
        str(output_dir / "refresh_spend_incrementally/report")
    )
    assert_records(
        stored_df,
        run_reference_sql("refresh_spend_incrementally", november_snapshot_dir),
    )
