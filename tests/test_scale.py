"""Tests for cluster-scale behavior: data skew, scan efficiency and task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens.jobs import get_all_jobs
from spendlens.operators import components
from spendlens.operators.joins import (
    sources_fit_broadcast_threshold,
    salted_join,
    with_group_aggregates,
)
from spendlens.operators.media_plan import with_weekly_budget
from spendlens.operators.spend import (
    build_delivered_ledger,
    spend_ledger,
    build_spend_report,
)
from spendlens.operators.variants import COMBINED, DISPLAY, VIDEO
from spendlens.plans.audit.double_bookings import find_double_booked_pairs
from spendlens.plans.spend.reports import spend_video
from spendlens.plans.steps.matching import expand_plan_weeks
from spendlens.sinks import xlsx
from spendlens.sources.tables import SPEND_INPUTS, read_table, read_tables
from tests.awkward import NAMES, generate_edge_case_tables
from tests.comparison import assert_matches_reference_sql
from tests.inputs import day, write_tables
from tests.plans import (
    require_scalable_plan,
    get_output_row_counts,
    get_physical_plan,
    get_scanned_columns,
)

CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write skewed synthetic tables where nearly all plan lines share one advertiser, sheet, supplier and code."""
    tables = generate_edge_case_tables(seed=12)
    hot_key = {
        "advertiser_id": 1,
        "source_file": "long.xlsx",
        "sheet": "2h",
        "line_name": NAMES[0],
        "supplier": "ALPHA",
    }
    tables["plan_lines"] += [
        line | hot_key | {"line_id": 10_000 + i, "row_ord": 50 * i}
        for i, line in enumerate(tables["plan_lines"] * 25)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


def share_of_largest_task(rows) -> float:
    # Hash every column so the optimizer cannot prune the operators that compute them.
    partition_stats = (
        rows.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash(*rows.columns)))
        .collect()
    )
    return max(stats[1] for stats in partition_stats) / sum(
        stats[1] for stats in partition_stats
    )


HOT_KEY_STEPS = {
    "budgets": lambda plan_df, *_: with_weekly_budget(plan_df),
    "delivered weeks": lambda plan_df, *feeds: build_delivered_ledger(
        VIDEO.lines(plan_df), VIDEO.delivery(*feeds), VIDEO
    ),
    "ledger": spend_ledger,
    "supplier totals": lambda plan_df, *_: with_group_aggregates(
        plan_df, ["supplier"], ["line_id"], total=F.sum("rate")
    ),
    "double bookings": lambda plan_df, *_: find_double_booked_pairs(
        plan_df.filter("cost_method = 'CPM'"), lines_per_tile=40
    ),
}


@pytest.mark.parametrize("step", HOT_KEY_STEPS)
def test_hot_key_is_distributed_across_partitions(spark, configure, crowded_dir, step):
    configure(CLUSTER_LIKE_CONFIG)
    result_df = HOT_KEY_STEPS[step](*read_tables(spark, crowded_dir, *SPEND_INPUTS))
    assert share_of_largest_task(result_df) < 0.25


def test_largest_advertiser_is_distributed_across_shuffle_partitions(
    spark, configure, tmp_path
):
    configure(CLUSTER_LIKE_CONFIG | {"spark.sql.shuffle.partitions": 128})
    plan_rows = [
        {"advertiser_id": max(1, i - 2950), "line_name": f"{i:06}"} for i in range(3000)
    ]
    ad_server_rows = [
        {"advertiser_id": i, "report_date": day("2017-10-01"), "placement": "A"}
        for i in range(50)
    ]
    expanded_df = expand_plan_weeks(
        spark,
        write_tables(tmp_path, plan_lines=plan_rows, ad_server_daily=ad_server_rows),
    )
    rows = expanded_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.line_id for row in rows) == list(range(1, 3001))
    assert len({row.task for row in rows if row.advertiser_id == 1}) > 120


def test_salted_join_replicates_only_rows_matching_hot_keys(spark, configure):
    configure(CLUSTER_LIKE_CONFIG)
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5000) AS key"
    )
    joined_df = salted_join(
        skewed_df, spark.range(5000).selectExpr("id AS key"), ["key"], ["id"]
    )
    assert len(joined_df.collect()) == 30_000
    (exploded_row_count,) = get_output_row_counts(joined_df, "Generate")
    assert 5000 + 16 < exploded_row_count < 5000 * 1.1


def test_high_degree_vertex_is_distributed_across_partitions(
    spark, configure, monkeypatch
):
    def relabel_spy(*args):
        relabeled_dfs.append(original_relabel(*args))
        return relabeled_dfs[-1]

    configure(CLUSTER_LIKE_CONFIG | {"spark.sql.adaptive.skewJoin.enabled": False})
    relabeled_dfs = []
    original_relabel = components._renamed
    monkeypatch.setattr(components, "_renamed", relabel_spy)
    # Connect two star graphs with one edge so that a hub vertex is itself merged in a later iteration.
    star_edges_df = spark.range(2, 20_000).selectExpr("id AS one", "id % 2 AS other")
    edges_df = star_edges_df.union(spark.range(1).selectExpr("2L", "1L"))
    components_df = components.with_connected_component(
        spark.range(20_000), "id", edges_df
    )
    assert components_df.select("component").distinct().count() == 1
    large_dfs = [df for df in relabeled_dfs if df.count() > 10_000]
    assert len(large_dfs) == 4 and max(map(share_of_largest_task, large_dfs)) < 0.25


def test_unsalted_window_puts_hot_key_in_one_partition(spark, configure, crowded_dir):
    configure(CLUSTER_LIKE_CONFIG)
    plan_df = read_table(spark, crowded_dir, "plan_lines")
    assert (
        share_of_largest_task(
            plan_df.withColumn(
                "total", F.sum("rate").over(Window.partitionBy("supplier"))
            )
        )
        > 0.9
    )


@pytest.mark.parametrize(
    "name",
    [
        "spend_budgeted",
        "spend_combined",
        "line_spend_weekly",
        "post_spend_journal",
        "idle_plan_lines",
        "spend_at_rate_in_effect",
        "makegood_shortfalls",
    ],
)
def test_salting_preserves_results(spark, configure, crowded_dir, name):
    configure(CLUSTER_LIKE_CONFIG)
    assert_matches_reference_sql(
        get_all_jobs()[name](spark, crowded_dir), name, crowded_dir
    )


def test_media_plan_is_salted_only_above_broadcast_threshold(
    spark, configure, crowded_dir
):
    input_dfs = read_tables(spark, crowded_dir, *SPEND_INPUTS)
    assert "salt#" not in get_physical_plan(build_spend_report(*input_dfs))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert "salt#" in get_physical_plan(build_spend_report(*input_dfs))


def test_broadcast_check_fails_if_any_source_is_large(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**10)
    assert sources_fit_broadcast_threshold(small_df.join(small_df, "id"))
    assert not sources_fit_broadcast_threshold(
        small_df.union(large_df.filter("id < 0"))
    )


def test_scalability_check_rejects_cross_join_and_unpartitioned_window(spark):
    range_df = spark.range(0, 10, 1, numPartitions=2)
    for df in (
        range_df.crossJoin(range_df),
        range_df.select(F.sum("id").over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError, match="The plan has"):
            require_scalable_plan(df)


@pytest.mark.parametrize(
    ("variant", "from_ad_server"),
    [(DISPLAY, set()), (COMBINED, {"placement", "impressions", "video_completions"})],
)
def test_spend_report_scans_each_feed_once_and_prunes_columns(
    spark, sample_dir, variant, from_ad_server
):
    report_df = build_spend_report(
        *read_tables(spark, sample_dir, *SPEND_INPUTS), variant
    )
    report_df.collect()
    assert [
        columns
        for columns in get_scanned_columns(report_df)
        if columns & {"report_date", "date_text"}
    ] == [
        {"advertiser_id", "report_date", *from_ad_server},
        {"advertiser_id", "date_text", "placement", "billable_impressions"},
    ]


def test_workbook_writes_are_idempotent_on_task_retry(
    spark, awkward_dir, tmp_path, monkeypatch, address
):
    def run_and_read_output(dir_name: str) -> dict[str, bytes]:
        spend_video(spark, awkward_dir, address(tmp_path / dir_name))
        paths = (tmp_path / dir_name).rglob("*")
        return {
            path.name: path.read_bytes()
            for path in paths
            if path.suffix in (".xlsx", ".draft", ".txt")
        }

    def fail_on_first_attempt(stream, sheets):
        if TaskContext.get().attemptNumber() == 0:
            stream.write(b"half a workbook")
            (tmp_path / "died").touch()
            raise OSError("stopped on purpose")
        original_write_workbook(stream, sheets)

    baseline_files = run_and_read_output("undisturbed")
    original_write_workbook = xlsx.write_workbook
    monkeypatch.setattr(xlsx, "write_workbook", fail_on_first_attempt)
    assert run_and_read_output("retried") == baseline_files
    assert baseline_files and (tmp_path / "died").exists()
