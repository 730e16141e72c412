"""Tests that rows with unique keys bypass the shuffle without changing results."""

from spendlens.operators import sieve
from spendlens.plans.history.delivery import newest_delivery, upsert_restated_delivery
from tests.comparison import assert_matches_reference_sql
from tests.plans import get_output_row_counts

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_hash_collisions_never_drop_rows_or_mark_duplicates_as_unique(
    spark, configure, monkeypatch
):
    configure(NO_BROADCAST_CONFIG)
    monkeypatch.setattr(sieve, "_WORD_NUMBER_BITS", 1)
    duplicate_keys = [
        None,
        None,
        0.0,
        -0.0,
        float("nan"),
        -float("nan"),
        *(float(1 + n // 2) for n in range(100)),
    ]
    keys = duplicate_keys + [1000.0 + n for n in range(500)]
    split_dfs = sieve.split_by_key_uniqueness(
        spark.createDataFrame(list(enumerate(keys)), "id int, key double"), ["key"]
    )
    unique_ids, candidate_duplicate_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(unique_ids + candidate_duplicate_ids) == list(range(len(keys)))
    assert min(unique_ids) >= len(duplicate_keys) and len(
        candidate_duplicate_ids
    ) > len(duplicate_keys)


def test_only_restated_rows_are_sorted_and_shuffled(spark, configure):
    configure(NO_BROADCAST_CONFIG)
    constant_columns = (
        "advertiser_id",
        "report_date",
        "package",
        "impressions",
        "clicks",
        "video_completions",
    )
    delivery_df = spark.range(5010).selectExpr(
        *(f"1 AS {name}" for name in constant_columns),
        "string(NULL) AS site",
        "string(id % 5000) AS placement",
        "id AS landed_at",
        "id AS first_landed_at",
    )
    latest_df = newest_delivery(delivery_df)
    actual = sorted((row.first_landed_at, row.landed_at) for row in latest_df.collect())
    assert actual == [(n, n + 5000 * (n < 10)) for n in range(5000)]
    assert max(get_output_row_counts(latest_df, "SortAggregate")) < 50


def test_unique_key_prefilter_preserves_upsert_results(spark, configure, awkward_dir):
    configure(NO_BROADCAST_CONFIG)
    assert_matches_reference_sql(
        upsert_restated_delivery(spark, awkward_dir),
        "upsert_restated_delivery",
        awkward_dir,
    )
