"""Test validation of feeds that are too large for a full shuffle."""

from collections import Counter

from spendlens.plans.ingest.feeds import validate_feed_rows, with_validation_status
from tests.comparison import assert_matches_reference_sql, assert_records
from tests.inputs import read_input_rows
from tests.plans import get_output_row_counts
from tests.test_sieve import NO_BROADCAST_CONFIG


def test_only_duplicate_rows_are_grouped(spark, configure):
    configure(NO_BROADCAST_CONFIG)
    columns = (
        "DATE '2017-10-01' AS report_date",
        "'sale' AS campaign",
        "id % 5000 - 2 AS cost",
    )
    validated_df = with_validation_status(spark.range(5010).selectExpr(*columns))
    assert Counter(row.verdict for row in validated_df.collect()) == {
        "ok": 4998,
        "repeat": 8,
        "negative_measure": 4,
    }
    assert max(get_output_row_counts(validated_df, "Generate")) < 50


def test_prefiltering_preserves_verdicts_and_stored_rows(
    spark, configure, awkward_dir, output_dir
):
    configure(NO_BROADCAST_CONFIG)
    assert_matches_reference_sql(
        validate_feed_rows(spark, awkward_dir, output_dir),
        "validate_feed_rows",
        awkward_dir,
    )
    stored_df = spark.read.parquet(str(output_dir / "validate_feed_rows/search_b"))
    assert_records(
        stored_df.drop("verdict", "outcome"),
        read_input_rows(awkward_dir, "search_b_daily"),
    )
