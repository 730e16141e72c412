"""Data quality checks and arrival lag metrics for the four daily feeds."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import with_optimizer_barrier
from spendlens.functions.dates import parse_month_first
from spendlens.functions.measures import zero_if_null
from spendlens.functions.names import is_blank
from spendlens.operators.frames import repeated, shared, stack
from spendlens.operators.sieve import split_by_key_uniqueness
from spendlens.sinks.tables import write_with_quarantine
from spendlens.sources.tables import read_table
from spendlens.workspace import run_concurrently, get_job_folder

FEEDS = ("ad_server", "verification", "search_a", "search_b")
LATE_AFTER_DAYS = 7

# Required measure columns across all feeds. Each feed is checked only for those in its schema.
_MEASURES = ("impressions", "impr", "clicks", "billable_impressions", "cost", "spend")


def _delivery_date(df: DataFrame) -> Column:
    return (
        parse_month_first("date_text")
        if "date_text" in df.columns
        else F.col("report_date")
    )


def _row_validation_status(df: DataFrame) -> Column:
    """Return the first row-level validation rule that fails, or ``ok``."""
    columns = df.columns
    measures = [F.col(name) for name in _MEASURES if name in columns]
    status = (
        F.when(_delivery_date(df).isNull(), "bad_date")
        .when(
            is_blank("placement" if "placement" in columns else "campaign"), "no_name"
        )
        .when(reduce(or_, (measure.isNull() for measure in measures)), "null_measure")
        .when(reduce(or_, (measure < 0 for measure in measures)), "negative_measure")
    )
    if "clicks" in columns:
        impressions = F.col("impr" if "impr" in columns else "impressions")
        status = status.when(F.col("clicks") > impressions, "clicks_over_impressions")
    return status.otherwise("ok")


def with_validation_status(df: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every row of a feed. Among identical valid rows, one is ``ok`` and the rest are ``repeat``.

    Only possible duplicates are shuffled. They are counted rather than ranked, so even a heavily
    duplicated row is shuffled only once per task. Its duplicates are then regenerated from the count.
    """
    unique_rows, possible_duplicates = split_by_key_uniqueness(df, df.columns)
    distinct_rows = shared(
        possible_duplicates.groupBy(*df.columns).agg(
            (F.count("*") - 1).alias("surplus")
        )
    )
    validated_rows = distinct_rows.withColumn("verdict", _row_validation_status(df))
    duplicate_rows = repeated(validated_rows, "surplus").replace(
        "ok", "repeat", subset=["verdict"]
    )
    return stack(
        [
            unique_rows.withColumn("verdict", _row_validation_status(df)),
            validated_rows.drop("surplus"),
            duplicate_rows,
        ]
    )


def validate_feed_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the daily feeds into clean and quarantined rows, and count rows per ``verdict``.

    Writes ``<feed>/outcome=clean`` and ``<feed>/outcome=quarantined`` for each of the four feeds.
    """
    folder = get_job_folder(spark, output_dir, "validate_feed_rows")

    def validate_feed(feed: str) -> DataFrame:
        validated_rows = with_validation_status(
            read_table(spark, data_dir, f"{feed}_daily")
        )
        stored_rows = write_with_quarantine(
            validated_rows, F.col("verdict") == "ok", folder, feed
        )
        return stored_rows.select("advertiser_id", F.lit(feed).alias("feed"), "verdict")

    validation_results = stack(
        run_concurrently(spark, [partial(validate_feed, feed) for feed in FEEDS])
    )
    return validation_results.groupBy("advertiser_id", "feed", "verdict").agg(
        F.count("*").alias("row_count")
    )


def compute_arrival_lag_stats(
    feeds: dict[str, DataFrame], late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the lag in days from delivery to landing, per advertiser and feed.

    Lags are whole days, so counting rows per lag gives exact percentiles from a small histogram.
    """
    feed_key = ["advertiser_id", "feed"]
    lags = stack(
        df.select(
            "advertiser_id",
            F.lit(name).alias("feed"),
            with_optimizer_barrier(
                F.datediff(F.col("landed_at").cast("date"), _delivery_date(df))
            ).alias("lag"),
        )
        for name, df in feeds.items()
    )
    feed_window = Window.partitionBy(*feed_key)

    def lag_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("rows_so_far") * 100 >= F.col("all_rows") * percent, F.col("lag")
            )
        )

    return (
        lags.filter("lag IS NOT NULL")
        .groupBy(*feed_key, "lag")
        .count()
        .withColumn("rows_so_far", F.sum("count").over(feed_window.orderBy("lag")))
        .withColumn("all_rows", F.sum("count").over(feed_window))
        .groupBy(*feed_key)
        .agg(
            F.sum("count").alias("row_count"),
            lag_percentile(50).alias("median_lag"),
            lag_percentile(95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
            zero_if_null(
                F.sum(F.when(F.col("lag") > late_after_days, F.col("count")))
            ).alias("late_rows"),
        )
    )


def feed_lateness(
    spark: SparkSession, data_dir: str, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Measure how late each advertiser's feeds arrive, to decide when a week can be closed."""
    return compute_arrival_lag_stats(
        {feed: read_table(spark, data_dir, f"{feed}_daily") for feed in FEEDS},
        late_after_days,
    )
