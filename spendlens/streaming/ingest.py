"""Streaming ingestion of ad server reports and verification rows, deduplicated so resent data is never billed twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import to_year_month, parse_month_first
from spendlens.functions.measures import sum_columns, totals
from spendlens.operators.delivery import prepare_verification_rows
from spendlens.operators.joins import join_matching_nulls
from spendlens.operators.sieve import split_by_key_uniqueness
from spendlens.operators.versions import deduplicate_by_precedence
from spendlens.sinks.incremental import (
    MergeOnReadTable,
    append_batch,
    read_appended_batches,
)
from spendlens.sources.ad_server_reports import (
    COUNT_COLUMNS,
    validate_totals,
    report_lines,
    get_valid_rows,
)
from spendlens.sources.inbox import Inbox
from spendlens.sources.landed import list_empty_files
from spendlens.sources.tables import read_table_stream
from spendlens.streaming.runner import process_available_batches
from spendlens.workspace import cached, run_concurrently, get_job_folder

_PLACEMENT_DAY_KEY = ("advertiser_id", "report_date", "placement")
_DOWNLOAD_SCHEMA = """
    advertiser_id bigint, report_date date, placement string, impressions bigint, clicks bigint,
    video_completions bigint, file_id bigint, landed_at timestamp_ntz"""

_DEDUP_KEY = (
    "advertiser_id",
    "report_date",
    "campaign",
    "media_property",
    "placement",
    "billable_impressions",
)
_DEDUPLICATED_SCHEMA = """
    advertiser_id bigint, report_date date, campaign string, media_property string, placement string,
    billable_impressions bigint, month int"""
_SORT_COLUMNS = ("month", "report_date", "advertiser_id")
_ROWS_PER_TASK = 300_000


def _get_latest_download(rows: DataFrame) -> DataFrame:
    return deduplicate_by_precedence(rows, _PLACEMENT_DAY_KEY, ["landed_at", "file_id"])


def stream_report_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each placement's daily delivery from the latest valid download that contains it.

    Writes the table to ``layers``, and the status of each download that fails totals validation to
    ``quarantine``. Empty files appear in no micro-batch, so they are quarantined under batch ID -1.
    """
    job_folder = get_job_folder(spark, output_dir, "stream_report_ingest")
    table = MergeOnReadTable(spark, job_folder, _DOWNLOAD_SCHEMA, _get_latest_download)
    inbox = Inbox(spark, data_dir)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            inbox.downloads(batch_df).lines().drop("site", "package", "damaged_line")
        ) as lines_df:
            validation_df = validate_totals(lines_df)
            append_batch(
                validation_df.filter("status <> 'ok'"),
                f"{job_folder}/quarantine",
                batch_id,
            )
            valid_df = get_valid_rows(lines_df, validation_df).dropna(
                subset=list(_PLACEMENT_DAY_KEY)
            )
            table.merge(
                str(batch_id),
                valid_df.groupBy(*_PLACEMENT_DAY_KEY, "file_id", "landed_at").agg(
                    *sum_columns(*COUNT_COLUMNS)
                ),
            )

    process_available_batches(
        inbox.download_stream(files_per_batch), job_folder, ingest_batch
    )
    if (
        empty_files_df := list_empty_files(
            spark, data_dir, "report_files", inbox.folders
        )
    ) is not None:
        append_batch(
            validate_totals(report_lines(empty_files_df)),
            f"{job_folder}/quarantine",
            -1,
        )
    return table.read()


def _range_partition_and_sort(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition distinct ``rows`` evenly, add ``month`` and sort within partitions.

    The rows for one advertiser and date may span several partitions.
    """
    partitioned_df = rows.repartitionByRange(
        num_partitions, "report_date", "advertiser_id", F.xxhash64(*_DEDUP_KEY)
    )
    return partitioned_df.withColumn(
        "month", to_year_month("report_date")
    ).sortWithinPartitions(*_SORT_COLUMNS)


def stream_verification_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate verification rows, keeping the first occurrence no matter how late duplicates arrive.

    Duplicates share a date, and each month partition is sorted by date and advertiser, so a batch
    reads only the Parquet pages for its own dates. Appends new rows to ``table`` and rows without
    a valid date to ``quarantine``.
    """
    job_folder = get_job_folder(spark, output_dir, "stream_verification_dedup")
    table_path = f"{job_folder}/table"

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = prepare_verification_rows(batch_df)
        undated_df = prepared_df.filter("report_date IS NULL").select(*batch_df.columns)
        unique_df, possible_duplicates_df = split_by_key_uniqueness(
            prepared_df.filter("report_date IS NOT NULL").select(*_DEDUP_KEY),
            _DEDUP_KEY,
        )
        incoming_df = unique_df.unionByName(possible_duplicates_df.distinct())
        # Safe to collect to the driver: the list has at most one entry per calendar day.
        date_counts_df = batch_df.groupBy("date_text").count()
        batch_dates, row_count = date_counts_df.agg(
            F.collect_set(parse_month_first("date_text")), *totals("count")
        ).first()
        partition_filter = F.col("month").isin(
            list({100 * date.year + date.month for date in batch_dates})
        )
        existing_df = read_appended_batches(
            spark, table_path, _DEDUPLICATED_SCHEMA, batch_id
        ).filter(partition_filter & F.col("report_date").isin(batch_dates))
        # This join order lets Spark broadcast a small batch, which avoids shuffling the existing rows.
        duplicates_df = join_matching_nulls(
            existing_df, incoming_df, _DEDUP_KEY, "left_semi"
        )
        new_df = join_matching_nulls(
            incoming_df, duplicates_df, _DEDUP_KEY, "left_anti"
        )
        sorted_df = _range_partition_and_sort(new_df, row_count // _ROWS_PER_TASK + 1)
        write_actions = [
            lambda: append_batch(sorted_df, table_path, batch_id, ["month"]),
            lambda: append_batch(undated_df, f"{job_folder}/quarantine", batch_id),
        ]
        run_concurrently(spark, write_actions)

    process_available_batches(
        read_table_stream(spark, data_dir, "verification_daily", files_per_batch),
        job_folder,
        deduplicate_batch,
    )
    return read_appended_batches(spark, table_path, _DEDUPLICATED_SCHEMA).drop("month")
