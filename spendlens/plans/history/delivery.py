"""Ad-server feed history: restated counts, placement renames and package changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.names import code_of
from spendlens.operators.batches import with_landed_month
from spendlens.operators.days import pack_daily_sums, explode_daily_sums
from spendlens.operators.delivery import CODE_KEYS, filter_attributable, served_rows
from spendlens.operators.sieve import split_by_key_uniqueness
from spendlens.operators.versions import deduplicate_by_precedence
from spendlens.sinks.file_ledger import SOURCE_ID, ProcessedFileTracker, source_id
from spendlens.sinks.incremental import ASIDE, MergeOnReadTable
from spendlens.sinks.tables import write_table
from spendlens.sources.tables import read_table, get_table_path
from spendlens.workspace import get_job_folder

_ROW_KEY = ("advertiser_id", "report_date", "site", "placement")
_PRECEDENCE_COLUMNS = (
    "landed_at",
    "impressions",
    "clicks",
    "video_completions",
    "package",
)
_DELIVERY_SCHEMA = """
    advertiser_id bigint, report_date date, site string, placement string, package string,
    impressions bigint, clicks bigint, video_completions bigint, landed_at timestamp_ntz,
    first_landed_at timestamp_ntz"""
# Deduplicate and write a backlog one year at a time, rather than once per month and again in every compaction.
_MONTHS_PER_LAYER = 12


def newest_delivery(rows: DataFrame) -> DataFrame:
    """Return the latest record per advertiser, date, site and placement, with its earliest ``first_landed_at``."""
    unique_rows, possible_duplicates = split_by_key_uniqueness(rows, _ROW_KEY)
    latest_rows = deduplicate_by_precedence(
        possible_duplicates,
        _ROW_KEY,
        _PRECEDENCE_COLUMNS,
        first_landed_at=F.min("first_landed_at"),
    )
    return unique_rows.unionByName(latest_rows)


def upsert_restated_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert monthly batches of ad-server data into a stored table, keeping the latest version of each row.

    Writes the table's ``layers``, and ``quarantine`` for each file's rows without a date or placement.
    Rerunning with the same ``output_dir`` reads only the feed's new and changed files.
    """
    folder = get_job_folder(spark, output_dir, "upsert_restated_delivery")
    table = MergeOnReadTable(spark, folder, _DELIVERY_SCHEMA, newest_delivery)
    file_tracker = ProcessedFileTracker(
        spark, folder, get_table_path(data_dir, "ad_server_daily")
    )
    if file_tracker.has_new:
        feed = read_table(spark, data_dir, "ad_server_daily", file_tracker.may_be_new)
        is_invalid = F.expr("report_date IS NULL OR placement IS NULL")
        reason = F.expr("IF(report_date IS NULL, 'no_date', 'no_placement') AS reason")
        updates = with_landed_month(
            feed.withColumn("first_landed_at", F.col("landed_at"))
        )
        rejected_rows = table.merge_by_month(
            updates, _MONTHS_PER_LAYER, aside=F.when(is_invalid, source_id())
        )
        quarantined_rows = rejected_rows.select(
            *feed.columns, reason, F.col(ASIDE).alias(SOURCE_ID)
        )
        write_table(
            quarantined_rows,
            folder,
            "quarantine",
            [SOURCE_ID],
            keep_other_partitions=True,
        )
        file_tracker.record()
    return table.read()


def _filter_state_changes(
    daily_states: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    previous_state = F.lag("state").over(
        Window.partitionBy(*partition_keys).orderBy("report_date")
    )
    return daily_states.withColumn("previous_state", previous_state).filter(
        "state IS DISTINCT FROM previous_state"
    )


def build_placement_history(ad_server: DataFrame) -> DataFrame:
    """Return one row per period in which a code's top placement name and package, by impressions, are unchanged.

    Changes are detected within each block of days first, so only those rows are compared across a code's blocks.
    """
    block_key = [*CODE_KEYS, "first_day"]
    delivery = served_rows(ad_server.filter("package IS NOT NULL")).withColumn(
        "package_code", code_of("package")
    )
    blocks = pack_daily_sums(
        filter_attributable(delivery),
        [*CODE_KEYS, "placement", "package_code"],
        "impressions",
    ).repartition(*block_key)
    top_by_impressions = F.min(
        F.struct(
            -F.col("impressions"), F.struct("placement", "package_code").alias("state")
        )
    )
    daily_states = (
        explode_daily_sums(blocks, "impressions")
        .groupBy(*block_key, "report_date")
        .agg(top_by_impressions["state"].alias("state"))
    )

    code_window = Window.partitionBy(*CODE_KEYS).orderBy("report_date")
    return _filter_state_changes(
        _filter_state_changes(daily_states, block_key), CODE_KEYS
    ).select(
        *CODE_KEYS,
        F.row_number().over(code_window).alias("version_no"),
        "state.*",
        F.col("report_date").alias("valid_from"),
        F.lead("report_date").over(code_window).alias("valid_to"),
    )


def placement_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 placement dimension; ``valid_to`` is exclusive. Writes ``history``."""
    versions = build_placement_history(read_table(spark, data_dir, "ad_server_daily"))
    return write_table(
        versions, get_job_folder(spark, output_dir, "placement_history"), "history"
    )
