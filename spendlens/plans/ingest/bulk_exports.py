"""Load full-history exports: one CSV file of any size per advertiser and feed.

Exports use the same file format and folder layout as the weekly files; see
:mod:`spendlens.sources.inbox`. Each file is split across many tasks, and only aggregates are grouped by file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import sum_columns, totals
from spendlens.operators.delivery import AD_SERVER, MEASURES, VERIFICATION
from spendlens.operators.frames import stack
from spendlens.operators.joins import can_broadcast, compute_salt_counts, salted_join
from spendlens.sinks.tables import CLEAN, write_table, write_with_quarantine
from spendlens.sources import ad_server_reports, verification_files
from spendlens.sources.inbox import Inbox
from spendlens.workspace import run_concurrently, get_job_folder

_EXPORT_KEY = ("feed", "advertiser_id")


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute row and placement counts, line number range and measure sums per ``feed``, advertiser and day."""
    lines = df.select(
        *_EXPORT_KEY, "report_date", "line_no", *MEASURES, F.lit(1).alias("row_count")
    )
    placements = _get_distinct_placement_days(df).withColumn("placements", F.lit(1))
    return (
        stack([lines, placements], pad=True)
        .groupBy(*_EXPORT_KEY, "report_date")
        .agg(
            *totals("row_count"),
            F.min("line_no").cast("bigint").alias("first_line"),
            F.max("line_no").cast("bigint").alias("last_line"),
            *totals("placements"),
            *sum_columns(*MEASURES),
        )
    )


def _get_distinct_placement_days(df: DataFrame) -> DataFrame:
    """Return one row per distinct named placement for each export and ``report_date``, including null dates.

    Dates are packed into a 64-bit bitmap, so a long placement name is shuffled once per 64 days instead of once per day.
    """
    named_rows = df.filter(F.col("placement") != verification_files.NULL_VALUE)
    day_bitmaps = named_rows.groupBy(
        *_EXPORT_KEY,
        "placement",
        F.expr("shiftright(unix_date(report_date), 6)").alias("block"),
    ).agg(
        F.expr(
            "bit_or(shiftleft(1L, coalesce(unix_date(report_date) & 63, 0))) AS days"
        )
    )
    return (
        day_bitmaps.withColumn("day", F.expr("explode(sequence(0, 63))"))
        .filter("getbit(days, day) = 1")
        .selectExpr(
            *_EXPORT_KEY, "date_from_unix_date(block * 64 + day) AS report_date"
        )
    )


def load_bulk_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    advertiser_folders: Mapping[str, int] | None = None,
) -> DataFrame:
    """Load delivery exports of any size into validated, typed tables, and return their daily control totals.

    Writes ``ad_server`` and ``verification``. In each, ``outcome=clean`` holds the typed rows with file
    and line number, and ``outcome=quarantined`` holds rejected records with a ``reason``: malformed lines,
    unusable files, and every row of an ad-server export that does not reconcile with its grand total.
    ``export_checks`` holds the reconciliation results. The control totals cover only clean rows.
    """
    folder = get_job_folder(spark, output_dir, "load_bulk_exports")
    inbox = Inbox(spark, data_dir, advertiser_folders)

    def load_feed(feed: str, lines: DataFrame, columns: Sequence[str]) -> DataFrame:
        records = lines.filter("record IN ('row', 'rejected')").select(
            *columns, "file_name", "reason", "damaged_line"
        )
        stored_records = write_with_quarantine(
            records, F.col("reason").isNull(), folder, feed
        )
        return stored_records.filter(F.col("outcome") == CLEAN).withColumn(
            "feed", F.lit(feed)
        )

    def load_ad_server() -> DataFrame:
        lines = inbox.report_lines()
        file_checks = write_table(
            ad_server_reports.validate_totals(lines, forgive_damage=True),
            folder,
            "export_checks",
        )
        return load_feed(
            AD_SERVER,
            _propagate_file_errors(lines, file_checks),
            ad_server_reports.ROW_COLUMNS,
        )

    def load_verification() -> DataFrame:
        return load_feed(
            VERIFICATION,
            inbox.verification_lines(),
            [*verification_files.ROW_COLUMNS, "date_text"],
        )

    return compute_control_totals(
        stack(run_concurrently(spark, [load_ad_server, load_verification]), pad=True)
    )


def _propagate_file_errors(lines: DataFrame, file_checks: DataFrame) -> DataFrame:
    """Set ``reason`` to the file's status on each otherwise valid line of a file that failed validation."""
    failed_files = file_checks.filter("status <> 'ok'").select("file_id", "status")
    if can_broadcast(failed_files):
        lines_with_status = lines.join(F.broadcast(failed_files), "file_id", "left")
    else:
        salt_counts = compute_salt_counts(
            file_checks, ["file_id"], weight=F.col("good_rows") + F.col("damaged_rows")
        )
        lines_with_status = salted_join(
            lines, failed_files, ["file_id"], ["line_no"], "left", salts=salt_counts
        )
    return lines_with_status.withColumn("reason", F.coalesce("reason", "status"))
