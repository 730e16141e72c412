"""Catalog the landed ad-server downloads and find gaps in their date coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import count_days_inclusive
from spendlens.operators.frames import shared
from spendlens.operators.joins import with_group_aggregates
from spendlens.sources.ad_server_reports import validate_totals
from spendlens.sources.inbox import Inbox
from spendlens.sources.landed import FILE_NAME_KEY, get_latest_file_ids
from spendlens.workspace import checkpointed

SETTING_COLUMNS = ("generated_at", "time_zone", "range_start", "range_end", "campaign")
_CAMPAIGN_KEY = ("advertiser_id", "campaign")


def build_download_catalog(settings: DataFrame) -> DataFrame:
    """Return each download's ``settings``, whether it is the latest with its file name, and which file it duplicates.

    Downloads are compared by digest to avoid shuffling file contents.
    """
    entries = checkpointed(settings)
    latest_files = get_latest_file_ids(entries, FILE_NAME_KEY).select(
        "file_id", F.lit(True).alias("is_newest")
    )
    original_file_id = F.min(F.when(F.col("digest").isNotNull(), F.col("file_id")))
    entries_with_original = with_group_aggregates(
        entries, ["advertiser_id", "digest"], ["file_id"], original=original_file_id
    )
    return entries_with_original.join(latest_files, "file_id", "left").select(
        "file_id",
        "advertiser_id",
        *SETTING_COLUMNS,
        F.col("is_newest").isNotNull().alias("is_newest"),
        F.nullif("original", "file_id").alias("copy_of"),
    )


def report_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ad-server downloads with their settings, flagging duplicates and latest versions."""
    return build_download_catalog(
        Inbox(spark, data_dir)
        .downloads()
        .settings()
        .filter("advertiser_id IS NOT NULL")
    )


def find_coverage_gaps(downloads: DataFrame) -> DataFrame:
    """Find the gaps in each campaign's requested dates that no download with status ``ok`` covers.

    Uses a sweep line: a range opens on its first day and closes the day after its last. Running
    counts of these events show where no valid range is open and how many failed ranges overlap
    each gap, without exploding ranges into days or self-joining them.
    """
    boundary_events = F.array(
        F.struct(F.col("range_start").alias("day"), F.lit(True).alias("opens")),
        F.struct(F.date_add("range_end", 1).alias("day"), F.lit(False).alias("opens")),
    )
    is_valid = F.col("status") == "ok"
    is_start = F.col("opens")
    count_conditions = {
        "sound_opened": is_valid & is_start,
        "sound_closed": is_valid & ~is_start,
        "failed_opened": ~is_valid & is_start,
        "failed_closed": ~is_valid & ~is_start,
    }
    campaign_window = Window.partitionBy(*_CAMPAIGN_KEY).orderBy("day")
    return (
        downloads.select(*_CAMPAIGN_KEY, "status", F.inline(boundary_events))
        .groupBy(*_CAMPAIGN_KEY, "day")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumns(
            {
                "next_day": F.lead("day").over(campaign_window),
                **{
                    name: F.sum(name).over(campaign_window) for name in count_conditions
                },
            }
        )
        .filter("sound_opened = sound_closed AND next_day IS NOT NULL")
        .groupBy(*_CAMPAIGN_KEY, "sound_opened")
        .agg(
            F.min("day").alias("gap_start"),
            F.date_sub(F.max("next_day"), 1).alias("gap_end"),
            (F.max("failed_opened") - F.min("failed_closed")).alias("failed_files"),
        )
        .withColumn("gap_days", count_days_inclusive("gap_start", "gap_end"))
        .select(*_CAMPAIGN_KEY, "gap_start", "gap_end", "gap_days", "failed_files")
    )


def report_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges of each campaign that have to be downloaded again."""
    downloads = Inbox(spark, data_dir).downloads()
    ranges = shared(
        downloads.settings().select(
            "file_id", *_CAMPAIGN_KEY, "range_start", "range_end"
        )
    )
    valid_ranges = ranges.dropna().filter("range_start <= range_end")
    return find_coverage_gaps(
        valid_ranges.join(
            validate_totals(downloads.lines()).select("file_id", "status"), "file_id"
        )
    )
