"""Distribution of placements and impressions across sites."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import month_start
from spendlens.functions.measures import totals
from spendlens.functions.weeks import WEEK_COLUMNS, week_of
from spendlens.operators.delivery import CODE_KEYS, filter_attributable, served_rows
from spendlens.operators.frames import shared, stack
from spendlens.operators.joins import with_group_aggregates
from spendlens.sinks.tables import write_table
from spendlens.sources.tables import read_table
from spendlens.workspace import get_job_folder

GROUPING_LEVELS = {
    "site_week": ("site", *WEEK_COLUMNS),
    "site": ("site",),
    "week": WEEK_COLUMNS,
    "all": (),
}

# 2^14 registers: at most 8 KiB per sketch, with a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14


def _filter_served_site_rows(ad_server: DataFrame) -> DataFrame:
    return ad_server.filter(
        "report_date IS NOT NULL AND site IS NOT NULL AND impressions > 0"
    )


def build_placement_sketches(ad_server: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog ``sketch`` of active placements per site and week."""
    return (
        filter_attributable(served_rows(_filter_served_site_rows(ad_server)))
        .withColumns(week_of("report_date"))
        .groupBy("site", *WEEK_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*CODE_KEYS), _HLL_PRECISION_BITS).alias(
                "sketch"
            ),
        )
    )


def estimate_distinct_placements(
    sketches: DataFrame, levels: Mapping[str, Sequence[str]] = GROUPING_LEVELS
) -> DataFrame:
    """Estimate distinct placements at each grouping level by merging stored sketches, without rereading the feed."""
    placement_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "placements"
    )
    estimates = (
        sketches.groupBy(F.lit(level).alias("level"), *group_keys).agg(
            *totals("row_count"), placement_count
        )
        for level, group_keys in levels.items()
    )
    return stack(estimates, pad=True)


def approx_active_placements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of active placements per site and week, with rollups. Writes the ``sketches`` table."""
    sketches = build_placement_sketches(read_table(spark, data_dir, "ad_server_daily"))
    job_dir = get_job_folder(spark, output_dir, "approx_active_placements")
    return estimate_distinct_placements(write_table(sketches, job_dir, "sketches"))


def find_heavy_hitter_sites(ad_server: DataFrame, min_percent: float) -> DataFrame:
    """Return the sites with at least ``min_percent`` percent of a month's impressions.

    The results are exact. After partial aggregation each task shuffles one narrow row per site and
    month, which is cheaper than passing every row through a Python sketch.
    """
    monthly_site_totals = shared(
        _filter_served_site_rows(ad_server)
        .groupBy(month_start("report_date").alias("month_start"), "site")
        .agg(*totals("impressions"))
    )
    return (
        with_group_aggregates(
            monthly_site_totals,
            ["month_start"],
            ["site"],
            month_impressions=F.sum("impressions"),
        )
        .filter(
            F.col("impressions") * 100.0
            >= F.col("month_impressions") * float(min_percent)
        )
        .select("month_start", "site", "month_impressions", "impressions")
    )


def approx_heavy_sites(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find each month's heavy hitters by impressions in a long-tailed distribution of sites."""
    return find_heavy_hitter_sites(
        read_table(spark, data_dir, "ad_server_daily"), min_percent
    )
