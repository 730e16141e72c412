"""Delivery by package. Only the ad server reports a placement's package, which can change over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import totals
from spendlens.functions.names import code_of
from spendlens.functions.weeks import WEEK_COLUMNS, week_of
from spendlens.operators.components import with_connected_component
from spendlens.operators.days import BLOCK_DAYS, pack_daily_sums, explode_daily_sums
from spendlens.operators.delivery import (
    CODE_KEYS,
    VERIFICATION,
    filter_attributable,
    feed_rows,
    served_rows,
)
from spendlens.operators.frames import stack
from spendlens.operators.joins import with_group_aggregates
from spendlens.sources.tables import (
    DELIVERY_FEEDS,
    read_tables_without_landed_at,
    read_table,
)
from spendlens.workspace import checkpointed


def _aggregate_daily_verification(delivery: DataFrame) -> DataFrame:
    """Sum billable impressions per code and day, with the latest ``package_code`` as of that day.

    The package is forward-filled over one row per code and block of days, so each window
    partition sorts at most one row per week.
    """

    def get_package_as_of(offset: Column) -> Column:
        return F.coalesce(
            *(
                F.when(offset >= day, F.col("packages")[day])
                for day in reversed(range(BLOCK_DAYS))
            )
        )

    daily_packages = (
        F.min(F.when(F.col("by_day")[day].isNotNull(), F.col("package_code")))
        for day in range(BLOCK_DAYS)
    )
    daily_billable = F.max(F.when(F.col("feed") == VERIFICATION, F.col("by_day")))
    preceding_window = (
        Window.partitionBy(*CODE_KEYS)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = (
        pack_daily_sums(
            delivery, [*CODE_KEYS, "feed", "package_code"], "billable_impressions"
        )
        .groupBy(*CODE_KEYS, "first_day")
        .agg(F.array(*daily_packages).alias("packages"), daily_billable.alias("by_day"))
        .withColumn(
            "earlier_package",
            F.last(get_package_as_of(F.lit(BLOCK_DAYS)), ignorenulls=True).over(
                preceding_window
            ),
        )
    )
    package_code = F.coalesce(get_package_as_of(F.col("offset")), "earlier_package")
    return explode_daily_sums(blocks, "billable_impressions").withColumn(
        "package_code", package_code
    )


def aggregate_delivery_by_package(
    ad_server: DataFrame, verification: DataFrame
) -> DataFrame:
    """Aggregate weekly delivery per package, assigning verification rows the latest package as of their date."""
    ad_server = ad_server.withColumn("package_code", code_of("package"))
    daily_verification = _aggregate_daily_verification(
        filter_attributable(feed_rows(ad_server, verification))
    )
    return (
        stack(
            [filter_attributable(served_rows(ad_server)), daily_verification], pad=True
        )
        .withColumns(week_of("report_date"))
        .groupBy("advertiser_id", "package_code", *WEEK_COLUMNS)
        .agg(
            *totals("impressions", "clicks", "billable_impressions"),
            F.count_distinct("code").alias("placements")
        )
    )


def package_delivery_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both feeds per package and week, using each placement's point-in-time package."""
    return aggregate_delivery_by_package(
        *read_tables_without_landed_at(spark, data_dir, *DELIVERY_FEEDS)
    )


def build_package_families(ad_server: DataFrame) -> DataFrame:
    """Label each placement or package code with the minimum code, size and impressions of its connected component."""
    memberships = checkpointed(
        ad_server.groupBy(
            "advertiser_id",
            code_of("placement").alias("one"),
            code_of("package").alias("other"),
        ).agg(*totals("impressions"))
    )
    vertex_dfs = [
        memberships.select("advertiser_id", F.col("one").alias("code"), "impressions"),
        memberships.select("advertiser_id", F.col("other").alias("code")),
    ]
    codes = (
        stack(vertex_dfs, pad=True)
        .filter("code IS NOT NULL")
        .groupBy(*CODE_KEYS)
        .agg(*totals("impressions"))
    )
    labeled_codes = checkpointed(
        with_connected_component(codes, "code", memberships, scope=["advertiser_id"])
    )
    return with_group_aggregates(
        labeled_codes,
        ["advertiser_id", "component"],
        spread_by=["code"],
        family_code=F.min("code"),
        family_size=F.count("*"),
        family_impressions=F.sum("impressions"),
    ).drop("component", "impressions")


def package_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes transitively linked by package membership, so reassigned placements are reviewed together."""
    return build_package_families(read_table(spark, data_dir, "ad_server_daily"))
