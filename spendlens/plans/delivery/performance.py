"""Click performance by placement and by placement attribute."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import ratio_or_zero, totals
from spendlens.functions.names import code_of, get_name_field, split_placement_name
from spendlens.functions.weeks import WEEK_COLUMNS, week_of
from spendlens.operators.delivery import CODE_KEYS, filter_attributable, served_rows
from spendlens.operators.frames import shared
from spendlens.sources.tables import read_table

DIMENSIONS = ("channel", "targeting", "audience", "size")


def get_top_codes_by_clicks(ad_server: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` codes by clicks for each advertiser and week.

    The weekly total is aggregated separately so the ranking stays a plain top-k, which Spark
    limits within each task before the shuffle.
    """
    week_keys = ["advertiser_id", *WEEK_COLUMNS]
    weekly_clicks = shared(
        filter_attributable(served_rows(ad_server))
        .withColumns(week_of("report_date"))
        .groupBy(*CODE_KEYS, *WEEK_COLUMNS)
        .agg(*totals("clicks", "impressions"))
        .filter("clicks > 0")
    )
    rank_window = Window.partitionBy(*week_keys).orderBy(
        F.desc("clicks"), "impressions", "code"
    )
    return (
        weekly_clicks.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .join(
            weekly_clicks.groupBy(*week_keys).agg(F.sum("clicks").alias("week_clicks")),
            week_keys,
        )
        .select(
            *week_keys,
            "rank_no",
            "code",
            "clicks",
            "impressions",
            F.expr("clicks / week_clicks AS click_share")
        )
    )


def top_placements(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the most clicked placements per advertiser and week, with their share of that week's clicks."""
    return get_top_codes_by_clicks(
        read_table(spark, data_dir, "ad_server_daily"), top_n
    )


def aggregate_by_name_fields(
    ad_server: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS
) -> DataFrame:
    """Aggregate delivery by each name field's value. Names are parsed once per distinct name, not per row."""
    return (
        ad_server.groupBy("advertiser_id", "placement")
        .agg(*totals("impressions", "clicks"))
        .withColumns(
            {"code": code_of("placement"), "parts": split_placement_name("placement")}
        )
        .withColumns(
            {dimension: get_name_field("parts", dimension) for dimension in dimensions}
        )
        .unpivot(
            [*CODE_KEYS, "impressions", "clicks"],
            list(dimensions),
            "dimension",
            "field_value",
        )
        .groupBy("advertiser_id", "dimension", "field_value")
        .agg(
            *totals("impressions", "clicks"),
            F.count_distinct("code").alias("placements")
        )
        .withColumn("click_rate", ratio_or_zero("clicks", "impressions"))
    )


def performance_by_name_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery by channel, targeting, audience and ad size, as encoded in placement names.

    Names that do not follow the naming convention are reported under a null value.
    """
    return aggregate_by_name_fields(read_table(spark, data_dir, "ad_server_daily"))
