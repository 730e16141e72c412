"""Streaming aggregations of media and search cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import money_sum_or_zero, totals
from spendlens.functions.weeks import WEEK_COLUMNS, week_of
from spendlens.operators.delivery import (
    CODE_KEYS,
    filter_attributable,
    feed_rows,
    total_if_reported,
)
from spendlens.operators.media_plan import parse_plan_lines, join_by_code
from spendlens.operators.pricing import RATE_METHODS, PriceList
from spendlens.operators.search import (
    CAMPAIGN_KEY,
    cpc,
    union_search_feeds,
    with_single_tactic,
)
from spendlens.operators.spend import SUPPLIER_KEY
from spendlens.sinks.incremental import MergeOnReadTable, pin_settings
from spendlens.sources.tables import (
    DELIVERY_FEEDS,
    SEARCH_FEEDS,
    read_table,
    read_table_stream,
)
from spendlens.streaming.runner import merge_stream
from spendlens.workspace import get_job_folder

_RATE_PRICE_LIST = PriceList.standard(*RATE_METHODS)
_SPEND_SCHEMA = """
    advertiser_id bigint, supplier string, cost_method string, week_year int, week int, units bigint,
    spend double"""
_WINDOWS_SCHEMA = "advertiser_id bigint, tactic string, window_end date, impressions bigint, clicks bigint, cost double"


def _compute_charges(delivery_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Compute incremental units and spend per line and week. Each line is charged only from its billing feed."""
    weekly_groups = delivery_df.withColumns(week_of("report_date")).groupBy(
        *CODE_KEYS, *WEEK_COLUMNS
    )
    lines_df = parse_plan_lines(plan_df).filter(
        _RATE_PRICE_LIST.has_rule() & F.col("rate").isNotNull()
    )
    unit_exprs = (
        F.when(F.col("cost_method") == method, F.col(*rule.reads))
        for method, rule in _RATE_PRICE_LIST.rules.items()
    )
    return (
        join_by_code(
            lines_df,
            weekly_groups.agg(*map(total_if_reported, _RATE_PRICE_LIST.measures)),
        )
        .withColumns(
            {"units": F.coalesce(*unit_exprs), "spend": _RATE_PRICE_LIST.spend()}
        )
        .filter("units IS NOT NULL")
    )


def _aggregate_spend(charges: DataFrame) -> DataFrame:
    return charges.groupBy(*SUPPLIER_KEY, "cost_method", *WEEK_COLUMNS).agg(
        *totals("units"), money_sum_or_zero("spend").alias("spend")
    )


def stream_supplier_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate weekly supplier spend for lines billed at a per-unit rate."""
    plan_df = read_table(spark, data_dir, "plan_lines")
    delivery_df = filter_attributable(
        feed_rows(
            *(
                read_table_stream(spark, data_dir, feed, files_per_batch)
                for feed in DELIVERY_FEEDS
            )
        )
    )
    stream_df = delivery_df.select(
        *CODE_KEYS, "feed", "report_date", *_RATE_PRICE_LIST.measures
    )
    job_dir = get_job_folder(spark, output_dir, "stream_supplier_spend")
    table = MergeOnReadTable(spark, job_dir, _SPEND_SCHEMA, _aggregate_spend)
    return merge_stream(
        stream_df, table, lambda batch_df: _compute_charges(batch_df, plan_df)
    )


def _aggregate_search_metrics(df: DataFrame, *group_keys: str) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        *totals("impressions", "clicks"), money_sum_or_zero("cost").alias("cost")
    )


def stream_search_rolling_cpc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window_days: int = 7,
) -> DataFrame:
    """Compute each tactic's cost per click over a sliding window of days, from both search streams.

    Rows are pre-aggregated by tactic and day before being exploded into their windows.
    """
    campaign_map_df = read_table(spark, data_dir, "campaign_tactics")
    tactic_key = ("advertiser_id", "tactic")

    def explode_into_windows(batch_df: DataFrame) -> DataFrame:
        campaigns_df = with_single_tactic(
            _aggregate_search_metrics(batch_df, *CAMPAIGN_KEY, "report_date"),
            campaign_map_df,
        )
        window_ends = F.array(
            *(F.date_add("report_date", offset) for offset in range(window_days))
        )
        return _aggregate_search_metrics(
            campaigns_df, *tactic_key, "report_date"
        ).withColumn("window_end", F.explode(window_ends))

    search_df = union_search_feeds(
        *(
            read_table_stream(spark, data_dir, feed, files_per_batch)
            for feed in SEARCH_FEEDS
        )
    )
    stream_df = search_df.filter("report_date IS NOT NULL").select(
        *CAMPAIGN_KEY, "report_date", "impressions", "clicks", "cost"
    )
    job_dir = get_job_folder(spark, output_dir, "stream_search_rolling_cpc")
    pin_settings(spark, job_dir, window_days=window_days)
    table = MergeOnReadTable(
        spark,
        job_dir,
        _WINDOWS_SCHEMA,
        lambda df: _aggregate_search_metrics(df, *tactic_key, "window_end"),
    )
    return merge_stream(stream_df, table, explode_into_windows).withColumn("cpc", cpc())
