"""Jobs that price plan lines and aggregate spend. Each ``price_`` job returns one cost method's lines and pricing inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.weeks import WEEK_COLUMNS
from spendlens.operators.media_plan import SHEET_KEY, with_weekly_budget
from spendlens.operators.pricing import PriceList
from spendlens.operators.spend import (
    SUPPLIER_KEY,
    aggregate_spend,
    build_line_ledger,
    matched_week,
    spend_ledger,
    build_spend_report,
    summarize_spend,
)
from spendlens.operators.variants import DISPLAY, PACKAGE, SpendVariant
from spendlens.sources.tables import (
    SPEND_INPUTS,
    read_tables_without_landed_at,
    read_table,
)


def _build_method_ledger(
    spark: SparkSession, data_dir: str, cost_method: str, *pricing_cols: str
) -> DataFrame:
    plan_df, ad_server_df, verification_df = read_tables_without_landed_at(
        spark, data_dir, *SPEND_INPUTS
    )
    variant = SpendVariant(PriceList.standard(cost_method))
    lines_df = variant.lines(plan_df).filter(F.col("cost_method") == cost_method)
    ledger_df = build_line_ledger(
        lines_df, variant.delivery(ad_server_df, verification_df), variant
    )
    return ledger_df.select(
        "line_id", *WEEK_COLUMNS, *variant.prices.measures, *pricing_cols, "spend"
    )


def _aggregate_supplier_spend(
    spark: SparkSession, data_dir: str, variant: SpendVariant, *extra_cols: Column
) -> DataFrame:
    plan_df, ad_server_df, verification_df = read_tables_without_landed_at(
        spark, data_dir, *SPEND_INPUTS
    )
    spend_df = aggregate_spend(
        variant.lines(plan_df), variant.delivery(ad_server_df, verification_df), variant
    )
    return spend_df.select(
        *SUPPLIER_KEY, *WEEK_COLUMNS, "line_count", "spend", *extra_cols
    )


def price_cpmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price CPMV lines at their rate per thousand verified impressions."""
    return _build_method_ledger(spark, data_dir, "CPMV", "rate")


def price_cpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price CPM lines at their rate per thousand served impressions."""
    return _build_method_ledger(spark, data_dir, "CPM", "rate")


def price_cpcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price CPCV lines at their rate per completed video view."""
    return _build_method_ledger(spark, data_dir, "CPCV", "rate")


def price_cpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price CPA lines at their weekly budget, regardless of delivery."""
    return _build_method_ledger(spark, data_dir, "CPA", "month_cost")


def price_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price Flat lines at a prorated share of the fee for each week with verified impressions."""
    return _build_method_ledger(spark, data_dir, "Flat", "planned_cost", "flight_weeks")


def price_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price Free lines at 0 for every week."""
    return _build_method_ledger(spark, data_dir, "Free")


def price_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpriced line-weeks, with a status showing whether the cost method or one of its inputs is the cause."""
    ledger_df = spend_ledger(
        *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
    )
    return ledger_df.filter("spend IS NULL").select(
        "line_id", *WEEK_COLUMNS, "cost_method", "price_status"
    )


def first_match_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each Flat line-week with the first matching case of the flat-fee rule, or null if none matches."""
    fee_case = (
        F.when(F.col("billable_impressions") <= 0, "not_delivered")
        .when(F.col("flight_weeks") == 0, "whole_fee")
        .when(F.col("flight_weeks") > 0, "weekly_part")
    )
    return price_flat(spark, data_dir).select(
        "line_id", *WEEK_COLUMNS, fee_case.alias("fee_case"), "spend"
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan row's monthly cost, both as entered and forward-filled within its sheet."""
    lines_df = with_weekly_budget(read_table(spark, data_dir, "plan_lines"))
    filled_cost = F.col("budget_source.month_cost").alias("filled_cost")
    return lines_df.select("line_id", *SHEET_KEY, "row_ord", "month_cost", filled_cost)


def weekly_budget(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Return each line's forward-filled monthly cost divided by ``weeks``."""
    return with_weekly_budget(read_table(spark, data_dir, "plan_lines"), weeks).select(
        "line_id", "weekly_budget"
    )


def supplier_spend_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display report's spend totals and line counts. Any unpriced line makes its total null."""
    return _aggregate_supplier_spend(spark, data_dir, DISPLAY)


def supplier_spend_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the package report's spend totals and line counts. Unpriced lines are skipped.

    ``matched_week`` is the minimum week that any line matched in the feeds, so it is null for a supplier with no delivery.
    """
    return _aggregate_supplier_spend(spark, data_dir, PACKAGE, matched_week())


def total_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the package report's total spend per supplier, across all weeks and advertisers."""
    return summarize_spend(
        build_spend_report(
            *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS), PACKAGE
        ),
        ["supplier"],
    )


def total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the package report's grand total."""
    return summarize_spend(
        build_spend_report(
            *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS), PACKAGE
        ),
        [],
    )
