"""Reconcile supplier spend between report variants, and between closed and final figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import money_sum
from spendlens.functions.weeks import week_end, week_of
from spendlens.operators.delivery import filter_attributable, feed_rows
from spendlens.operators.frames import stack
from spendlens.operators.joins import join_matching_nulls
from spendlens.operators.spend import (
    SUPPLIER_KEY,
    build_spend_report,
    compute_spend_scenarios,
)
from spendlens.operators.variants import DISPLAY, PACKAGE
from spendlens.sources.tables import SPEND_INPUTS, read_tables

CLOSING_DAYS = 3


def compare_display_to_package(
    plan: DataFrame, ad_server: DataFrame, verification: DataFrame
) -> DataFrame:
    """Compare each supplier's total spend in the display report and the package report."""
    variants = {"display": DISPLAY, "package": PACKAGE}
    reports = stack(
        build_spend_report(plan, ad_server, verification, variant).select(
            *SUPPLIER_KEY, "spend", F.lit(name).alias("report")
        )
        for name, variant in variants.items()
    )
    is_variant = {name: F.col("report") == name for name in variants}
    supplier_totals = reports.groupBy(*SUPPLIER_KEY).agg(
        *(
            money_sum(F.when(is_variant[name], F.col("spend"))).alias(f"{name}_spend")
            for name in variants
        ),
        *(
            F.count_if(is_variant[name] & F.col("spend").isNull()).alias(
                f"{name}_null_weeks"
            )
            for name in variants
        ),
    )
    flat_line_counts = (
        plan.filter(DISPLAY.sheets)
        .groupBy(*SUPPLIER_KEY)
        .agg(F.count_if(F.col("cost_method") == "Flat").alias("flat_lines"))
    )
    totals_with_ratio = supplier_totals.withColumn(
        "ratio", F.try_divide("package_spend", "display_spend")
    )
    return join_matching_nulls(
        totals_with_ratio, flat_line_counts, SUPPLIER_KEY, "inner"
    )


def compare_spend_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile spend by placement with spend by package for each supplier.

    The two reports number weeks differently, so totals are compared. ``flat_lines`` counts the
    lines that only the display report prices, which are the usual cause of a discrepancy.
    """
    return compare_display_to_package(*read_tables(spark, data_dir, *SPEND_INPUTS))


def compare_closed_to_final_spend(
    plan: DataFrame,
    ad_server: DataFrame,
    verification: DataFrame,
    closing_days: int = CLOSING_DAYS,
) -> DataFrame:
    """Compute weekly supplier spend with and without late-arriving rows (those that landed after the week closed)."""
    is_on_time = F.col("landed_at").cast("date") <= F.date_add(week_end(), closing_days)
    daily_delivery = filter_attributable(
        feed_rows(ad_server, verification)
    ).withColumns(week_of("report_date"))
    return compute_spend_scenarios(
        plan,
        daily_delivery.withColumn("on_time", is_on_time),
        closed_spend=lambda measure: F.when(F.col("on_time"), F.col(measure)),
        final_spend=F.col,
    )


def spend_restatements(
    spark: SparkSession, data_dir: str, closing_days: int = CLOSING_DAYS
) -> DataFrame:
    """Compare each supplier's weekly spend as of the week's close with its final spend."""
    return compare_closed_to_final_spend(
        *read_tables(spark, data_dir, *SPEND_INPUTS), closing_days
    )
