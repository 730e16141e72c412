"""Billing audits that flag spend report charges a buyer may want to dispute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import zero_if_null, totals
from spendlens.functions.weeks import WEEK_COLUMNS, week_of
from spendlens.operators.days import pack_daily_sums, explode_daily_sums
from spendlens.operators.delivery import (
    CODE_KEYS,
    filter_attributable,
    feed_rows,
    served_rows,
    total_if_reported,
    prepare_verification_rows,
    aggregate_weekly_delivery,
)
from spendlens.operators.joins import join_matching_nulls
from spendlens.operators.media_plan import parse_plan_lines, get_valid_flight_lines
from spendlens.sources.tables import SPEND_INPUTS, read_tables_without_landed_at


def find_feed_discrepancies(
    plan: DataFrame, ad_server: DataFrame, verification: DataFrame
) -> DataFrame:
    """Return the weeks in which the feeds disagree for a CPMV or Flat code, classified by ``finding``."""
    served = F.col("impressions")
    billable = F.col("billable_impressions")
    finding = (
        F.when(billable.isNull() & (served > 0), "unverified")
        .when(served.isNull() & (billable > 0), "unserved")
        .when(billable > served, "over_served")
        .when(billable < served - billable, "low_share")
    )
    verified_codes = (
        parse_plan_lines(plan)
        .filter(F.col("cost_method").isin("CPMV", "Flat"))
        .select(*CODE_KEYS)
        .distinct()
    )
    return (
        filter_attributable(feed_rows(ad_server, verification))
        .withColumns(week_of("report_date"))
        .groupBy(*CODE_KEYS, *WEEK_COLUMNS)
        .agg(
            total_if_reported("impressions"), total_if_reported("billable_impressions")
        )
        .select(*CODE_KEYS, *WEEK_COLUMNS, finding.alias("finding"), served, billable)
        .filter("finding IS NOT NULL")
        .join(verified_codes, list(CODE_KEYS), "left_semi")
    )


def delivery_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag placement weeks billed on verified impressions where the two feeds disagree."""
    return find_feed_discrepancies(
        *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
    )


def find_out_of_flight_delivery(plan: DataFrame, ad_server: DataFrame) -> DataFrame:
    """Summarize each code's delivery before, between and after its flights.

    Only the longest flight per code and start date is kept, so the flight array's size is bounded
    by the number of calendar days. Each delivery day is checked against that array once.
    """
    flights = (
        get_valid_flight_lines(plan)
        .groupBy(*CODE_KEYS, "start_date")
        .agg(F.max("end_date").alias("end_date"))
        .groupBy(*CODE_KEYS)
        .agg(F.collect_list(F.struct("start_date", "end_date")).alias("flights"))
    )
    packed_impressions = pack_daily_sums(
        filter_attributable(served_rows(ad_server.filter("impressions > 0"))),
        CODE_KEYS,
        "impressions",
    )
    report_date = F.col("report_date")
    timing = (
        F.when(report_date < F.array_min("flights.start_date"), "before")
        .when(report_date > F.array_max("flights.end_date"), "after")
        .otherwise("between")
    )
    return (
        explode_daily_sums(
            join_matching_nulls(packed_impressions, flights, CODE_KEYS, "inner"),
            "impressions",
        )
        .filter(
            ~F.exists(
                "flights",
                lambda flight: report_date.between(
                    flight["start_date"], flight["end_date"]
                ),
            )
        )
        .groupBy(*CODE_KEYS, timing.alias("timing"))
        .agg(
            F.count("*").alias("day_count"),
            F.min(report_date).alias("first_date"),
            F.max(report_date).alias("last_date"),
            *totals("impressions"),
        )
    )


def out_of_flight_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned placements that ran outside all their flights. The spend reports still bill this delivery."""
    return find_out_of_flight_delivery(
        *read_tables_without_landed_at(spark, data_dir, "plan_lines", "ad_server_daily")
    )


def reconcile_flat_fees(plan: DataFrame, verification: DataFrame) -> DataFrame:
    """Return each Flat line's total billed amount, with a ``verdict`` comparing it to the agreed fee."""
    billed_week_counts = (
        aggregate_weekly_delivery(
            filter_attributable(prepare_verification_rows(verification)),
            ["billable_impressions"],
        )
        .filter("billable_impressions > 0")
        .groupBy(*CODE_KEYS)
        .agg(F.count("*").cast("int").alias("billed_weeks"))
    )
    billed_weeks = F.col("billed_weeks")
    divisor = F.col("divisor")
    verdict = (
        F.when(billed_weeks == 0, "unbilled")
        .when(F.col("billed").isNull(), "unknown")
        .when(billed_weeks > divisor, "over")
        .when(billed_weeks < divisor, "under")
        .otherwise("even")
    )
    return (
        join_matching_nulls(
            parse_plan_lines(plan).filter("cost_method = 'Flat'"),
            billed_week_counts,
            CODE_KEYS,
            "left",
        )
        .withColumns(
            {
                "billed_weeks": zero_if_null(billed_weeks),
                "divisor": F.col("fee_divisor"),
            }
        )
        .withColumn(
            "billed",
            F.when(billed_weeks == 0, 0.0).otherwise(
                F.col("planned_cost") * billed_weeks / divisor
            ),
        )
        .select(
            "line_id",
            "advertiser_id",
            "supplier",
            "planned_cost",
            billed_weeks,
            divisor,
            "billed",
        )
        .withColumn("verdict", verdict)
    )


def flat_fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where weekly flat-fee billing adds up to more or less than the agreed fee."""
    return reconcile_flat_fees(
        *read_tables_without_landed_at(
            spark, data_dir, "plan_lines", "verification_daily"
        )
    )
