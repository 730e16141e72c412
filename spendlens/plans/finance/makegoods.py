"""Makegoods that suppliers owe for under-delivering against a booking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import zero_if_null, totals
from spendlens.functions.names import code_of
from spendlens.operators.days import pack_daily_sums, explode_daily_sums
from spendlens.operators.delivery import (
    CODE_KEYS,
    filter_attributable,
    feed_rows,
    served_rows,
)
from spendlens.operators.frames import shared
from spendlens.operators.joins import salted_join
from spendlens.operators.media_plan import get_valid_flight_lines
from spendlens.operators.pricing import STANDARD_RULES, UNITS_PER_RATE
from spendlens.sources.tables import SPEND_INPUTS, read_tables_without_landed_at

_LINE_TERM_COLUMNS = (
    "line_id",
    "advertiser_id",
    "supplier",
    "cost_method",
    "planned_cost",
    "end_date",
    "booked_units",
)


def _expand_to_package_codes(
    delivery_by_code: DataFrame, ad_server: DataFrame
) -> DataFrame:
    """Return each row under its own code, plus a copy for every package the ad server has reported that code in."""
    memberships = (
        served_rows(ad_server)
        .select(*CODE_KEYS, code_of("package").alias("package"))
        .filter("package <> code")
    )
    package_rows = salted_join(
        shared(memberships.distinct()),
        delivery_by_code,
        CODE_KEYS,
        ["package"],
        match_nulls=True,
    )
    return delivery_by_code.unionByName(
        package_rows.drop("code").withColumnRenamed("package", "code")
    )


def compare_delivered_to_booked(
    plan: DataFrame, ad_server: DataFrame, verification: DataFrame
) -> DataFrame:
    """Compare booked units with units delivered in flight for each completed rate-priced line."""
    billing_keys = [*CODE_KEYS, "cost_method"]
    unit_columns = [
        F.col(*STANDARD_RULES[method].reads).alias(method) for method in UNITS_PER_RATE
    ]
    billable_units = (
        filter_attributable(feed_rows(ad_server, verification))
        .unpivot(
            [*CODE_KEYS, "report_date"], unit_columns, "cost_method", "delivered_units"
        )
        .filter("delivered_units <> 0")
    )
    units_per_rate = F.map_from_arrays(
        F.lit(list(UNITS_PER_RATE)), F.lit(list(UNITS_PER_RATE.values()))
    )
    completed_lines = (
        get_valid_flight_lines(plan)
        .filter(F.col("cost_method").isin(*UNITS_PER_RATE))
        .filter("rate > 0 AND planned_cost > 0")
        .filter(F.col("end_date") <= ad_server.agg(F.max("report_date")).scalar())
        .withColumn(
            "booked_units",
            F.col("planned_cost")
            * units_per_rate[F.col("cost_method")]
            / F.col("rate"),
        )
    )
    credited_units = _expand_to_package_codes(
        shared(pack_daily_sums(billable_units, billing_keys, "delivered_units")),
        ad_server,
    )
    delivered_by_line = (
        explode_daily_sums(
            salted_join(
                completed_lines,
                credited_units,
                billing_keys,
                ["line_id"],
                match_nulls=True,
            ),
            "delivered_units",
        )
        .filter("report_date BETWEEN start_date AND end_date")
        .groupBy("line_id")
        .agg(*totals("delivered_units"))
    )
    return (
        completed_lines.join(delivered_by_line, "line_id", "left")
        .select(
            *_LINE_TERM_COLUMNS,
            zero_if_null("delivered_units").alias("delivered_units")
        )
        .withColumn("delivered_share", F.col("delivered_units") / F.col("booked_units"))
    )


def makegood_shortfalls(
    spark: SparkSession, data_dir: str, least_share: float = 1.0
) -> DataFrame:
    """Find completed rate-priced lines that under-delivered, with the value of the shortfall.

    A flight is complete once the ad server has reported through its end date. A line with no billable
    units is owed its full planned cost. A package line is credited with every placement that was ever
    in the package, so no claim is overstated. To tolerate small shortfalls, lower ``least_share``.
    """
    return (
        compare_delivered_to_booked(
            *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
        )
        .filter(F.col("delivered_share") < least_share)
        .withColumn(
            "shortfall_value", F.col("planned_cost") * (1 - F.col("delivered_share"))
        )
    )
