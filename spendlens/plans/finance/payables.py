"""Supplier payables and monthly accruals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import (
    count_overlap_days,
    count_days_inclusive,
    month_start,
)
from spendlens.functions.measures import money_sum, totals
from spendlens.functions.weeks import WEEK_COLUMNS, week_of
from spendlens.operators.days import BLOCK_DAYS, pack_daily_sums, explode_daily_sums
from spendlens.operators.delivery import (
    CODE_KEYS,
    filter_attributable,
    prepare_verification_rows,
)
from spendlens.operators.frames import shared
from spendlens.operators.joins import join_matching_nulls
from spendlens.operators.media_plan import get_valid_flight_lines, join_by_code
from spendlens.operators.pricing import STANDARD_RULES
from spendlens.operators.spend import (
    SUPPLIER_KEY,
    get_ledger_charges,
    build_spend_report,
)
from spendlens.sinks.tables import rebalance_and_sort, write_table
from spendlens.sources.tables import SPEND_INPUTS, read_tables_without_landed_at
from spendlens.workspace import get_job_folder


def cap_charges_at_planned_cost(ledger: DataFrame) -> DataFrame:
    """Compute the payable amount of each ledger charge, capping cumulative spend at the line's planned cost."""
    running_window = Window.partitionBy("line_id").orderBy(*WEEK_COLUMNS)
    cap = F.when(F.col("planned_cost") < 0, 0.0).otherwise(F.col("planned_cost"))
    payable = F.col("payable_to_date") - F.lag("payable_to_date", default=0.0).over(
        running_window
    )
    return (
        ledger.filter("spend <> 0")
        .withColumn("spend_to_date", F.sum("spend").over(running_window))
        .withColumn("payable_to_date", F.least("spend_to_date", cap))
        .select(
            "line_id",
            *WEEK_COLUMNS,
            "advertiser_id",
            "spend",
            "spend_to_date",
            "payable_to_date"
        )
        .withColumn("payable", F.round(payable, 6))
    )


def spend_capped_at_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly payables with each line capped at its planned cost."""
    return cap_charges_at_planned_cost(
        get_ledger_charges(
            *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
        )
    )


def prorate_spend_by_month(report: DataFrame) -> DataFrame:
    """Aggregate a weekly report by calendar month, prorating weeks that span two months by day count."""
    months = F.array_distinct(
        F.array(month_start("start_date"), month_start("end_date"))
    )
    days_in_month = count_overlap_days(
        "start_date", "end_date", "month_start", F.last_day("month_start")
    )
    return (
        report.withColumn("month_start", F.explode(months))
        .withColumn(
            "share",
            F.col("spend")
            * days_in_month
            / count_days_inclusive("start_date", "end_date"),
        )
        .groupBy(*SUPPLIER_KEY, "month_start")
        .agg(
            money_sum("share").alias("accrued"),
            F.count("*").alias("week_count"),
            F.count_if(F.col("unpriced_lines") > 0).alias("incomplete_weeks"),
        )
    )


def monthly_accruals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert weekly supplier spend to monthly accruals. Writes the ``accruals`` table, partitioned by month."""
    accruals = prorate_spend_by_month(
        build_spend_report(
            *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
        )
    )
    job_dir = get_job_folder(spark, output_dir, "monthly_accruals")
    return write_table(
        rebalance_and_sort(accruals, ["month_start"], SUPPLIER_KEY),
        job_dir,
        "accruals",
        ["month_start"],
    )


def attribute_impressions_to_lines(
    plan: DataFrame, verification: DataFrame
) -> DataFrame:
    """Sum weekly verified impressions per media property, billing each to the CPMV line in effect that day.

    A single line is resolved per code and day first, so overlapping lines cannot cause the join to
    fan out a property's rows.
    """
    block_keys = [*CODE_KEYS, "first_day"]
    verification_rows = filter_attributable(prepare_verification_rows(verification))
    blocks = shared(
        pack_daily_sums(
            verification_rows, [*CODE_KEYS, "media_property"], "billable_impressions"
        )
    )

    cpmv_lines = get_valid_flight_lines(plan).filter(
        "cost_method = 'CPMV' AND rate IS NOT NULL"
    )
    line = F.struct("start_date", "line_id", "supplier", "rate")
    start = F.col("start_date")
    end = F.col("end_date")
    days = [F.date_add("first_day", offset) for offset in range(BLOCK_DAYS)]
    effective_lines = (
        join_by_code(cpmv_lines, blocks.select(*block_keys).distinct())
        .filter((start <= days[-1]) & (end >= days[0]))
        .groupBy(*block_keys)
        .agg(
            F.array(
                *(F.max(F.when(day.between(start, end), line)) for day in days)
            ).alias("line_by_day")
        )
    )
    return (
        explode_daily_sums(
            join_matching_nulls(blocks, effective_lines, block_keys, "inner"),
            "billable_impressions",
        )
        .withColumns({"line": F.get("line_by_day", "offset"), **week_of("report_date")})
        .filter("line IS NOT NULL")
        .groupBy(
            "line.line_id",
            "media_property",
            *WEEK_COLUMNS,
            "advertiser_id",
            "line.supplier",
            "line.rate"
        )
        .agg(*totals("billable_impressions"))
        .withColumn("spend", F.expr(STANDARD_RULES["CPMV"].formula))
    )


def spend_at_rate_in_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend by media property, billing each verified impression once at the rate in effect on its date."""
    return attribute_impressions_to_lines(
        *read_tables_without_landed_at(
            spark, data_dir, "plan_lines", "verification_daily"
        )
    )


def sample_charges_by_amount(
    ledger: DataFrame, certainty_threshold: float, seed: int
) -> DataFrame:
    """Sample each charge independently, with probability proportional to its amount (Poisson sampling).

    The random draw is a hash of the charge's key, so it is deterministic across partitionings and retries.
    """
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "line_id", *WEEK_COLUMNS), 11
    ) / float(2**53)
    return (
        ledger.filter("spend > 0")
        .select("line_id", *WEEK_COLUMNS, *SUPPLIER_KEY, "spend")
        .withColumn(
            "probability", F.least(F.col("spend") / certainty_threshold, F.lit(1.0))
        )
        .filter(uniform_draw < F.col("probability"))
        .withColumn("weight", 1 / F.col("probability"))
    )


def invoice_audit_sample(
    spark: SparkSession,
    data_dir: str,
    certainty_threshold: float = 2000.0,
    seed: int = 7,
) -> DataFrame:
    """Draw a reproducible sample of weekly line charges for invoice audits, weighted by amount.

    Charges of ``certainty_threshold`` or more are always included. Summing ``spend * weight`` estimates the total.
    """
    return sample_charges_by_amount(
        get_ledger_charges(
            *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
        ),
        certainty_threshold,
        seed,
    )
