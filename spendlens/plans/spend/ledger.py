"""Line-level spend, for drilling down into supplier totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.weeks import WEEK_COLUMNS
from spendlens.operators.delivery import MEASURES
from spendlens.operators.pricing import STANDARD_RULES, PriceList, PricingRule
from spendlens.operators.spend import build_delivered_ledger, spend_ledger
from spendlens.operators.variants import SpendVariant
from spendlens.sinks.tables import write_table, write_weekly_table
from spendlens.sinks.workbooks import Sheet, write_workbooks
from spendlens.sources.tables import SPEND_INPUTS, read_tables_without_landed_at
from spendlens.workspace import get_job_folder

# Trial price list: verified impressions and clicks at the booked rate, a nominal flat fee, and zero for other methods.
TRIAL_RULES = {
    "CPMV": STANDARD_RULES["CPMV"],
    "Flat": PricingRule("5"),
    "CPC": PricingRule("clicks * rate", ("clicks",)),
}
TRIAL_DEFAULT_RULE = PricingRule("0")


def line_spend_weekly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the spend ledger: weekly delivery and spend per line, with the reason for any missing price.

    Writes the ``ledger`` table, partitioned by week.
    """
    return write_weekly_table(
        _load_ledger(spark, data_dir),
        get_job_folder(spark, output_dir, "line_spend_weekly"),
        "ledger",
    )


def export_ledger_volumes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_volume: int = 100_000,
) -> DataFrame:
    """Split each advertiser's full ledger into workbook volumes and return a summary of each volume.

    Rows are sorted by week and line across an advertiser's volumes, and every volume but the last has
    ``rows_per_volume`` rows. Total ``spend`` across volumes matches the combined report.
    """
    folder = get_job_folder(spark, output_dir, "export_ledger_volumes")
    sheet = Sheet(
        "ledger",
        write_table(_load_ledger(spark, data_dir), folder, "ledger"),
        [*WEEK_COLUMNS, "line_id"],
        "spend",
    )
    return write_workbooks([sheet], folder, rows_per_volume=rows_per_volume).select(
        "advertiser_id",
        "volume",
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("data_rows").alias("line_weeks"),
        F.col("blank_amounts").alias("unpriced_line_weeks"),
        F.col("total_amount").alias("spend"),
    )


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_ledger(
        *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
    ).select(
        "line_id",
        *WEEK_COLUMNS,
        "advertiser_id",
        "supplier",
        "cost_method",
        *MEASURES,
        "spend",
        "price_status",
    )


def price_delivery(
    plan: DataFrame, ad_server: DataFrame, verification: DataFrame, prices: PriceList
) -> DataFrame:
    """Return each line's ``spend`` for the weeks with delivery, along with the pricing ``rule`` applied."""
    variant = SpendVariant(prices)
    rule_name = F.when(prices.has_rule(), F.col("cost_method")).otherwise("default")
    ledger = build_delivered_ledger(
        variant.lines(plan), variant.delivery(ad_server, verification), variant
    )
    return ledger.select(
        "line_id", *WEEK_COLUMNS, "advertiser_id", rule_name.alias("rule"), "spend"
    )


def price_custom_rules(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, PricingRule] = TRIAL_RULES,
    default: PricingRule = TRIAL_DEFAULT_RULE,
) -> DataFrame:
    """Price delivery with a custom rule per cost method, falling back to ``default`` for other methods."""
    return price_delivery(
        *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS),
        PriceList(rules, default),
    )
