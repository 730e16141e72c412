"""Jobs that order and write results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.weeks import WEEK_COLUMNS, week_index
from spendlens.operators.frames import shared
from spendlens.operators.running import running_sum, with_running_aggregates
from spendlens.operators.spend import SUPPLIER_KEY, build_spend_report
from spendlens.plans.delivery.reconciliation import reconcile_delivery
from spendlens.plans.steps.search import campaign_weekly
from spendlens.sinks.csv_reports import read_csv, write_csv
from spendlens.sinks.tables import write_table
from spendlens.sinks.workbooks import ROWS_PER_VOLUME, Sheet, write_workbooks
from spendlens.sources.tables import SPEND_INPUTS, read_tables_without_landed_at
from spendlens.workspace import get_job_folder


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined report in output file order, with row numbers per advertiser."""
    report_df = shared(
        build_spend_report(
            *read_tables_without_landed_at(spark, data_dir, *SPEND_INPUTS)
        ).select(*SUPPLIER_KEY, *WEEK_COLUMNS, "spend")
    )
    sort_key = F.struct(*WEEK_COLUMNS, F.col("supplier").isNull(), "supplier")
    numbered_df = with_running_aggregates(
        report_df,
        ["advertiser_id"],
        sort_key,
        week_index(),
        row_no=running_sum(F.lit(1)),
    )
    return numbered_df.orderBy("advertiser_id", "row_no")


def sink_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reconciled delivery data as CSV partitioned by advertiser, and read it back."""
    folder = get_job_folder(spark, output_dir, "sink_csv")
    delivery_df = write_table(reconcile_delivery(spark, data_dir), folder, "delivery")
    return read_csv(
        spark,
        write_csv(delivery_df, folder, [*WEEK_COLUMNS, "code"]),
        delivery_df.schema,
    ).select(*delivery_df.columns)


def sink_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_volume: int = ROWS_PER_VOLUME,
) -> DataFrame:
    """Write weekly search campaign metrics as one workbook per advertiser and return the manifest.

    An advertiser with more than ``rows_per_volume`` rows gets multiple workbooks, numbered by ``volume``.
    """
    folder = get_job_folder(spark, output_dir, "sink_workbooks")
    campaigns_df = write_table(campaign_weekly(spark, data_dir), folder, "campaigns")
    sheet = Sheet(
        "campaigns", campaigns_df, [*WEEK_COLUMNS, "campaign", "engine"], "cost"
    )
    return write_workbooks([sheet], folder, rows_per_volume=rows_per_volume)
