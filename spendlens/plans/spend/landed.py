"""Weekly supplier spend computed directly from the raw files sent by buyers and suppliers.

Only downloads that reconcile with their control total are used for billing. Downloads overlap, so rows
are deduplicated by taking each placement and day from the latest file that contains it. Invalid files
never fail a job: they are quarantined with a reason, as in the ingest jobs.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import zero_if_null
from spendlens.functions.names import code_of
from spendlens.functions.weeks import WEEK_COLUMNS, week_end
from spendlens.operators.delivery import prepare_verification_rows
from spendlens.operators.spend import aggregate_spend, build_supplier_report
from spendlens.operators.variants import COMBINED, SpendVariant
from spendlens.plans.history.plan_revisions import pair_consecutive_revisions
from spendlens.plans.ingest.loads import (
    load_plans,
    load_report_checks,
    load_report_lines,
    load_verification_lines,
)
from spendlens.plans.spend.by_kind import publish_by_kind
from spendlens.sinks.reports import CSV, SPEND_LAYOUT, WORKBOOKS, publish_report
from spendlens.sources.ad_server_reports import get_valid_rows
from spendlens.sources.inbox import Inbox
from spendlens.sources.landed import get_latest_file_rows, filter_usable_rows
from spendlens.sources.tables import read_table
from spendlens.sources.workbooks import BUDGET_MONTH, get_latest_workbook_rows
from spendlens.workspace import checkpointed, run_concurrently, get_job_folder

_MIN_SPEND_CHANGE = 0.01


class LandedSpend(NamedTuple):
    """Records from all plan workbooks and rows from all valid delivery files."""

    plan_records: DataFrame
    served: DataFrame
    verified: DataFrame

    @classmethod
    def load(cls, inbox: Inbox, folder: str) -> "LandedSpend":
        """Parse the three file types concurrently and write the parsed and quarantined records under ``folder``."""

        def load_ad_server_rows() -> DataFrame:
            lines = load_report_lines(inbox, folder)
            return get_valid_rows(lines, load_report_checks(lines, folder))

        tasks = [
            lambda: load_plans(inbox, folder),
            load_ad_server_rows,
            lambda: filter_usable_rows(load_verification_lines(inbox, folder)),
        ]
        return cls(*run_concurrently(inbox.spark, tasks))

    def current_plan(self) -> DataFrame:
        """Return the lines of each plan's latest readable revision, conformed to the plan table schema."""
        return _conform_to_plan_schema(get_latest_workbook_rows(self.plan_records))

    def delivery(self, variant: SpendVariant) -> DataFrame:
        """Aggregate weekly delivery from the latest file per placement and day, using ``variant``'s date parser."""
        verified = prepare_verification_rows(
            self.verified.drop("report_date"), variant.read_date
        )
        return variant.delivery(
            _get_latest_records(self.served.withColumn("package", code_of("package"))),
            _get_latest_records(verified),
        )


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest file's rows for each advertiser, date and placement.

    Pricing only needs the placement code, so the full name is replaced with its code and a hash to reduce shuffle size.
    """
    hashed = df.withColumns(
        {"placement": code_of("placement"), "whole_name": F.xxhash64("placement")}
    )
    return get_latest_file_rows(
        hashed, ["advertiser_id", "report_date", "placement", "whole_name"]
    )


def _conform_to_plan_schema(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "source_file": F.col("file_id"),
            "line_id": F.xxhash64("file_id", "sheet", "row_ord"),
        }
    )


def spend_from_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget_month: str = BUDGET_MONTH,
    advertiser_folders: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build the combined spend report from plan workbooks, ad-server downloads and verification files.

    Writes CSV files and workbooks, and quarantines invalid files and lines with a reason.
    """
    folder = get_job_folder(spark, output_dir, "spend_from_landed_files")
    landed = LandedSpend.load(
        Inbox(spark, data_dir, advertiser_folders, budget_month), folder
    )
    report = build_supplier_report(
        COMBINED.lines(landed.current_plan()), landed.delivery(COMBINED)
    )
    return publish_report(report, folder, SPEND_LAYOUT, (CSV, WORKBOOKS))


def run_reports_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheets: Sequence[str] | None = None,
    budget_month: str = BUDGET_MONTH,
    advertiser_folders: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write each advertiser's configured spend report from its plan workbooks and delivery downloads.

    ``sheets`` overrides each kind's default plan sheets, CPA lines are charged from the planned cost of
    ``budget_month``, and ``advertiser_folders`` maps input folder names to advertiser IDs. Writes under
    ``<kind>``, including ``totals`` for package reports, and quarantines invalid files and lines.
    """
    folder = get_job_folder(spark, output_dir, "run_reports_from_files")
    report_requests = read_table(spark, data_dir, "advertisers")
    landed = LandedSpend.load(
        Inbox(spark, data_dir, advertiser_folders, budget_month), folder
    )
    return publish_by_kind(
        report_requests, landed.current_plan(), landed.delivery, folder, sheets
    )


def compute_revision_spend_changes(
    plan_records: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Return the supplier weeks whose spend changed between consecutive revisions, pricing each revision only once."""
    revision_pairs = checkpointed(pair_consecutive_revisions(plan_records))
    lines = filter_usable_rows(plan_records).join(
        revision_pairs.select(F.col("source_id").alias("file_id")),
        "file_id",
        "left_semi",
    )
    revision_spend = aggregate_spend(
        COMBINED.lines(_conform_to_plan_schema(lines)),
        delivery,
        by=["file_id", "supplier"],
    )
    spend, is_new = F.col("spend"), F.col("is_new")
    return (
        revision_spend.select(
            F.col("file_id").alias("source_id"), "supplier", *WEEK_COLUMNS, spend
        )
        .join(revision_pairs, "source_id")
        .groupBy(
            "file_id",
            "supplier",
            *WEEK_COLUMNS,
            "advertiser_id",
            "previous_file_id",
            "landed_at"
        )
        .agg(
            F.max(F.when(~is_new, spend)).alias("old_spend"),
            F.max(F.when(is_new, spend)).alias("new_spend"),
        )
        .withColumn(
            "spend_change",
            F.round(zero_if_null("new_spend") - zero_if_null("old_spend"), 6),
        )
        .filter(F.abs("spend_change") >= _MIN_SPEND_CHANGE)
        .withColumn("retroactive", week_end() < F.col("landed_at").cast("date"))
        .drop("landed_at")
    )


def plan_revision_spend_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each revision of a media plan changes weekly supplier spend.

    Every run prices all delivery from the latest plan, so a revision also changes weeks that
    ended before it landed. Those weeks are flagged as ``retroactive``.
    """
    landed = LandedSpend.load(
        Inbox(spark, data_dir),
        get_job_folder(spark, None, "plan_revision_spend_impact"),
    )
    return compute_revision_spend_changes(
        landed.plan_records, landed.delivery(COMBINED)
    )
