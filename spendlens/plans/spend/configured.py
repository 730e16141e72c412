"""Generate every advertiser's configured kind of spend report in a single resumable run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import zero_if_null
from spendlens.operators.frames import shared
from spendlens.operators.spend import summarize_spend, build_supplier_report
from spendlens.plans.spend.by_kind import ROLLUPS, filter_by_report_kind
from spendlens.plans.spend.reports import REPORT_KINDS
from spendlens.sinks.incremental import read_or_empty
from spendlens.sinks.reports import SPEND_LAYOUT, write_report_files
from spendlens.sinks.tables import write_table
from spendlens.sources.tables import SPEND_INPUTS, read_table, read_tables
from spendlens.workspace import run_concurrently, get_job_folder

_REQUEST_KEY = ["advertiser_id", "report_kind"]
_COMPLETED_REPORTS_SCHEMA = "advertiser_id bigint, total_spend double, report_rows bigint, null_spend_rows bigint, report_kind string"


def run_configured_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each advertiser's configured spend report and return a run summary.

    Each advertiser's files are written atomically to ``<kind>/csv`` and ``<kind>/workbooks``, and
    only then is the advertiser recorded in the ``finished`` table. Rerunning with the same
    ``output_dir`` resumes the run: completed reports are skipped and pending ones are processed.
    Use a new output directory to process newer data.
    """
    folder = get_job_folder(spark, output_dir, "run_configured_reports")
    report_requests = read_table(spark, data_dir, "advertisers").select(*_REQUEST_KEY)
    pending = report_requests.join(
        _read_completed_reports(spark, folder), _REQUEST_KEY, "left_anti"
    )
    is_known_kind = F.col("report_kind").isin(list(REPORT_KINDS))
    (pending_kinds,) = (
        pending.filter(is_known_kind).agg(F.collect_set("report_kind")).first()
    )
    plan, ad_server, verification = read_tables(spark, data_dir, *SPEND_INPUTS)

    def process_rollup(rollup: str, kinds: list[str]) -> None:
        # Filter advertisers after aggregating to avoid shuffling daily rows by advertiser.
        weekly_delivery = shared(
            REPORT_KINDS[rollup].variant.delivery(ad_server, verification)
        )
        delivery = write_table(
            filter_by_report_kind(kinds, weekly_delivery, pending, "code"),
            f"{folder}/staging",
            f"{rollup}_delivery",
        )
        run_concurrently(
            spark,
            [
                partial(_process_report_kind, kind, pending, plan, delivery, folder)
                for kind in kinds
            ],
        )

    pending_by_rollup = {
        rollup: [kind for kind in kinds if kind in pending_kinds]
        for rollup, kinds in ROLLUPS.items()
    }
    run_concurrently(
        spark,
        [
            partial(process_rollup, rollup, kinds)
            for rollup, kinds in pending_by_rollup.items()
            if kinds
        ],
    )

    status = (
        F.when(F.col("report_rows") > 0, "written")
        .when(is_known_kind, "empty")
        .otherwise("skipped")
    )
    count_columns = [
        zero_if_null(name).alias(name) for name in ("report_rows", "null_spend_rows")
    ]
    run_summary = report_requests.join(
        _read_completed_reports(spark, folder), _REQUEST_KEY, "left"
    )
    return run_summary.select(
        *_REQUEST_KEY, status.alias("status"), *count_columns, "total_spend"
    )


def _read_completed_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, f"{folder}/finished", _COMPLETED_REPORTS_SCHEMA)


def _process_report_kind(
    kind: str, pending: DataFrame, plan: DataFrame, delivery: DataFrame, folder: str
) -> None:
    """Build all pending reports of one kind in a single query, write them and mark them as completed."""
    variant, formats = REPORT_KINDS[kind]
    lines = variant.lines(filter_by_report_kind([kind], plan, pending, "line_id"))
    report = write_table(
        build_supplier_report(lines, delivery, variant), f"{folder}/staging", kind
    )
    write_report_files(
        report, f"{folder}/{kind}", SPEND_LAYOUT, formats, keep_others=True
    )

    advertiser_ids = pending.filter(F.col("report_kind") == kind).select(
        "advertiser_id"
    )
    completed = advertiser_ids.join(
        summarize_spend(report, ["advertiser_id"]), "advertiser_id", "left"
    )
    completed.write.parquet(f"{folder}/finished/report_kind={kind}", mode="append")
