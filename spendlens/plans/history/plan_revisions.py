"""Merge and diff media plan revisions. Each is a full workbook snapshot, with lines keyed by sheet and placement number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import to_epoch_hours
from spendlens.operators.batches import with_landed_month
from spendlens.operators.frames import stack
from spendlens.operators.joins import compute_salt_counts, salted_join
from spendlens.operators.running import running_max, with_running_aggregates
from spendlens.operators.versions import deduplicate_by_precedence
from spendlens.sinks.file_ledger import ProcessedFileTracker
from spendlens.sinks.incremental import MergeOnReadTable
from spendlens.sinks.tables import write_table
from spendlens.sources.inbox import Inbox
from spendlens.sources.landed import (
    FILE_COLUMNS,
    FILE_NAME_KEY,
    arrival_order,
    get_landing_path,
    filter_usable_rows,
)
from spendlens.sources.workbooks import get_readable_files
from spendlens.workspace import checkpointed, get_job_folder

LINE_KEY = ("sheet", "placement_number")
TERM_COLUMNS = (
    "supplier",
    "cost_method",
    "rate",
    "planned_cost",
    "flight_start",
    "flight_end",
)

_PLAN_SCHEMA = """
    advertiser_id bigint, file_name string, sheet string, placement_number string, supplier string,
    cost_method string, rate double, planned_cost double, flight_start date, flight_end date, file_id bigint,
    first_landed_at timestamp_ntz, is_deleted boolean, landed_at timestamp_ntz, row_ord bigint"""


def _extract_numbered_lines(records: DataFrame) -> DataFrame:
    return (
        filter_usable_rows(records)
        .filter("placement_number IS NOT NULL")
        .select(*FILE_COLUMNS, *LINE_KEY, *TERM_COLUMNS, "row_ord")
    )


def _merge_plan_revisions(rows: DataFrame) -> DataFrame:
    """Return the latest version of each line, with ``is_deleted`` set if the plan's latest revision omits it."""
    latest_lines = deduplicate_by_precedence(
        rows,
        [*FILE_NAME_KEY, *LINE_KEY],
        ["landed_at", "file_id", "row_ord"],
        first_landed_at=F.min("first_landed_at"),
    )
    latest_revisions = rows.groupBy(*FILE_NAME_KEY).agg(
        F.max(arrival_order()).alias("newest")
    )
    return (
        salted_join(
            latest_lines,
            latest_revisions,
            FILE_NAME_KEY,
            spread_by=LINE_KEY,
            salts=compute_salt_counts(rows, FILE_NAME_KEY),
        )
        .withColumn("is_deleted", F.col("file_id") != F.col("newest.file_id"))
        .drop("newest")
    )


def merge_plan_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each month's plan workbooks into the current plan and soft-delete removed lines.

    Writes ``layers``, where a row with a null sheet marks a plan's latest revision, so that even an
    empty workbook deletes lines. Each load quarantines unreadable workbooks in ``plan_records`` and lines
    without a placement number in ``unnumbered_lines``. Rerunning with the same ``output_dir`` reads only
    new and changed files.
    """
    folder = get_job_folder(spark, output_dir, "merge_plan_revisions")
    table = MergeOnReadTable(spark, folder, _PLAN_SCHEMA, _merge_plan_revisions)
    file_tracker = ProcessedFileTracker(
        spark, folder, get_landing_path(spark, data_dir, "plan_workbooks")
    )
    if file_tracker.has_new:
        parsed_records = Inbox(spark, data_dir).plan_records(file_tracker.may_be_new)
        records = write_table(
            parsed_records, folder, f"plan_records/load={file_tracker.name}", ["record"]
        )
        unnumbered_lines = filter_usable_rows(records).filter(
            "placement_number IS NULL"
        )
        quarantined_lines = unnumbered_lines.withColumn(
            "reason", F.lit("no_placement_number")
        )
        write_table(
            quarantined_lines, folder, f"unnumbered_lines/load={file_tracker.name}"
        )

        updates = stack(
            [_extract_numbered_lines(records), get_readable_files(records)], pad=True
        ).withColumns(
            {"first_landed_at": F.col("landed_at"), "is_deleted": F.lit(False)}
        )
        table.merge_by_month(with_landed_month(updates))
        file_tracker.record()
    return table.read().filter("sheet IS NOT NULL").drop("landed_at", "row_ord")


def pair_consecutive_revisions(records: DataFrame) -> DataFrame:
    """Return two rows for each revision after a plan's first.

    ``source_id`` is the revision's own file ID where ``is_new`` is true, and the previous revision's otherwise.
    """
    landing_hour = to_epoch_hours("landed_at")
    revisions = with_running_aggregates(
        get_readable_files(records),
        FILE_NAME_KEY,
        arrival_order(),
        landing_hour,
        inclusive=False,
        previous=running_max(arrival_order()),
    )
    revision_pair = F.array(
        F.struct(F.col("file_id").alias("source_id"), F.lit(True).alias("is_new")),
        F.struct(
            F.col("previous_file_id").alias("source_id"), F.lit(False).alias("is_new")
        ),
    )
    return (
        revisions.select(
            "file_id",
            "advertiser_id",
            "landed_at",
            F.col("previous.file_id").alias("previous_file_id"),
        )
        .filter("previous_file_id IS NOT NULL")
        .select("*", F.inline(revision_pair))
    )


def diff_revisions(records: DataFrame) -> DataFrame:
    """Return the lines that each revision adds, removes or changes, given plan workbook records."""
    lines = _extract_numbered_lines(records).select(
        F.col("file_id").alias("source_id"),
        *LINE_KEY,
        F.struct("row_ord", *TERM_COLUMNS).alias("terms"),
    )
    diff_key = ["file_id", *LINE_KEY, "advertiser_id", "previous_file_id"]
    old, new, is_new, terms = map(F.col, ("old", "new", "is_new", "terms"))
    changed_fields = F.concat_ws(
        ",",
        *(
            F.when(~old[name].eqNullSafe(new[name]), name)
            for name in sorted(TERM_COLUMNS)
        ),
    )
    return (
        lines.join(pair_consecutive_revisions(records), "source_id")
        .groupBy(*diff_key)
        .agg(
            F.max(F.when(~is_new, terms)).alias("old"),
            F.max(F.when(is_new, terms)).alias("new"),
        )
        .select(
            *diff_key,
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            F.when(old.isNotNull() & new.isNotNull(), changed_fields).alias(
                "changed_fields"
            ),
            old["planned_cost"].alias("old_planned_cost"),
            new["planned_cost"].alias("new_planned_cost"),
        )
        .filter("changed_fields IS DISTINCT FROM ''")
    )


def plan_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of what each revision of a media plan added, removed or changed."""
    return diff_revisions(checkpointed(Inbox(spark, data_dir).plan_records()))
