"""An append-only journal of supplier spend, for books that are closed weekly.

A run takes place every Monday at midnight and includes the delivery that landed before then. For
each supplier and week it posts the difference between the spend as of that run and the balance
already posted. Late-arriving delivery therefore creates an adjustment and never modifies an entry.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import money_from_parts, split_money, totals
from spendlens.functions.weeks import WEEK_COLUMNS
from spendlens.operators.frames import stack
from spendlens.operators.spend import SUPPLIER_KEY, compute_spend_deltas
from spendlens.plans.history.arrivals import IncrementalDeliveryStore
from spendlens.sinks.incremental import BatchLog, read_or_empty
from spendlens.sinks.reports import CSV, WORKBOOKS, ReportLayout, write_report_files
from spendlens.sinks.tables import rebalance_and_sort, write_table
from spendlens.sinks.workbooks import ROWS_PER_VOLUME
from spendlens.sources.tables import read_table
from spendlens.workspace import checkpointed, get_job_folder

JOURNAL_ACCOUNT_KEY = (*SUPPLIER_KEY, *WEEK_COLUMNS)
JOURNAL_LAYOUT = ReportLayout(
    "journal", ("run_date", *WEEK_COLUMNS, "supplier"), "amount", ROWS_PER_VOLUME
)

_JOURNAL_SCHEMA = """
    advertiser_id bigint, supplier string, week_year int, week int, run_date date, kind string, amount double,
    balance double"""


class Journal:
    """The ``base_dir/journal`` table, partitioned by run date. Concurrent writers are not supported.

    A run is committed once its marker exists, and is never rewritten. Markers are written in run
    order, so after a failure the earliest runs are fully posted and the rest are not posted at all.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self._log = BatchLog(spark, f"{base_dir}/posted_runs")

    def run_dates(self) -> list[datetime.date]:
        """Return the dates of committed runs, oldest first. Runs with no changes are not recorded."""
        return sorted(map(datetime.date.fromisoformat, self._log.names()))

    def entries(self) -> DataFrame:
        """Return all posted entries. Filtering on ``run_date`` prunes partitions."""
        return self._rows().filter("amount <> 0")

    def balances(self) -> DataFrame:
        """Return the ``posted_balance`` and number of ``entries`` per supplier and week."""
        aggregates = F.max_by("balance", "run_date").alias("posted_balance"), F.count(
            "kind"
        ).alias("entries")
        return self._rows().groupBy(*JOURNAL_ACCOUNT_KEY).agg(*aggregates)

    def post(self, changes: DataFrame) -> None:
        """Append the output of :func:`compute_balance_changes`. Its runs must be later than all posted runs."""
        changes = checkpointed(changes)
        if run_dates := sorted(
            row.run_date for row in changes.select("run_date").distinct().collect()
        ):
            sorted_changes = rebalance_and_sort(
                changes, ["run_date"], JOURNAL_ACCOUNT_KEY
            )
            write_table(
                sorted_changes,
                self._folder,
                "journal",
                ["run_date"],
                keep_other_partitions=True,
            )
            for run_date in run_dates:
                self._log.record(run_date.isoformat())

    def _rows(self) -> DataFrame:
        stored_rows = read_or_empty(
            self._spark, f"{self._folder}/journal", _JOURNAL_SCHEMA
        )
        return stored_rows.filter(F.col("run_date").isin(self.run_dates()))


def first_run_after(timestamp_col: str) -> Column:
    """Return the date of the first run that includes a row which landed at ``timestamp_col``."""
    return F.next_day(F.col(timestamp_col).cast("date"), "Monday")


def compute_balance_changes(
    spend_deltas: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Return a row for each run that changes a supplier week's ``balance``, with the entry's ``amount`` and ``kind``.

    The running total of ``spend_deltas`` is the spend as of each ``run_date``. ``opening_balances``
    holds :meth:`~Journal.balances`, dated to the first of these runs. A change that rounds to 0 at six
    decimals has an amount of 0 and a null kind. It is not an entry, but the next change uses its balance.
    """
    units, billionths = split_money("spend")
    run_totals = (
        stack(
            [
                spend_deltas.withColumns({"units": units, "billionths": billionths}),
                opening_balances,
            ],
            pad=True,
        )
        .groupBy(*JOURNAL_ACCOUNT_KEY, "run_date")
        .agg(*totals("units", "billionths", "posted_balance", "entries"))
    )
    # Each window partition (a supplier week) has at most one row per weekly run.
    running_window = Window.partitionBy(*JOURNAL_ACCOUNT_KEY).orderBy("run_date")
    is_entry = F.col("amount") != 0
    entry_number = F.sum(F.col("entries") + is_entry.cast("int")).over(running_window)
    return (
        run_totals.withColumn(
            "balance",
            money_from_parts(
                F.sum("units").over(running_window),
                F.sum("billionths").over(running_window),
            ),
        )
        .withColumn(
            "change",
            F.col("balance")
            - F.coalesce(F.lag("balance").over(running_window), "posted_balance"),
        )
        .withColumn("amount", F.round(F.round("change", 9), 6))
        .withColumn(
            "kind",
            F.when(
                is_entry, F.when(entry_number == 1, "original").otherwise("adjustment")
            ),
        )
        .filter("change <> 0")
        .select(*JOURNAL_ACCOUNT_KEY, "run_date", "kind", "amount", "balance")
    )


def post_spend_journal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_run: datetime.date | None = None,
) -> DataFrame:
    """Post pending weekly runs to the spend journal, booking late delivery as adjustments, and return all entries.

    Runs are posted up to ``last_run``, or until every row is covered. Backfilling several runs gives
    the same entries as posting them one at a time, and feed files processed by an earlier call are not
    reread. Changes that a posted run missed, such as a backdated row or a corrected rate, are booked
    in the next run. Writes the ``journal`` table, and exports each advertiser's entries as CSV and as
    a workbook, which rolls over to a new file every million entries.
    """
    job_dir = get_job_folder(spark, output_dir, "post_spend_journal")
    journal = Journal(spark, job_dir)
    next_run = max(
        (run_date + datetime.timedelta(weeks=1) for run_date in journal.run_dates()),
        default=None,
    )
    if not (next_run and last_run and next_run > last_run):
        delivery_store = IncrementalDeliveryStore(
            spark, data_dir, job_dir, first_run_after("landed_at")
        )
        delivery_store.files.record()
        next_run_col = F.lit(next_run).cast("date")
        delivery_by_run = delivery_store.weekly_sums().withColumn(
            "run_date", F.greatest("period", next_run_col)
        )
        eligible_delivery = (
            delivery_by_run.filter(F.col("run_date") <= last_run)
            if last_run
            else delivery_by_run
        )
        spend_deltas = compute_spend_deltas(
            read_table(spark, data_dir, "plan_lines"), eligible_delivery, "run_date"
        )
        journal.post(
            compute_balance_changes(
                spend_deltas, journal.balances().withColumn("run_date", next_run_col)
            )
        )
    entries = journal.entries()
    write_report_files(entries, job_dir, JOURNAL_LAYOUT, (CSV, WORKBOOKS))
    return entries
