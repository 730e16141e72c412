"""Weekly delivery totals by arrival period, stored incrementally so that each feed file is read only once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.measures import sum_columns
from spendlens.functions.weeks import WEEK_COLUMNS, week_of
from spendlens.operators.delivery import CODE_KEYS, filter_attributable, feed_rows
from spendlens.operators.variants import COMBINED
from spendlens.sinks.file_ledger import SOURCE_ID, ProcessedFileTracker, source_id
from spendlens.sinks.incremental import MergeOnReadTable
from spendlens.sources.tables import DELIVERY_FEEDS, read_table, get_table_path

_MEASURES = COMBINED.prices.measures
_FILE_TOTALS_SCHEMA = f"""
    {SOURCE_ID} bigint, period date, advertiser_id bigint, code string, week_year int, week int,
    last_landed_at timestamp_ntz, {", ".join(f"{measure} bigint" for measure in _MEASURES)}"""


class IncrementalDeliveryStore:
    """Incrementally aggregates the delivery feeds in ``data_dir``, storing per-file totals under ``state_dir``.

    ``period`` derives the date a row is counted under from its ``landed_at``. Totals are keyed by
    source file, so correcting, compacting or deleting a file invalidates its previous totals.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, state_dir: str, period: Column
    ):
        self.files = ProcessedFileTracker(
            spark,
            state_dir,
            *(get_table_path(data_dir, feed) for feed in DELIVERY_FEEDS),
        )
        self._by_file = MergeOnReadTable(
            spark,
            f"{state_dir}/delivery",
            _FILE_TOTALS_SCHEMA,
            lambda df: df.distinct(),
        )
        if self.files.has_new:
            feed_dfs = (
                read_table(spark, data_dir, feed, self.files.may_be_new)
                for feed in DELIVERY_FEEDS
            )
            delivery = filter_attributable(
                feed_rows(*(feed_df.select("*", source_id()) for feed_df in feed_dfs))
            )
            delivery_with_period = delivery.withColumns(
                {
                    "period": period,
                    "last_landed_at": F.col("landed_at"),
                    **week_of("report_date"),
                }
            )
            self._by_file.merge(
                self.files.name, _aggregate_delivery(delivery_with_period, SOURCE_ID)
            )

    def weekly_sums(self) -> DataFrame:
        """Aggregate the priced measures and ``last_landed_at`` by code, week and ``period`` across all current files."""
        return _aggregate_delivery(self._by_file.read(self.files.listed))


def _aggregate_delivery(delivery: DataFrame, *extra_keys: str) -> DataFrame:
    last_landed_at = F.max("last_landed_at").alias("last_landed_at")
    return delivery.groupBy(*extra_keys, "period", *CODE_KEYS, *WEEK_COLUMNS).agg(
        *sum_columns(*_MEASURES), last_landed_at
    )
