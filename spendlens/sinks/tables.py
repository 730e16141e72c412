"""Write Parquet tables. Each writer returns the table read back from storage, which truncates the lineage."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.weeks import WEEK_COLUMNS

CLEAN = "clean"
QUARANTINED = "quarantined"

_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 16
# Per session: the number of active writes that rely on the setting, and its original value.
_concurrent_writer_state: dict[SparkSession, tuple[int, str]] = {}
_concurrent_writer_lock = Lock()


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Write ``rows`` to the table ``folder/name``, overwriting the whole table or only the partitions in ``rows``."""
    path = f"{folder}/{name}"
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    rows.write.option("partitionOverwriteMode", overwrite_mode).parquet(
        path, "overwrite", list(partition_by)
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_with_concurrent_writers(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str]
) -> DataFrame:
    """Like :func:`write_table`, but each task keeps a file writer open for each of its first few partitions.

    Spark would otherwise sort all of a task's rows by partition, spilling those that do not fit in memory.
    """
    with _enable_concurrent_writers(rows.sparkSession):
        return write_table(rows, folder, name, partition_by)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers. The setting is session-wide, so the last overlapping write restores it."""
    with _concurrent_writer_lock:
        active_writes, original_value = _concurrent_writer_state.get(spark) or (
            0,
            spark.conf.get(_MAX_WRITERS_CONFIG_KEY),
        )
        spark.conf.set(
            _MAX_WRITERS_CONFIG_KEY, max(int(original_value), _MAX_CONCURRENT_WRITERS)
        )
        _concurrent_writer_state[spark] = active_writes + 1, original_value
    try:
        yield
    finally:
        with _concurrent_writer_lock:
            active_writes, original_value = _concurrent_writer_state.pop(spark)
            if active_writes > 1:
                _concurrent_writer_state[spark] = active_writes - 1, original_value
            else:
                spark.conf.set(_MAX_WRITERS_CONFIG_KEY, original_value)


def rebalance_and_sort(
    rows: DataFrame, partition_by: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Rebalance rows so that each partition is written as a few well-sized files sorted by ``order``.

    Unlike a repartition, a rebalance splits skewed partitions across multiple tasks.
    """
    return rows.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *order
    )


def write_weekly_table(
    rows: DataFrame, folder: str, name: str, keep_other_weeks: bool = False
) -> DataFrame:
    """Write a table partitioned by week and sorted by advertiser.

    Readers can prune weeks by partition and skip advertisers by row group. Partitioning by advertiser
    as well would produce many small files.
    """
    return write_table(
        rebalance_and_sort(rows, WEEK_COLUMNS, ["advertiser_id"]),
        folder,
        name,
        WEEK_COLUMNS,
        keep_other_weeks,
    )


def write_with_quarantine(
    rows: DataFrame, is_clean: Column, folder: str, name: str
) -> DataFrame:
    """Split rows into ``outcome=clean`` and ``outcome=quarantined`` below ``folder/name``.

    Each half can be read as a table of its own, and the input is computed once for both.
    """
    outcome = F.when(is_clean, CLEAN).otherwise(QUARANTINED)
    return write_with_concurrent_writers(
        rows.withColumn("outcome", outcome), folder, name, ["outcome"]
    )


def get_writer_task_count(rows: DataFrame) -> int:
    """Return the number of tasks to use for writing per-advertiser files.

    Write cost depends on the number of files, so Spark must not coalesce these tasks by size in bytes.
    """
    spark = rows.sparkSession
    return max(spark.sparkContext.defaultParallelism, len(rows.inputFiles()))
