"""Run a streaming query until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from spendlens.sinks.incremental import MergeOnReadTable


def process_available_batches(
    stream_df: DataFrame,
    job_folder: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on every uncommitted micro-batch. A batch may be replayed after a restart.

    Column pruning does not cross the ``foreachBatch`` boundary, so ``stream_df`` should select only
    the required columns.
    """
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{job_folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_stream(
    stream_df: DataFrame,
    table: MergeOnReadTable,
    aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``aggregate`` to each micro-batch, merge the result into ``table`` exactly once, and return the table."""
    process_available_batches(
        stream_df,
        table.folder,
        lambda batch_df, batch_id: table.merge(str(batch_id), aggregate(batch_df)),
    )
    return table.read()
