"""Track which input files a job has processed, so the next run reads only new files."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.frames import rows_digest
from spendlens.sinks.incremental import MergeOnReadTable

SOURCE_ID = "source_id"
# New files are selected by modification time and hash bucket, because an explicit file list would be unbounded.
_NUM_BUCKETS = 4096


def source_id() -> Column:
    """Identify the version of a row's source file by hashing its path, size and modification time."""
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", _modification_time_ms()
    ).alias(SOURCE_ID)


class ProcessedFileTracker:
    """Compare the files under ``paths`` with those that previous runs recorded in ``folder``.

    Files are only listed, never opened. A rewritten file counts as new.

    Attributes:
        listed: The ``source_id`` of every file currently present.
        has_new: Whether any listed file has not been recorded yet.
        may_be_new: A scan predicate that matches every new file, with occasional false positives.
            Processing a file must therefore be idempotent.
        name: A digest of the new files.
    """

    def __init__(self, spark: SparkSession, folder: str, *paths: str):
        self._recorded = MergeOnReadTable(
            spark, f"{folder}/files", f"{SOURCE_ID} bigint", lambda df: df.distinct()
        )
        listing_df = spark.read.load(
            list(paths), format="binaryFile", recursiveFileLookup=True
        )
        files_df = listing_df.select(
            source_id(),
            _modification_time_ms().alias("changed_at"),
            _source_bucket().alias("bucket"),
        )
        self._new = files_df.join(self._recorded.read(), SOURCE_ID, "left_anti")
        min_modified_ms, buckets, digest = self._new.agg(
            F.min("changed_at"), F.collect_set("bucket"), rows_digest(files_df)
        ).first()
        self.listed = files_df.select(SOURCE_ID)
        self.has_new = bool(buckets)
        self.may_be_new = (
            _modification_time_ms() >= F.lit(min_modified_ms)
        ) & _source_bucket().isin(buckets)
        self.name = digest

    def record(self) -> None:
        """Mark the new files as processed. Until then, every run detects them as new."""
        if self.has_new:
            self._recorded.merge(self.name, self._new)


def _modification_time_ms() -> Column:
    return F.unix_millis("_metadata.file_modification_time")


def _source_bucket() -> Column:
    return F.pmod(source_id(), F.lit(_NUM_BUCKETS))
