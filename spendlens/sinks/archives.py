"""Write ZIP archives, such as workbooks, from executors as named files on any file system that Spark supports.

Python workers can only open locally mounted paths. On other file systems the bytes go through Spark's text
writer, which writes each value unchanged and appends a line separator. A ZIP archive without a comment ends
in a null byte, so that byte is stripped and used as the separator. Spark commits the files like any other
output, exactly once regardless of task retries, and they are then renamed.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import batched
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens import storage
from spendlens.workspace import cached, run_concurrently

_LOCAL_FS_SCHEME = "file:"
_STAGING_DIR = "_drafts"
_RENAME_BATCH_SIZE = 1000


def write_archives(
    entries_df: DataFrame, folder: str, keep_others: bool = False
) -> DataFrame:
    """Atomically write each non-null ``archive`` in ``entries_df`` to the file ``name`` in ``folder``.

    The remaining columns and each file's ``path`` are written last, to the same folder, and returned as a manifest.
    The whole folder is overwritten unless ``keep_others`` is set, in which case only files with the same names are.
    """
    spark = entries_df.sparkSession
    mode = "append" if keep_others else "overwrite"
    folder = storage.qualify_path(spark, folder)

    def write_manifest(written_df: DataFrame, mode: str) -> DataFrame:
        manifest_df = written_df.withColumn(
            "path", F.concat(F.lit(f"{folder}/"), "name")
        ).drop("name", "archive")
        manifest_df.write.parquet(folder, mode)
        return spark.read.schema(manifest_df.schema).parquet(
            folder, pathGlobFilter="*.parquet", recursiveFileLookup=True
        )

    if folder.startswith(_LOCAL_FS_SCHEME):
        write_partition = partial(
            _write_to_mount, folder.removeprefix(_LOCAL_FS_SCHEME)
        )
        return write_manifest(
            entries_df.mapInArrow(write_partition, entries_df.drop("archive").schema),
            mode,
        )
    with cached(entries_df):
        _write_through_spark(entries_df.filter("archive IS NOT NULL"), folder, mode)
        return write_manifest(entries_df, "append")


def _write_through_spark(files_df: DataFrame, folder: str, mode: str) -> None:
    spark = files_df.sparkSession

    def publish_file(staged_path: str) -> None:
        storage.move_file(
            spark,
            staged_path,
            f"{folder}/{unquote(staged_path.split('/')[-2].removeprefix('name='))}",
        )

    # Stage files in a partition of the output folder, so an overwrite also removes files staged by a killed job.
    with storage.own_folder(spark, f"{folder}/{_STAGING_DIR}=") as staging_dir:
        content = F.expr("string(substr(archive, 1, length(archive) - 1))")
        staging_df = files_df.select(
            F.lit(staging_dir.rpartition("=")[2]).alias(_STAGING_DIR),
            "name",
            content.alias("value"),
        )
        writer = (
            staging_df.write.mode(mode)
            .option("partitionOverwriteMode", "static")
            .partitionBy(_STAGING_DIR, "name")
        )
        writer.text(folder, compression="none", lineSep="\0")
        for path_batch in batched(
            storage.matching(spark, staging_dir, "name=*/[^.]*"), _RENAME_BATCH_SIZE
        ):
            run_concurrently(
                spark,
                [partial(publish_file, staged_path) for staged_path in path_batch],
            )


def _write_to_mount(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each archive to a hidden temp file and rename it, so failed or retried tasks never expose partial files."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for batch in batches:
        for name, archive in zip(batch["name"].to_pylist(), batch["archive"]):
            if archive.is_valid:
                temp_path = Path(folder, f".{uuid.uuid4().hex}.draft")
                try:
                    temp_path.write_bytes(archive.as_buffer())
                    temp_path.replace(Path(folder, name))
                finally:
                    temp_path.unlink(missing_ok=True)
        yield batch.drop_columns(["archive"])
