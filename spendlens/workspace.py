"""Helpers for job output folders, checkpointing, caching and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary folder when that setting is missing.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="spendlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir/job_name``, or a unique path in the shared folder if ``output_dir`` is None."""
    if output_dir is None:
        return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    return f"{str(output_dir).rstrip('/')}/{job_name}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` in the shared folder, so the result survives executor loss.

    Writing Parquet gives Spark accurate size statistics. ``DataFrame.checkpoint`` would propagate the
    size estimate instead, which multiplies with each join until query planning stalls in iterative jobs.
    """
    path = get_job_folder(rows.sparkSession, None, "checkpoint")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
