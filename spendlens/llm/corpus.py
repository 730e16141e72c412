"""Corpus table loading and utilities shared by the corpus operators."""

import threading
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.operators.frames import require_columns
from spendlens.sources.tables import get_table_path
from spendlens.workspace import checkpointed

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "preferences": ("pair_id", "side", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session reference count of in-flight writes for which shuffle cleanup was temporarily enabled.
_active_cleanup_writes = Counter()
_shuffle_cleanup_lock = threading.Lock()


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of a corpus table, raising an error that names any missing required column."""
    df = spark.read.parquet(get_table_path(data_dir, table_name))
    require_columns(df, REQUIRED_COLUMNS[table_name], f"Table {table_name}")
    return df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Return a 16-byte key for joining results back to their document, even if ``doc_id`` is null or duplicated."""
    return F.unhex(
        F.md5(
            F.concat_ws(
                ":",
                F.col("doc_id").cast("string"),
                F.xxhash64(text_or_empty()).cast("string"),
            )
        )
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and a ``row`` struct of its columns, avoiding collisions with operator columns."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def deduplicate_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per distinct value of ``keys``. Unlike an aggregation, this never buffers long texts."""
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return rows.withColumn("repeat", row_num).filter("repeat = 1").drop("repeat")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Spark would otherwise recompute it on each lambda call."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def stored(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and clean up the upstream shuffle files immediately.

    By default Spark only removes shuffle files at a later garbage collection, so a job with several
    passes over the texts would keep several copies on disk. The session's shuffle cleanup config stays
    enabled from the start of the first concurrent call until the last one finishes.
    """
    spark = rows.sparkSession
    with _shuffle_cleanup_lock:
        if (
            overrides_conf := _active_cleanup_writes[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        ):
            _active_cleanup_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpointed(rows)
    finally:
        with _shuffle_cleanup_lock:
            _active_cleanup_writes[spark] -= overrides_conf
            if overrides_conf and not _active_cleanup_writes[spark]:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
