"""Read raw files as rows of ``file_id``, ``advertiser_id``, ``file_name``, ``landed_at`` and ``body``.

Every decoder tags its output with a record type in the ``record`` column: ``row`` for a typed row,
``rejected`` (with a ``reason``) for an unusable line or file, and ``file`` or ``sheet`` for
file-level or sheet-level metadata. A file that matches no known advertiser has a null
``advertiser_id`` and ``body``, and is rejected as ``no_advertiser``.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens import storage
from spendlens.sources.tables import ALL_FILES, SCHEMAS, read_table, get_table_path

FILE_COLUMNS = ("file_id", "advertiser_id", "file_name", "landed_at")
FILE_NAME_KEY = ("advertiser_id", "file_name")
NO_ADVERTISER = "no_advertiser"

# Maps sender-specific column and sheet names to standard names.
type Aliases = Mapping[str, str] | None
# Maps folder names to advertiser ids.
type Folders = Mapping[str, int] | None


def read_landed_files(
    spark: SparkSession,
    data_dir: str,
    file_type: str,
    folders: Folders = None,
    file_filter: Column | str = ALL_FILES,
) -> DataFrame:
    """Read landed files from the table ``file_type``, falling back to the folder ``<data_dir>/<file_type>``.

    In a folder, the top-level subfolder identifies the advertiser, as ``17``, ``advertiser_id=17`` or a
    key of ``folders``; nested subfolders may hold resent files with the same name. ``landed_at`` is the
    modification time in UTC, and ``file_id`` is a hash of the relative path. For ``file_filter``, see
    :func:`~spendlens.sources.tables.read_table`.
    """
    if is_table(spark, data_dir, file_type):
        return repartition_if_needed(
            read_table(spark, data_dir, file_type, file_filter)
        )
    scan_df = _scan_binary_files(spark, data_dir, file_type)
    return repartition_if_needed(
        _to_landed_schema(
            scan_df.filter(file_filter).unionByName(_build_empty_file_rows(scan_df)),
            data_dir,
            file_type,
            folders,
        )
    )


def list_empty_files(
    spark: SparkSession, data_dir: str, file_type: str, folders: Folders = None
) -> DataFrame | None:
    """List a folder's files that have no lines and so never appear in a stream. Return None if the source is a table."""
    if is_table(spark, data_dir, file_type):
        return None
    scan_df = _scan_binary_files(spark, data_dir, file_type)
    bom_only_df = scan_df.filter("length = 3 AND content = X'EFBBBF'")
    return _to_landed_schema(
        _build_empty_file_rows(scan_df).unionByName(bom_only_df),
        data_dir,
        file_type,
        folders,
    )


def is_table(spark: SparkSession, data_dir: str, file_type: str) -> bool:
    """Check whether files of this type are stored as table rows rather than in a folder."""
    return storage.exists(
        spark, get_table_path(data_dir, file_type)
    ) or not storage.is_folder(spark, f"{data_dir}/{file_type}")


def get_landing_path(spark: SparkSession, data_dir: str, file_type: str) -> str:
    """Return the path of the table or folder that stores files of this type."""
    return (
        get_table_path(data_dir, file_type)
        if is_table(spark, data_dir, file_type)
        else f"{data_dir}/{file_type}"
    )


def _scan_binary_files(spark: SparkSession, data_dir: str, file_type: str) -> DataFrame:
    return spark.read.load(
        f"{data_dir}/{file_type}", format="binaryFile", recursiveFileLookup=True
    )


def _build_empty_file_rows(scan_df: DataFrame) -> DataFrame:
    """Build rows for empty files, which Spark lists but does not scan. Their modification time is unavailable."""
    unscanned_df = storage.list_input_files(scan_df).join(
        scan_df.select("path"), "path", "left_anti"
    )
    return unscanned_df.selectExpr(
        "path", "timestamp(NULL) AS modificationTime", "0L AS length", "X'' AS content"
    )


def _to_landed_schema(
    scan_df: DataFrame, data_dir: str, file_type: str, folders: Folders
) -> DataFrame:
    body = F.when(F.col("advertiser_id").isNotNull(), F.col("content"))
    if SCHEMAS[file_type].endswith("body string"):
        body = F.make_valid_utf8(body.cast("string"))
    with_metadata_df = scan_df.select(
        *file_columns(scan_df.sparkSession, f"{data_dir}/{file_type}", folders),
        "content",
    )
    return with_metadata_df.select(*FILE_COLUMNS, body.alias("body"))


def file_columns(spark: SparkSession, folder: str, folders: Folders) -> list[Column]:
    """Derive the :data:`FILE_COLUMNS` of a file under ``folder`` from its ``path`` and ``modificationTime``."""
    depth = storage.qualify_path(spark, folder).count("/") + 1
    relative_path = F.split("path", "/", depth + 1)[depth]
    subfolder = F.regexp_extract(relative_path, "^([^/]*)/", 1)
    advertiser_id_by_folder = F.from_json(
        F.lit(json.dumps(dict(folders or {}))), "map<string, bigint>"
    )
    parsed_advertiser_id = F.regexp_extract(
        subfolder, r"^(?:advertiser_id=)?(-?\d+)\z", 1
    ).try_cast("bigint")
    since_epoch = F.unix_micros("modificationTime") * F.expr("INTERVAL 1 MICROSECOND")
    return [
        F.xxhash64(relative_path).alias("file_id"),
        F.coalesce(
            F.try_element_at(advertiser_id_by_folder, subfolder), parsed_advertiser_id
        ).alias("advertiser_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).alias("landed_at"),
    ]


def repartition_if_needed(files_df: DataFrame) -> DataFrame:
    """Repartition files across all cores if the scan has too few partitions; large inputs are not shuffled.

    File bodies compress so well that a single split can take minutes to decode.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism, "file_id")
        if files_df.rdd.getNumPartitions() < parallelism
        else files_df
    )


def filter_usable_rows(records_df: DataFrame) -> DataFrame:
    """Filter a decoder's output to records of type ``row``."""
    return records_df.filter("record = 'row'")


def arrival_order() -> Column:
    """Return the sort key that orders files from oldest to newest: ``landed_at``, with ``file_id`` as tiebreaker."""
    return F.struct("landed_at", "file_id")


def get_latest_file_ids(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``file_id`` of the latest file for each combination of ``keys``."""
    return df.groupBy(*keys).agg(F.max(arrival_order())["file_id"].alias("file_id"))


def get_latest_file_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each combination of ``keys``, return all its rows from the latest file that contains it.

    Spark drops lower-ranked rows in each task before the shuffle, so however often a file was
    resent, each task shuffles at most one copy of it.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(
        F.desc("landed_at"), F.desc("file_id")
    )
    return (
        df.withColumn("age", F.rank().over(latest_first_window))
        .filter("age = 1")
        .drop("age")
    )
