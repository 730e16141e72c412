"""Sorted CSV reports partitioned by advertiser."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.operators.frames import shared
from spendlens.sinks.tables import get_writer_task_count

# Standard UTF-8 CSV: quotes are doubled, whitespace is preserved, null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ROWS_PER_FILE = 1_000_000


def write_csv(
    report_df: DataFrame,
    folder: str,
    sort_cols: Sequence[str],
    keep_other_advertisers: bool = False,
    rows_per_file: int = ROWS_PER_FILE,
) -> str:
    """Write ``folder/csv/advertiser_id=<id>/`` for each advertiser and return ``folder/csv``.

    Rows follow ``order``, nulls last, through an advertiser's files taken by name. An advertiser
    with at most ``rows_per_file`` rows gets a single file, whatever the others have. A larger one is
    cut into ranges that many tasks write. The report is read more than once and should be stored.
    """
    path = f"{folder}/csv"
    (
        _repartition_for_write(report_df, sort_cols, rows_per_file)
        .sortWithinPartitions("advertiser_id", *map(F.asc_nulls_last, sort_cols))
        .write.partitionBy("advertiser_id")
        .options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
        .option(
            "partitionOverwriteMode", "dynamic" if keep_other_advertisers else "static"
        )
        .csv(path, mode="overwrite")
    )
    return path


def _repartition_for_write(
    report_df: DataFrame, sort_cols: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Repartition by advertiser. Range partitioning requires sampling, so use it only if an advertiser needs multiple files."""
    large_advertisers_df = (
        report_df.groupBy("advertiser_id")
        .count()
        .filter(F.col("count") > rows_per_file)
    )
    if large_advertisers_df.isEmpty():
        return report_df.repartition(get_writer_task_count(report_df), "advertiser_id")
    is_large = F.array_contains(
        large_advertisers_df.agg(F.collect_list("advertiser_id")).scalar(),
        F.col("advertiser_id"),
    )
    range_keys = (
        F.when(F.col("is_large"), F.col(name)).asc_nulls_last() for name in sort_cols
    )
    flagged_df = report_df.withColumn("is_large", is_large)
    return flagged_df.repartitionByRange(
        get_writer_task_count(report_df), "advertiser_id", *range_keys
    ).drop("is_large")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files in the :func:`write_csv` dialect, failing on a header mismatch or malformed record."""
    # Empty fields are always read as null. A nullValue that never occurs preserves "" as an empty string.
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``row_no`` to the output of :func:`read_csv`: each row's 1-based position across its advertiser's files.

    Rows are numbered within each file, so the per-advertiser window only has to sum per-file row counts.
    """
    file_key = ["advertiser_id", "file_name"]
    # Multi-line CSV files are not splittable, so these IDs increase in record order within each file.
    indexed_df = df.select(
        "*", "_metadata.file_name", F.monotonically_increasing_id().alias("row_no")
    )
    numbered_df = shared(
        indexed_df.withColumn(
            "row_no",
            F.row_number().over(Window.partitionBy(*file_key).orderBy("row_no")),
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("advertiser_id").orderBy("file_name")
    )
    offsets_df = (
        numbered_df.groupBy(*file_key)
        .count()
        .select(*file_key, (cumulative_count - F.col("count")).alias("offset"))
    )
    return numbered_df.join(offsets_df, file_key).select(
        *df.columns, F.expr("offset + row_no").alias("row_no")
    )
