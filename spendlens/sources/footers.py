"""Validate that every file of a Parquet table has the declared columns.

Spark reads a column that is missing from a file as null, so reports would silently show no spend.
It can be configured to use a default value instead. Each column is therefore given a sentinel default
that never occurs in real data, and one query searches the whole table for sentinels. For a valid file,
the footer statistics rule them out and no rows are read. Only ``timestamp_ntz`` and binary columns,
for which Spark cannot use the statistics, require a full scan.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from spendlens import storage
from spendlens.operators.frames import MissingColumnError, stack

# For each type, a SQL literal for an arbitrary value outside the range of real data.
_SENTINELS = {
    "bigint": "-9223372036854771063L",
    "int": "-2147481063",
    "double": "-1.7976931348621063E308",
    "date": "DATE '-1063-10-06'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0106-03-01 01:06:03.001063'",
    "string": "'\U0010ffff\U0010ffff absent'",
}
_EXISTS_DEFAULT_KEY = "EXISTS_DEFAULT"
_TRAILING_COLUMN = "end_of_stored_columns"


def require_columns_in_every_file(
    spark: SparkSession,
    path: str,
    schema: StructType,
    source: str,
    file_filter: Column | str,
) -> None:
    """Raise :class:`MissingColumnError` if any file at ``path`` is missing columns from ``schema``.

    The error names ``source``, one file and its missing columns. Only Spark's own reader opens the
    files, so this works on any storage backend and takes one query regardless of the file count.
    """
    if storage.is_folder(spark, path):
        violations = (
            _find_incomplete_files(spark, path, schema, file_filter)
            .orderBy("file")
            .take(1)
        )
    else:
        actual_columns = storage.read_parquet_column_names(spark, path)
        violations = [
            (path, [name for name in schema.names if name not in actual_columns])
        ]
    for file, missing_columns in violations:
        if missing_columns:
            raise MissingColumnError(
                f"{source} lacks {', '.join(missing_columns)} in {file}."
            )


def get_column_stats(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Compute statistics for each non-empty ``file`` at ``path`` and each ``column_name`` in ``schema``.

    Returns the file's ``row_count``, the ``null_rows`` that a reader would see, and whether the column
    ``is_absent``. Unlike the schema check, this is a full scan. Only one row of counts per split is shuffled.
    """

    def build_stats_struct(field: StructField) -> Column:
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(F.isnull(field.name) | _is_sentinel(field)).alias("null_rows"),
            (F.count_if(_is_sentinel(field)) > 0).alias("is_absent"),
        )

    sentinel_schema = StructType(list(map(_with_sentinel_default, schema)))
    by_file = (
        spark.read.schema(sentinel_schema)
        .parquet(path)
        .groupBy(F.col("_metadata.file_path").alias("address"))
    )
    stats_df = by_file.agg(
        F.count("*").alias("row_count"),
        F.array(*map(build_stats_struct, sentinel_schema)).alias("columns"),
    )
    return stats_df.select(
        storage.decode_file_uri("address").alias("file"),
        "row_count",
        F.inline("columns"),
    )


def _find_incomplete_files(
    spark: SparkSession, folder: str, schema: StructType, file_filter: Column | str
) -> DataFrame:
    """Return the ``file`` and its ``missing`` columns for every row of an incomplete file in ``folder``.

    Partition columns come from the file path and are not reported as missing. Files with no rows
    are harmless and are not reported either.
    """
    sentinel_schema = StructType(list(map(_with_sentinel_default, schema))).add(
        _TRAILING_COLUMN, "boolean"
    )
    df = spark.read.schema(sentinel_schema).parquet(folder).filter(file_filter)
    # Spark places partition columns after all data columns.
    data_fields = df.schema[: df.columns.index(_TRAILING_COLUMN)]
    full_scan_fields = [
        field
        for field in data_fields
        if schema[field.name].dataType in (TimestampNTZType(), BinaryType())
    ]
    pushdown_fields = [field for field in data_fields if field not in full_scan_fields]
    return stack(
        _find_sentinel_rows(df, fields)
        for fields in (pushdown_fields, full_scan_fields)
        if fields
    )


def _with_sentinel_default(field: StructField) -> StructField:
    """Default ``field`` to its sentinel in files that lack it. Binary columns cannot have one, so are read as strings."""
    data_type = StringType() if field.dataType == BinaryType() else field.dataType
    return StructField(
        field.name,
        data_type,
        metadata={_EXISTS_DEFAULT_KEY: _SENTINELS[data_type.simpleString()]},
    )


def _is_sentinel(field: StructField) -> Column:
    return F.col(field.name) == F.expr(field.metadata[_EXISTS_DEFAULT_KEY])


def _find_sentinel_rows(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    sentinel_checks = {field.name: _is_sentinel(field) for field in fields}
    missing_columns = F.array_compact(
        F.array(
            *(F.when(is_missing, name) for name, is_missing in sentinel_checks.items())
        )
    )
    file = storage.decode_file_uri("_metadata.file_path")
    return df.filter(reduce(or_, sentinel_checks.values())).select(
        file.alias("file"), missing_columns.alias("missing")
    )
