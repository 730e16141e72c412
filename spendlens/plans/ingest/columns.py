"""Find all input table files in which a column is missing or entirely null.

A report fails on the first file that is missing a required column. It does not fail on a column that
a loader has padded with nulls, although that underbills just as much. This audit lists both cases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.frames import stack
from spendlens.sinks.tables import write_table
from spendlens.sources.footers import get_column_stats
from spendlens.sources.tables import (
    SEARCH_FEEDS,
    SPEND_INPUTS,
    get_declared_schema,
    get_table_path,
)
from spendlens.workspace import get_job_folder

REPORT_INPUTS = ("advertisers", *SPEND_INPUTS, *SEARCH_FEEDS, "campaign_tactics")
ABSENT = "absent"
BLANK = "blank"
FILLED = "filled"


def _profile_file_columns(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Return row and null counts and a ``status`` (absent, blank or filled) per file and declared column."""
    status = (
        F.when(F.col("is_absent"), ABSENT)
        .when(F.expr("null_rows = row_count"), BLANK)
        .otherwise(FILLED)
    )
    return get_column_stats(
        spark, get_table_path(data_dir, table_name), get_declared_schema(table_name)
    ).select(
        F.lit(table_name).alias("table_name"),
        "file",
        "column_name",
        "row_count",
        "null_rows",
        status.alias("status"),
    )


def audit_input_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Count each input column's nulls, and the files in which it is missing or entirely null.

    ``tables`` defaults to all inputs of the spend and search reports. Empty files are not
    counted. Writes ``file_columns``, in which ``status=absent`` and ``status=blank`` list the files to fetch again.
    """
    column_stats = stack(
        _profile_file_columns(spark, data_dir, table_name)
        for table_name in dict.fromkeys(tables or REPORT_INPUTS)
    )
    stored_stats = write_table(
        column_stats,
        get_job_folder(spark, output_dir, "audit_input_columns"),
        "file_columns",
        ["status"],
    )
    return stored_stats.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_rows").alias("null_rows"),
        *(
            F.count_if(F.col("status") == status).alias(f"{status}_files")
            for status in (FILLED, BLANK, ABSENT)
        ),
    )
