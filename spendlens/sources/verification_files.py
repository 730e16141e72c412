"""Parse the verification vendor's CSV files of billable impressions. The header is on line 1."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import parse_month_first
from spendlens.functions.measures import parse_count
from spendlens.sources import csv_text
from spendlens.sources.csv_splits import SplitFiles, read_split_lines
from spendlens.sources.landed import Aliases, Folders

# The accepted CSV headers for each column, and the vendor's null marker.
HEADERS = {
    "report_date": ["Date"],
    "campaign": ["Campaign Name"],
    "media_property": ["Media Property"],
    "placement": ["Placement Name"],
    "billable_impressions": ["Billable Impressions"],
}
NULL_VALUE = "NA"
REQUIRED_COLUMNS = ("report_date", "placement", "billable_impressions")
ROW_COLUMNS = ("file_id", "line_no", "advertiser_id", *HEADERS)


def verification_lines(files: DataFrame, aliases: Aliases = None) -> DataFrame:
    """Parse each file into typed records, keeping the raw date in ``date_text``; see :func:`csv_text.parse_csv_lines`."""
    decoded_df = files.withColumns(
        {"text": csv_text.decode_text("body"), "line_no": F.lit(1)}
    ).drop("body")
    return _cast_columns(csv_text.parse_csv_files(decoded_df, _form(aliases)))


def scan_verification(
    spark: SparkSession, folder: str, aliases: Aliases = None, folders: Folders = None
) -> DataFrame:
    """Read files of any size from a directory into the same records as :func:`verification_lines`."""
    return _cast_columns(
        SplitFiles(
            read_split_lines(spark.read, folder), folder, _form(aliases), folders
        ).records()
    )


def _form(aliases: Aliases) -> csv_text.CsvFormat:
    return csv_text.CsvFormat(HEADERS, REQUIRED_COLUMNS, aliases=aliases)


def _cast_columns(lines_df: DataFrame) -> DataFrame:
    typed_columns = {
        "date_text": F.col("report_date"),
        "report_date": parse_month_first("report_date"),
        "billable_impressions": parse_count("billable_impressions"),
    }
    string_columns = [name for name in HEADERS if name not in typed_columns]
    return lines_df.replace(NULL_VALUE, None, subset=string_columns).withColumns(
        typed_columns
    )
