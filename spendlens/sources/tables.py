"""Input tables and their declared schemas. Table ``name`` is stored at ``<data_dir>/<name>.parquet``."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from spendlens import storage
from spendlens.sources.footers import require_columns_in_every_file
from spendlens.workspace import run_concurrently

_LANDED_FILE_SCHEMA = (
    "file_id bigint, advertiser_id bigint, file_name string, landed_at timestamp_ntz"
)

SCHEMAS = {
    "advertisers": "advertiser_id bigint, advertiser_name string, report_kind string, local_account string",
    "plan_lines": """
        line_id bigint, advertiser_id bigint, source_file string, sheet string, sheet_no int, row_ord bigint,
        line_name string, placement_number string, supplier string, cost_method string, rate double,
        planned_cost double, flight_start string, flight_end string, campaign_start string,
        campaign_end string, month_cost double""",
    "ad_server_daily": """
        advertiser_id bigint, report_date date, site string, package string, placement string,
        impressions bigint, clicks bigint, video_completions bigint, landed_at timestamp_ntz""",
    "verification_daily": """
        advertiser_id bigint, date_text string, campaign string, media_property string, placement string,
        billable_impressions bigint, landed_at timestamp_ntz""",
    "search_a_daily": """
        advertiser_id bigint, report_date date, account string, campaign string, impressions bigint,
        clicks bigint, cost double, landed_at timestamp_ntz""",
    "search_b_daily": """
        advertiser_id bigint, report_date date, campaign string, impr bigint, clicks bigint, spend double,
        landed_at timestamp_ntz""",
    "campaign_tactics": "advertiser_id bigint, campaign string, tactic string",
    "market_media_weekly": "advertiser_id bigint, market string, week_start date, supplier string, spend double",
    "market_search_weekly": """
        advertiser_id bigint, market string, week_start date, brand_clicks bigint, generic_clicks bigint""",
    "exchange_daily": """
        advertiser_id bigint, report_date date, site string, placement string, impressions bigint, clicks bigint,
        video_completions bigint, billable_impressions bigint""",
    "traffic_audits": """
        audit_id bigint, advertiser_id bigint, site string, code string, audited_on date, verdict string""",
    "report_files": f"{_LANDED_FILE_SCHEMA}, body string",
    "verification_files": f"{_LANDED_FILE_SCHEMA}, body string",
    "plan_workbooks": f"{_LANDED_FILE_SCHEMA}, body binary",
    "search_workbooks": f"{_LANDED_FILE_SCHEMA}, body binary",
}

DELIVERY_FEEDS = ("ad_server_daily", "verification_daily")
SEARCH_FEEDS = ("search_a_daily", "search_b_daily")
SPEND_INPUTS = ("plan_lines", *DELIVERY_FEEDS)
ALL_FILES = "true"


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def get_declared_schema(name: str) -> StructType:
    """Return the schema that every file in the table must contain."""
    if name not in SCHEMAS:
        raise ValueError(
            f"There is no input table {name}; they are {', '.join(SCHEMAS)}."
        )
    return StructType.fromDDL(SCHEMAS[name])


def read_table(
    spark: SparkSession, data_dir: str, name: str, only_files: Column | str = ALL_FILES
) -> DataFrame:
    """Read a table with its declared schema. If any file is missing a column, raise an error naming both.

    ``only_files`` is a predicate on ``_metadata``. Files that do not match are never opened.
    """
    return _read_validated_table(spark, data_dir, name, only_files)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, returned in argument order. Their files are listed and validated concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def read_tables_without_landed_at(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Like :func:`read_tables`, but omit ``landed_at``, for jobs that do not depend on arrival time.

    It is the only feed column that needs a row scan to validate, so without it validation reads only Parquet footers.
    """
    return run_concurrently(
        spark,
        [
            partial(_read_validated_table, spark, data_dir, name, without="landed_at")
            for name in names
        ],
    )


def _read_validated_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    only_files: Column | str = ALL_FILES,
    without: str | None = None,
) -> DataFrame:
    schema = StructType(
        [field for field in get_declared_schema(name) if field.name != without]
    )
    path = get_table_path(data_dir, name)
    df = (
        spark.read.schema(schema).parquet(path).filter(only_files).select(*schema.names)
    )
    require_columns_in_every_file(spark, path, schema, f"Table {name}", only_files)
    return df


def create_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that reads at most ``files_per_batch`` files per micro-batch, or all if unset."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a Parquet file stream with its declared schema. The table may initially be empty."""
    schema = read_table(spark, data_dir, name).schema
    # A single file can only be streamed through a glob, but a glob would break partition discovery for a directory.
    source = (
        name
        if storage.is_folder(spark, get_table_path(data_dir, name))
        else f"{{{name}}}"
    )
    return (
        create_stream_reader(spark, schema, files_per_batch)
        .parquet(get_table_path(data_dir, source))
        .select(*schema.names)
    )
