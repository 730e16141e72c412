"""Ad-server downloads: a preamble of settings, a ``Report Fields`` line, a header, data and a total."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import with_optimizer_barrier
from spendlens.functions.dates import (
    parse_clock_time,
    parse_either_order,
    parse_month_first,
)
from spendlens.functions.measures import zero_if_null, parse_count
from spendlens.sources import csv_text
from spendlens.sources.csv_splits import SplitFiles
from spendlens.sources.landed import (
    FILE_COLUMNS,
    NO_ADVERTISER,
    Aliases,
    Folders,
    filter_usable_rows,
)

# Accepted source headers for each output column.
HEADERS = {
    "report_date": ["Date"],
    "site": ["Site"],
    "package": ["Package/Roadblock"],
    "placement": ["Placement"],
    "impressions": ["Impressions"],
    "clicks": ["Clicks"],
    "video_completions": ["Video Completions", "Video.Completions"],
}
REQUIRED_COLUMNS = ("placement", "impressions", "clicks")
COUNT_COLUMNS = ("impressions", "clicks", "video_completions")
ROW_COLUMNS = ("file_id", "line_no", "advertiser_id", *HEADERS)

_CSV_FORMAT = csv_text.CsvFormat(
    HEADERS, REQUIRED_COLUMNS, opening="Report Fields", total_label="Grand Total:"
)
_CONTROL_TOTAL_COLUMNS = ("impressions", "clicks")
# Metadata keys to extract, matched against the first field of each preamble line.
_GENERATED, _TIME_ZONE, _DATE_RANGE, _CAMPAIGN = _KEYS = (
    "Date/Time Generated",
    "Report Time Zone",
    "Date Range",
    "Campaign",
)


class WholeFileReports:
    """Reports stored in a table, one row per file, with the content in ``body``."""

    def __init__(self, files: DataFrame, aliases: Aliases = None):
        self._files, self._aliases = files, aliases

    def lines(self) -> DataFrame:
        """Return the parsed lines of the reports; see :func:`report_lines`."""
        return report_lines(self._files, self._aliases)

    def settings(self) -> DataFrame:
        """Return one row per report with its content ``digest`` and the metadata from its preamble."""
        sections_df = self._files.withColumn(
            "at_fields", with_optimizer_barrier(_split_preamble())
        )
        preamble = F.when(F.size("at_fields") == 2, F.get("at_fields", 0))
        return _with_report_metadata(
            sections_df.select(
                *FILE_COLUMNS,
                F.sha2("body", 256).alias("digest"),
                preamble.alias("preamble"),
            )
        )


class SplitFileReports:
    """Reports of any size in a folder, with the same interface as :class:`WholeFileReports`; see :class:`SplitFiles`."""

    def __init__(
        self,
        scan_df: DataFrame,
        folder: str,
        aliases: Aliases = None,
        folders: Folders = None,
    ):
        self._files = SplitFiles(
            scan_df, folder, _CSV_FORMAT._replace(aliases=aliases), folders
        )

    def lines(self) -> DataFrame:
        """Return the parsed lines of the reports; see :func:`report_lines`."""
        return _cast_columns(self._files.records())

    def settings(self) -> DataFrame:
        """Return one row per report with its ``digest`` and metadata. Only the first line for each key is aggregated."""
        line = F.col("line")
        first_matches = (
            F.min_by(
                line, F.when(line.rlike(_build_metadata_pattern(key)), F.col("line_no"))
            )
            for key in _KEYS
        )
        preambles_df = (
            self._files.preambles()
            .groupBy("file_id")
            .agg(F.concat_ws("\n", *first_matches).alias("preamble"))
        )
        return _with_report_metadata(
            self._files.digests().join(preambles_df, "file_id", "left")
        )


type Downloads = WholeFileReports | SplitFileReports


def _split_preamble() -> Column:
    """A body as its preamble and the rest; a single element if there is no ``Report Fields`` line."""
    return F.split(csv_text.decode_text("body"), _CSV_FORMAT.opening_pattern, 2)


def report_lines(files: DataFrame, aliases: Aliases = None) -> DataFrame:
    """Parse each report, from header to total row, into typed records; see :func:`csv_text.parse_csv_lines`."""
    after_preamble = F.get("at_fields", 1)
    total_line = csv_text.first_line(F.substr(after_preamble, F.length("text") + 2))
    tables_df = (
        files.withColumn("at_fields", with_optimizer_barrier(_split_preamble()))
        .withColumn(
            "text", F.substring_index(after_preamble, f"\n{_CSV_FORMAT.total_label}", 1)
        )
        .withColumns(
            {
                "text": F.concat_ws("\n", "text", total_line),
                "line_no": F.regexp_count(F.get("at_fields", 0), F.lit("\n")) + 2,
            }
        )
        .drop("body", "at_fields")
    )
    return _cast_columns(
        csv_text.parse_csv_files(tables_df, _CSV_FORMAT._replace(aliases=aliases))
    )


def _cast_columns(lines_df: DataFrame) -> DataFrame:
    counts = {name: parse_count(name) for name in COUNT_COLUMNS}
    return lines_df.withColumns(
        {"report_date": parse_either_order("report_date"), **counts}
    )


def validate_totals(lines_df: DataFrame, forgive_damage: bool = False) -> DataFrame:
    """Validate each file in the output of :func:`report_lines` against its own header and control totals.

    With ``forgive_damage``, a file with malformed lines passes if its remaining rows sum to the control totals.
    """

    def sum_for_record_type(record_type: str, metric: str) -> Column:
        return F.sum(F.when(F.col("record") == record_type, F.col(metric)))

    aggregations = {
        "good_rows": F.count_if(F.col("record") == "row"),
        "damaged_rows": F.count_if(F.col("reason") == "wrong_field_count"),
        **{
            metric: zero_if_null(sum_for_record_type("row", metric))
            for metric in _CONTROL_TOTAL_COLUMNS
        },
        **{
            f"total_{metric}": sum_for_record_type("total", metric)
            for metric in _CONTROL_TOTAL_COLUMNS
        },
    }
    status = (
        F.when(F.col("advertiser_id").isNull(), NO_ADVERTISER)
        .when(~F.col("has_header"), "no_header")
        .when(F.expr("total_impressions IS NULL OR total_clicks IS NULL"), "no_total")
        .when((F.col("damaged_rows") > 0) & F.lit(not forgive_damage), "damaged")
        .when(
            F.expr("impressions <> total_impressions OR clicks <> total_clicks"),
            "mismatch",
        )
        .otherwise("ok")
    )
    has_header = F.bool_or(F.col("record") == "file").alias("has_header")
    return (
        lines_df.groupBy(*FILE_COLUMNS)
        .agg(
            has_header,
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
        )
        .select(*FILE_COLUMNS, status.alias("status"), *aggregations)
    )


def get_valid_rows(lines_df: DataFrame, checks_df: DataFrame) -> DataFrame:
    """Return the rows of files that passed :func:`validate_totals`. Only these rows may be billed."""
    return filter_usable_rows(lines_df).join(
        checks_df.filter("status <> 'ok'"), "file_id", "left_anti"
    )


def _build_metadata_pattern(key: str) -> str:
    key = re.escape(key)
    return rf'(?dm)^(?:{key}|"{key}")(?:,(.*))?$'


def _extract_metadata_value(key: str) -> Column:
    """Extract the second field of the first preamble line whose first field is ``key``."""
    return csv_text.field_value(
        F.get(
            csv_text.split_raw_fields(
                F.regexp_extract("preamble", _build_metadata_pattern(key), 1)
            ),
            0,
        )
    )


def _with_report_metadata(files: DataFrame) -> DataFrame:
    range_bounds = F.split("date_range", " - ")
    return (
        files.withColumn(
            "date_range", with_optimizer_barrier(_extract_metadata_value(_DATE_RANGE))
        )
        .withColumn("generated_at", _extract_metadata_value(_GENERATED))
        .withColumns(
            {
                "generated_at": parse_clock_time("generated_at"),
                "time_zone": _extract_metadata_value(_TIME_ZONE),
                "range_start": F.when(
                    F.size(range_bounds) == 2, parse_month_first(F.get(range_bounds, 0))
                ),
                "range_end": F.when(
                    F.size(range_bounds) == 2, parse_month_first(F.get(range_bounds, 1))
                ),
                "campaign": F.nullif(
                    F.regexp_replace(
                        _extract_metadata_value(_CAMPAIGN), "^Equals:", ""
                    ),
                    F.lit(""),
                ),
            }
        )
        .drop("preamble", "date_range")
    )
