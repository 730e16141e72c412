"""Read the raw files in a data directory, mapping sender-specific names to standard ones.

Senders choose their own column and sheet names, and folders are often named after clients. An
optional ``aliases.json`` in the data directory maps these aliases to standard names for each file
type, and maps folder names to advertiser ids::

    {"verification_files": {"Agreed Billable Impressions": "Billable Impressions"},
     "search_workbooks": {"Main engine": "Engine A"},
     "advertiser_folders": {"north stores": 17}}
"""

import json
import re
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession

from spendlens import storage
from spendlens.sources import ad_server_reports, verification_files, workbooks
from spendlens.sources.ad_server_reports import (
    Downloads,
    SplitFileReports,
    WholeFileReports,
)
from spendlens.sources.csv_splits import read_split_lines
from spendlens.sources.landed import (
    Folders,
    is_table,
    read_landed_files,
    repartition_if_needed,
)
from spendlens.sources.tables import ALL_FILES, create_stream_reader, read_table_stream

ALIASES_FILE = "aliases.json"
_ADVERTISER_FOLDERS_KEY = "advertiser_folders"
_REPORT_FILES_KEY = "report_files"

_STANDARD_NAMES = {
    "report_files": set(chain(*ad_server_reports.HEADERS.values())),
    "verification_files": set(chain(*verification_files.HEADERS.values())),
    "plan_workbooks": {
        *workbooks.PLAN_SHEETS,
        *workbooks.get_distinct_headers(workbooks.PLAN_COLUMNS),
    },
    "search_workbooks": {
        *workbooks.SEARCH_SHEETS,
        *workbooks.get_distinct_headers(*workbooks.SEARCH_SHEETS.values()),
    },
}


class Inbox:
    """Locates each type of landed file under ``data_dir`` and decodes it into records.

    Entries in ``folders`` override those in the aliases file. Plan budgets are read for ``budget_month``.
    CSV files in a folder are read in splits, so they can be of any size.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folders: Folders = None,
        budget_month: str = workbooks.BUDGET_MONTH,
    ):
        if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", budget_month):
            raise ValueError(
                f"The budget month must be written like {workbooks.BUDGET_MONTH}, not '{budget_month}'."
            )
        self.spark = spark
        self._data_dir = data_dir
        self._budget_month = budget_month
        self.aliases = _read_aliases(spark, f"{data_dir}/{ALIASES_FILE}")
        self.folders = self.aliases.pop(_ADVERTISER_FOLDERS_KEY) | dict(folders or {})

    def files(self, file_type: str, file_filter: Column | str = ALL_FILES) -> DataFrame:
        """Read the files of one type with their full content; see :func:`spendlens.sources.landed.read_landed_files`."""
        return read_landed_files(
            self.spark, self._data_dir, file_type, self.folders, file_filter
        )

    def downloads(self, batch_df: DataFrame | None = None) -> Downloads:
        """Return all ad-server reports, or only those in ``batch_df``, a micro-batch of :meth:`download_stream`."""
        aliases = self.aliases[_REPORT_FILES_KEY]
        folder = f"{self._data_dir}/{_REPORT_FILES_KEY}"
        if is_table(self.spark, self._data_dir, _REPORT_FILES_KEY):
            return WholeFileReports(
                (
                    self.files(_REPORT_FILES_KEY)
                    if batch_df is None
                    else repartition_if_needed(batch_df)
                ),
                aliases,
            )
        scan_df = (
            read_split_lines(self.spark.read, folder) if batch_df is None else batch_df
        )
        return SplitFileReports(scan_df, folder, aliases, self.folders)

    def download_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream ad-server reports as they land. Each file must appear atomically and is read only once."""
        if is_table(self.spark, self._data_dir, _REPORT_FILES_KEY):
            return read_table_stream(
                self.spark, self._data_dir, _REPORT_FILES_KEY, files_per_batch
            )
        return read_split_lines(
            create_stream_reader(self.spark, "value string", files_per_batch),
            f"{self._data_dir}/{_REPORT_FILES_KEY}",
        )

    def report_lines(self) -> DataFrame:
        """Return the parsed lines of the ad-server reports."""
        return self.downloads().lines()

    def verification_lines(self) -> DataFrame:
        """Return the parsed lines of the verification files."""
        file_type = "verification_files"
        aliases = self.aliases[file_type]
        folder = f"{self._data_dir}/{file_type}"
        if is_table(self.spark, self._data_dir, file_type):
            return verification_files.verification_lines(self.files(file_type), aliases)
        return verification_files.scan_verification(
            self.spark, folder, aliases, self.folders
        )

    def plan_records(self, file_filter: Column | str = ALL_FILES) -> DataFrame:
        """Return the sheet and row records of the media plans."""
        file_type = "plan_workbooks"
        return workbooks.plan_records(
            self.files(file_type, file_filter),
            self.aliases[file_type],
            self._budget_month,
        )

    def search_records(self) -> DataFrame:
        """Return the sheet and row records of the search workbooks."""
        return workbooks.decode_search_workbooks(
            self.files("search_workbooks"), self.aliases["search_workbooks"]
        )


def _read_aliases(spark: SparkSession, path: str) -> dict[str, dict]:
    """Load and validate the aliases for every file type. A mistyped name fails fast instead of leaving a column null."""
    config = (
        json.loads(spark.read.text(path, wholetext=True).first()[0])
        if storage.exists(spark, path)
        else {}
    )
    folders = {
        name: int(advertiser_id)
        for name, advertiser_id in config.pop(_ADVERTISER_FOLDERS_KEY, {}).items()
    }
    for file_type, aliases in config.items():
        if file_type not in _STANDARD_NAMES:
            raise ValueError(
                f"{path} names '{file_type}'; the kinds of file are {', '.join(_STANDARD_NAMES)}."
            )
        if unknown_names := set(aliases.values()) - _STANDARD_NAMES[file_type]:
            raise ValueError(
                f"{path} maps to {sorted(unknown_names)}; {file_type} know {sorted(_STANDARD_NAMES[file_type])}."
            )
    return {file_type: config.get(file_type, {}) for file_type in _STANDARD_NAMES} | {
        _ADVERTISER_FOLDERS_KEY: folders
    }
