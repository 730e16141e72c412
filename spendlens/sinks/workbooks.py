"""Publish reports as one workbook per advertiser, or per any other key.

Spark groups, sorts and serializes the rows, and executors assemble them into files. Each workbook must be
written by a single task, so an oversized report is either rejected or split into volumes that are written
in parallel. The task count scales with the row count, which bounds the input size of each task.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.operators.frames import stack
from spendlens.operators.running import with_group_row_number
from spendlens.sinks import xlsx
from spendlens.sinks.archives import write_archives
from spendlens.sinks.tables import get_writer_task_count

MAX_SHEET_ROWS = 1_048_576
ROWS_PER_VOLUME = 1_000_000
# Each task sorts its rows after they are serialized to XML, at up to 1 KB per row.
_ROWS_PER_TASK = 150_000
_VOLUME_COLUMN = "sheet_volume"
_MANIFEST_ENTRY_SCHEMA = "sheet string, data_rows bigint, blank_amounts bigint, total_amount double, name string, archive binary"


class SheetTooLongError(ValueError):
    """Raised when the rows for a single workbook exceed the sheet row limit."""


class Sheet(NamedTuple):
    """A sheet's name, materialized rows, sort columns and the amount column to total."""

    name: str
    rows: DataFrame
    order: Sequence[str]
    amount: str


class _SheetStats(NamedTuple):
    """A sheet's total row count across workbooks, its maximum row count per key, and the key with that maximum."""

    rows: int = 0
    longest: int = 0
    longest_key: int | None = None


def write_workbooks(
    sheets: Sequence[Sheet],
    folder: str,
    key: str = "advertiser_id",
    keep_others: bool = False,
    rows_per_volume: int | None = None,
) -> DataFrame:
    """Write ``folder/workbooks/<key>=<value>.xlsx`` for each value of ``key`` that has rows, on any file system.

    Returns the manifest, which is stored alongside the workbooks and lists each written sheet's
    ``data_rows``, ``blank_amounts``, ``total_amount`` and ``path``. With ``keep_others``, existing
    workbooks for other keys are preserved and the manifest is appended to.

    A sheet that exceeds the XLSX row limit fails before anything is written. If ``rows_per_volume`` is set, longer
    sheets continue in ``<key>=<value>.volume-2.xlsx`` and so on, and the manifest includes a ``volume`` column.
    """
    schema = StructType.fromDDL(
        f"{key} bigint, {'volume int, ' if rows_per_volume else ''}{_MANIFEST_ENTRY_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)
    headers = [(sheet.name, sheet.rows.drop(key).columns) for sheet in sheets]

    def build_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for workbook_key, workbook_rows in groupby(rows, itemgetter(slice(-3))):
            file_fields = dict(
                zip((key, "volume"), workbook_key),
                name=_build_file_name(key, *workbook_key),
            )
            yield pa.RecordBatch.from_pylist(
                [
                    file_fields | entry
                    for entry in _build_workbook_entries(workbook_rows, headers)
                ],
                arrow_schema,
            )

    if rows_per_volume is not None:
        _validate_volume_options(rows_per_volume, keep_others)
    sheet_stats = _collect_sheet_stats(sheets, key)
    min_tasks = sum(stats.rows for stats in sheet_stats) // _ROWS_PER_TASK + 1
    num_tasks = max(min_tasks, *(get_writer_task_count(sheet.rows) for sheet in sheets))
    if rows_per_volume is None:
        _validate_sheet_lengths(sheets, sheet_stats, key)
        serialized_df = _serialize_rows(sheets, [key], num_tasks)
    else:
        sheets_with_volumes = [
            _assign_volumes(sheet, stats, key, rows_per_volume, num_tasks)
            for sheet, stats in zip(sheets, sheet_stats)
        ]
        serialized_df = _serialize_rows(
            sheets_with_volumes, [key, _VOLUME_COLUMN], num_tasks
        )
    return write_archives(
        serialized_df.mapInArrow(build_workbooks, schema),
        f"{folder}/workbooks",
        keep_others,
    )


def _build_file_name(key: str, value: int | None, volume: int = 1) -> str:
    return (
        f"{key}={value}.xlsx" if volume == 1 else f"{key}={value}.volume-{volume}.xlsx"
    )


def _collect_sheet_stats(sheets: Sequence[Sheet], key: str) -> list[_SheetStats]:
    keys_df = stack(
        sheet.rows.select(key, F.lit(sheet_index).alias("tab"))
        for sheet_index, sheet in enumerate(sheets)
    )
    stats_df = (
        keys_df.groupBy(key, "tab")
        .count()
        .groupBy("tab")
        .agg(F.sum("count"), F.max("count"), F.max_by(key, "count"))
    )
    stats_by_sheet = {
        sheet_index: _SheetStats(*values) for sheet_index, *values in stats_df.collect()
    }
    return [
        stats_by_sheet.get(sheet_index, _SheetStats())
        for sheet_index in range(len(sheets))
    ]


def _assign_volumes(
    sheet: Sheet, stats: _SheetStats, key: str, size: int, num_tasks: int
) -> Sheet:
    """Add a volume number to each row. Row numbering requires a shuffle, so skip it if every key fits in one volume."""
    if stats.longest <= size:
        return sheet._replace(rows=sheet.rows.withColumn(_VOLUME_COLUMN, F.lit(1)))
    numbered_df = with_group_row_number(
        sheet.rows, [key], sheet.order, _VOLUME_COLUMN, num_tasks
    )
    return sheet._replace(
        rows=numbered_df.withColumn(
            _VOLUME_COLUMN, F.expr(f"int(({_VOLUME_COLUMN} - 1) DIV {size} + 1)")
        )
    )


def _validate_volume_options(size: int, keep_others: bool) -> None:
    if keep_others:
        raise ValueError(
            "Volumes cannot go beside earlier workbooks: a report that shrank would keep its last ones."
        )
    if not 0 < size < MAX_SHEET_ROWS:
        raise ValueError(
            f"rows_per_volume must be between 1 and {MAX_SHEET_ROWS - 1:,}."
        )


def _validate_sheet_lengths(
    sheets: Sequence[Sheet], sheet_stats: Sequence[_SheetStats], key: str
) -> None:
    for sheet, stats in zip(sheets, sheet_stats):
        if stats.longest >= MAX_SHEET_ROWS:
            raise SheetTooLongError(
                f"Sheet '{sheet.name}' of {key} {stats.longest_key} needs {stats.longest + 1:,} "
                f"rows with its header, but a sheet holds {MAX_SHEET_ROWS:,}."
            )


def _serialize_rows(
    sheets: Sequence[Sheet], workbook_cols: Sequence[str], num_tasks: int
) -> DataFrame:
    """Return each row's ``workbook_cols``, sheet index, XML and amount, with each workbook's rows co-located and sorted."""

    def serialize_sheet(sheet_index: int, sheet: Sheet) -> DataFrame:
        # Partitioning directly by ``workbook_cols`` would cause a second shuffle, into fewer tasks, when the volume is a constant.
        row_window = Window.partitionBy("book_hash", *workbook_cols).orderBy(
            *map(F.asc_nulls_last, sheet.order)
        )
        return (
            sheet.rows.withColumn("book_hash", F.xxhash64(*workbook_cols))
            .repartition(num_tasks, "book_hash")
            .withColumn("sheet_row", F.row_number().over(row_window) + 1)
            .select(
                *workbook_cols,
                F.lit(sheet_index).alias("tab"),
                "sheet_row",
                xlsx.build_row_xml(
                    sheet.rows.drop(*workbook_cols).schema, F.col("sheet_row")
                ).alias("element"),
                F.col(sheet.amount).cast("double").alias("amount"),
            )
        )

    serialized_df = stack(
        serialize_sheet(*indexed_sheet) for indexed_sheet in enumerate(sheets)
    )
    partitioned_df = (
        serialized_df.repartition(num_tasks, *workbook_cols)
        if len(sheets) > 1
        else serialized_df
    )
    return partitioned_df.sortWithinPartitions(*workbook_cols, "tab", "sheet_row").drop(
        "sheet_row"
    )


def _build_workbook_entries(
    rows: Iterable[tuple], headers: Sequence[tuple[str, list[str]]]
) -> list[dict]:
    """Build one workbook from :func:`_serialize_rows` output and return a manifest entry per non-empty sheet. The first holds the ``archive``."""
    entries = []

    def iter_xml_and_record_stats(
        name: str, sheet_rows: Iterable[tuple]
    ) -> Iterator[str]:
        entry = {
            "sheet": name,
            "data_rows": 0,
            "blank_amounts": 0,
            "total_amount": None,
        }
        entries.append(entry)
        for *_, row_xml, amount in sheet_rows:
            entry["data_rows"] += 1
            if amount is None:
                entry["blank_amounts"] += 1
            else:
                entry["total_amount"] = (entry["total_amount"] or 0.0) + amount
            yield row_xml

    sheet_groups = (
        (*headers[sheet_index], sheet_rows)
        for sheet_index, sheet_rows in groupby(rows, itemgetter(-3))
    )
    archive = io.BytesIO()
    xlsx.write_workbook(
        archive,
        (
            (name, header, iter_xml_and_record_stats(name, sheet_rows))
            for name, header, sheet_rows in sheet_groups
        ),
    )
    entries[0]["archive"] = archive.getvalue()
    return entries
