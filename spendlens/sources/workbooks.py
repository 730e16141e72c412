"""Parse plan and search workbooks into rows.

Executors decode the files and return the raw text of the selected columns. Casting, filtering and
all downstream steps are Spark expressions.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.functions.dates import parse_year_first
from spendlens.functions.measures import parse_decimal
from spendlens.sources import xlsx
from spendlens.sources.landed import (
    FILE_COLUMNS,
    FILE_NAME_KEY,
    NO_ADVERTISER,
    Aliases,
    get_latest_file_ids,
    filter_usable_rows,
)


class SheetColumn(NamedTuple):
    """A column's header in row 1 and the Spark type its cells are cast to."""

    header: str
    kind: str


BUDGET_MONTH = "2017-10"
_BUDGET_HEADER = "{month} - Planned Cost"

# Expected sheets and columns for plan and search workbooks.
PLAN_COLUMNS = {
    "line_name": SheetColumn("Name", "string"),
    "placement_number": SheetColumn("Placement number", "string"),
    "supplier": SheetColumn("Supplier", "string"),
    "cost_method": SheetColumn("Cost method", "string"),
    "rate": SheetColumn("Rate", "double"),
    "planned_cost": SheetColumn("Total Planned Cost", "double"),
    "flight_start": SheetColumn("Flight start date", "date"),
    "flight_end": SheetColumn("Flight end date", "date"),
    "campaign_start": SheetColumn("Campaign flight start date", "date"),
    "campaign_end": SheetColumn("Campaign flight end date", "date"),
    "month_cost": SheetColumn(_BUDGET_HEADER.format(month=BUDGET_MONTH), "double"),
}
PLAN_SHEETS = {"2h": PLAN_COLUMNS, "q4": PLAN_COLUMNS}
SEARCH_SHEETS = {
    "Engine A": {
        "report_date": SheetColumn("Day", "date"),
        "account": SheetColumn("Account", "string"),
        "campaign": SheetColumn("Campaign", "string"),
        "impressions": SheetColumn("Impressions", "bigint"),
        "clicks": SheetColumn("Clicks", "bigint"),
        "cost": SheetColumn("Cost", "double"),
    },
    "Engine B": {
        "report_date": SheetColumn("Day", "date"),
        "campaign": SheetColumn("Campaign", "string"),
        "impressions": SheetColumn("Impr.", "bigint"),
        "clicks": SheetColumn("Clicks", "bigint"),
        "cost": SheetColumn("Spend", "double"),
    },
    "all": {
        "campaign": SheetColumn("Campaign", "string"),
        "tactic": SheetColumn("Tactic", "string"),
    },
}
PLAN_ROW_COLUMNS = (
    "file_id",
    "sheet",
    "row_ord",
    "advertiser_id",
    "sheet_no",
    *PLAN_COLUMNS,
)
SEARCH_ROW_COLUMNS = (
    "file_id",
    "engine",
    "row_ord",
    "advertiser_id",
    *SEARCH_SHEETS["Engine A"],
)

_RECORD_SCHEMA = """
    file_id bigint, advertiser_id bigint, file_name string, landed_at timestamp_ntz, record string,
    reason string, sheet string, sheet_no int, headers array<string>, row_ord bigint, from_1904 boolean,
    texts array<string>, numeric array<boolean>"""
_RECORDS_PER_BATCH = 4096

type Layout = Mapping[str, SheetColumn]


def _resolve_aliases(items_by_name: dict, aliases: Mapping[str, str]) -> dict:
    """Key sheets or columns by their canonical names. On a collision, the aliased entry takes precedence."""
    unaliased = {
        name: item for name, item in items_by_name.items() if name not in aliases
    }
    return unaliased | {
        aliases[name]: item for name, item in items_by_name.items() if name in aliases
    }


def _parse_workbook(
    body: bytes | None,
    selected_headers: Sequence[str],
    key_header: str | None,
    aliases: Mapping[str, str],
) -> Iterator[dict]:
    if not body:
        raise ValueError("the file is empty")
    workbook = xlsx.Workbook(body)
    yield {"record": "file"}
    sheets = {
        name: (sheet_no, rows)
        for sheet_no, (name, rows) in enumerate(workbook.sheets(), start=1)
    }
    for name, (sheet_no, rows) in _resolve_aliases(sheets, aliases).items():
        sheet_metadata = {
            "sheet": name,
            "sheet_no": sheet_no,
            "from_1904": workbook.counts_from_1904,
        }
        first_row_number, first_cells = next(rows, (1, {}))
        header_cells = sorted(first_cells.items()) if first_row_number == 1 else []
        column_by_header = _resolve_aliases(
            {text: column for column, (text, _) in reversed(header_cells)}, aliases
        )
        yield {"record": "sheet", "headers": list(column_by_header), **sheet_metadata}

        emit_rows = bool(selected_headers) and (
            key_header is None or key_header in column_by_header
        )
        data_rows = (
            rows if first_row_number == 1 else [(first_row_number, first_cells), *rows]
        )
        for row_number, cells in data_rows:
            if emit_rows:
                texts, numeric_flags = zip(
                    *(
                        cells.get(column_by_header.get(header), (None, False))
                        for header in selected_headers
                    )
                )
                yield {
                    "record": "row",
                    "row_ord": row_number,
                    "texts": texts,
                    "numeric": numeric_flags,
                    **sheet_metadata,
                }


def decode_workbooks(
    files_df: DataFrame,
    selected_headers: Sequence[str] = (),
    key_header: str | None = None,
    aliases: Aliases = None,
) -> DataFrame:
    """Decode workbooks into records.

    Each workbook produces a ``file`` record or, if any part is unreadable, only a ``rejected`` record.
    Each sheet produces a ``sheet`` record with its distinct ``headers``. Each non-empty row below
    row 1 produces a ``row`` record with the cells under ``selected_headers``, unless its sheet
    is missing ``key_header``.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_file(file: dict) -> list[pa.RecordBatch]:
        """Decode one workbook, buffering its records as compact Arrow batches because any read error rejects it all."""
        reason = NO_ADVERTISER
        if file["advertiser_id"] is not None:
            records = (
                file | record
                for record in _parse_workbook(
                    file.pop("body"), selected_headers, key_header, aliases or {}
                )
            )
            try:
                return [
                    pa.RecordBatch.from_pylist(chunk, arrow_schema)
                    for chunk in batched(records, _RECORDS_PER_BATCH)
                ]
            except xlsx.WORKBOOK_READ_ERRORS as error:
                reason = f"unreadable: {error}"
        return [
            pa.RecordBatch.from_pylist(
                [file | {"record": "rejected", "reason": reason}], arrow_schema
            )
        ]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from decode_file(*batch.slice(row_index, 1).to_pylist())

    return files_df.select(*FILE_COLUMNS, "body").mapInArrow(decode_partition, schema)


def cast_cell(index: int, data_type: str) -> Column:
    """Cast a row record's cell at ``index`` in the selected headers. Numbers and dates may be stored as text."""
    text = F.get("texts", index)
    is_numeric = F.get("numeric", index)
    if data_type == "string":
        return text
    number = F.when(is_numeric, text.try_cast("double")).otherwise(parse_decimal(text))
    if data_type == "double":
        return number
    if data_type == "bigint":
        # Cast from the text first to preserve counts that would lose precision as a double.
        return F.when(
            number == F.rint(number),
            F.coalesce(text.try_cast(data_type), number.try_cast(data_type)),
        )
    epoch = F.expr("IF(from_1904, DATE '1904-01-01', DATE '1899-12-30')")
    max_serial = F.datediff(F.expr("DATE '9999-12-31'"), epoch)
    serial = F.when((number >= 0) & (number < max_serial + 1), number.cast("int"))
    return F.when(is_numeric, F.date_add(epoch, serial)).otherwise(
        parse_year_first(text)
    )


def _build_typed_columns(
    layout: Layout, selected_headers: Sequence[str]
) -> dict[str, Column]:
    return {
        name: cast_cell(selected_headers.index(header), data_type)
        for name, (header, data_type) in layout.items()
    }


def get_distinct_headers(*layouts: Layout) -> list[str]:
    """Return the distinct headers across the layouts, in first-seen order."""
    return list(
        dict.fromkeys(header for layout in layouts for header, _ in layout.values())
    )


def plan_records(
    files_df: DataFrame, aliases: Aliases = None, budget_month: str = BUDGET_MONTH
) -> DataFrame:
    """Decode media plans with :func:`decode_workbooks`, returning typed rows from each sheet with a line name column."""
    layout = PLAN_COLUMNS | {
        "month_cost": SheetColumn(_BUDGET_HEADER.format(month=budget_month), "double")
    }
    selected_headers = get_distinct_headers(layout)
    return (
        decode_workbooks(
            files_df, selected_headers, layout["line_name"].header, aliases
        )
        .withColumns(_build_typed_columns(layout, selected_headers))
        .drop("texts", "numeric", "from_1904")
    )


def decode_search_workbooks(files_df: DataFrame, aliases: Aliases = None) -> DataFrame:
    """Decode search workbooks with :func:`decode_workbooks`, mapping all sheets to one typed schema.

    ``engine`` is ``a`` or ``b`` for the engine sheets. Sheet ``all`` holds the campaign-to-tactic mapping.
    """
    selected_headers = get_distinct_headers(*SEARCH_SHEETS.values())
    engine_a_layout, engine_b_layout, campaign_map_layout = SEARCH_SHEETS.values()
    is_engine_b = F.col("sheet") == "Engine B"
    columns = _build_typed_columns(
        engine_a_layout | campaign_map_layout, selected_headers
    )
    engine_b_overrides = {
        name: spec
        for name, spec in engine_b_layout.items()
        if spec != engine_a_layout[name]
    }
    for name, value in _build_typed_columns(
        engine_b_overrides, selected_headers
    ).items():
        columns[name] = F.when(is_engine_b, value).otherwise(columns[name])
    engine = F.when(F.col("sheet") == "Engine A", "a").when(is_engine_b, "b")
    return (
        decode_workbooks(files_df, selected_headers, aliases=aliases)
        .withColumns({"engine": engine, **columns})
        .drop("texts", "numeric", "from_1904")
    )


def get_readable_files(records_df: DataFrame) -> DataFrame:
    """Return one row per readable workbook, including workbooks with no data rows."""
    return records_df.where("record = 'file'").select(*FILE_COLUMNS)


def get_latest_workbook_rows(records_df: DataFrame) -> DataFrame:
    """Return the rows of the latest readable workbook for each advertiser and file name."""
    return filter_usable_rows(records_df).join(
        get_latest_file_ids(get_readable_files(records_df), FILE_NAME_KEY),
        "file_id",
        "left_semi",
    )


def find_layout_errors(
    records_df: DataFrame, sheets: Mapping[str, Layout]
) -> DataFrame:
    """Return one row per unreadable workbook, missing sheet, and missing or extra column in a required sheet."""
    required_sheets = F.array(
        *(
            F.struct(
                F.lit(name).alias("sheet"),
                F.lit(get_distinct_headers(layout)).alias("needed"),
            )
            for name, layout in sheets.items()
        )
    )

    def build_errors(error_type: str, headers: Column) -> Column:
        return F.transform(
            headers,
            lambda header: F.struct(
                header.alias("header"), F.lit(error_type).alias("problem")
            ),
        )

    null_header = F.array(F.lit(None).cast("string"))
    actual_headers = F.try_element_at("found", "sheet")
    column_errors = F.concat(
        build_errors("missing_column", F.array_except("needed", actual_headers)),
        build_errors("extra_column", F.array_except(actual_headers, "needed")),
    )
    is_required_sheet = (F.col("record") == "sheet") & F.col("sheet").isin(list(sheets))
    return (
        records_df.where(F.col("record").isin("file", "rejected") | is_required_sheet)
        .groupBy("file_id", "advertiser_id")
        .agg(
            (F.count("reason") == 0).alias("readable"),
            F.map_from_arrays(
                F.lit(list(sheets)),
                F.array(
                    *(
                        F.max(F.when(F.col("sheet") == name, F.col("headers")))
                        for name in sheets
                    )
                ),
            ).alias("found"),
        )
        .select("*", F.inline_outer(F.when(F.col("readable"), required_sheets)))
        .select(
            "*",
            F.inline(
                F.when(
                    F.col("advertiser_id").isNull(),
                    build_errors(NO_ADVERTISER, null_header),
                )
                .when(~F.col("readable"), build_errors("unreadable", null_header))
                .when(
                    actual_headers.isNull(), build_errors("missing_sheet", null_header)
                )
                .otherwise(column_errors)
            ),
        )
        .select("file_id", "sheet", "header", "advertiser_id", "problem")
    )
