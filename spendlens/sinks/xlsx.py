"""XLSX writer for text, numbers and dates. Spark builds the row XML; Python only zips it into a workbook."""

import re
import zipfile
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched, chain
from operator import and_
from typing import BinaryIO
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructType,
)

# Namespaces and content types defined by the Office Open XML standard.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_PART_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.{}+xml"
)
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

# Cell style 0 is the default and style 1 is the built-in short date format.
_STYLES_XML = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}"><fonts count="1"><font/></fonts>'
    '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
)
_EXCEL_EPOCH = "1899-12-30"

# For each cell type: the markup between the cell reference and the value, and the markup after the value.
_NUMBER_CELL_TAGS = ('"><v>', "</v></c>")
_BOOLEAN_CELL_TAGS = ('" t="b"><v>', "</v></c>")
_DATE_CELL_TAGS = ('" s="1"><v>', "</v></c>")
_TEXT_CELL_TAGS = ('" t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

# Characters that are illegal in XML, and underscores that a reader would mistake for an _xHHHH_ escape.
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff_](?:(?<!_)|(?=x[0-9A-Fa-f]{4}))"
)


def build_row_xml(columns: StructType, row_number: Column) -> Column:
    """Build the XML for sheet row ``row_number``, with one cell per non-null value in ``columns``."""
    row_number = row_number.cast("string")
    values = [F.col(f"`{name}`") for name in columns.names]
    cells = (
        _build_cell_xml(
            _column_letters(column_number), row_number, value, field.dataType
        )
        for column_number, (value, field) in enumerate(zip(values, columns), start=1)
    )
    # Readers skip rows without cells, so an all-null row gets an empty placeholder cell.
    all_null = reduce(and_, (value.isNull() for value in values))
    placeholder = F.when(all_null, F.concat(F.lit('<c r="A'), row_number, F.lit('"/>')))
    return F.concat_ws(
        "",
        F.lit('<row r="'),
        row_number,
        F.lit('">'),
        placeholder,
        *cells,
        F.lit("</row>"),
    )


def _build_cell_xml(
    letters: str, row_number: Column, value: Column, kind: DataType
) -> Column:
    def build_cell(tags: tuple[str, str], content: Column) -> Column:
        return F.concat(
            F.lit(f'<c r="{letters}'),
            row_number,
            F.lit(tags[0]),
            content.cast("string"),
            F.lit(tags[1]),
        )

    match kind:
        case BooleanType():
            return build_cell(_BOOLEAN_CELL_TAGS, value.cast("int"))
        case DateType():
            return build_cell(_DATE_CELL_TAGS, F.datediff(value, F.lit(_EXCEL_EPOCH)))
        case DoubleType() | FloatType():
            return F.when(
                F.abs(value) < float("inf"), build_cell(_NUMBER_CELL_TAGS, value)
            ).otherwise(build_cell(_TEXT_CELL_TAGS, value))
        case NumericType():
            return build_cell(_NUMBER_CELL_TAGS, value)
    text = value.cast("string")
    for character, entity in _XML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return build_cell(_TEXT_CELL_TAGS, text)


def _column_letters(column_number: int) -> str:
    quotient, remainder = divmod(column_number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def write_workbook(
    target: BinaryIO, sheets: Iterable[tuple[str, Sequence[str], Iterable[str]]]
) -> None:
    """Write a workbook from ``(name, header, rows)`` tuples. Rows come from :func:`build_row_xml`, numbered from 2."""
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        sheet_names = []
        for name, header, rows in sheets:
            sheet_names.append(name)
            with archive.open(
                f"xl/worksheets/sheet{len(sheet_names)}.xml", "w"
            ) as part:
                _write_sheet(part, header, rows)
        for path, content in _build_metadata_parts(sheet_names).items():
            # A default ZipInfo has a fixed timestamp, which keeps the output byte-for-byte reproducible.
            archive.writestr(zipfile.ZipInfo(path), _XML_DECLARATION + content)


def _write_sheet(part: BinaryIO, header: Sequence[str], rows: Iterable[str]) -> None:
    header_cells = "".join(
        f'<c r="{_column_letters(column_number)}1{escape(name).join(_TEXT_CELL_TAGS)}'
        for column_number, name in enumerate(header, start=1)
    )
    prefix = f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData><row r="1">{header_cells}</row>'
    for chunk in batched(chain([prefix], rows, ["</sheetData></worksheet>"]), 1024):
        part.write(
            _NEEDS_ESCAPE.sub(
                lambda match: f"_x{ord(match[0]):04X}_", "".join(chunk)
            ).encode()
        )


def _build_relationships_xml(targets: dict[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (target, rel_type) in enumerate(targets.items(), start=1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'


def _build_metadata_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    """Build the content type, relationship, workbook and style parts, keyed by archive path."""
    sheet_ids = range(1, len(sheet_names) + 1)
    parts = {
        f"worksheets/sheet{sheet_id}.xml": "worksheet" for sheet_id in sheet_ids
    } | {"styles.xml": "styles"}
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id, name in zip(sheet_ids, sheet_names)
    )
    overrides_xml = "".join(
        f'<Override PartName="/xl/{path}" ContentType="{_PART_CONTENT_TYPE.format(part_type)}"/>'
        for path, part_type in {"workbook.xml": "sheet.main", **parts}.items()
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": _build_relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(parts),
        "xl/styles.xml": _STYLES_XML,
    }
