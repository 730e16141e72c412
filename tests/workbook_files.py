"""Build and parse XLSX files for tests, independently of the library's own reader and writer."""

import datetime
import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_EXCEL_EPOCH = datetime.date(1899, 12, 30)


def make_workbook(
    sheets: dict[str, list[list]], string_storage: str = "shared", properties: str = ""
) -> bytes:
    """Build an XLSX file that stores text as ``shared`` strings, ``inline`` strings or shared rich-text ``runs``.

    None skips a cell and an empty list skips a row. Worksheet parts are numbered in reverse tab order.
    """
    shared_strings = []

    def build_text_xml(text: str) -> str:
        return f'<t xml:space="preserve">{escape(text, {"\r": "&#13;"})}</t>'

    def build_cell_xml(cell_ref: str, value) -> str:
        if isinstance(value, datetime.date):
            return f'<c r="{cell_ref}" s="1"><v>{(value - _EXCEL_EPOCH).days}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        if string_storage == "inline":
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is>{build_text_xml(value)}</is></c>'
            )
        runs_xml = f"<r>{build_text_xml(value[:2])}</r><r><rPr><b/></rPr>{build_text_xml(value[2:])}</r>"
        shared_strings.append(
            f"<si>{runs_xml if string_storage == 'runs' else build_text_xml(value)}</si>"
        )
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def build_row_xml(row_number: int, row: list) -> str:
        cells = (
            build_cell_xml(f"{chr(65 + column_index)}{row_number}", value)
            for column_index, value in enumerate(row)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>' if row else ""

    parts = {}
    sheets_xml = ""
    relationships_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    for sheet_index, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
        rows_xml = "".join(
            build_row_xml(*numbered_row) for numbered_row in enumerate(rows, start=1)
        )
        parts[f"xl/{target}"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{sheet_index + 5}" r:id="tab{sheet_index}"/>'
        relationships_xml += f'<Relationship Id="tab{sheet_index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{target}"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    parts["xl/sharedStrings.xml"] = (
        f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    )
    return zip_parts(parts)


def zip_parts(parts: dict[str, str]) -> bytes:
    """Build a ZIP archive from a mapping of paths to file contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, content in parts.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def unzip_parts(body: bytes) -> dict[str, str]:
    """Return the decoded contents of each file in a ZIP archive, keyed by path."""
    with zipfile.ZipFile(io.BytesIO(body)) as archive:
        return {path: archive.read(path).decode() for path in archive.namelist()}


def open_workbook(
    body: bytes | None, skip_empty: bool = False
) -> dict[str, dict[int, dict[str, object]]] | None:
    """Return cell values (str, float or date) by sheet, row number and column letter, or None for an invalid ZIP."""
    try:
        parts = {
            path: minidom.parseString(content)
            for path, content in unzip_parts(body or b"").items()
        }
    except zipfile.BadZipFile:
        return None

    def find_elements(path: str, tag: str) -> list:
        return parts[path].getElementsByTagName(tag) if path in parts else []

    def extract_text(element, tag: str) -> str:
        text = "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)

    def parse_cell(cell):
        if not cell.hasChildNodes():
            return None
        if cell.getAttribute("t") == "s":
            return shared_strings[int(extract_text(cell, "v"))]
        if cell.getAttribute("t") == "inlineStr":
            return extract_text(cell, "t")
        number = float(extract_text(cell, "v"))
        return (
            _EXCEL_EPOCH + datetime.timedelta(number)
            if cell.getAttribute("s") == "1"
            else number
        )

    def parse_rows(path: str) -> dict:
        rows = {}
        for cell in find_elements(path, "c"):
            column_letter, row_number = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            if (value := parse_cell(cell)) not in ("", None) or not skip_empty:
                rows.setdefault(int(row_number), {})[column_letter] = value
        return rows

    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target")
        for rel in relationships
    }
    sheets = find_elements("xl/workbook.xml", "sheet")
    return {
        sheet.getAttribute("name"): parse_rows(targets[sheet.getAttribute("r:id")])
        for sheet in sheets
    }
