"""Extract raw cell text from a single XLSX file. All other workbook processing happens in Spark."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

# Exceptions that a corrupt or invalid workbook can raise, from opening the archive to parsing its cells.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


class Workbook:
    """An XLSX workbook reader. Each cell is returned as a ``(text, is_numeric)`` tuple."""

    def __init__(self, body: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(body))
        self._book = ElementTree.fromstring(self._archive.read("xl/workbook.xml"))
        relationships = ElementTree.fromstring(
            self._archive.read("xl/_rels/workbook.xml.rels")
        )
        self._parts = {
            rel.attrib["Id"]: posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            for rel in relationships
        }
        self._strings = [
            _extract_text(item)
            for rel in relationships
            if rel.attrib["Type"].endswith("/sharedStrings")
            for item in self._elements(rel.attrib["Id"], "si")
        ]

    @property
    def counts_from_1904(self) -> bool:
        """Whether the workbook uses the 1904 date system, as in older versions of Excel for Mac."""
        return any(
            item.get("date1904") in ("1", "true")
            for item in self._book.iterfind("{*}workbookPr")
        )

    def sheets(self) -> Iterator[tuple[str, Iterator]]:
        """Yield each sheet's name and rows in tab order. Each row is a ``(row_number, cells_by_column)`` tuple."""
        for sheet in self._book.iterfind("{*}sheets/{*}sheet"):
            (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
            yield sheet.attrib["name"], self._rows(rel_id)

    def _elements(self, rel_id: str, tag: str) -> Iterator[ElementTree.Element]:
        tag_suffix = "}" + tag
        with self._archive.open(self._parts[rel_id]) as part:
            for _, element in ElementTree.iterparse(part):
                if element.tag.endswith(tag_suffix):
                    yield element
                    element.clear()

    def _rows(self, rel_id: str) -> Iterator[tuple[int, dict[int, tuple[str, bool]]]]:
        row_number = 0
        for row in self._elements(rel_id, "row"):
            row_number = int(row.get("r", row_number + 1))
            namespace = row.tag.removesuffix("row")
            cells, column = {}, 0
            for cell in row.findall(namespace + "c"):
                column = _parse_column_number(cell.get("r", "")) or column + 1
                if text := self._cell_text(cell, namespace):
                    cells[column] = (text, cell.get("t", "n") == "n")
            if cells:
                yield row_number, cells

    def _cell_text(self, cell: ElementTree.Element, namespace: str) -> str | None:
        cell_type = cell.get("t")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.findall(namespace + "is")))
        raw_value = cell.findtext(namespace + "v")
        if raw_value and cell_type == "s":
            return self._strings[int(raw_value)]
        return (
            raw_value.partition("T")[0] if raw_value and cell_type == "d" else raw_value
        )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: ElementTree.Element) -> str:
    """Return a string item's text, concatenating rich text runs and excluding phonetic hints."""
    namespace = item.tag[: item.tag.index("}") + 1]
    text = "".join(
        part.findtext(namespace + "t", "")
        for part in [item, *item.findall(namespace + "r")]
    )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
