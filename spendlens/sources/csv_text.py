"""Parse CSV files whose schema varies from file to file.

Spark's CSV reader applies one header to all files and does not expose line numbers. These
expressions parse each file against its own header, entirely in the JVM and without a shuffle.
Multiline records are not supported. Fields may be double-quoted, with embedded quotes escaped by doubling.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import ColumnOrName, as_column, with_optimizer_barrier
from spendlens.sources.landed import NO_ADVERTISER, Aliases

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a comma and the field after it. An unterminated quote extends to the end of the line.
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_QUOTED_FIELD_PATTERN = r'^"((?:[^"]++|"")*+)"?'

type Headers = Mapping[str, Sequence[str]]


def decode_text(body: ColumnOrName) -> Column:
    """Return a file's text with the byte-order mark stripped and CRLF line endings normalized to LF."""
    return F.replace(F.ltrim(body, F.lit(BYTE_ORDER_MARK)), F.lit("\r\n"), F.lit("\n"))


def first_line(text: ColumnOrName) -> Column:
    """Return the first line of text normalized by :func:`decode_text`."""
    return F.substring_index(text, "\n", 1)


def split_raw_fields(line: ColumnOrName) -> Column:
    """Split a line into an array of fields, preserving their quotes."""
    line = as_column(line)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_value(raw: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    unquoted = F.replace(
        F.regexp_replace(raw, _QUOTED_FIELD_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    return (
        F.when(F.lit('""').startswith(raw), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


class CsvFormat(NamedTuple):
    """Format specification for one type of CSV file.

    Attributes:
        headers: The accepted standard headers for each output column.
        required: The columns that a file must have to be usable.
        opening: The first field of the line that precedes the header. If empty, line 1 is the header.
        total_label: The prefix of the total row that ends the table, if there is one.
        aliases: Sender-specific headers, which take precedence over the standard ones.
    """

    headers: Headers
    required: Sequence[str]
    opening: str = ""
    total_label: str = ""
    aliases: Aliases = None

    @property
    def opening_pattern(self) -> str:
        """A regular expression that matches the entire opening line."""
        opening = re.escape(self.opening)
        return rf'(?dm)^(?:{opening}|"{opening}")(?:,.*)?(?:\n|\z)'

    def spellings(self, column: str) -> list[Sequence[str]]:
        """Return a column's accepted headers, grouped by precedence: any aliases, then the standard headers."""
        column_aliases = [
            alias
            for alias, standard in (self.aliases or {}).items()
            if standard in self.headers[column]
        ]
        return [names for names in (column_aliases, self.headers[column]) if names]

    def layout(self, header_line: Column) -> Column:
        """Build a struct of the header's ``field_count`` and each output column's first zero-based index (null if missing)."""

        def find_first_index(
            header_fields: Column, candidates: Sequence[str]
        ) -> Column:
            positions = F.array(
                *(
                    F.array_position(header_fields, candidate)
                    for candidate in candidates
                )
            )
            return (F.array_min(F.array_remove(positions, 0)) - 1).cast("int")

        def resolve_column_index(header_fields: Column, column: str) -> Column:
            return F.coalesce(
                *(
                    find_first_index(header_fields, names)
                    for names in self.spellings(column)
                )
            ).alias(column)

        def build_layout(header_fields: Column) -> Column:
            return F.struct(
                F.size(header_fields).alias("field_count"),
                *(
                    resolve_column_index(header_fields, column)
                    for column in self.headers
                ),
            )

        # Spark skips codegen for lambdas. This keeps the per-file work out of the generated
        # per-line loop, which would otherwise be too large for the JVM to compile.
        return F.transform(
            F.array(F.transform(split_raw_fields(header_line), field_value)),
            build_layout,
        )[0]

    def is_usable(self) -> Column:
        """Check that a file belongs to an advertiser and that its ``layout`` has all required columns."""
        non_null_columns = [
            "advertiser_id",
            *(f"layout.{column}" for column in self.required),
        ]
        return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in non_null_columns))

    def is_total(self, line: Column) -> Column:
        """Check whether a line is a total row, which ends the table."""
        return line.startswith(self.total_label) if self.total_label else F.lit(False)


def parse_csv_files(files_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse files with :func:`parse_csv_lines`. Each needs a ``text`` starting at the header, and the header's ``line_no``."""
    exploded_lines = F.posexplode_outer(
        F.when(csv_format.is_usable(), F.split("text", "\n"))
    ).alias("pos", "line")
    with_layout_df = files_df.withColumn(
        "layout", csv_format.layout(first_line("text"))
    )
    return parse_csv_lines(
        with_layout_df.select("*", exploded_lines).drop("text"), csv_format
    )


def parse_csv_lines(lines_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse each non-empty ``line`` into a record with one string column per key of ``csv_format.headers``.

    Input rows need their header's ``layout`` and ``line_no``, and their offset ``pos`` from the header. The
    ``record`` type is ``file`` for the header, ``total`` for a line starting with the total label, and ``row``
    for a data line. Malformed lines (preserved in ``damaged_line``) and unusable files are ``rejected`` with
    a ``reason``. An unusable file is passed in as a single row with null ``line`` and ``pos``.
    """
    record_type = (
        F.when(F.col("pos").isNull(), "rejected")
        .when(F.col("pos") == 0, "file")
        .when(csv_format.is_total(F.col("line")), "total")
        .when(F.size("fields") == F.col("layout.field_count"), "row")
        .otherwise("rejected")
    )
    file_rejection_reason = F.when(
        F.col("advertiser_id").isNull(), NO_ADVERTISER
    ).otherwise("no_header")
    rejection_columns = {
        "reason": F.when(F.col("pos").isNull(), file_rejection_reason).otherwise(
            "wrong_field_count"
        ),
        "damaged_line": F.col("line"),
    }
    return (
        lines_df.filter("line IS DISTINCT FROM ''")
        .withColumn("fields", with_optimizer_barrier(split_raw_fields("line")))
        .withColumns(
            {"line_no": F.col("line_no") + F.col("pos"), "record": record_type}
        )
        .withColumn(
            "fields", F.when(F.col("record").isin("row", "total"), F.col("fields"))
        )
        .select(
            *lines_df.drop("layout", "pos", "line").columns,
            "record",
            *(
                F.when(F.col("record") == "rejected", value).alias(name)
                for name, value in rejection_columns.items()
            ),
            *(
                field_value(F.get("fields", F.col(f"layout.{name}"))).alias(name)
                for name in csv_format.headers
            ),
        )
    )
