"""Build small input tables for tests. Columns omitted from a row are filled with nulls or defaults."""

import datetime
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spendlens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

day = datetime.date.fromisoformat
moment = datetime.datetime.fromisoformat


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to the declared schema of ``table_name``, defaulting to sequential line and file IDs."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    assert {column for row in rows for column in row} <= set(schema.names)

    def with_defaults(row_number: int, row: dict) -> dict:
        source_location = {
            "source_file": "plan.xlsx",
            "sheet": "2h",
            "sheet_no": 1,
            "row_ord": row_number,
        }
        ids = {
            "advertiser_id": 1,
            "line_id": row_number,
            "file_id": row_number,
            "file_name": f"file_{row_number}",
        }
        return {"landed_at": moment("2017-11-01T08:00")} | source_location | ids | row

    return pa.Table.from_pylist(
        [with_defaults(*numbered_row) for numbered_row in enumerate(rows, start=1)],
        schema,
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table to ``folder``. Tables not given in ``rows`` are written empty."""
    assert set(rows) <= set(SCHEMAS)
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def add_parquet_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append ``rows`` to ``table_name`` as a new Parquet file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"arrival-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_input_rows(data_dir, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_raw_files(folder: Path, files: dict[str, str | bytes]) -> str:
    """Write raw files to their relative paths under ``folder``."""
    for relative_path, content in files.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def corrupt_files(*folders: Path) -> None:
    """Overwrite every file with zeros, preserving size and timestamps, so a job fails if it rereads one."""
    for file in (
        path for folder in folders for path in folder.rglob("*") if path.is_file()
    ):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
