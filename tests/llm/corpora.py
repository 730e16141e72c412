"""Small test corpora. All text is synthetic."""

from pathlib import Path
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that could collide with an operator's internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "body",
    "spans",
    "fingerprint",
    "words",
    "salt",
    "matches",
    "guess",
    "start",
    "a.b `c`",
)

EDGE_CASE_TEXTS = [
    *[None, "", " \t\r\n\x0b\x0c", "a", "Two words", "1234 5678", "!?", "\x00"],
    "ÉÀ É\u00a0à\u2003Straße İ ǅ 冬の空 😀😀 e\u0301",
    "it's  they'll\n\nNext\n line \n\n\n<|endoftext|>  <|endoftext|>x  ",
]


def generate_text(rng: Random, num_words: int, alphabet: str = ascii_lowercase) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def table(spark, schema: str, rows, num_partitions: int = 2) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns that test for name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(num_partitions)
    return df.select(
        "*",
        *(
            F.lit("in the way").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def documents(spark, rows) -> DataFrame:
    return table(spark, "doc_id bigint, text string", list(rows))


def with_edge_case_rows(texts) -> list[tuple]:
    """Assign ``texts`` IDs from 100, then add edge-case texts, a duplicate row, and duplicate, null and negative IDs."""
    duplicate_text = "this row is in the table twice"
    extra_rows = [
        (50, duplicate_text),
        (50, duplicate_text),
        (51, "one text"),
        (51, "another under the same id"),
        (-3, "below zero"),
    ]
    return [
        *enumerate(texts, start=100),
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (None, "no id at all"),
        (None, None),
    ]


def read_table_tuples(data_dir, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*map(pa.ChunkedArray.to_pylist, arrow_table.columns)))


def sort_rows(rows) -> list:
    return sorted(map(tuple, rows), key=repr)
