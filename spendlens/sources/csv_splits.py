"""Read a folder of CSV files of any size, in parallel across their input splits.

A task that starts mid-file knows neither the file's header nor its own line offset. The files are
therefore scanned once, and each line is checkpointed with its split id. The per-split line counts
and the few candidate marker lines (opening, header or total) are used to build an index with one
row per split. Joining to this split index gives every line its line number and its file's layout.

Spark may choose different split boundaries each time it plans a scan, for example when executors
are added or removed. That is why the lines are checkpointed rather than read again.

Compression is detected from the file extension. Only bzip2 is splittable; a file with any other
codec is streamed by a single task.
"""

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from spendlens import storage
from spendlens.functions.columns import with_optimizer_barrier
from spendlens.functions.measures import sum_columns
from spendlens.operators.frames import rows_digest, shared, stack
from spendlens.operators.joins import can_broadcast
from spendlens.sources import csv_text
from spendlens.sources.csv_text import CsvFormat
from spendlens.sources.landed import FILE_COLUMNS, Folders, file_columns
from spendlens.workspace import checkpointed

_LINE_COLUMNS = ("split", "order", "line")
_SPLIT_COLUMNS = ("modificationTime", "size", "start", "split")
# File extensions that Spark decompresses on read.
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
# By default Spark packs 32 files into a partition, however small they are, so a task gets at most 128 MB of small files.
_SMALL_FILE_BYTES = 128 * 1024
_SMALL_FILE_PARTITIONS_PER_TASK = 32


def read_split_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read the files under ``folder`` as one row per ``line``, with file metadata and the split's ``start`` offset."""
    scan_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS address",
        "_metadata.file_modification_time AS modificationTime",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS start",
        "value AS line",
    )
    return scan_df if scan_df.isStreaming else _coalesce_small_files(scan_df)


def _coalesce_small_files(scan_df: DataFrame) -> DataFrame:
    """Coalesce small files into fewer tasks, since each task writes a checkpoint file. Other files keep their splits.

    Spark pushes both filters down to the file listing, so no file is opened twice.
    """
    is_small = (F.col("size") < _SMALL_FILE_BYTES) & ~F.col("address").rlike(
        _COMPRESSED_FILE_PATTERN
    )
    small_files_df = scan_df.filter(is_small)
    num_partitions = small_files_df.rdd.getNumPartitions()
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, math.ceil(num_partitions / _SMALL_FILE_PARTITIONS_PER_TASK)
    )
    return (
        stack([scan_df.filter(~is_small), small_files_df.coalesce(num_tasks)])
        if num_tasks < num_partitions
        else scan_df
    )


class SplitFiles:
    """Parser for the CSV files in ``folder``, given a :func:`read_split_lines` scan or one micro-batch of its stream.

    Tasks hold only one line at a time. The split index is broadcast if it is small
    enough; otherwise the lines are shuffled by split, so a large file never becomes a hot key.
    """

    def __init__(
        self,
        scan_df: DataFrame,
        folder: str,
        csv_format: CsvFormat,
        folders: Folders = None,
    ):
        self._form = csv_format
        self._lines = checkpointed(_with_line_positions(scan_df, csv_format))
        split_stats_df = shared(_aggregate_split_stats(self._lines))
        splits_df = shared(_compute_split_offsets(split_stats_df))
        with_bounds_df = splits_df.join(
            _find_table_bounds(split_stats_df, splits_df, csv_format), "path", "left"
        )
        with_metadata_df = with_bounds_df.join(
            storage.list_input_files(scan_df), "path", "full"
        ).select(
            "*",
            *file_columns(scan_df.sparkSession, folder, folders),
            csv_format.layout(F.col("header")).alias("layout")
        )
        split_index_df = checkpointed(
            with_metadata_df.drop("path", "modificationTime", "header")
        )
        self._outline = (
            F.broadcast(split_index_df)
            if can_broadcast(split_index_df)
            else split_index_df
        )
        self._per_file = split_index_df.filter("coalesce(start, 0) = 0")

    def records(self) -> DataFrame:
        """Return the parsed records, with a 64-bit ``line_no``; see :func:`csv_text.parse_csv_lines`."""
        is_usable = self._form.is_usable()
        table_lines_df = (
            _with_line_numbers(
                self._lines.select(*_LINE_COLUMNS), self._outline.filter(is_usable)
            )
            .filter("line_no >= header_no AND line_no <= coalesce(total_no, line_no)")
            .selectExpr(
                *FILE_COLUMNS,
                "header_no AS line_no",
                "layout",
                "line_no - header_no AS pos",
                "line"
            )
        )
        unusable_files_df = self._per_file.filter(~is_usable).select(*FILE_COLUMNS)
        return csv_text.parse_csv_lines(
            stack([table_lines_df, unusable_files_df], pad=True), self._form
        )

    def preambles(self) -> DataFrame:
        """Return each ``line`` that precedes its file's opening line, with ``file_id`` and ``line_no``."""
        lines_df = _with_line_numbers(self._lines.select(*_LINE_COLUMNS), self._outline)
        return lines_df.filter("line_no < header_no - 1").select(
            "file_id", "line_no", "line"
        )

    def digests(self) -> DataFrame:
        """Return one row per file with a content ``digest`` that is independent of split boundaries."""
        lines_df = self._lines.select(*_LINE_COLUMNS).join(self._outline, "split")
        content_df = lines_df.selectExpr("file_id", "order + shift AS line_no", "line")
        digests_df = content_df.groupBy("file_id").agg(
            rows_digest(content_df.drop("file_id")).alias("digest")
        )
        files_df = self._per_file.join(digests_df, "file_id", "left")
        return files_df.select(
            *FILE_COLUMNS, F.concat_ws(":", "size", "digest").alias("digest")
        )


def _with_line_positions(scan_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Add each line's ``split`` id, sequential ``order`` and ``bytes``, and copy candidate marker lines to ``landmark``."""
    line = F.col("line")
    return scan_df.select(
        "*",
        F.xxhash64("address", "start").alias("split"),
        F.monotonically_increasing_id().alias("order"),
        (F.octet_length(line) + 1).alias("bytes"),
        F.when(_is_marker_candidate(line, csv_format), line).alias("landmark"),
    )


def _is_marker_candidate(line: Column, csv_format: CsvFormat) -> Column:
    """Build a cheap prefilter that matches every opening line, usable header and total row, regardless of quoting."""
    unquoted = F.replace(line, F.lit('"'))
    required_column_checks = (
        reduce(
            or_,
            (
                unquoted.contains(name.replace('"', ""))
                for names in csv_format.spellings(column)
                for name in names
            ),
        )
        for column in csv_format.required
    )
    label_checks = (
        line.contains(label)
        for label in (csv_format.opening, csv_format.total_label)
        if label
    )
    return reduce(or_, label_checks, reduce(and_, required_column_checks))


def _aggregate_split_stats(lines_df: DataFrame) -> DataFrame:
    """Aggregate the split index's inputs in one scan: one row per candidate marker, and one for each split's other lines.

    Each row has its count of ``lines``, their total ``bytes`` and their maximum ``order``. Non-marker lines get
    an empty ``landmark``, because a null grouping key would make each task allocate a second hash table.
    """
    marker_order = (
        F.when(F.col("landmark") != "", F.col("order"))
        .otherwise(-1)
        .alias("landmark_order")
    )
    return (
        lines_df.fillna({"landmark": ""})
        .groupBy("address", *_SPLIT_COLUMNS, "landmark", marker_order)
        .agg(
            F.max("order").alias("order"),
            F.count("*").alias("lines"),
            F.sum("bytes").alias("bytes"),
        )
        .select(
            storage.decode_file_uri("address").alias("path"),
            *_SPLIT_COLUMNS,
            "landmark",
            "order",
            "lines",
            "bytes"
        )
    )


def _compute_split_offsets(split_stats_df: DataFrame) -> DataFrame:
    """Compute each split's ``shift`` from ``order`` to line number, and its file's newline count as ``ended_lines``."""
    # Repartition by file so that the aggregation and the windows share one shuffle.
    by_split = split_stats_df.repartition("path").groupBy("path", *_SPLIT_COLUMNS)
    splits_df = by_split.agg(
        F.max("order").alias("last_order"), *sum_columns("lines", "bytes")
    )
    file_window = Window.partitionBy("path")
    # Each line's byte count includes a line feed, and the reader skips the 3-byte byte-order mark.
    # Compressed files are excluded because their size is not comparable to their line lengths.
    no_trailing_newline = (F.col("size") - F.sum("bytes").over(file_window)).isin(
        -1, 2
    ) & ~F.col("path").rlike(_COMPRESSED_FILE_PATTERN)
    return splits_df.select(
        "path",
        "modificationTime",
        "size",
        "start",
        "split",
        (F.sum("lines").over(file_window.orderBy("start")) - F.col("last_order")).alias(
            "shift"
        ),
        (F.sum("lines").over(file_window) - no_trailing_newline.cast("int")).alias(
            "ended_lines"
        ),
    )


def _with_line_numbers(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add ``line_no`` and normalize each line to match :func:`csv_text.decode_text`."""
    line = F.col("line")
    ends_with_crlf = line.endswith("\r") & (F.col("line_no") <= F.col("ended_lines"))
    without_cr = F.when(
        ends_with_crlf,
        F.expr("string(substr(binary(line), 1, octet_length(line) - 1))"),
    ).otherwise(line)
    without_bom = F.when(
        F.col("line_no") == 1, F.ltrim(line, F.lit(csv_text.BYTE_ORDER_MARK))
    ).otherwise(line)
    return (
        lines_df.join(splits_df, "split")
        .withColumn("line_no", F.col("order") + F.col("shift"))
        .withColumn("line", with_optimizer_barrier(F.make_valid_utf8(without_cr)))
        .withColumn("line", without_bom)
    )


def _find_table_bounds(
    split_stats_df: DataFrame, splits_df: DataFrame, csv_format: CsvFormat
) -> DataFrame:
    """Find the ``header``, its line number ``header_no`` and any ``total_no`` for each ``path`` that contains a table."""
    markers_df = split_stats_df.filter("landmark <> ''").select(
        "split", "order", F.col("landmark").alias("line")
    )
    markers_df = shared(
        _with_line_numbers(markers_df, splits_df).select("path", "line_no", "line")
    )
    line, line_no, header_no = map(F.col, ("line", "line_no", "header_no"))
    if csv_format.opening:
        opening_lines_df = markers_df.filter(line.rlike(csv_format.opening_pattern))
        markers_df = markers_df.join(
            opening_lines_df.groupBy("path").agg(
                (F.min(line_no) + 1).alias("header_no")
            ),
            "path",
        )
    else:
        markers_df = markers_df.withColumn("header_no", F.lit(1))
    return markers_df.groupBy("path", "header_no").agg(
        F.max(F.when(line_no == header_no, line)).alias("header"),
        F.min(F.when((line_no > header_no) & csv_format.is_total(line), line_no)).alias(
            "total_no"
        ),
    )
