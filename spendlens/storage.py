"""File and directory utilities that work on any Hadoop file system configured for the session."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder`` non-recursively. Return an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so readers can never observe a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read a single Parquet file's column names from its footer. Schema inference would trigger a Spark job."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        _get_filesystem_and_path(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        schema = reader.getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


def matching(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the paths under ``folder`` that match the glob ``pattern``."""
    escaped_folder = "".join(
        f"\\{character}" if character in "[]{}*?\\" else character
        for character in folder
    )
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file to ``target``, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, hadoop_path, hadoop.Path(target), options)


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique temporary path that starts with ``prefix``, and delete it recursively on exit."""
    path = f"{prefix}{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        if fs.exists(hadoop_path):
            fs.delete(hadoop_path, True)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, including empty files that Spark lists but never scans."""
    spark = df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).select(
        decode_file_uri("value").alias("path")
    )


def decode_file_uri(uri_column: str) -> Column:
    """Decode a column of Spark's percent-encoded file URIs into the format returned by :func:`qualify_path`."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B"))),
        "^([^/]*:)///",
        "$1/",
    )
