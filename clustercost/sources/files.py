"""File operations missing from the DataFrame API, using the session's Hadoop file systems."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# Name prefixes of hidden and metadata files, which contain no data.
_HIDDEN_PREFIXES = ("_", ".")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def iter_data_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Lazily yield the path and size of each data file at or under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        entry_path = entry.getPath().toString()
        if entry_path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES):
            continue
        if entry.isDirectory():
            yield from iter_data_files(spark, entry_path)
        else:
            yield entry_path, entry.getLen()


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` or the first data file under it has a ``.parquet`` extension."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    return next(
        (file.endswith(".parquet") for file, _ in iter_data_files(spark, path)), False
    )


def row_group_count(spark: SparkSession, path: str) -> int:
    """Return the number of row groups listed in a Parquet file's footer."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file on the driver. Executors don't need access to it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_transient_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named temporary folder that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
