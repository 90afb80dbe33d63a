"""I/O for accounting logs, stored as scheduler text files or Parquet tables of ingested lines.

Text files are either in ``cluster_name=<name>`` partitions or, for a single cluster, in a folder
named after it. A file's date is parsed from its name (``20240124``, ``sacct-2024-01-24.txt``),
falling back to its modification date. All readers support both batch and streaming.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_substr,
    replace,
    split,
    try_to_date,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamReader

from clustercost.functions.times import utc_date
from clustercost.sources import files, schemas
from clustercost.sources.line_ids import with_line_ids
from clustercost.sources.streams import file_stream_reader

LOG_DELIMITER = ";"
SACCT_DELIMITER = "|"
# Schedulers don't quote or escape field values.
UNQUOTED = {"quote": "", "escape": ""}

_DATE_IN_NAME = r"[0-9]{4}-?[0-9]{2}-?[0-9]{2}"


def split_log_lines(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with its first four fields. Missing and empty fields become null."""
    tokenized = lines.withColumn("_fields", split("raw_line", LOG_DELIMITER))
    fields = {
        name: nullif(get("_fields", index), lit(""))
        for index, name in enumerate(schemas.LOG_FIELDS)
    }
    return tokenized.withColumns(fields).drop("raw_line", "_fields")


def read_torque_log(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read a Torque log as ``schemas.TORQUE_LOG``, tolerating missing or extra fields."""
    if files.is_parquet_path(spark, path):
        return _create_reader(spark, schemas.TORQUE_LOG, stream).parquet(path)
    return split_log_lines(_read_text_lines(spark, path, stream))


def read_sge_log(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read the raw lines of an SGE log as ``schemas.SGE_LOG``."""
    if files.is_parquet_path(spark, path):
        return _create_reader(spark, schemas.SGE_LOG, stream).parquet(path)
    return _read_text_lines(spark, path, stream)


def read_slurm_sacct(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read pipe-delimited ``sacct`` exports, each with a header, as ``schemas.SLURM_SACCT``."""
    if files.is_parquet_path(spark, path):
        return _create_reader(spark, schemas.SLURM_SACCT, stream).parquet(path)
    partitions = cluster_partitions(spark, path)
    df = _create_reader(spark, schemas.SACCT_FIELDS | partitions, stream).csv(
        path,
        sep=SACCT_DELIMITER,
        header=True,
        recursiveFileLookup=not partitions,
        **UNQUOTED
    )
    return _with_source_metadata(df, path, "export_date").select(*schemas.SLURM_SACCT)


def write_log_files(lines: DataFrame, path: str, by_cluster: bool = True) -> None:
    """Write parsed or raw log lines as UTF-8 text files, partitioned by cluster by default."""
    if "raw_line" not in lines.columns:
        fields = [coalesce(name, lit("")) for name in schemas.LOG_FIELDS]
        lines = lines.withColumn("raw_line", concat_ws(LOG_DELIMITER, *fields))
    partition_cols = ["cluster_name"] if by_cluster else []
    lines.select(*partition_cols, "raw_line").write.partitionBy(*partition_cols).text(
        path
    )


def cluster_partitions(spark: SparkSession, path: str) -> schemas.Schema:
    """Return the partition schema of a log folder, which is empty for a single-cluster folder."""
    return (
        {"cluster_name": "string"}
        if files.glob_paths(spark, path, "cluster_name=*")
        else {}
    )


def _create_reader(
    spark: SparkSession, schema: schemas.Schema, stream: bool
) -> DataFrameReader | DataStreamReader:
    return (
        file_stream_reader(spark, schema)
        if stream
        else spark.read.schema(schemas.to_ddl(schema))
    )


def _read_text_lines(spark: SparkSession, path: str, stream: bool) -> DataFrame:
    partitions = cluster_partitions(spark, path)
    lines = _create_reader(spark, {"raw_line": "string"} | partitions, stream).text(
        path, recursiveFileLookup=not partitions
    )
    return (
        _with_source_metadata(lines, path, "log_date")
        .filter(col("raw_line").rlike(r"\S"))
        .select(*schemas.SGE_LOG)
    )


def _with_source_metadata(df: DataFrame, path: str, date_col: str) -> DataFrame:
    """Add the source metadata columns: line id, cluster name and file date."""
    metadata_cols = {date_col: _file_date()}
    if "cluster_name" in df.columns:
        # Spark reads an empty-string partition value back as null.
        metadata_cols["cluster_name"] = coalesce("cluster_name", lit(""))
    else:
        metadata_cols["cluster_name"] = lit(path.rstrip("/").rpartition("/")[2])
    return with_line_ids(df.withColumns(metadata_cols))


def _file_date() -> Column:
    date_str = replace(
        regexp_substr("_metadata.file_name", lit(_DATE_IN_NAME)), lit("-")
    )
    modified_date = utc_date(unix_seconds("_metadata.file_modification_time"))
    return coalesce(try_to_date(date_str, "yyyyMMdd"), modified_date)
