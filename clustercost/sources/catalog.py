"""Register a customer's folders as external tables, so that analysts can query them with SQL."""

import json
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from clustercost.sources import files, logs, schemas
from clustercost.sources.editions import latest_version_path
from clustercost.sources.jobs import read_jobs

TABLE_NAMES = ("o_raw", "o_pricing", "p_hpc", "p_estimate")


@dataclass(frozen=True)
class CustomerFolders:
    """Locations of a customer's database (``home``), raw log, price sheet, jobs and estimate."""

    home: str
    raw: str
    pricing: str
    jobs: str
    estimate: str


@dataclass(frozen=True)
class _TableDefinition:
    location: str
    file_format: str
    schema: schemas.Schema
    partitions: tuple[str, ...] = ()
    options: dict[str, str] = field(default_factory=dict)


def database_name(customer: str) -> str:
    """Validate a customer name and return the corresponding database name."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", customer):
        raise ValueError(
            f"customer name {customer!r} may hold only letters, digits and '_'"
        )
    return f"{customer.lower()}_db"


def register_tables(
    spark: SparkSession,
    customer: str,
    scheduler: str,
    folders: CustomerFolders,
    jobs: DataFrame | None = None,
    estimate: DataFrame | None = None,
) -> str:
    """Register ``TABLE_NAMES`` in the customer's database, creating the database if needed.

    An existing table with the same location and column names is kept, and its new partitions are
    discovered. No data is moved or deleted. Passing the ``jobs`` and ``estimate`` that were just
    written avoids inferring their schemas from the files. Returns the database name.
    """
    database = database_name(customer)
    db_location = files.qualify_path(spark, folders.home)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string_literal(db_location)}"
    )
    sheet_path, jobs_path, estimate_path = (
        latest_version_path(spark, folder)
        for folder in (folders.pricing, folders.jobs, folders.estimate)
    )
    jobs = read_jobs(spark, jobs_path) if jobs is None else jobs
    estimate = spark.read.parquet(estimate_path) if estimate is None else estimate
    tables = (
        _raw_table_definition(spark, scheduler, folders.raw),
        _TableDefinition(
            sheet_path, "csv", schemas.PRICE_SHEET, options={"header": "true"}
        ),
        _TableDefinition(
            jobs_path, "parquet", dict(jobs.dtypes), schemas.DATE_PARTITIONS
        ),
        _TableDefinition(estimate_path, "parquet", dict(estimate.dtypes)),
    )
    for name, table in zip(TABLE_NAMES, tables):
        _register_table(spark, f"{database}.{name}", table)
    return database


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return each registered table's file format, whether it is partitioned, and its row count."""

    def describe_table(name: str) -> DataFrame:
        metadata = _get_table_metadata(spark, f"{database}.{name}")
        return spark.table(f"{database}.{name}").agg(
            lit(name).alias("table_name"),
            lit(metadata["provider"]).alias("file_format"),
            lit(bool(metadata.get("partition_columns"))).alias("is_partitioned"),
            count("*").alias("row_count"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, TABLE_NAMES))


def _raw_table_definition(
    spark: SparkSession, scheduler: str, location: str
) -> _TableDefinition:
    partitions = logs.cluster_partitions(spark, location)
    if files.is_parquet_path(spark, location):
        schema = dict(spark.read.parquet(location).dtypes) | partitions
        return _TableDefinition(location, "parquet", schema, tuple(partitions))
    if scheduler.lower() == "slurm":
        fields = schemas.SACCT_FIELDS
        options = {"sep": logs.SACCT_DELIMITER, "header": "true"}
    else:
        fields = schemas.LOG_FIELDS
        options = {"sep": logs.LOG_DELIMITER}
    return _TableDefinition(
        location, "csv", fields | partitions, tuple(partitions), options | logs.UNQUOTED
    )


def _get_table_metadata(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])


def _register_table(spark: SparkSession, name: str, table: _TableDefinition) -> None:
    location = files.qualify_path(spark, table.location)
    if spark.catalog.tableExists(name):
        metadata = _get_table_metadata(spark, name)
        if metadata["type"] != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        columns = {column["name"] for column in metadata["columns"]}
        if metadata["location"] != location or columns != set(table.schema):
            spark.sql(f"DROP TABLE {name}")
    options = ", ".join(
        f"{key} {_sql_string_literal(value)}" for key, value in table.options.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schemas.to_ddl(table.schema)}) USING {table.file_format}"
        + (f" OPTIONS ({options})" if options else "")
        + (
            f" PARTITIONED BY ({', '.join(table.partitions)})"
            if table.partitions
            else ""
        )
        + f" LOCATION {_sql_string_literal(location)}"
    )
    if table.partitions:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
