"""Read and write the jobs and estimate tables. Writers never overwrite existing data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from clustercost.session import WRITE_SETTINGS, default_settings
from clustercost.sources import files, schemas
from clustercost.sources.editions import latest_version_path
from clustercost.sources.schemas import quoted
from clustercost.sources.scratch import write_and_read_back

Day = tuple[int, int, int]


def write_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str], append: bool = False
) -> None:
    """Write partitioned Parquet, with one file per small partition and many tasks per large one."""
    writer = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    with default_settings(df.sparkSession, WRITE_SETTINGS):
        writer.parquet(path, "append" if append else "error")


def write_jobs(jobs: DataFrame, path: str, append: bool = False) -> None:
    """Write jobs as Parquet partitioned by year, month and day. Undated jobs get a null partition."""
    target = latest_version_path(jobs.sparkSession, path) if append else path
    write_partitioned(jobs, target, schemas.DATE_PARTITIONS, append)


def read_jobs(
    spark: SparkSession, path: str, predicate: Column | str | None = None
) -> DataFrame:
    """Read a jobs folder with partition discovery and schema merging."""
    path = latest_version_path(spark, path)
    reader = spark.read.option("mergeSchema", True)
    if not any(files.iter_data_files(spark, path)):
        reader = reader.schema(schemas.to_ddl(schemas.NORMALIZED_JOBS))
    jobs = reader.parquet(path)
    # Spark can't infer the type of an all-null partition column from folder names.
    dtypes = dict(jobs.dtypes)
    untyped_cols = [
        name for name in schemas.DATE_PARTITIONS if dtypes.get(name, "void") == "void"
    ]
    jobs = jobs.withColumns({name: lit(None).cast("int") for name in untyped_cols})
    return jobs if predicate is None else jobs.filter(predicate)


def logged_between(start: Day, end: Day) -> Column:
    """Build a predicate for jobs logged between two ``(year, month, day)`` dates, inclusive.

    It references only partition columns, so partition pruning skips the files of other days.
    """
    year, month, day = (col(name) for name in schemas.DATE_PARTITIONS)
    log_date = array(year, month, day)
    return (
        year.between(start[0], end[0])
        & month.isNotNull()
        & day.isNotNull()
        & log_date.between(lit(list(start)), lit(list(end)))
    )


def conform_to_schema(df: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Cast and order columns to match ``schema``. Missing columns are null; extra ones go last."""
    dtypes = dict(df.dtypes)
    cast_exprs = [
        f"CAST({quoted(name) if name in dtypes else 'NULL'} AS {sql_type}) AS {quoted(name)}"
        for name, sql_type in schema.items()
    ]
    return df.selectExpr(
        *cast_exprs, *(quoted(name) for name in dtypes if name not in schema)
    )


def write_estimate(estimate: DataFrame, path: str) -> DataFrame:
    """Write priced jobs as unpartitioned Parquet, and return the stored table.

    The table has the columns of ``schemas.ESTIMATE``, followed by any extra job columns.
    """
    return write_and_read_back(conform_to_schema(estimate, schemas.ESTIMATE), path)
