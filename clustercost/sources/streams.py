"""Streaming file sources. Each file is read once, so files must be complete when they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from clustercost.sources import schemas

BATCH_BYTES_PER_CORE = 512 * 2**20

# By default Spark skips a late file whose timestamp is a week older than the newest file's.
_UNLIMITED_FILE_AGE = "36500d"


def file_stream_reader(spark: SparkSession, schema: schemas.Schema) -> DataStreamReader:
    """Create a reader with micro-batches sized to the cluster, to limit reprocessing on restart."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schemas.to_ddl(schema))
    return reader.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    return file_stream_reader(spark, schema).parquet(path)
