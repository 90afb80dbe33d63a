"""Run streaming queries and write their output to tables."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from clustercost.session import WRITE_SETTINGS, default_settings, local_settings
from clustercost.sources import files
from clustercost.sources.keyed_table import KeyedTable

DEDUP_SALT_BUCKETS = 1024

# Defaults that the session can override. A checkpoint keeps its original state store provider.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamFolders:
    """Source, output and checkpoint directories of a streaming job."""

    source: str
    output: str
    checkpoint: str


def append_stream(
    df: DataFrame, folders: StreamFolders, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream's new rows to a Parquet table exactly once, and return the table."""
    spark = df.sparkSession
    if partition_by:
        # Rebalance so that tasks don't each write a small file to every partition.
        df = df.hint("rebalance", *partition_by)
    writer = df.writeStream.format("parquet").option("path", folders.output)
    _run_query(spark, writer.partitionBy(*partition_by), folders)
    if not files.exists(spark, folders.output):
        return spark.createDataFrame([], df.schema)
    return spark.read.schema(df.schema).parquet(folders.output)


def upsert_stream(
    agg_df: DataFrame, folders: StreamFolders, keys: Sequence[str]
) -> DataFrame:
    """Upsert each micro-batch's updated aggregates into a ``KeyedTable``, and return the table.

    Rows hold full aggregates rather than deltas, so reprocessing a batch is idempotent.
    """
    spark = agg_df.sparkSession
    table = KeyedTable(spark, folders.output, keys)
    run_id = uuid.uuid4().hex[:12]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(f"{run_id}-{batch_id}", batch_df)

    _run_query(
        spark,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folders,
    )
    return table.read() if table.exists() else spark.createDataFrame([], agg_df.schema)


def deduplicate_stream(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate lines by ``keys``, regardless of how late duplicates arrive.

    Streaming deduplication sends all rows with the same key to one task. A salted first stage caps
    that at ``DEDUP_SALT_BUCKETS`` rows per key, even if a producer keeps resending one line.
    """
    salt = pmod(F.hash("line_id"), lit(DEDUP_SALT_BUCKETS))
    salted = lines.withColumn("_salt", salt).drop("line_id")
    return (
        salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(list(keys))
    )


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, folders: StreamFolders
) -> None:
    # A query copies the session configuration when it starts.
    with default_settings(
        spark, WRITE_SETTINGS | _STATE_SETTINGS | local_settings(spark)
    ):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=folders.checkpoint
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
