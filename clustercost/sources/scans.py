"""Repartition inputs that Spark cannot split into enough tasks to use all cores."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from clustercost.sources import files

MIN_SPREAD_BYTES = 2**19
MAX_FILES_TO_REPARTITION = 256
# Spark's minimum split size for uncompressed text.
_TEXT_SPLIT_BYTES = 4 * 2**20
_UNSPLITTABLE_EXTENSIONS = (".gz", ".zst", ".lz4", ".snappy", ".deflate")


def repartition_scan(df: DataFrame, path: str, unique_id: str) -> DataFrame:
    """Repartition the scan of ``path`` across all cores if it would leave most of them idle.

    A single task reads a whole compressed file or Parquet row group, which limits the parallelism
    of downstream parsing and writes. Inputs with enough splits, such as large tables, are never
    shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    file_limit = min(cores, MAX_FILES_TO_REPARTITION)
    file_sizes = dict(islice(files.iter_data_files(spark, path), file_limit))
    if len(file_sizes) == file_limit or sum(file_sizes.values()) < MIN_SPREAD_BYTES:
        return df
    largest = max(file_sizes, key=file_sizes.get)
    num_tasks = sum(file_sizes.values()) / _estimate_split_bytes(
        spark, largest, file_sizes[largest]
    )
    return df.repartition(cores, unique_id) if num_tasks < cores / 2 else df


def _estimate_split_bytes(spark: SparkSession, file: str, size: int) -> float:
    """Estimate the size in bytes of one input split of a file."""
    if file.endswith(".parquet"):
        return size / max(files.row_group_count(spark, file), 1)
    return (
        size
        if file.endswith(_UNSPLITTABLE_EXTENSIONS)
        else min(size, _TEXT_SPLIT_BYTES)
    )
