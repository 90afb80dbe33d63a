"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet, so they survive executor loss. Each application
uses its own subdirectory, which is the only thing this library ever deletes.
"""

import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from clustercost.session import JVM_SETTINGS, default_settings, is_local
from clustercost.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    directory = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if directory:
        return directory
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


@lru_cache(maxsize=8)
def _application_scratch_dir(spark: SparkSession, shared: str) -> str:
    return files.create_transient_folder(spark, shared, "clustercost")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is valid until the application ends."""
    return f"{_application_scratch_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` to scratch storage to truncate lineage and give Spark size statistics."""
    return write_and_read_back(df, scratch_path(df.sparkSession, prefix))


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a scan of it."""
    with default_settings(df.sparkSession, JVM_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
