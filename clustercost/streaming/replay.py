"""Replay a stored table through an incremental job, simulating out-of-order data and a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from clustercost.sources.scratch import scratch_path
from clustercost.streaming.runner import StreamFolders

# Small row groups let multiple tasks read a single-file batch in parallel.
ROW_GROUP_BYTES = 4 * 2**20


def split_into_batches(df: DataFrame, *keys: str) -> dict[str, DataFrame]:
    """Split all rows, unchanged, into two named batches. Rows with equal ``keys`` share a batch.

    The split is by hash, so much of the second batch is older than the first, simulating late data.
    """
    in_first_batch = xxhash64(*keys) < 0
    return {"first": df.filter(in_first_batch), "second": df.filter(~in_first_batch)}


def replay(
    batches: dict[str, DataFrame], run_job: Callable[[StreamFolders], DataFrame]
) -> DataFrame:
    """Append batches to a source directory, run the job after each, and return its final output."""
    base_dir = scratch_path(next(iter(batches.values())).sparkSession, "replay")
    folders = StreamFolders(
        f"{base_dir}/source", f"{base_dir}/output", f"{base_dir}/checkpoint"
    )
    for batch_df in batches.values():
        batch_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            folders.source, "append"
        )
        output_df = run_job(folders)
    return output_df
