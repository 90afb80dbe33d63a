"""Assign ids to the lines of text files, based on the source file and line number."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from clustercost.operators.lookups import materialize_lookup
from clustercost.session import pickle_by_value


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add ``line_id`` to a scan of text files, computed as a file hash plus the line number.

    Duplicate lines get distinct ids in file order, and rereading a file gives the same ids
    regardless of how it is split. A file is identified by its path and modification time.

    A stream reads each file only once, so split offsets can't be precomputed. Instead, each split
    of a large file numbers its lines starting from its own hash.
    """
    keyed = lines.select("*", *_split_key_columns())
    schema = StructType([*keyed.schema, StructField("_place", LongType())])
    numbered = keyed.mapInArrow(pickle_by_value(_number_within_splits), schema)
    if lines.isStreaming:
        numbered = numbered.withColumn("_earlier", lit(None).cast("bigint"))
    else:
        numbered = numbered.join(
            _compute_split_offsets(lines), ["_file", "_start"], "left"
        )
    base_byte_offset = when(isnull("_earlier"), col("_start")).otherwise(0)
    base_id = shiftrightunsigned(xxhash64("_file", base_byte_offset), 2)
    line_id = base_id + zeroifnull("_earlier") + col("_place")
    return numbered.select(*lines.columns, line_id.alias("line_id"))


def _split_key_columns() -> list[Column]:
    file_hash = xxhash64("_metadata.file_path", "_metadata.file_modification_time")
    return [file_hash.alias("_file"), col("_metadata.file_block_start").alias("_start")]


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    window = Window.partitionBy("_file").orderBy("_start")
    preceding_lines = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    split_counts = (
        lines.select(*_split_key_columns()).groupBy("_file", "_start").count()
    )
    offsets = split_counts.select("_file", "_start", preceding_lines.alias("_earlier"))
    return materialize_lookup(offsets.filter(isnotnull("_earlier")))


def _number_within_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Number each split's lines from 0. Relies on a task reading its splits sequentially."""
    last_split, next_position = None, 0
    for batch in filter(len, batches):
        files = batch["_file"].to_numpy()
        starts = batch["_start"].to_numpy()
        indices = np.arange(len(batch))
        is_new_split = np.append(
            False, (files[1:] != files[:-1]) | (starts[1:] != starts[:-1])
        )
        start_index = -next_position if (files[0], starts[0]) == last_split else 0
        positions = indices - np.maximum.accumulate(
            np.where(is_new_split, indices, start_index)
        )
        last_split = (files[-1], starts[-1])
        next_position = positions[-1] + 1
        yield batch.append_column("_place", pa.array(positions))
