"""Running aggregates over groups that are too large for one task.

A standard window processes a whole group in a single task. This module splits each group into
ordered blocks and first computes a running aggregate over the per-block totals. Each block then
receives the aggregate of the preceding (or following) blocks as one carry-in row and is processed
independently. For any group, a task handles at most one block, or one row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    floor,
    lit,
    log2,
    signum,
    spark_partition_id,
)

from clustercost.session import shuffle_partitions
from clustercost.sources.scratch import materialize

# Must give the same result when reapplied to its partial aggregates: sum, min or max.
Aggregate = Callable[[str], Column]

_BLOCKS_PER_DOUBLING = 64


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows preceding or following the current row."""

    aggregate: Aggregate
    value: Column | str
    looks_ahead: bool
    includes_current: bool


def running_through_current(
    aggregate: Aggregate, value: Column | str
) -> RunningAggregate:
    """Aggregate over the current row and all preceding rows."""
    return RunningAggregate(aggregate, value, looks_ahead=False, includes_current=True)


def running_before_current(
    aggregate: Aggregate, value: Column | str
) -> RunningAggregate:
    """Aggregate over all preceding rows. The result is null for the first row."""
    return RunningAggregate(aggregate, value, looks_ahead=False, includes_current=False)


def running_from_current(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Aggregate over the current row and all following rows."""
    return RunningAggregate(aggregate, value, looks_ahead=True, includes_current=True)


def running_after_current(
    aggregate: Aggregate, value: Column | str
) -> RunningAggregate:
    """Aggregate over all following rows. The result is null for the last row."""
    return RunningAggregate(aggregate, value, looks_ahead=True, includes_current=False)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates partitioned by ``keys``, treating null keys as equal.

    ``order`` must be unique within a group, and ``block`` must be non-decreasing in ``order``.
    """
    inputs = {
        name: col(spec.value) if isinstance(spec.value, str) else spec.value
        for name, spec in columns.items()
    }
    block_rows = df.withColumns({"_block": block, "_carried": lit(False), **inputs})
    block_totals = block_rows.groupBy(*keys, "_block").agg(
        *(spec.aggregate(name).alias(name) for name, spec in columns.items())
    )
    across_blocks, within_block = {}, {}
    for name, spec in columns.items():
        direction = desc if spec.looks_ahead else asc
        block_window = Window.partitionBy(*keys).orderBy(direction("_block"))
        row_window = Window.partitionBy(*keys, "_block").orderBy(
            desc("_carried"), direction(order)
        )
        across_blocks[name] = spec.aggregate(name).over(
            _window_frame(block_window, False)
        )
        within_block[name] = spec.aggregate(name).over(
            _window_frame(row_window, spec.includes_current)
        )
    carry_rows = block_totals.withColumns({"_carried": lit(True), **across_blocks})
    return (
        block_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(within_block)
        .filter("NOT _carried")
        .drop("_block", "_carried")
    )


def _window_frame(window: WindowSpec, includes_current: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if includes_current else -1)


def log_scale_block(col_name: str) -> Column:
    """Bin values of unknown range into blocks about 1% wide. A few thousand cover 64 bits."""
    log_magnitude = log2(F.abs(col(col_name).cast("double")) + 1)
    return floor(signum(col_name) * log_magnitude * _BLOCKS_PER_DOUBLING)


def with_quantile_blocks(
    df: DataFrame, order: Sequence[str], blocks: int | None = None
) -> DataFrame:
    """Add ``block`` by range partitioning on ``order``, giving similar block sizes despite skew.

    Use this for sort keys that are not bounded by a date range. Range boundaries are sampled, so
    the result is materialized to keep block assignments stable across task retries.
    """
    partitioned = df.repartitionByRange(
        blocks or shuffle_partitions(df.sparkSession), *order
    )
    return materialize(partitioned.withColumn("block", spark_partition_id()), "blocks")
