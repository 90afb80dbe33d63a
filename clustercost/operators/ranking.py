"""Compute exact order statistics from histograms to avoid sorting a group in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from clustercost.operators.joins import join_null_safe
from clustercost.operators.running import (
    running_after_current,
    log_scale_block,
    running_through_current,
    with_running_aggregates,
)


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``frequency`` of each distinct value per group."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))


def with_positions(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``position`` (cumulative frequency by ascending value) and ``group_size`` to a histogram."""
    cumulative = with_running_aggregates(
        counts,
        keys,
        value_col,
        log_scale_block(value_col),
        position=running_through_current(F.sum, "frequency"),
        group_size=running_after_current(F.sum, "frequency"),
    )
    return cumulative.withColumn(
        "group_size", col("position") + zeroifnull("group_size")
    )


def value_at(value_col: str, position: Column) -> Column:
    """Build an aggregate over ``with_positions`` output for the value at a 1-based position."""
    return F.min(when(col("position") >= position, col(value_col)))


def medians(
    counts: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median (as ``output_col``) and ``group_size`` from a histogram."""
    midpoint = col("group_size") / 2
    lower, upper = (
        value_at(value_col, pos).cast("double") for pos in (midpoint, midpoint + 0.5)
    )
    return (
        with_positions(counts, keys, value_col)
        .groupBy(*keys)
        .agg(
            ((lower + upper) / 2).alias(output_col),
            F.max("group_size").alias("group_size"),
        )
    )


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank: 1 plus the number of rows in its group with a greater value."""
    ranks = with_running_aggregates(
        histogram(df, keys, value_col),
        keys,
        value_col,
        log_scale_block(value_col),
        greater=running_after_current(F.sum, "frequency"),
    ).select(
        *keys, value_col, (zeroifnull("greater") + 1).cast("int").alias(output_col)
    )
    return join_null_safe(df, ranks, [*keys, value_col])
