"""Sessionize each group's events, starting a new session when inactivity exceeds a gap.

Events are bucketed into time slots as long as the gap. Events in one slot always share a session,
so they are pre-aggregated and the window runs over slots only. The time range bounds their count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from clustercost.functions.numbers import floor_div


def aggregate_time_slots(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_secs: int,
    *aggregates: Column
) -> DataFrame:
    """Aggregate events per group and ``slot``, including ``first_time`` and ``last_time``."""
    return events.groupBy(*keys, floor_div(col(time_col), gap_secs).alias("slot")).agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        *aggregates
    )


def with_session_number(
    slots: DataFrame, keys: Sequence[str], gap_secs: int
) -> DataFrame:
    """Add a 1-based ``session_no`` to the output of ``aggregate_time_slots``.

    A gap of exactly ``gap_secs`` does not start a new session.
    """
    window = Window.partitionBy(*keys).orderBy("slot")
    idle_secs = col("first_time") - lag("last_time").over(window)
    is_new_session = when(idle_secs <= gap_secs, 0).otherwise(1)
    return slots.withColumn(
        "session_no", F.sum(is_new_session).over(window).cast("int")
    )
