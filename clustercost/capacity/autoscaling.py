"""Model an autoscaling cluster that keeps idle instances available for reuse until a timeout.

If the most recently released instance is always reused first (LIFO), the pool size at any second
equals the peak number of busy instances within the idle timeout. That is a rolling maximum over
demand, so instances do not need to be tracked individually.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit

from clustercost.functions.money import sheet_price
from clustercost.functions.numbers import safe_divide
from clustercost.functions.times import DAY, HOUR, days_spanned
from clustercost.functions.usage import has_run_times
from clustercost.operators.running import running_through_current
from clustercost.operators.timeline import (
    with_running_over_time,
    event,
    sum_net_changes,
)

IDLE_TIMEOUT_SECS = 600


def autoscaling_overhead(
    matched: DataFrame, timeout_secs: int = IDLE_TIMEOUT_SECS
) -> DataFrame:
    """Compute launch counts and idle cost with instance reuse, per cluster and instance type.

    ``matched`` is the output of ``join_cheapest_fit``. Without reuse, ``launches`` would equal
    ``requested`` and ``idle_secs`` would be zero.
    """
    if timeout_secs < 1:
        raise ValueError("the idle timeout must be at least a second")
    pool_keys = ["cluster_name", "instancetype", "spotprice"]
    nodes = col("node_ct")
    changes = sum_net_changes(
        matched.filter(has_run_times() & (nodes > 0)),
        pool_keys,
        event("start_time", change=nodes, requested=nodes),
        event("end_time", change=-nodes, requested=0),
        event(col("end_time") + timeout_secs, change=0, requested=0),
    )
    second = col("second")
    busy = col("busy")
    change = col("change")
    day_window = Window.partitionBy(*pool_keys, "day").orderBy(second)
    previous_size, retained_size = (
        F.max(busy - change).over(day_window.rangeBetween(-lookback_secs, 0))
        for lookback_secs in (timeout_secs, timeout_secs - 1)
    )
    # Replicate each change into every day it can affect, so the window can be partitioned by day.
    pool_changes = (
        with_running_over_time(
            changes, pool_keys, busy=running_through_current(F.sum, change)
        )
        .withColumn("day", explode(days_spanned(second, second + timeout_secs + 1)))
        .withColumn("growth", greatest(busy, retained_size) - previous_size)
        .filter(second >= col("day") * DAY)
    )
    # For a count that starts and ends at 0, the integral over time is the sum of -delta * time.
    event_time = second.cast("decimal(19,0)")
    idle_secs = (change - col("growth")).cast("int") * event_time
    pool_totals = pool_changes.groupBy(*pool_keys).agg(
        F.sum("requested").alias("requested"),
        F.sum(greatest("growth", lit(0))).alias("launches"),
        F.sum(-change.cast("int") * event_time).cast("bigint").alias("busy_secs"),
        F.sum(idle_secs).cast("bigint").alias("idle_secs"),
    )
    idle_cost = safe_divide(col("idle_secs") * sheet_price("spotprice"), lit(HOUR))
    return pool_totals.withColumn("idle_cost", idle_cost)
