"""Queue wait time and backlog metrics, measuring the delay that cloud capacity would remove."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, zeroifnull

from clustercost.functions.numbers import ceil_div, safe_divide
from clustercost.functions.usage import has_wait, wait_secs
from clustercost.operators.lookups import join_salted
from clustercost.operators.ranking import histogram, value_at, with_positions
from clustercost.operators.running import running_through_current
from clustercost.operators.timeline import (
    with_running_over_time,
    event,
    sum_net_changes,
)

QUEUE_KEYS = ["cluster_name", "queue"]


def queue_wait_percentiles(
    jobs: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the exact nearest-rank percentiles, maximum and mean of wait time per queue."""
    wait_counts = histogram(
        jobs.filter(has_wait()).withColumn("wait", wait_secs()), QUEUE_KEYS, "wait"
    )
    total_wait = F.sum(col("wait").cast("decimal(19,0)") * col("frequency"))
    percentile_exprs = (
        value_at("wait", ceil_div(col("group_size") * percent, 100)).alias(
            f"p{percent}_secs"
        )
        for percent in percentiles
    )
    return (
        with_positions(wait_counts, QUEUE_KEYS, "wait")
        .groupBy(*QUEUE_KEYS)
        .agg(
            F.sum("frequency").alias("jobs"),
            *percentile_exprs,
            F.max("wait").alias("max_secs"),
            safe_divide(total_wait, F.sum("frequency")).alias("mean_secs"),
        )
    )


def queue_backlog(jobs: DataFrame) -> DataFrame:
    """Count the other waiting and running jobs and cores in each job's queue when it was queued."""
    cores = zeroifnull("num_cores")

    def build_metrics(
        waiting: Column | int, running: Column | int
    ) -> dict[str, Column | int]:
        return {
            "waiting_jobs": waiting,
            "waiting_cores": cores * waiting,
            "running_jobs": running,
            "running_cores": cores * running,
        }

    queued = col("queued_time")
    start = col("start_time")
    end = col("end_time")
    valid_jobs = jobs.filter(isnotnull("queue") & has_wait() & (start <= end))
    deltas = sum_net_changes(
        valid_jobs,
        QUEUE_KEYS,
        event(queued, **build_metrics(waiting=1, running=0)),
        event(start, **build_metrics(waiting=-1, running=1)),
        event(end, **build_metrics(waiting=0, running=-1)),
    )
    job_load = build_metrics(
        (queued < start).cast("int"), ((queued == start) & (start < end)).cast("int")
    )
    queue_load = with_running_over_time(
        deltas,
        QUEUE_KEYS,
        **{name: running_through_current(F.sum, name) for name in job_load},
    )
    joined = join_salted(
        valid_jobs.withColumn("second", queued), queue_load, [*QUEUE_KEYS, "second"]
    )
    backlog_exprs = (
        (col(name) - contribution).alias(name)
        for name, contribution in job_load.items()
    )
    return joined.select(
        "id", *QUEUE_KEYS, wait_secs().alias("wait_secs"), *backlog_exprs
    )
