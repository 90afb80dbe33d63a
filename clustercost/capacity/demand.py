"""Core usage per cluster over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from clustercost.functions.numbers import floor_div
from clustercost.functions.times import (
    DAY,
    HOUR,
    epoch_day_to_date,
    days_spanned,
    day_overlap_seconds,
)
from clustercost.functions.usage import has_run_times
from clustercost.operators.timeline import build_load_intervals, forward_fill_periods


def _filter_valid_runs(jobs: DataFrame) -> DataFrame:
    return jobs.filter(has_run_times() & (col("num_cores") > 0))


def hourly_core_usage(jobs: DataFrame) -> DataFrame:
    """Return running jobs and core-seconds per cluster and UTC hour, including idle hours.

    Each job emits only a start and an end event, regardless of its duration. An hour's usage is a
    full hour of the cores already in use when it begins, adjusted by the events within that hour.
    """
    weights = {
        "core_secs": col("num_cores"),
        "gpu_job_core_secs": when(col("num_gpus") > 0, col("num_cores")).otherwise(0),
    }

    def to_event(time: Column, hour: Column, sign: int) -> Column:
        remaining_secs = (hour + 1) * HOUR - time
        return struct(
            hour.alias("hour"), lit(sign).alias("sign"), remaining_secs.alias("rest")
        )

    start = col("start_time")
    end = col("end_time")
    sign = col("sign")
    events = array(
        to_event(start, floor_div(start, HOUR), 1),
        to_event(end, floor_div(end - 1, HOUR), -1),
    )
    measures = {"started": greatest(sign, lit(0)), "jobs_change": sign}
    for name, weight in weights.items():
        measures |= {name: sign * weight * col("rest"), f"{name}_change": sign * weight}
    hourly_changes = (
        _filter_valid_runs(jobs)
        .select("*", inline(events))
        .groupBy("cluster_name", "hour")
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
    )
    all_hours = forward_fill_periods(
        hourly_changes, ["cluster_name"], "hour"
    ).withColumns(
        {name: when(col("is_filler"), 0).otherwise(col(name)) for name in measures}
    )
    window = Window.partitionBy("cluster_name").orderBy("hour")

    def prior_sum(col_name: str) -> Column:
        return zeroifnull(
            F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    return all_hours.select(
        "cluster_name",
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        (prior_sum("jobs_change") + col("started")).alias("running_jobs"),
        *(
            (prior_sum(f"{name}_change") * HOUR + col(name)).alias(name)
            for name in weights
        ),
    ).withColumn("mean_cores", col("core_secs") / HOUR)


def daily_peak_cores(jobs: DataFrame) -> DataFrame:
    """Return peak cores per cluster and UTC day, with first occurrence and total time at peak."""
    start = col("second")
    end = col("until")
    day = col("day")
    load_levels = (
        build_load_intervals(
            _filter_valid_runs(jobs), ["cluster_name"], col("num_cores")
        )
        .withColumn("day", explode(days_spanned(start, end)))
        .repartition("cluster_name", "day")
        .groupBy("cluster_name", "day", "load")
        .agg(
            F.min(greatest(start, day * DAY)).alias("first_second"),
            F.sum(day_overlap_seconds(start, end, day)).alias("secs"),
        )
    )
    peaks = load_levels.groupBy("cluster_name", "day").agg(
        F.max("load").alias("peak_cores"),
        max_by("first_second", "load").alias("peak_time"),
        max_by("secs", "load").alias("secs_at_peak"),
        F.sum("secs").alias("busy_secs"),
    )
    return peaks.withColumn("day", epoch_day_to_date(day)).withColumnRenamed(
        "day", "usage_date"
    )
