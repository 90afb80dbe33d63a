"""Forecast each cluster's daily number of submitted jobs."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    sequence,
    struct,
    weekday,
    when,
    zeroifnull,
)

from clustercost.functions.times import utc_date

RECENT_DAYS = 28


def forecast_daily_submissions(
    jobs: DataFrame,
    first_day: datetime.date,
    last_day: datetime.date,
    days_ahead: int = 14,
) -> DataFrame:
    """Train on ``first_day`` through ``last_day`` and forecast the next ``days_ahead`` days.

    The forecast is the cluster's mean daily count times a weekday factor. The factor is the median
    ratio of daily count to cluster mean, across all clusters over the last ``RECENT_DAYS``, so it
    tracks growth and is robust to outliers. ``baseline_jobs`` (the same weekday of the last
    training week) and ``actual_jobs`` are included for comparison.
    """
    date, offset = col("date"), col("offset")
    training_days = (last_day - first_day).days + 1

    def offset_to_date(day_offset: Column) -> Column:
        return date_add(lit(last_day), day_offset)

    def get_job_count(day_offset: Column) -> Column:
        return zeroifnull(col("counts")[offset_to_date(day_offset)])

    cluster_stats = (
        jobs.groupBy("cluster_name", utc_date(col("queued_time")).alias("date"))
        .agg(count("*").alias("jobs"))
        .filter(date.between(first_day, last_day + datetime.timedelta(days_ahead)))
        .groupBy("cluster_name")
        .agg(
            map_from_entries(collect_list(struct(date, "jobs"))).alias("counts"),
            (F.sum(when(date <= last_day, col("jobs"))) / training_days).alias("level"),
        )
        .filter(isnotnull("level"))
    )

    def explode_cluster_days(start_offset: int, end_offset: int) -> DataFrame:
        days = cluster_stats.withColumn(
            "offset", explode(sequence(lit(start_offset), lit(end_offset)))
        )
        return days.withColumn("weekday", weekday(offset_to_date(offset)))

    weekday_factors = (
        explode_cluster_days(1 - min(RECENT_DAYS, training_days), 0)
        .groupBy("weekday")
        .agg(
            percentile_approx(get_job_count(offset) / col("level"), 0.5).alias("factor")
        )
    )
    return (
        explode_cluster_days(1, days_ahead)
        .join(broadcast(weekday_factors), "weekday", "left")
        .select(
            "cluster_name",
            offset_to_date(offset).alias("forecast_date"),
            (col("level") * coalesce("factor", lit(1))).alias("forecast_jobs"),
            get_job_count(-pmod(-offset, lit(7))).alias("baseline_jobs"),
            get_job_count(offset).alias("actual_jobs"),
        )
    )
