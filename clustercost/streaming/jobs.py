"""Incremental processing of finished jobs from a Parquet file stream.

Each run reloads ``offers`` and applies them only to the jobs processed in that run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    dayofmonth,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    timestamp_seconds,
    trunc,
)

from clustercost.functions.numbers import floor_div, sum_or_zero
from clustercost.functions.times import HOUR, utc_date
from clustercost.functions.usage import core_secs
from clustercost.operators.matching import estimate_costs
from clustercost.operators.sessions import aggregate_time_slots, with_session_number
from clustercost.operators.staging import with_pushdown_barrier
from clustercost.sources import schemas
from clustercost.sources.jobs import conform_to_schema, read_jobs
from clustercost.sources.streams import read_parquet_stream
from clustercost.streaming.runner import StreamFolders, append_stream, upsert_stream

BUDGETS = (10, 100, 1000, 10000)
BURST_GAP_SECS = 1800


def _read_job_stream(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_parquet_stream(spark, folders.source, schemas.JOB_HISTORY)


def estimate_new_jobs(offers: DataFrame, folders: StreamFolders) -> DataFrame:
    """Price new jobs and append them to the estimate. This query is stateless.

    Extra columns present in the source files when the run starts are passed through.
    """
    spark = offers.sparkSession
    schema = dict(read_jobs(spark, folders.source).dtypes) | schemas.JOB_HISTORY
    estimates = estimate_costs(
        read_parquet_stream(spark, folders.source, schema), offers
    )
    return append_stream(conform_to_schema(estimates, schemas.ESTIMATE), folders)


def stream_hourly_cost(offers: DataFrame, folders: StreamFolders) -> DataFrame:
    """Upsert job counts and cost per cluster and UTC end hour. Late jobs update their hour."""
    finished_jobs = _read_job_stream(offers.sparkSession, folders).filter(
        isnotnull("end_time")
    )
    hour = timestamp_seconds(floor_div(col("end_time"), HOUR) * HOUR)
    totals = (
        estimate_costs(finished_jobs, offers, keep_unmatched=True)
        .groupBy("cluster_name", hour.alias("hour_start"))
        .agg(
            count("*").alias("jobs"),
            count_if(isnull("instancetype")).alias("unmatched_jobs"),
            sum_or_zero("job_cost").cast("double").alias("total_cost"),
        )
    )
    return upsert_stream(totals, folders, ["cluster_name", "hour_start"])


def stream_budget_alerts(
    offers: DataFrame, folders: StreamFolders, budgets: Sequence[int] = BUDGETS
) -> DataFrame:
    """Upsert an alert for the day on which a group's month-to-date cost reaches each budget.

    The state holds each month's cumulative cents by day, so a late job can move an alert to an
    earlier day. Costs only increase, so an alert is never retracted.
    """
    finished_jobs = _read_job_stream(offers.sparkSession, folders).filter(
        isnotnull("end_time")
    )
    end_date = utc_date(col("end_time"))
    charges = with_pushdown_barrier(
        estimate_costs(finished_jobs, offers),
        month_start=trunc(end_date, "month"),
        day=dayofmonth(end_date),
        cents=(col("job_cost") * 100).try_cast("bigint"),
    )
    month_keys = ["cluster_name", "group_name", "month_start"]
    cumulative_cents = (
        expr(f"sum(IF(day <= {day}, cents, 0))") for day in range(1, 32)
    )
    breach_totals = F.filter(
        "spending", lambda cents: cents >= col("budget").cast("bigint") * 100
    )
    alerts = (
        charges.filter(col("cents") > 0)
        .groupBy(*month_keys)
        .agg(array(*cumulative_cents).alias("spending"))
        .withColumn("budget", explode(lit(list(budgets))))
        .filter(size(breach_totals) > 0)
        .select(
            *month_keys,
            "budget",
            date_add("month_start", size("spending") - size(breach_totals)).alias(
                "crossed_on"
            ),
            (get(breach_totals, 0) / 100).alias("spent"),
        )
    )
    return upsert_stream(alerts, folders, [*month_keys, "budget"])


def stream_failure_bursts(
    spark: SparkSession, folders: StreamFolders, min_failures: int = 3
) -> DataFrame:
    """Upsert failure totals per cluster and time slot, and return them sessionized into bursts.

    Slots are stored rather than bursts, so a late failure that merges two bursts changes one row.
    """
    cluster_keys = ["cluster_name"]
    failures = _read_job_stream(spark, folders).filter(
        "exit_status <> 0 AND end_time > 0"
    )
    agg_exprs = (
        count("*").alias("failures"),
        sum_or_zero(core_secs()).alias("lost_core_secs"),
    )
    slots = aggregate_time_slots(
        failures, cluster_keys, "end_time", BURST_GAP_SECS, *agg_exprs
    )
    return (
        with_session_number(
            upsert_stream(slots, folders, [*cluster_keys, "slot"]),
            cluster_keys,
            BURST_GAP_SECS,
        )
        .groupBy(*cluster_keys, "session_no")
        .agg(
            F.min("first_time").alias("first_end"),
            F.max("last_time").alias("last_end"),
            F.sum("failures").alias("failures"),
            F.sum("lost_core_secs").alias("lost_core_secs"),
        )
        .filter(col("failures") >= min_failures)
        .drop("session_no")
    )
