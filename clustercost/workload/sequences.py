"""Sequence analysis of each user's jobs: submission sessions and failure streaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, struct, when

from clustercost.functions.numbers import sum_or_zero
from clustercost.functions.usage import core_secs
from clustercost.operators.repeats import earliest_per_key
from clustercost.operators.running import (
    running_after_current,
    with_quantile_blocks,
    with_running_aggregates,
)
from clustercost.operators.sessions import aggregate_time_slots, with_session_number


def submission_sessions(jobs: DataFrame, gap_secs: int = 1800) -> DataFrame:
    """Sessionize submissions per cluster and user, splitting on gaps longer than ``gap_secs``."""
    user_keys = ["cluster_name", "user_name"]
    submissions = jobs.filter(isnotnull("user_name") & (col("queued_time") > 0))
    slots = with_session_number(
        aggregate_time_slots(submissions, user_keys, "queued_time", gap_secs),
        user_keys,
        gap_secs,
    )
    agg_exprs = (count("*").alias("jobs"), F.sum(core_secs()).alias("core_secs"))
    job_name_totals = aggregate_time_slots(
        submissions, [*user_keys, "job_name"], "queued_time", gap_secs, *agg_exprs
    )
    return (
        job_name_totals.join(
            slots.select(*user_keys, "slot", "session_no"), [*user_keys, "slot"]
        )
        .groupBy(*user_keys, "session_no")
        .agg(
            F.min("first_time").alias("first_queued"),
            F.max("last_time").alias("last_queued"),
            F.sum("jobs").alias("jobs"),
            count_distinct("job_name").alias("job_names"),
            sum_or_zero("core_secs").alias("core_secs"),
        )
    )


def failure_streaks(jobs: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failures per user and program, and the success that ended each.

    Failures are grouped by the next successful run, which is null if there is none. Duplicate
    records are counted once.
    """
    program_keys = ["cluster_name", "user_name", "job_name"]
    valid_jobs = jobs.dropna(
        subset=["user_name", "job_name", "exit_status", "end_time"]
    ).select(
        *program_keys,
        "source_job_id",
        "end_time",
        "id",
        (col("exit_status") != 0).alias("failed"),
        core_secs().alias("core_secs"),
    )
    deduped = earliest_per_key(
        valid_jobs, ["cluster_name", "source_job_id", "end_time"], ["id"]
    )
    runs = deduped.select(
        *program_keys, struct("end_time", "id").alias("turn"), "failed", "core_secs"
    )
    runs_with_next_success = with_running_aggregates(
        with_quantile_blocks(runs, [*program_keys, "turn"]),
        program_keys,
        "turn",
        col("block"),
        next_success=running_after_current(F.min, when(~col("failed"), col("turn"))),
    )
    streaks = (
        runs_with_next_success.filter("failed")
        .groupBy(*program_keys, col("next_success.id").alias("recovered_id"))
        .agg(
            F.min("turn")["id"].alias("first_id"),
            count("*").alias("failures"),
            F.min("turn.end_time").alias("first_end"),
            F.max("turn.end_time").alias("last_end"),
            sum_or_zero("core_secs").alias("lost_core_secs"),
        )
    )
    metric_cols = (
        "failures",
        "first_end",
        "last_end",
        "lost_core_secs",
        "recovered_id",
    )
    return streaks.filter(col("failures") >= min_failures).select(
        "first_id", *program_keys, *metric_cols
    )
