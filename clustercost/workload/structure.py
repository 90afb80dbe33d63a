"""Aggregate array tasks, Slurm steps and lifecycle events to the job level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    struct,
    substring_index,
    timestamp_seconds,
    try_multiply,
    when,
)

from clustercost.functions.numbers import (
    extract_full_match_group,
    is_full_match,
    sum_or_zero,
)
from clustercost.functions.usage import core_secs
from clustercost.operators import events
from clustercost.operators.normalize import filter_sacct_entries
from clustercost.operators.repeats import latest_per_key

_ARRAY_TASK = r"([0-9]+)\[([0-9]{1,9})\](\..+)"


def array_job_summary(jobs: DataFrame) -> DataFrame:
    """Summarise each job array, using the latest run of each task (e.g. ``2686[3].head``)."""
    job_id = col("source_job_id")
    index = col("task_index")
    job_number, task_index, suffix = (
        extract_full_match_group(job_id, _ARRAY_TASK, group) for group in (1, 2, 3)
    )
    runs = jobs.filter(
        job_id.contains("[") & is_full_match(job_id, _ARRAY_TASK)
    ).select(
        *(
            "cluster_name",
            "id",
            "exit_status",
            "start_time",
            "end_time",
            "walltime_secs",
        ),
        concat(job_number, suffix).alias("array_id"),
        task_index.cast("int").alias("task_index"),
        core_secs().alias("core_secs"),
    )
    walltime_sort_key = when(
        isnotnull("walltime_secs"), struct("walltime_secs", -index)
    )
    return (
        latest_per_key(
            runs, ["cluster_name", "array_id", "task_index"], ["end_time", "id"]
        )
        .groupBy("cluster_name", "array_id")
        .agg(
            count("*").alias("tasks"),
            count_if(col("exit_status") != 0).alias("failed_tasks"),
            (F.max(index) - F.min(index) + 1 - count("*")).alias("missing_tasks"),
            F.min(when(col("start_time") > 0, col("start_time"))).alias("first_start"),
            F.max("end_time").alias("last_end"),
            sum_or_zero("core_secs").alias("core_secs"),
            max_by(index, walltime_sort_key).alias("slowest_index"),
        )
    )


def job_lifecycles(raw: DataFrame) -> DataFrame:
    """Build each job's timeline from its queue, start and end records. Duplicates count once."""

    def event_time(event_type: str) -> Column:
        return when(col("event") == event_type, col("second"))

    queued = F.min(event_time("Q"))
    first_start = F.min(event_time("S"))
    return (
        events.parse_job_events(raw)
        .groupBy(*events.JOB_KEY)
        .agg(
            timestamp_seconds(queued).alias("queued_at"),
            timestamp_seconds(first_start).alias("first_start"),
            timestamp_seconds(F.max(event_time("S"))).alias("last_start"),
            timestamp_seconds(F.max(event_time("E"))).alias("ended_at"),
            count_distinct(event_time("S")).alias("starts"),
            (first_start - queued).alias("wait_secs"),
            events.event_from_sort_key(F.max(events.event_sort_key())).alias(
                "last_event"
            ),
        )
    )


def slurm_step_summary(sacct: DataFrame) -> DataFrame:
    """Summarise each Slurm job's steps and numbered-step CPU time from each entry's latest export."""
    entries = filter_sacct_entries(sacct).select(
        *("cluster_name", "jobid", "export_date", "line_id"),
        (col("job_state") != "COMPLETED").alias("unsuccessful"),
        try_multiply("ncpus", "elapsedraw").alias("cpu_secs"),
    )
    entry_id = col("entry_id")
    cpu_secs = col("cpu_secs")
    is_step = entry_id.contains(".")
    is_numbered = is_full_match(entry_id, r"[^.]*\.[0-9]+")
    return (
        latest_per_key(entries, ["cluster_name", "jobid"], ["export_date", "line_id"])
        .withColumnRenamed("jobid", "entry_id")
        .groupBy("cluster_name", substring_index(entry_id, ".", 1).alias("jobid"))
        .agg(
            bool_or(~is_step).alias("has_job"),
            count_if(is_step).alias("steps"),
            count_if(is_numbered).alias("numbered_steps"),
            count_if(is_step & col("unsuccessful")).alias("unsuccessful_steps"),
            F.max(when(~is_step, cpu_secs)).alias("allocated_cpu_secs"),
            sum_or_zero(when(is_numbered, cpu_secs)).alias("step_cpu_secs"),
        )
        .filter("has_job")
        .drop("has_job")
    )
