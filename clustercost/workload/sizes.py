"""Job size and resource utilisation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    try_multiply,
)

from clustercost.functions.attributes import get_attribute
from clustercost.functions.numbers import floor_div, safe_divide, sum_or_zero
from clustercost.functions.usage import core_secs, parse_strict_clock_seconds
from clustercost.operators.lookups import join_lookup
from clustercost.operators.ranking import histogram, medians, with_descending_rank
from clustercost.operators.records import finished_jobs
from clustercost.operators.staging import with_pushdown_barrier
from clustercost.sources.scratch import materialize

SIZE_CLASSES = {
    "width_class": """CASE WHEN num_cores <= 1 THEN 'serial' WHEN num_cores <= 16 THEN 'small'
        WHEN num_cores <= 128 THEN 'medium' WHEN num_cores > 128 THEN 'large' ELSE 'unknown' END""",
    "length_class": """CASE WHEN walltime_secs < 3600 THEN 'minutes'
        WHEN walltime_secs < 86400 THEN 'hours' WHEN walltime_secs >= 86400 THEN 'days'
        ELSE 'unknown' END""",
    "gpu_class": """CASE WHEN num_gpus > 0 THEN 'gpu' WHEN num_gpus <= 0 THEN 'cpu'
        ELSE 'unknown' END""",
}


def job_size_matrix(jobs: DataFrame) -> DataFrame:
    """Aggregate jobs, distinct users and core-seconds by ``SIZE_CLASSES``; ``all`` marks subtotals."""
    class_columns = [expr(rule).alias(name) for name, rule in SIZE_CLASSES.items()]
    per_user = jobs.groupBy(*class_columns, "user_name").agg(
        count("*").alias("jobs"), F.sum(core_secs()).alias("core_secs")
    )
    matrix = per_user.cube(*SIZE_CLASSES).agg(
        F.sum("jobs").alias("jobs"),
        count_distinct("user_name").alias("users"),
        sum_or_zero("core_secs").alias("core_secs"),
    )
    return matrix.fillna("all")


def cpu_efficiency(jobs: DataFrame) -> DataFrame:
    """Return each user's reserved and used core time, ranked by idle time within the cluster.

    ``poor_jobs`` counts the jobs that used less than a quarter of their reservation.
    """
    reserved, used = core_secs(), col("cpu_time")
    users = (
        jobs.filter("num_cores > 0 AND walltime_secs > 0 AND cpu_time >= 0")
        .groupBy("cluster_name", "user_name")
        .agg(
            count("*").alias("jobs"),
            F.sum(reserved).alias("reserved_secs"),
            F.sum(used).alias("used_secs"),
            safe_divide(F.sum(used), F.sum(reserved)).alias("efficiency"),
            F.sum(greatest(reserved - used, lit(0))).alias("idle_secs"),
            count_if(try_multiply(used, lit(4)) < reserved).alias("poor_jobs"),
        )
    )
    users = materialize(users, "users")
    return with_descending_rank(users, ["cluster_name"], "idle_secs", "idle_rank")


def runtime_outliers(
    jobs: DataFrame, min_jobs: int = 10, max_score: float = 5
) -> DataFrame:
    """Find successful jobs whose run time is far from the median for their user and job name.

    ``score`` is the distance in median absolute deviations (MAD), which is robust to outliers.
    Groups with fewer than ``min_jobs`` runs or a MAD of zero are skipped.
    """
    program_keys = ["user_name", "job_name"]
    runs = jobs.filter("exit_status = 0 AND walltime_secs > 0").dropna(
        subset=program_keys
    )
    runtime_counts = materialize(
        histogram(runs, program_keys, "walltime_secs"), "run-times"
    )
    program_medians = medians(
        runtime_counts, program_keys, "walltime_secs", "median_secs"
    )
    eligible_medians = program_medians.filter(col("group_size") >= min_jobs)
    residual = col("walltime_secs") - col("median_secs")
    deviations = (
        join_lookup(
            runtime_counts, eligible_medians, program_keys, unique_id="walltime_secs"
        )
        .groupBy(*program_keys, "median_secs", F.abs(residual).alias("deviation"))
        .agg(F.sum("frequency").alias("frequency"))
    )
    program_mads = medians(
        deviations, [*program_keys, "median_secs"], "deviation", "mad_secs"
    )
    return (
        join_lookup(runs, program_mads.filter(col("mad_secs") > 0), program_keys)
        .withColumn("score", try_divide(residual, "mad_secs"))
        .filter(F.abs("score") > max_score)
        .select(
            "id", *program_keys, "walltime_secs", "median_secs", "mad_secs", "score"
        )
    )


def walltime_request_accuracy(raw: DataFrame) -> DataFrame:
    """Bucket each queue's finished jobs by the tenths of requested walltime used, capped at 10."""
    walltime_attributes = {
        "requested": "resource_list_walltime",
        "used": "resources_used_walltime",
    }
    walltimes = with_pushdown_barrier(
        finished_jobs(raw, ["queue", *walltime_attributes.values()]),
        queue=get_attribute("queue"),
        **{
            name: parse_strict_clock_seconds(get_attribute(key))
            for name, key in walltime_attributes.items()
        },
    )
    used_tenths = least(floor_div(col("used") * 10, col("requested")), lit(10))
    return (
        walltimes.filter("requested > 0 AND used IS NOT NULL")
        .groupBy("cluster_name", "queue", used_tenths.cast("int").alias("used_tenths"))
        .agg(
            count("*").alias("jobs"),
            F.sum("requested").alias("requested_secs"),
            F.sum("used").alias("used_secs"),
        )
    )
