"""Validate a jobs table against the data quality rules that cost estimation relies on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from clustercost.operators.repeats import flag_duplicates

# SQL predicate matching the rows that violate each rule. A null result is not a violation.
RULES = {
    "missing_needs": "node_ct IS NULL OR num_cpus IS NULL OR num_gpus IS NULL OR mem_gb IS NULL",
    "missing_times": (
        "queued_time IS NULL OR start_time IS NULL OR end_time IS NULL OR walltime_secs IS NULL"
    ),
    "start_before_queue": "start_time < queued_time",
    "end_before_start": "end_time < start_time",
    "walltime_mismatch": "abs(CAST(end_time AS decimal(19)) - start_time - walltime_secs) > 60",
    "cpu_over_capacity": "cpu_time > CAST(num_cores AS decimal(19)) * walltime_secs",
    "repeated_record": "is_repeat AND source_job_id IS NOT NULL AND end_time IS NOT NULL",
}


def validate_job_history(
    jobs: DataFrame, max_violation_percent: float = 1
) -> DataFrame:
    """Return the violation count, first violating ID and pass/fail status per cluster and rule."""
    rule_metrics = (
        struct(
            lit(name).alias("rule_name"),
            count("*").alias("checked_rows"),
            count_if(expr(predicate)).alias("violations"),
            F.min(when(expr(predicate), col("id"))).alias("first_id"),
        )
        for name, predicate in RULES.items()
    )
    passed = col("violations") * 100 <= col("checked_rows") * max_violation_percent
    return (
        flag_duplicates(jobs, ["cluster_name", "source_job_id", "end_time"], "id")
        .groupBy("cluster_name")
        .agg(array(*rule_metrics).alias("tallies"))
        .select("cluster_name", inline("tallies"))
        .withColumn("passed", passed)
    )
