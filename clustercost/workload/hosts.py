"""On-premises node usage, parsed from the ``exec_host`` lists of finished jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    split,
    substring_index,
    try_multiply,
    try_sum,
)

from clustercost.functions.attributes import get_attribute
from clustercost.functions.numbers import is_full_match, parse_integer
from clustercost.functions.usage import has_run_times
from clustercost.operators import records
from clustercost.operators.repeats import earliest_per_key
from clustercost.operators.staging import with_pushdown_barrier

_HOST_ENTRY = r"[^/]+/[0-9]{1,9}(?:-[0-9]{1,9})?"


def host_runs(raw_log: DataFrame) -> DataFrame:
    """Return deduplicated end records that have run times, with the host list as ``entries``."""
    parsed = with_pushdown_barrier(
        records.with_digest(
            records.finished_jobs(raw_log, ["start", "end", "exec_host"])
        ),
        start_time=parse_integer(get_attribute("start")),
        end_time=parse_integer(get_attribute("end")),
        exec_host=get_attribute("exec_host"),
    )
    run_cols = ("line_id", "start_time", "end_time")
    lines = parsed.filter(has_run_times()).select(
        *records.RECORD_DEDUP_KEY, *run_cols, "exec_host"
    )
    return earliest_per_key(lines, records.RECORD_DEDUP_KEY, ["line_id"]).select(
        "cluster_name", *run_cols, split("exec_host", r"\+").alias("entries")
    )


def host_usage(raw_log: DataFrame) -> DataFrame:
    """Aggregate jobs and core-seconds per node from ``host/core`` or ``host/first-last`` entries."""
    entry = col("entry")
    core_range = substring_index(entry, "/", -1)
    first_core, last_core = (
        substring_index(core_range, "-", side).try_cast("bigint") for side in (1, -1)
    )
    cores = col("cores")
    run_secs = col("end_time") - col("start_time")
    return (
        host_runs(raw_log)
        .withColumn("entry", explode("entries"))
        .filter(is_full_match(entry, _HOST_ENTRY) & (first_core <= last_core))
        .withColumn("host", substring_index(entry, "/", 1))
        .groupBy("cluster_name", "host", "line_id", "start_time", "end_time")
        .agg(F.sum(last_core - first_core + 1).alias("cores"))
        .groupBy("cluster_name", "host")
        .agg(
            count("*").alias("jobs"),
            try_sum(try_multiply(cores, run_secs)).alias("core_secs"),
            F.max(cores).alias("max_job_cores"),
            F.max("end_time").alias("last_end"),
        )
    )
