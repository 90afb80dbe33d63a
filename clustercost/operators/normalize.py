"""Normalize each scheduler's accounting records to the common schema for finished jobs.

Failed jobs, duplicate lines and rows with invalid values are all kept. For four-field logs,
``extra_keys`` lists additional attributes to include as string columns. ``None`` discovers them
all, which requires an extra pass over the log and is not supported on streams.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    lit,
    month,
    try_multiply,
    year,
)

from clustercost.functions import usage
from clustercost.functions.numbers import parse_integer
from clustercost.operators import records
from clustercost.operators.cells import CELL_COLUMN
from clustercost.operators.widening import (
    REQUEST_KEYS,
    attribute_columns,
    resolve_extra_keys,
)
from clustercost.sources import schemas
from clustercost.sources.jobs import conform_to_schema
from clustercost.sources.logs import split_log_lines

SACCT_HEADER = "JobID"

# Attributes excluded from every jobs table.
DISCARDED_KEYS = frozenset(
    {
        "session",
        "exec_host",
        "resources_used_vmem",
        "resource_list_neednodes",
        "resource_list_walltime",
    }
)

# Maps common column names to the names used by SGE sites, where they differ.
SGE_COLUMN_NAMES = {
    "job_name": "jobname",
    "walltime_secs": "resources_used_walltime_secs",
    "cpu_time": "resources_used_cput",
    "mem_gb": "resources_used_mem_gb",
    "walltime_hrs": "resources_used_walltime_hrs",
    "cpu_time_hrs": "resources_used_cput_hrs",
    "node_ct": "resource_list_nodect",
    "num_cpus": "resource_list_cpu",
    "num_gpus": "resource_list_gpu",
    "gpu_type": "resource_list_gpu_type",
    "num_cores": "resource_list_cores",
    "queued_time": "qtime",
    "created_time": "ctime",
    "eligible_time": "etime",
}

_RAW_USAGE_KEYS = frozenset({*records.USAGE_KEYS, *REQUEST_KEYS, "resource_list_mem"})
# Extra columns must not collide with columns that pricing adds downstream.
_RESERVED_NAMES = frozenset(
    {"line_id", "scheduler", CELL_COLUMN, *schemas.ESTIMATE, *schemas.OFFERS}
)


def parse_jobs(raw: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Parse the end records of a four-field log into typed job fields and usage metrics."""
    return (
        records.finished_jobs(raw, [*records.JOB_KEYS, *extra_keys])
        .transform(records.with_job_id)
        .transform(records.with_record_time)
        .transform(records.with_node_request)
        .transform(records.with_typed_fields)
        .transform(records.with_durations)
        .transform(records.with_memory_gb)
        .transform(records.with_usage_metrics)
    )


def conform_jobs(parsed: DataFrame, extra_keys: Sequence[str]) -> DataFrame:
    """Project ``parse_jobs`` output to ``schemas.NORMALIZED_JOBS`` plus the extra attributes."""
    return parsed.select(
        *schemas.NORMALIZED_JOBS, *attribute_columns(extra_keys, _RESERVED_NAMES)
    )


def normalize_torque(
    raw: DataFrame, extra_keys: Sequence[str] | None = None
) -> DataFrame:
    """Normalize the finished jobs in a Torque log."""
    excluded_keys = {*DISCARDED_KEYS, *records.TYPED_KEYS, *_RAW_USAGE_KEYS}
    extras = resolve_extra_keys(raw, extra_keys, excluded_keys)
    return conform_jobs(parse_jobs(raw, extras), extras)


def normalize_sge(
    lines: DataFrame, extra_keys: Sequence[str] | None = None
) -> DataFrame:
    """Normalize the finished jobs in unsplit SGE log lines, using the common column names."""
    return normalize_torque(split_log_lines(lines), extra_keys)


def normalize_sge_long_names(
    lines: DataFrame, extra_keys: Sequence[str] | None = None
) -> DataFrame:
    """Normalize the finished jobs in unsplit SGE log lines, using ``SGE_COLUMN_NAMES``.

    Unlike ``normalize_sge``, this keeps the record timestamp and raw usage strings, and derives
    the core count from the number of nodes in the node request itself.
    """
    raw = split_log_lines(lines)
    excluded_keys = {*DISCARDED_KEYS, *records.TYPED_KEYS, *SGE_COLUMN_NAMES.values()}
    extras = resolve_extra_keys(raw, extra_keys, excluded_keys)
    num_cores = try_multiply(parse_integer(col("nodes")), "num_cpus")
    parsed = parse_jobs(raw, extras).withColumn("num_cores", num_cores)
    selected_cols = (*schemas.NORMALIZED_JOBS, "eligible_time", "o_dt", "record_date")
    aliases = {name: SGE_COLUMN_NAMES.get(name, name) for name in selected_cols}
    sge_cols = (col(name).alias(alias) for name, alias in aliases.items())
    return parsed.select(
        *sge_cols, *attribute_columns(extras, {*_RESERVED_NAMES, *aliases.values()})
    )


def with_common_names(jobs: DataFrame) -> DataFrame:
    """Rename SGE columns to the common names if all ``SGE_COLUMN_NAMES`` are present."""
    if not set(SGE_COLUMN_NAMES.values()) <= set(jobs.columns):
        return jobs
    return jobs.drop(*SGE_COLUMN_NAMES).withColumnsRenamed(
        {sge_name: name for name, sge_name in SGE_COLUMN_NAMES.items()}
    )


def filter_sacct_entries(sacct: DataFrame) -> DataFrame:
    """Drop repeated header rows from Slurm exports, keeping job and step rows."""
    return sacct.filter(col("jobid") != SACCT_HEADER)


def filter_sacct_jobs(sacct: DataFrame) -> DataFrame:
    """Keep the job-level rows of Slurm exports, in any state, and drop step rows."""
    return filter_sacct_entries(sacct).filter(~col("jobid").contains("."))


def normalize_slurm(
    sacct: DataFrame, extra_keys: Sequence[str] | None = None
) -> DataFrame:
    """Normalize the finished jobs in Slurm exports, using the export date as the log date.

    Exports have no node, memory or GPU data, so each job is assumed to need one node with all
    its CPUs and 1 GB. The remaining job columns and any ``extra_keys`` are null.
    """
    elapsed_secs = coalesce("elapsedraw", usage.parse_elapsed_seconds(col("elapsed")))
    finished = filter_sacct_jobs(sacct).filter(
        usage.is_terminal_slurm_state(col("job_state"))
    )
    jobs = records.with_job_id(finished).select(
        "line_id",
        "id",
        "cluster_name",
        "user_name",
        col("jobid").alias("source_job_id"),
        usage.normalize_slurm_state(col("job_state")).alias("job_status"),
        col("partition_name").alias("queue"),
        elapsed_secs.alias("walltime_secs"),
        usage.rounded_hours(elapsed_secs).alias("walltime_hrs"),
        col("ncpus").try_cast("int").alias("num_cpus"),
        col("ncpus").alias("num_cores"),
        lit(1).alias("node_ct"),
        lit(0).alias("num_gpus"),
        lit(1).alias("mem_gb"),
        year("export_date").alias("log_year"),
        month("export_date").alias("log_month"),
        dayofmonth("export_date").alias("log_day"),
    )
    extra_schema = {
        key: "string" for key in sorted(extra_keys or ()) if key not in _RESERVED_NAMES
    }
    return conform_to_schema(jobs, schemas.NORMALIZED_JOBS | extra_schema)
