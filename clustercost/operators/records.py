"""Parse the end records of a four-field accounting log into job columns.

The ``with_`` functions add columns and can be chained with ``DataFrame.transform``. They require
no shuffle, preserve all rows, and support streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    dayofmonth,
    expr,
    get,
    month,
    split,
    struct,
    timestamp_seconds,
    year,
)

from clustercost.functions import attributes, usage
from clustercost.functions.attributes import (
    NODE_REQUEST_KEY,
    get_attribute,
    token_value,
)
from clustercost.functions.numbers import parse_integer
from clustercost.functions.times import parse_record_timestamp, utc_date, utc_hour
from clustercost.operators.repeats import digest

END_RECORD = "E"
# Default CPUs per node, used when a node request omits the CPU count.
DEFAULT_CPUS = 4

# Source attribute for each job column that is read directly from the record.
TEXT_FIELDS = {
    "user_name": "user",
    "group_name": "group",
    "owner_name": "owner",
    "job_name": "jobname",
    "queue": "queue",
}
INTEGER_FIELDS = {
    "exit_status": ("exit_status", "int"),
    "node_ct": ("resource_list_nodect", "int"),
    "created_time": ("ctime", "bigint"),
    "queued_time": ("qtime", "bigint"),
    "eligible_time": ("etime", "bigint"),
    "start_time": ("start", "bigint"),
    "end_time": ("end", "bigint"),
}
CLOCK_FIELDS = {
    "walltime_secs": "resources_used_walltime",
    "cpu_time": "resources_used_cput",
}
MEMORY_FIELD = "resources_used_mem"

TYPED_KEYS = (*TEXT_FIELDS.values(), *(key for key, _ in INTEGER_FIELDS.values()))
USAGE_KEYS = (*CLOCK_FIELDS.values(), MEMORY_FIELD)
JOB_KEYS = (*TYPED_KEYS, *USAGE_KEYS)

# Deduplication key for log lines. ``col3_digest`` is added by ``with_digest``.
RECORD_DEDUP_KEY = ("cluster_name", "col0", "col2", "col3_digest")


def end_records(raw: DataFrame) -> DataFrame:
    """Filter the log to job end records, including those of failed jobs."""
    return raw.filter(col("col1") == END_RECORD)


def with_digest(raw: DataFrame) -> DataFrame:
    """Add ``col3_digest``, a hash used to deduplicate resent lines."""
    return raw.withColumn("col3_digest", digest("col3"))


def finished_jobs(raw: DataFrame, keys: Sequence[str] = JOB_KEYS) -> DataFrame:
    """Return end records with ``job_status``, ``source_job_id`` and the attributes in ``keys``."""
    job_columns = {"job_status": col("col1"), "source_job_id": col("col2")}
    return with_attributes(end_records(raw).withColumns(job_columns), keys)


def with_attributes(raw: DataFrame, keys: Sequence[str] = JOB_KEYS) -> DataFrame:
    """Extract the node request and the normalized ``keys`` from ``col3`` for ``get_attribute``."""
    keys = list(dict.fromkeys(keys))
    node_request = expr("nullif(get(_found, 0), '')").alias(NODE_REQUEST_KEY)
    values = (
        expr(f"get(_found, {index})").alias(key) for index, key in enumerate(keys, 1)
    )
    scanned = raw.withColumn("_found", attributes.scan_attributes(col("col3"), keys))
    return scanned.withColumn(
        attributes.ATTRIBUTES_COLUMN, struct(node_request, *values)
    ).drop("_found")


def with_record_time(raw: DataFrame) -> DataFrame:
    """Parse ``col0`` into the UTC timestamp ``o_dt``, ``record_date`` and date/hour parts."""
    epoch_secs = col("_record_second")
    date = utc_date(epoch_secs)
    time_columns = {
        "o_dt": timestamp_seconds(epoch_secs),
        "record_date": date,
        "log_year": year(date),
        "log_month": month(date),
        "log_day": dayofmonth(date),
        "log_hour": utc_hour(epoch_secs),
    }
    parsed = raw.withColumn("_record_second", parse_record_timestamp(col("col0")))
    return parsed.withColumns(time_columns).drop("_record_second")


def with_node_request(records: DataFrame) -> DataFrame:
    """Add the requested ``nodes`` and ``cpus``, plus ``num_cpus``, ``num_gpus`` and ``gpu_type``.

    A request such as ``2:ppn=8:gpus=1`` is parsed by position, not by name: node count, then CPUs
    per node. Any third segment marks a GPU job, so ``num_gpus`` is 0 or 1.
    """
    nodes, cpus = (token_value(get("_segments", index)) for index in (0, 1))
    default_cpus = parse_integer(nodes, "int").cast("bigint") * DEFAULT_CPUS
    request_columns = {
        "nodes": nodes,
        "cpus": coalesce(cpus, default_cpus.cast("string")),
        "num_gpus": (array_size("_segments") > 2).cast("int"),
        "gpu_type": get("_segments", 2),
    }
    return (
        records.withColumn("_segments", split(get_attribute(NODE_REQUEST_KEY), ":"))
        .withColumns(request_columns)
        .withColumn("num_cpus", parse_integer(col("cpus"), "int"))
        .drop("_segments")
    )


def with_job_id(records: DataFrame) -> DataFrame:
    """Add ``id``, copied from ``line_id`` so it is stable across reruns and task retries."""
    return records.withColumn("id", col("line_id"))


def with_durations(records: DataFrame) -> DataFrame:
    """Add ``walltime_secs`` and ``cpu_time``."""
    return records.withColumns(
        {
            name: usage.parse_clock_seconds(get_attribute(key))
            for name, key in CLOCK_FIELDS.items()
        }
    )


def with_memory_gb(records: DataFrame) -> DataFrame:
    """Add ``mem_gb``: the total memory used by the job, not the amount requested."""
    return records.withColumn(
        "mem_gb", usage.parse_memory_gb(get_attribute(MEMORY_FIELD))
    )


def with_typed_fields(records: DataFrame) -> DataFrame:
    """Add the columns defined in ``TEXT_FIELDS`` and ``INTEGER_FIELDS``."""
    text_columns = {name: get_attribute(key) for name, key in TEXT_FIELDS.items()}
    integer_columns = {
        name: parse_integer(get_attribute(key), sql_type)
        for name, (key, sql_type) in INTEGER_FIELDS.items()
    }
    return records.withColumns(text_columns | integer_columns)


def with_hours(jobs: DataFrame) -> DataFrame:
    """Add ``walltime_hrs`` and ``cpu_time_hrs``."""
    return jobs.withColumns(
        {
            "walltime_hrs": usage.rounded_hours(col("walltime_secs")),
            "cpu_time_hrs": usage.rounded_hours(col("cpu_time")),
        }
    )


def with_usage_metrics(jobs: DataFrame) -> DataFrame:
    """Add ``num_cores`` and the durations in hours."""
    cores = col("node_ct").cast("bigint") * col("num_cpus")
    return with_hours(jobs).withColumn("num_cores", cores)
