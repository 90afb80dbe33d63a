"""Tables with one row per job, upserted from loads that may overlap or arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_set,
    count,
    flatten,
    isnotnull,
    size,
)

from clustercost.functions.usage import is_terminal_slurm_state
from clustercost.operators.lookups import join_salted
from clustercost.operators.normalize import filter_sacct_jobs
from clustercost.operators.repeats import latest_per_key
from clustercost.sources.keyed_table import KeyedTable

_JOB_KEY = ("cluster_name", "source_job_id")
_RUN_COLUMNS = (
    "id",
    "user_name",
    "exit_status",
    "start_time",
    "end_time",
    "walltime_secs",
)

_SLURM_JOB_KEY = ("cluster_name", "jobid")
_SLURM_STATE_COLUMNS = ("job_state", "user_name", "ncpus", "elapsedraw")


def upsert_latest_runs(load_df: DataFrame, path: str, load_id: str) -> DataFrame:
    """Upsert job records into ``path/current``, so reruns and duplicate loads are billed once.

    Each job keeps its latest record by end time and a count of its records in ``records_seen``.
    Both are derived from ``path/records``, which is keyed by ``id``, so reloading a record is a
    no-op, even under a different load id. Records without a job id go to ``path/unidentified``.
    Returns the current table.
    """
    spark = load_df.sparkSession
    has_job_id = isnotnull(_JOB_KEY[1])
    unidentified_df = load_df.filter(~has_job_id).dropDuplicates(["id"])
    KeyedTable(spark, f"{path}/unidentified", ["id"]).apply(load_id, unidentified_df)
    runs = load_df.filter(has_job_id).select(*_JOB_KEY, *_RUN_COLUMNS)
    records_table = KeyedTable(spark, f"{path}/records", ["id"])
    records_table.apply(load_id, runs.distinct())
    affected_df = join_salted(
        records_table.read(),
        runs.select(*_JOB_KEY).distinct(),
        _JOB_KEY,
        how="left_semi",
    )
    latest_df = latest_per_key(
        affected_df, _JOB_KEY, ["end_time", "id"], records_seen=count("*")
    )
    current_table = KeyedTable(spark, f"{path}/current", _JOB_KEY)
    current_table.apply(load_id, latest_df)
    return current_table.read()


def merge_slurm_exports(sacct: DataFrame, path: str, load_id: str) -> DataFrame:
    """Merge Slurm exports into a table of each job's last known state, and return that table."""
    export_dates = array("export_date").alias("export_dates")
    lines = filter_sacct_jobs(sacct).select(
        *_SLURM_JOB_KEY, *_SLURM_STATE_COLUMNS, "export_date", "line_id", export_dates
    )
    table = KeyedTable(sacct.sparkSession, path, _SLURM_JOB_KEY)
    table.merge(load_id, lines, _get_latest_states)
    return table.read().select(
        *_SLURM_JOB_KEY,
        *_SLURM_STATE_COLUMNS,
        array_min("export_dates").alias("first_export"),
        col("export_date").alias("last_export"),
        size("export_dates").cast("bigint").alias("exports"),
        is_terminal_slurm_state(col("job_state")).alias("finished"),
    )


def _get_latest_states(lines: DataFrame) -> DataFrame:
    # Store the distinct dates rather than a count, so a reloaded export isn't double-counted.
    dates = array_distinct(flatten(collect_set("export_dates")))
    return latest_per_key(
        lines, _SLURM_JOB_KEY, ["export_date", "line_id"], export_dates=dates
    )
