"""Incremental processing of text or Parquet log files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    timestamp_seconds,
)

from clustercost.functions.numbers import floor_div
from clustercost.functions.times import DAY
from clustercost.operators import events
from clustercost.operators.lookups import join_lookup
from clustercost.operators.matching import estimate_costs
from clustercost.operators.normalize import parse_jobs
from clustercost.operators.records import RECORD_DEDUP_KEY, end_records, with_digest
from clustercost.plans.schedulers import get_scheduler
from clustercost.sources import schemas
from clustercost.sources.logs import read_torque_log
from clustercost.streaming.runner import (
    StreamFolders,
    append_stream,
    deduplicate_stream,
    upsert_stream,
)

EXTRA_KEYS = ("account",)
MAX_RUN_SECS = 14 * DAY
# Maps a job's latest event type to its state. Any other event type closes the job.
OPEN_STATES = {"Q": "waiting", "R": "waiting", "S": "running"}


def ingest_new_logs(
    spark: SparkSession,
    scheduler: str,
    folders: StreamFolders,
    extra_keys: Sequence[str] = EXTRA_KEYS,
) -> DataFrame:
    """Normalize new log files and append their jobs, partitioned by record date.

    A stream's schema is fixed at startup, so extra attributes must be listed in ``extra_keys``.
    """
    adapter = get_scheduler(scheduler)
    jobs = adapter.normalize(
        adapter.read(spark, folders.source, stream=True), extra_keys
    )
    return append_stream(jobs, folders, schemas.DATE_PARTITIONS)


def stream_dedupe_lines(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Deduplicate and append Torque end records. The state holds digests instead of full text."""
    lines = with_digest(
        end_records(read_torque_log(spark, folders.source, stream=True))
    )
    deduped = deduplicate_stream(
        lines.select("line_id", *RECORD_DEDUP_KEY, "col3"), RECORD_DEDUP_KEY
    )
    return append_stream(deduped.drop("col3_digest"), folders)


def stream_log_estimates(offers: DataFrame, folders: StreamFolders) -> DataFrame:
    """Deduplicate and price Torque end records without an intermediate jobs table.

    Records are parsed before deduplication, so only keys and a few numeric columns are shuffled.
    """
    resource_cols = ("node_ct", "num_cpus", "num_gpus", "mem_gb", "walltime_hrs")
    raw_log = read_torque_log(offers.sparkSession, folders.source, stream=True)
    parsed = with_digest(parse_jobs(raw_log))
    runs = deduplicate_stream(
        parsed.select("line_id", *RECORD_DEDUP_KEY, *resource_cols), RECORD_DEDUP_KEY
    )
    estimates = estimate_costs(runs, offers).select(
        "cluster_name",
        "col0",
        col("col2").alias("source_job_id"),
        *resource_cols,
        "instancetype",
        "spotprice",
        col("job_cost").cast("float"),
    )
    return append_stream(estimates, folders)


def stream_pair_starts_ends(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Join each job start to every end of that job within ``MAX_RUN_SECS`` and append the pairs.

    Either record may arrive first and is buffered in the join state. The join key includes the end
    time's period, so a frequently reused job id does not cause skew.
    """
    job_events = events.parse_job_events(
        read_torque_log(spark, folders.source, stream=True)
    )

    def get_event_times(event_type: str, time_col: str) -> DataFrame:
        lines = job_events.filter(col("event") == event_type).drop("event")
        return deduplicate_stream(lines, [*events.JOB_KEY, "second"]).withColumnRenamed(
            "second", time_col
        )

    run_secs = col("ended") - col("started")
    start_period, end_period = (
        floor_div(col(name), MAX_RUN_SECS) for name in ("started", "ended")
    )
    pairs = (
        get_event_times("S", "started")
        .withColumn("period", explode(array(start_period, start_period + 1)))
        .join(
            get_event_times("E", "ended").withColumn("period", end_period),
            [*events.JOB_KEY, "period"],
        )
        .filter(run_secs.between(0, MAX_RUN_SECS))
        .select(
            *events.JOB_KEY,
            timestamp_seconds("started").alias("started_at"),
            timestamp_seconds("ended").alias("ended_at"),
            run_secs.alias("run_secs"),
        )
    )
    return append_stream(pairs, folders)


def stream_open_jobs(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Upsert each job's latest event and return the jobs that are still waiting or running.

    Closed jobs stay in the table, so an older record that arrives late can't reopen them.
    ``open_secs`` is measured up to the latest event in the job's cluster.
    """
    job_events = events.parse_job_events(
        read_torque_log(spark, folders.source, stream=True)
    )
    latest_events = job_events.groupBy(*events.JOB_KEY).agg(
        F.max(events.event_sort_key()).alias("clock")
    )
    jobs = upsert_stream(latest_events, folders, events.JOB_KEY)
    event_time = events.second_from_sort_key(col("clock"))
    event_type = events.event_from_sort_key(col("clock"))
    state_map = map_from_arrays(lit(list(OPEN_STATES)), lit(list(OPEN_STATES.values())))
    latest_by_cluster = jobs.groupBy("cluster_name").agg(F.max(event_time).alias("now"))
    open_jobs = jobs.filter(event_type.isin(*OPEN_STATES))
    return join_lookup(
        open_jobs, latest_by_cluster, ["cluster_name"], "source_job_id"
    ).select(
        *events.JOB_KEY,
        state_map[event_type].alias("job_state"),
        timestamp_seconds(event_time).alias("since"),
        (col("now") - event_time).alias("open_secs"),
    )
