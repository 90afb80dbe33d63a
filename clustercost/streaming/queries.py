"""Queries that replay a table from a data directory through an incremental job in two runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clustercost.defaults import session_market
from clustercost.sources import schemas
from clustercost.sources.tables import read_region_offers, read_table
from clustercost.streaming import jobs, logs, quotes
from clustercost.streaming.replay import split_into_batches, replay


def _build_log_batches(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return split_into_batches(read_table(spark, data_dir, "torque_log"), "log_date")


def _build_job_batches(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return split_into_batches(read_table(spark, data_dir, "job_history"), "id")


def ingest_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize log files as they arrive, and append them to the jobs table."""
    jobs_df = replay(
        _build_log_batches(spark, data_dir),
        partial(logs.ingest_new_logs, spark, "torque"),
    )
    return jobs_df.select(
        *("line_id", "cluster_name", "source_job_id", *schemas.DATE_PARTITIONS),
        *("user_name", "queue", "account", "exit_status"),
        *("node_ct", "num_cpus", "num_gpus", "mem_gb", "walltime_secs", "cpu_time"),
    )


def stream_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate end records in the log stream, so that no run is priced twice."""
    return replay(
        _build_log_batches(spark, data_dir), partial(logs.stream_dedupe_lines, spark)
    )


def stream_log_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each run once, directly from the log stream."""
    run_job = partial(logs.stream_log_estimates, read_region_offers(spark, data_dir))
    return replay(_build_log_batches(spark, data_dir), run_job)


def stream_pair_starts_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join start and end records into runs as they arrive, in either order."""
    return replay(
        _build_log_batches(spark, data_dir),
        partial(logs.stream_pair_starts_ends, spark),
    )


def stream_open_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track waiting and running jobs, which are not yet included in the estimate."""
    return replay(
        _build_log_batches(spark, data_dir), partial(logs.stream_open_jobs, spark)
    )


def estimate_new_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price jobs as they arrive, and append them to the estimate."""
    run_job = partial(jobs.estimate_new_jobs, read_region_offers(spark, data_dir))
    estimates = replay(_build_job_batches(spark, data_dir), run_job)
    return estimates.select(
        "id", "cluster_name", "instancetype", "spotprice", "job_cost"
    )


def stream_hourly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each cluster's hourly cost as jobs arrive."""
    run_job = partial(jobs.stream_hourly_cost, read_region_offers(spark, data_dir))
    return replay(_build_job_batches(spark, data_dir), run_job)


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a group's month-to-date cost reaches a budget."""
    run_job = partial(jobs.stream_budget_alerts, read_region_offers(spark, data_dir))
    return replay(_build_job_batches(spark, data_dir), run_job)


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failing jobs, a sign of outages that inflate the estimate."""
    return replay(
        _build_job_batches(spark, data_dir), partial(jobs.stream_failure_bursts, spark)
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of current spot prices from the quote stream."""
    spot_quotes = read_table(spark, data_dir, "spot_quotes")
    zones = read_table(spark, data_dir, "cloud_zones")
    run_job = partial(
        quotes.stream_latest_quotes, zones, product=session_market(spark).product
    )
    return replay(split_into_batches(spot_quotes, *spot_quotes.columns), run_job)
