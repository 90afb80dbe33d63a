"""Workload reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clustercost.sources.scratch import scratch_path
from clustercost.sources.tables import read_table, read_table_for_parsing
from clustercost.workload import (
    hosts,
    queues,
    sequences,
    sharing,
    sizes,
    structure,
    summaries,
)


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_history")


def _read_torque_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_for_parsing(spark, data_dir, "torque_log")


def job_size_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characterize the workload by job width, duration and GPU use, with all subtotals."""
    return sizes.job_size_matrix(_read_jobs(spark, data_dir))


def cpu_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which users leave reserved cores idle. A cloud provider would still bill for them."""
    return sizes.cpu_efficiency(_read_jobs(spark, data_dir))


def runtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag successful jobs that ran far longer or shorter than is usual for their program."""
    return sizes.runtime_outliers(_read_jobs(spark, data_dir))


def walltime_request_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requested and actual walltime per queue."""
    return sizes.walltime_request_accuracy(_read_torque_log(spark, data_dir))


def queue_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact wait time percentiles for each queue."""
    return queues.queue_wait_percentiles(_read_jobs(spark, data_dir))


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the queue's backlog and running load at the time each job was queued."""
    return queues.queue_backlog(_read_jobs(spark, data_dir))


def submission_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's submissions to show the bursts an elastic cluster must handle."""
    return sequences.submission_sessions(_read_jobs(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find programs with consecutive failures and the core-seconds they wasted."""
    return sequences.failure_streaks(_read_jobs(spark, data_dir))


def array_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tasks of each job array into one row."""
    return structure.array_job_summary(_read_jobs(spark, data_dir))


def job_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each job's queue, start and end records into one timeline."""
    return structure.job_lifecycles(read_table(spark, data_dir, "torque_log"))


def slurm_step_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much of each Slurm job's allocation its steps used."""
    return structure.slurm_step_summary(read_table(spark, data_dir, "slurm_sacct"))


def host_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage per on-premises node to identify nodes that could be retired."""
    return hosts.host_usage(_read_torque_log(spark, data_dir))


def shared_host_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs that shared a node with others, which the estimate prices separately."""
    return sharing.shared_host_runs(_read_torque_log(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and programs by cluster and month from stored daily sketches."""
    path = scratch_path(spark, "activity")
    sketches = summaries.append_activity_sketches(_read_jobs(spark, data_dir), path)
    return summaries.approx_active_users(sketches)


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of job duration, memory and width, for sizing instances."""
    return summaries.approx_usage_quantiles(_read_jobs(spark, data_dir))


def approx_frequent_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the resource shapes that make up most of the workload."""
    return summaries.frequent_shapes(_read_jobs(spark, data_dir))


def sample_jobs_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted sample of jobs for a cloud trial, favouring large ones."""
    return summaries.sample_jobs_by_size(_read_jobs(spark, data_dir))
