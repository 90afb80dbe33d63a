"""Run the batch jobs on the tables in a data directory, writing output to scratch space."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clustercost.defaults import session_market
from clustercost.operators import matching
from clustercost.operators.normalize import SGE_COLUMN_NAMES
from clustercost.plans.estimate import run_estimate, run_estimate_of_logs
from clustercost.plans.normalize import run_normalize
from clustercost.plans.pricing import run_pricing
from clustercost.plans.workflow import run_workflow
from clustercost.session import run_concurrently
from clustercost.sources import catalog, schemas
from clustercost.sources.jobs import write_estimate, write_jobs
from clustercost.sources.logs import read_torque_log, write_log_files
from clustercost.sources.prices import write_price_sheet
from clustercost.sources.scratch import scratch_path
from clustercost.sources.tables import (
    read_jobs_and_offers,
    read_price_sources,
    read_table,
    table_path,
)

_SOURCE_COLUMNS = ("line_id", "cluster_name", "source_job_id")
_REQUIREMENT_COLUMNS = ("node_ct", "num_cpus", "num_gpus", "mem_gb", "walltime_hrs")


def normalize_torque(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the Torque log into a typed, date-partitioned table of finished jobs."""
    log_path = table_path(data_dir, "torque_log")
    jobs = run_normalize(spark, "torque", log_path, scratch_path(spark, "jobs")).table
    return jobs.select(*schemas.NORMALIZED_JOBS)


def normalize_sge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw SGE log lines into a date-partitioned jobs table with long column names."""
    log_path = table_path(data_dir, "sge_log")
    jobs = run_normalize(
        spark, "sge", log_path, scratch_path(spark, "jobs"), long_names=True
    ).table
    job_name_col, *usage_columns = SGE_COLUMN_NAMES.values()
    detail_columns = (
        "o_dt",
        "record_date",
        "user_name",
        "group_name",
        "queue",
        job_name_col,
        "exit_status",
    )
    return jobs.select(
        *_SOURCE_COLUMNS, *detail_columns, *usage_columns, "start_time", "end_time"
    )


def normalize_slurm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the Slurm exports into a typed, date-partitioned table of finished jobs."""
    exports_path = table_path(data_dir, "slurm_sacct")
    jobs = run_normalize(
        spark, "slurm", exports_path, scratch_path(spark, "jobs")
    ).table
    detail_columns = (
        "job_status",
        "user_name",
        "queue",
        "walltime_secs",
        "walltime_hrs",
    )
    resource_columns = ("num_cpus", "num_cores", "node_ct", "num_gpus", "mem_gb")
    return jobs.select(
        *_SOURCE_COLUMNS, *detail_columns, *resource_columns, *schemas.DATE_PARTITIONS
    )


def build_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the price sheet for every region, and return the offers."""
    offers = run_pricing(
        read_price_sources(spark, data_dir), scratch_path(spark, "sheets")
    ).table
    return offers.withColumnRenamed("offer_id", "entry_id")


def estimate_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each historical job on the cheapest spot instance that meets its requirements."""
    jobs_path = table_path(data_dir, "job_history")
    offers_path = table_path(data_dir, "offers")
    output_path = scratch_path(spark, "estimate")
    estimate = run_estimate(
        spark, jobs_path, offers_path, output_path, session_market(spark).region
    ).table
    return estimate.select(*schemas.JOBS, *schemas.OFFER_TERMS, "job_cost")


def estimate_from_logs(
    spark: SparkSession, data_dir: str, customer: str = "workflow"
) -> DataFrame:
    """Run the end-to-end workflow on the Torque log, price list and spot quotes."""
    log_path = table_path(data_dir, "torque_log")
    prices = read_price_sources(spark, data_dir)
    region = session_market(spark).region
    output_path = scratch_path(spark, "workflow")
    estimate = run_workflow(
        spark, customer, "torque", log_path, region, prices, output_path
    ).table
    job_columns = (
        *_SOURCE_COLUMNS,
        "user_name",
        "queue",
        *schemas.DATE_PARTITIONS,
        *_REQUIREMENT_COLUMNS,
    )
    return estimate.select(*job_columns, *schemas.OFFER_TERMS, "job_cost")


def estimate_all_schedulers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price Torque, SGE and Slurm jobs in one table, keeping jobs with no matching offer."""
    log_paths = {
        "torque": table_path(data_dir, "torque_log"),
        "sge": table_path(data_dir, "sge_log"),
        "slurm": table_path(data_dir, "slurm_sacct"),
    }
    offers_path = table_path(data_dir, "offers")
    output_path = scratch_path(spark, "estimate")
    estimate = run_estimate_of_logs(
        spark, log_paths, offers_path, output_path, session_market(spark).region
    ).table
    price_columns = ("instancetype", "spotprice", "job_cost")
    return estimate.select(
        "scheduler",
        *_SOURCE_COLUMNS,
        "user_name",
        *_REQUIREMENT_COLUMNS,
        *price_columns,
    )


def register_tables(
    spark: SparkSession, data_dir: str, customer: str = "demo"
) -> DataFrame:
    """Publish the log, offers, jobs and estimate to a customer database and describe its tables."""
    output_path = scratch_path(spark, "customer")
    raw_path, jobs_path, estimate_path = (
        f"{output_path}/{name}" for name in ("raw", "jobs", "estimate")
    )
    jobs, offers = read_jobs_and_offers(spark, data_dir)
    sheet_path, *_, estimate = run_concurrently(
        spark,
        partial(
            write_price_sheet,
            offers,
            f"{output_path}/pricing",
            session_market(spark).region,
        ),
        partial(
            write_log_files,
            read_table(spark, data_dir, "torque_log"),
            raw_path,
            by_cluster=False,
        ),
        partial(write_jobs, jobs, jobs_path),
        partial(write_estimate, matching.estimate_costs(jobs, offers), estimate_path),
    )
    folders = catalog.CustomerFolders(
        f"{output_path}/database", raw_path, sheet_path, jobs_path, estimate_path
    )
    database = catalog.register_tables(
        spark, customer, "torque", folders, jobs, estimate
    )
    return catalog.describe_tables(spark, database)


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the SGE log as text, one directory per cluster, and read it back as four fields."""
    log_path = scratch_path(spark, "log-files")
    write_log_files(read_table(spark, data_dir, "sge_log"), log_path)
    return read_torque_log(spark, log_path).select("cluster_name", *schemas.LOG_FIELDS)
