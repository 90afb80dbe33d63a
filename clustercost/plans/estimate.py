"""Batch jobs that estimate the cost of finished jobs and write the result."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from clustercost.defaults import HOME_REGION
from clustercost.operators.joins import union_by_name
from clustercost.operators.matching import estimate_costs
from clustercost.operators.normalize import with_common_names
from clustercost.plans.results import JobResult, ObservedMetrics, finish
from clustercost.plans.schedulers import get_scheduler
from clustercost.session import run_concurrently
from clustercost.sources.jobs import read_jobs, write_estimate
from clustercost.sources.prices import read_price_sheet
from clustercost.sources.scans import repartition_scan


def run_estimate(
    spark: SparkSession,
    jobs: DataFrame | str,
    sheet_path: str,
    output_path: str,
    region: str = HOME_REGION,
    keep_unmatched: bool = False,
    require_spot: bool = False,
) -> JobResult:
    """Price ``jobs`` (a DataFrame or path) with a region's sheet and write to a new directory."""
    jobs = with_common_names(read_jobs(spark, jobs) if isinstance(jobs, str) else jobs)
    gpus = col("num_gpus")
    observed_jobs = ObservedMetrics(
        jobs, cpu_jobs=count_if(gpus == 0), gpu_jobs=count_if(gpus > 0)
    )
    observed_offers = ObservedMetrics(
        read_price_sheet(spark, sheet_path, region), offers=count("*")
    )
    priced_jobs = estimate_costs(
        observed_jobs.rows, observed_offers.rows, keep_unmatched, require_spot
    )
    observed_estimate = ObservedMetrics(priced_jobs, estimated_jobs=count("*"))
    estimate = write_estimate(observed_estimate.rows, output_path)
    return finish(
        "estimate",
        estimate,
        **observed_jobs.figures(),
        **observed_offers.figures(),
        **observed_estimate.figures()
    )


def run_estimate_of_logs(
    spark: SparkSession,
    log_paths: Mapping[str, str],
    sheet_path: str,
    output_path: str,
    region: str = HOME_REGION,
    require_spot: bool = False,
    extra_keys: Sequence[str] | None = None,
) -> JobResult:
    """Build one estimate table from the logs in ``log_paths``, which is keyed by scheduler name.

    Jobs with no matching offer are kept, so each ``scheduler`` has a row for every finished job.
    Additional attributes become string columns. Pass ``extra_keys`` to skip the scan that
    discovers them.
    """
    if not log_paths:
        raise ValueError("name at least one scheduler's log")
    loaders = (
        partial(_load_scheduler_jobs, spark, name, path, extra_keys)
        for name, path in log_paths.items()
    )
    jobs = union_by_name(*run_concurrently(spark, *loaders))
    offers = read_price_sheet(spark, sheet_path, region)
    priced_jobs = estimate_costs(
        jobs, offers, keep_unmatched=True, require_spot=require_spot
    )
    observed_estimate = ObservedMetrics(
        priced_jobs, jobs=count("*"), unmatched_jobs=count_if(isnull("instancetype"))
    )
    estimate = write_estimate(observed_estimate.rows, output_path)
    return finish("estimate", estimate, **observed_estimate.figures())


def _load_scheduler_jobs(
    spark: SparkSession, scheduler: str, path: str, extra_keys: Sequence[str] | None
) -> DataFrame:
    scheduler_spec = get_scheduler(scheduler)
    jobs = scheduler_spec.normalize(
        repartition_scan(scheduler_spec.read(spark, path), path, "line_id"), extra_keys
    )
    return jobs.withColumn("scheduler", lit(scheduler_spec.name))
