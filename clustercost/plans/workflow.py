"""End-to-end pipeline for one customer, from raw logs and prices to catalog tables."""

from pyspark.sql import SparkSession

from clustercost.plans.estimate import run_estimate
from clustercost.plans.normalize import run_normalize
from clustercost.plans.pricing import resolve_region_codes, run_pricing
from clustercost.plans.results import JobResult, finish
from clustercost.plans.schedulers import get_scheduler
from clustercost.session import run_concurrently
from clustercost.sources import files
from clustercost.sources.catalog import CustomerFolders, database_name, register_tables
from clustercost.sources.editions import new_edition
from clustercost.sources.prices import PriceSources


def run_workflow(
    spark: SparkSession,
    customer: str,
    scheduler: str,
    log_path: str,
    region: str,
    prices: PriceSources,
    output: str,
    keep_unmatched: bool = False,
    require_spot: bool = False,
) -> JobResult:
    """Estimate a customer's job costs in a region and register the tables in ``<customer>_db``.

    Normalization and pricing run concurrently, and estimation starts once both have succeeded.
    Each run publishes new versions in ``output/jobs``, ``output/pricing`` and
    ``output/estimate``, so a failure leaves the last successful run's tables intact.
    """
    required = {
        "customer": customer,
        "scheduler": scheduler,
        "log": log_path,
        "region": region,
    }
    missing = [name for name, value in required.items() if not value]
    if missing:
        raise ValueError(f"missing {', '.join(missing)}")
    database = database_name(customer)
    scheduler = get_scheduler(scheduler).name
    region_codes = resolve_region_codes(prices.regions, [region])
    if not files.exists(spark, log_path):
        raise FileNotFoundError(f"there is no log at {log_path}")
    sheets_path = f"{output}/pricing"
    folders = CustomerFolders(
        home=f"{output}/database",
        raw=log_path,
        pricing=f"{sheets_path}/{region}",
        jobs=f"{output}/jobs",
        estimate=f"{output}/estimate",
    )

    def normalize_log() -> JobResult:
        with new_edition(spark, folders.jobs) as path:
            return run_normalize(spark, scheduler, log_path, path)

    jobs_result, _ = run_concurrently(
        spark, normalize_log, lambda: run_pricing(prices, sheets_path, region_codes)
    )
    with new_edition(spark, folders.estimate) as path:
        estimate_result = run_estimate(
            spark,
            jobs_result.table,
            sheets_path,
            path,
            region,
            keep_unmatched,
            require_spot,
        )
    register_tables(
        spark, customer, scheduler, folders, jobs_result.table, estimate_result.table
    )
    table = spark.table(f"{database}.p_estimate")
    return finish(
        "workflow",
        table,
        database=database,
        **jobs_result.report,
        **estimate_result.report,
    )
