"""Cost report and scenario queries that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clustercost.costs import billing, scenarios, spot_history
from clustercost.defaults import session_market
from clustercost.operators.matching import get_costed_jobs
from clustercost.operators.quotes import get_zone_ticks
from clustercost.plans.pricing import resolve_region_codes
from clustercost.sources.tables import read_jobs_and_offers, read_table


def _load_costed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_costed_jobs(*read_jobs_and_offers(spark, data_dir))


def _load_spot_history_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    market = session_market(spark)
    ticks = get_zone_ticks(
        read_table(spark, data_dir, "spot_quotes"), market.zone, market.product
    )
    return *read_jobs_and_offers(spark, data_dir), ticks


def monthly_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost by month, cluster, group and user, with subtotals, for chargeback."""
    return billing.monthly_chargeback(_load_costed_jobs(spark, data_dir))


def daily_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's daily cost, with a weekly average and a month-to-date total."""
    return billing.daily_cost_trend(_load_costed_jobs(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten users of each cluster by cost."""
    return billing.top_spenders(_load_costed_jobs(spark, data_dir))


def instance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the instance types the workload needs and the spot savings for each."""
    return billing.instance_mix(_load_costed_jobs(spark, data_dir))


def failed_job_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each queue's cost by job outcome."""
    return billing.failed_job_cost(_load_costed_jobs(spark, data_dir))


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of total cost in each percentile of jobs, most expensive first."""
    return billing.cost_concentration(_load_costed_jobs(spark, data_dir))


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each group's month-over-month cost change to hours used and hourly rate."""
    return billing.cost_change_factors(_load_costed_jobs(spark, data_dir))


def prorate_cost_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each job's cost across the days it ran, as a cloud bill would."""
    return billing.prorate_cost_by_day(_load_costed_jobs(spark, data_dir))


def compare_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each cluster's full workload in every region to help choose a migration target."""
    jobs, offers = (
        read_table(spark, data_dir, name) for name in ("job_history", "offers")
    )
    regions = resolve_region_codes(read_table(spark, data_dir, "cloud_regions"))
    return scenarios.compare_regions(jobs, offers, regions)


def burst_overflow_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of bursting only jobs with long queue waits to the cloud."""
    return scenarios.burst_overflow_cost(_load_costed_jobs(spark, data_dir))


def billing_increment_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost impact of boot time and per-second, per-minute or hourly billing."""
    return scenarios.billing_increment_cost(_load_costed_jobs(spark, data_dir))


def estimate_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every job, falling back to the on-demand price for offers without a spot quote."""
    return scenarios.estimate_with_fallback(*read_jobs_and_offers(spark, data_dir))


def estimate_by_gpu_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price GPU jobs on instances with at least the requested number of GPUs."""
    return scenarios.estimate_by_gpu_count(*read_jobs_and_offers(spark, data_dir))


def rightsizing_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that would cost less if sized by their actual resource usage."""
    return scenarios.rightsizing_savings(*read_jobs_and_offers(spark, data_dir))


def reshape_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each CPU job's cheapest instance type and count, allowing any number of nodes."""
    return scenarios.reshape_jobs(*read_jobs_and_offers(spark, data_dir))


def best_offer_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each job's instance type using the spot prices as of its start time."""
    return spot_history.best_offer_at_start(*_load_spot_history_inputs(spark, data_dir))


def estimate_over_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each job using the spot price in effect during each second of its run."""
    return spot_history.estimate_over_price_history(
        *_load_spot_history_inputs(spark, data_dir)
    )


def interruption_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many jobs each spot price cap would have interrupted, and the run time lost."""
    return spot_history.interruption_exposure(
        *_load_spot_history_inputs(spark, data_dir)
    )
