"""Queries for inspecting individual estimate steps over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from clustercost.defaults import session_market
from clustercost.operators import (
    coverage,
    matching,
    products,
    quotes,
    records,
    widening,
)
from clustercost.operators.products import product_attribute
from clustercost.sources.tables import (
    read_jobs_and_offers,
    read_table,
    read_table_for_parsing,
)


def _read_torque_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_for_parsing(spark, data_dir, "torque_log")


def _read_spot_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, str]:
    """Return the spot quotes, the zones and the product configured for the session."""
    tables = (
        read_table(spark, data_dir, name) for name in ("spot_quotes", "cloud_zones")
    )
    return *tables, session_market(spark).product


def finished_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the end records of the Torque log with their record timestamps."""
    job_cols = ("line_id", "cluster_name", "source_job_id", "job_status")
    time_cols = ("o_dt", "record_date", "log_year", "log_month", "log_day", "log_hour")
    finished = records.finished_jobs(read_table(spark, data_dir, "torque_log"), keys=())
    return records.with_record_time(finished).select(*job_cols, *time_cols)


def log_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the key=value text of every end record into rows."""
    return widening.log_attributes(_read_torque_log(spark, data_dir))


def node_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse nodes, CPUs per node and the GPU flag from each finished job's request."""
    requests = records.with_node_request(
        records.finished_jobs(_read_torque_log(spark, data_dir), keys=())
    )
    return requests.select("line_id", "nodes", "num_cpus", "num_gpus", "gpu_type")


def resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the wall time, CPU time and memory usage of each finished job."""
    return (
        records.finished_jobs(_read_torque_log(spark, data_dir), records.USAGE_KEYS)
        .transform(records.with_durations)
        .transform(records.with_memory_gb)
        .transform(records.with_hours)
        .select(
            "line_id",
            "walltime_secs",
            "cpu_time",
            "mem_gb",
            "walltime_hrs",
            "cpu_time_hrs",
        )
    )


def attribute_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how often, where and since when each attribute key occurs, to reveal schema drift."""
    return widening.attribute_keys(_read_torque_log(spark, data_dir))


def widen_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot end record attributes into one string column per key."""
    return widening.widen_attributes(_read_torque_log(spark, data_dir))


def flatten_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the product documents into typed instance specs and on-demand prices."""
    return products.flatten_products(
        read_table_for_parsing(spark, data_dir, "price_list")
    ).select(
        "entry_id",
        "instancetype",
        product_attribute("location").alias("location_name"),
        product_attribute("operatingSystem").alias("operating_system"),
        product_attribute("tenancy").alias("tenancy"),
        "vcpu",
        "memory",
        "gpu",
        "ondemandprice",
    )


def recent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quotes used to compute each current spot price, ranked by recency."""
    return quotes.recent_quotes(*_read_spot_inputs(spark, data_dir)).select(
        "region_code",
        "instancetype",
        "recency",
        "availabilityzone",
        "quoted_at",
        "spotprice",
    )


def lowest_spot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instance type's current spot price in each region."""
    return quotes.lowest_spot_prices(*_read_spot_inputs(spark, data_dir))


def feasible_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feasible priced offers for each distinct resource requirement, with its job count."""
    jobs, offers = read_jobs_and_offers(spark, data_dir)
    resource_cols = ("num_cpus", "mem_gb", "num_gpus")
    requirements = jobs.groupBy(*resource_cols).agg(count("*").alias("jobs"))
    ranked = matching.rank_offers(
        matching.feasible_offers(requirements, offers), resource_cols
    )
    return ranked.select(
        *resource_cols, "jobs", "offer_rank", "offer_id", "instancetype", "spotprice"
    )


def top_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each job's three cheapest feasible types, as fallbacks if spot capacity runs out."""
    return matching.top_offers(*read_jobs_and_offers(spark, data_dir))


def offer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs each offer can run, and those for which it is the cheapest in its region."""
    jobs, offers = (
        read_table(spark, data_dir, name) for name in ("job_history", "offers")
    )
    return coverage.offer_coverage(jobs, offers)


def unmatched_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the jobs excluded from the estimate, with the reason for each."""
    return coverage.unmatched_jobs(*read_jobs_and_offers(spark, data_dir))


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and schema of each estimate stage, to show where jobs are dropped."""
    return coverage.stage_profile(*read_jobs_and_offers(spark, data_dir))
