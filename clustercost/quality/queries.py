"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clustercost.quality import jobs, logs, products, reconciliation
from clustercost.sources import schemas
from clustercost.sources.scratch import scratch_path
from clustercost.sources.tables import (
    read_region_offers,
    read_table,
    read_table_for_parsing,
)


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed and duplicate Torque log lines, each with a rejection reason."""
    raw = read_table_for_parsing(spark, data_dir, "torque_log")
    rejected = logs.run_quarantine(raw, scratch_path(spark, "checked-log")).table
    return rejected.select(*schemas.LOG_LINE, "reason")


def missing_log_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days missing from each cluster's log, which cause its cost to be underestimated."""
    return logs.missing_log_days(read_table(spark, data_dir, "torque_log"))


def validate_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cluster's jobs against the data quality rules."""
    return jobs.validate_job_history(read_table(spark, data_dir, "job_history"))


def rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product documents that produce no offer, each with a rejection reason."""
    price_list = read_table_for_parsing(spark, data_dir, "price_list")
    return products.rejected_products(
        price_list, read_table(spark, data_dir, "cloud_regions")
    )


def request_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the node request formats in the log to find those that are sized incorrectly."""
    return reconciliation.request_forms(
        read_table_for_parsing(spark, data_dir, "torque_log")
    )


def reconcile_log_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every end record against the estimate as priced, double-billed or missing."""
    raw = read_table_for_parsing(spark, data_dir, "torque_log")
    return reconciliation.reconcile_log_estimate(
        raw, read_region_offers(spark, data_dir)
    )
