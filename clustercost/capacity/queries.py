"""Capacity report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clustercost.capacity import autoscaling, demand, fleet, packing, shortlist
from clustercost.operators.matching import join_cheapest_fit
from clustercost.sources.tables import read_jobs_and_offers, read_table


def _load_matched_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_cheapest_fit(*read_jobs_and_offers(spark, data_dir))


def hourly_core_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly core usage per cluster, to size a cloud migration."""
    return demand.hourly_core_usage(read_table(spark, data_dir, "job_history"))


def daily_peak_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak core usage per cluster."""
    return demand.daily_peak_cores(read_table(spark, data_dir, "job_history"))


def instance_quota_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent vCPUs per instance family, to size quotas."""
    return fleet.instance_quota_needs(_load_matched_jobs(spark, data_dir))


def reserved_capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the instances of each type with enough utilization to be worth reserving."""
    return fleet.reserved_capacity_plan(_load_matched_jobs(spark, data_dir))


def autoscaling_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the launches saved by a ten-minute idle timeout with the cost of the idle time."""
    return autoscaling.autoscaling_overhead(_load_matched_jobs(spark, data_dir))


def pack_jobs_on_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack small concurrent jobs onto shared instances and report the savings per job."""
    return packing.pack_jobs_on_instances(*read_jobs_and_offers(spark, data_dir))


def packing_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each cluster's savings from packing small jobs onto shared instances."""
    return packing.packing_savings(pack_jobs_on_instances(spark, data_dir))


def instance_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to eight instance types that together cover the most jobs at the lowest cost."""
    return shortlist.instance_shortlist(*read_jobs_and_offers(spark, data_dir))
