"""Workflow report queries that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clustercost.dependencies import workflows
from clustercost.operators.matching import estimate_costs
from clustercost.sources.tables import read_jobs_and_offers, read_table


def dependency_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dependent jobs into workflows, each of which must migrate to the cloud as a unit."""
    return workflows.dependency_workflows(read_table(spark, data_dir, "job_history"))


def workflow_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workflow's total cost and whether all of its jobs can be migrated."""
    jobs, offers = read_jobs_and_offers(spark, data_dir)
    members = workflows.dependency_workflows(jobs)
    return workflows.workflow_costs(members, estimate_costs(jobs, offers))


def critical_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the longest dependency path ending at each job."""
    return workflows.critical_paths(read_table(spark, data_dir, "job_history"))


def failure_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much downstream work depended on each root failure in a workflow."""
    return workflows.failure_blast_radius(read_table(spark, data_dir, "job_history"))
