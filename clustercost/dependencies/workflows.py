"""Workflow reports: job membership, critical paths and failure blast radius."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    when,
    zeroifnull,
)

from clustercost.dependencies import traversals
from clustercost.dependencies.graph import (
    JOB_COLUMNS,
    current_jobs,
    partition_by_workflow,
    find_workflows,
    build_job_edges,
)
from clustercost.dependencies.slices import (
    compute_partitioned_paths,
    compute_partitioned_blast_radii,
)
from clustercost.dependencies.traversals import PATHS_SCHEMA, BLAST_RADIUS_SCHEMA
from clustercost.functions.money import cast_decimals_to_double
from clustercost.functions.numbers import sum_or_zero
from clustercost.operators.components import EDGES_PER_TASK
from clustercost.operators.lookups import join_lookup
from clustercost.session import pickle_by_value
from clustercost.sources.scratch import materialize


def dependency_workflows(
    history: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each linked job with its workflow's id (minimum job id), size and core-seconds."""
    jobs = current_jobs(history)
    workflows = find_workflows(build_job_edges(jobs), links_per_task)
    members = materialize(
        jobs.select(*JOB_COLUMNS, "core_secs").join(workflows, "id"), "members"
    )
    totals = members.groupBy("workflow").agg(
        F.min("id").alias("workflow_id"),
        count("*").alias("workflow_jobs"),
        F.sum("core_secs").alias("workflow_core_secs"),
    )
    return join_lookup(members, totals, ["workflow"]).drop("workflow", "core_secs")


def workflow_costs(members: DataFrame, estimate: DataFrame) -> DataFrame:
    """Sum estimated costs and count unpriced jobs per workflow in ``dependency_workflows``."""
    job_costs = estimate.select("id", "instancetype", "exit_status", "job_cost")
    failed_cost = when(col("exit_status") != 0, col("job_cost"))
    return cast_decimals_to_double(
        members.join(job_costs, "id", "left")
        .groupBy("cluster_name", "workflow_id")
        .agg(
            count("*").alias("jobs"),
            count_if(isnull("job_cost")).alias("unpriced_jobs"),
            count_distinct("instancetype").alias("instance_types"),
            sum_or_zero("job_cost").alias("total_cost"),
            sum_or_zero(failed_cost).alias("failed_cost"),
        )
    )


def critical_paths(
    history: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute each linked job's critical path: its minimum time to finish with unlimited nodes.

    Only edges whose parent ended before its child are used, which rules out cycles.
    """
    jobs = current_jobs(history)
    forward_edges = build_job_edges(jobs, ["end_time", "secs"]).where(
        "parent_end_time < child_end_time"
    )
    initial_edges = forward_edges.selectExpr(
        "* EXCEPT (parent_secs)", "parent_secs AS parent_path", "0 AS parent_depth"
    )
    edges = materialize(initial_edges, "links")
    members = find_workflows(edges, links_per_task)
    partitioned = partition_by_workflow(edges, members, links_per_task)
    paths = partitioned.batches.applyInPandas(
        pickle_by_value(traversals.longest_paths), PATHS_SCHEMA
    )
    if partitioned.slices:
        paths = paths.unionByName(
            compute_partitioned_paths(partitioned.oversized, partitioned.slices)
        )
    return (
        jobs.join(members, "id", "left_semi")
        .join(paths, "id", "left")
        .select(
            *JOB_COLUMNS,
            coalesce("path_secs", "secs").alias("path_secs"),
            zeroifnull("depth").alias("depth"),
            "critical_parent",
        )
    )


def failure_blast_radius(
    history: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Summarize the transitive downstream work of each failed job that has no failed parent."""
    jobs = current_jobs(history)
    edges = materialize(
        build_job_edges(jobs, ["failed", "core_secs", "end_time"]), "links"
    )
    partitioned = partition_by_workflow(
        edges, find_workflows(edges, links_per_task), links_per_task
    )
    radii = partitioned.batches.applyInPandas(
        pickle_by_value(traversals.blast_radii), BLAST_RADIUS_SCHEMA
    )
    if partitioned.slices:
        radii = radii.unionByName(
            compute_partitioned_blast_radii(partitioned.oversized, partitioned.slices)
        )
    return jobs.select(*JOB_COLUMNS).join(radii, "id")
