"""Build the job dependency graph and partition it into workflows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from clustercost.functions.usage import core_secs
from clustercost.operators.components import connected_components
from clustercost.operators.lookups import join_salted, materialize_lookup
from clustercost.operators.repeats import latest_per_key
from clustercost.session import shuffle_partitions
from clustercost.sources.scratch import materialize

JOB_COLUMNS = ("id", "cluster_name", "source_job_id")


def current_jobs(history: DataFrame) -> DataFrame:
    """Return the latest run of each job that has a source id, with the columns traversals need."""
    runs = history.filter(isnotnull("source_job_id")).select(
        *JOB_COLUMNS,
        "depend",
        "end_time",
        greatest("walltime_secs", lit(0)).alias("secs"),
        (zeroifnull("exit_status") != 0).alias("failed"),
        zeroifnull(core_secs()).alias("core_secs"),
    )
    return materialize(
        latest_per_key(runs, JOB_COLUMNS[1:], ["end_time", "id"]), "current-jobs"
    )


def build_job_edges(jobs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Build ``parent``-``child`` edges, with ``parent_x`` and ``child_x`` for each extra column x.

    A job's parents are the other jobs in the same cluster that its ``depend`` column references.
    """

    def get_endpoint_cols(role: str) -> list[Column]:
        return [
            col("id").alias(role),
            *(col(name).alias(f"{role}_{name}") for name in extra_cols),
        ]

    join_keys = JOB_COLUMNS[1:]
    depend_tokens = array_distinct(split("depend", "[,:]"))
    children = jobs.withColumn("source_job_id", explode(depend_tokens)).select(
        *join_keys, *get_endpoint_cols("child")
    )
    edges = join_salted(
        children,
        jobs.select(*join_keys, *get_endpoint_cols("parent")),
        join_keys,
        "child",
    )
    return edges.filter("parent <> child").drop("source_job_id")


def find_workflows(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Label each job ``id`` with its ``workflow``, the minimum id in its connected component."""
    components = connected_components(edges.select("child", "parent"), edges_per_task)
    return components.withColumnRenamed("component", "workflow")


@dataclass(frozen=True)
class PartitionedEdges:
    """Dependency edges split by workflow size.

    ``batches`` groups complete workflows that fit in one task. ``oversized`` holds the edges of
    larger workflows, and ``slices`` is the number of partitions those need.
    """

    batches: GroupedData
    oversized: DataFrame
    slices: int


def partition_by_workflow(
    edges: DataFrame, members: DataFrame, edges_per_task: int
) -> PartitionedEdges:
    """Hash workflows into batches of about ``edges_per_task`` edges, separating oversized ones."""
    labelled_edges = edges.join(members.withColumnRenamed("id", "child"), "child")
    labelled_edges = materialize(labelled_edges.drop("cluster_name"), "workflow-links")
    workflow_sizes = labelled_edges.groupBy("workflow").count()
    is_oversized = col("count") > edges_per_task
    count_if_oversized = when(is_oversized, col("count"))
    edge_count, oversized_edge_count = workflow_sizes.agg(
        F.sum("count"), F.sum(count_if_oversized)
    ).first()
    batchable_edges = labelled_edges
    oversized_edges = labelled_edges.limit(0)
    if oversized_edge_count:
        oversized_workflows = materialize_lookup(workflow_sizes.filter(is_oversized))
        batchable_edges, oversized_edges = (
            labelled_edges.join(oversized_workflows, "workflow", how)
            for how in ("anti", "semi")
        )
    batch_count = max(
        shuffle_partitions(edges.sparkSession), (edge_count or 0) // edges_per_task + 1
    )
    return PartitionedEdges(
        batches=batchable_edges.groupBy(pmod(xxhash64("workflow"), lit(batch_count))),
        oversized=oversized_edges,
        slices=-(-(oversized_edge_count or 0) // edges_per_task),
    )
