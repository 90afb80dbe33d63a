"""Distributed connected components for graphs that may not fit in a single task."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustercost.operators.labels import local_components
from clustercost.operators.lookups import join_lookup
from clustercost.session import pickle_by_value
from clustercost.sources.scratch import materialize

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each vertex ``id`` in a two-column edge list with the minimum ID in its component."""
    return _contract_graph(edges, edges_per_task, level=0)


def _contract_graph(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    """Find components within each partition, then recursively merge them across partitions.

    Vertices that appear in several partitions connect their local components, and these edges form
    the next, smaller graph. Representatives are chosen by hash, so even without data locality each
    level shrinks the graph by a constant factor on average.
    """

    def find_partial_components(
        partitioned_edges: DataFrame, seed: int | None
    ) -> DataFrame:
        label_partition = partial(
            pickle_by_value(local_components), edges_per_task, seed
        )
        return materialize(
            partitioned_edges.mapInPandas(
                label_partition, "id bigint, component bigint"
            ),
            "pieces",
        )

    edges = materialize(edges.toDF("one", "other").distinct(), "links")
    num_partitions = -(-edges.count() // edges_per_task)
    if num_partitions <= 1:
        return find_partial_components(edges.coalesce(1), seed=None)
    sorted_edges = edges.repartitionByRange(
        num_partitions, "one", "other"
    ).sortWithinPartitions("one", "other")
    partial_components = find_partial_components(sorted_edges, seed=level)
    representatives = partial_components.groupBy("id").agg(
        F.min("component").alias("home")
    )
    contracted_edges = (
        partial_components.join(representatives, "id")
        .where("component <> home")
        .select("component", "home")
    )
    merged_components = _contract_graph(
        contracted_edges, edges_per_task, level + 1
    ).toDF("home", "merged")
    members = join_lookup(representatives, merged_components, ["home"], how="left")
    members = materialize(
        members.selectExpr("id", "coalesce(merged, home) AS home"), "members"
    )
    min_ids = members.groupBy("home").agg(F.min("id").alias("component"))
    return join_lookup(members, min_ids, ["home"]).select("id", "component")
