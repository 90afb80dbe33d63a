"""Traverse oversized workflows in time-ordered partitions that each fit in one task.

All of a job's incoming edges are in the same partition, which owns the job. Partitions exchange
state only for boundary jobs.
"""

from collections import defaultdict
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clustercost.dependencies.traversals import (
    PATHS_SCHEMA,
    REACH_SCHEMA,
    longest_paths,
    search_slice,
)
from clustercost.operators.joins import union_by_name
from clustercost.operators.lookups import join_lookup, join_salted, materialize_lookup
from clustercost.operators.repeats import latest_per_key
from clustercost.operators.running import with_quantile_blocks
from clustercost.operators.staging import on_all_tasks
from clustercost.session import pickle_by_value
from clustercost.sources.scratch import materialize, scratch_path, write_and_read_back

SEEDS_PER_TASK = 4096


def compute_partitioned_paths(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Compute longest paths, processing each partition once after its upstream partitions."""
    partitioned_edges = _assign_edge_partitions(edges, num_partitions)
    upstream_blocks = defaultdict(list)
    block_dependencies = (
        partitioned_edges.where("parent_block <> block")
        .select("block", "parent_block")
        .distinct()
    )
    for block, parent_block in block_dependencies.collect():
        upstream_blocks[block].append(parent_block)
    # Edges point forward in time, so a partition depends only on earlier partitions.
    level_by_block = {}
    blocks_by_level = defaultdict(list)
    for block in range(partitioned_edges.agg(F.max("block")).first()[0] + 1):
        level_by_block[block] = max(
            (level_by_block[upstream] + 1 for upstream in upstream_blocks[block]),
            default=0,
        )
        blocks_by_level[level_by_block[block]].append(block)

    output_dir = scratch_path(edges.sparkSession, "paths")
    reader = edges.sparkSession.read.schema(PATHS_SCHEMA)
    compute_paths = pickle_by_value(longest_paths)
    for level, blocks in blocks_by_level.items():
        level_edges = partitioned_edges.where(col("block").isin(blocks))
        upstream_dirs = {
            f"{output_dir}/{level_by_block[upstream]}"
            for block in blocks
            for upstream in upstream_blocks[block]
        }
        if upstream_dirs:
            parent_paths = reader.parquet(*upstream_dirs).withColumnRenamed(
                "id", "parent"
            )
            level_edges = join_salted(
                level_edges, parent_paths, ["parent"], "child", how="left"
            ).select(
                *("block", "child", "child_end_time", "child_secs", "parent"),
                coalesce("path_secs", "parent_path").alias("parent_path"),
                coalesce("depth", "parent_depth").alias("parent_depth"),
            )
        level_edges.groupBy("block").applyInPandas(
            compute_paths, PATHS_SCHEMA
        ).write.parquet(f"{output_dir}/{level}")
    return reader.parquet(*(f"{output_dir}/{level}" for level in blocks_by_level))


def compute_partitioned_blast_radii(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Compute blast radii per partition, propagating boundary distances until they converge.

    A partition is searched again only from the failures whose distances to its boundary changed.
    """
    partitioned_edges = _assign_edge_partitions(edges, num_partitions)
    boundary_jobs = (
        partitioned_edges.where("parent_block <> block")
        .selectExpr("parent AS id", "block")
        .distinct()
    )
    exit_jobs = boundary_jobs.selectExpr("id AS child", "true AS is_exit").distinct()
    flagged_edges = partitioned_edges.join(exit_jobs, "child", "left").selectExpr(
        "block",
        "parent",
        "child",
        "child_failed",
        "child_core_secs",
        "is_exit IS TRUE AS is_exit",
    )
    flagged_edges = materialize(flagged_edges.sortWithinPartitions("block"), "slices")
    failed_parent_edges = partitioned_edges.where("parent_failed")
    origins = (
        failed_parent_edges.select("parent")
        .subtract(failed_parent_edges.select("child"))
        .toDF("id")
    )
    endpoints = partitioned_edges.select(
        explode(array("parent", "child")).alias("id"), "block"
    ).distinct()
    entry_jobs = materialize(
        boundary_jobs.union(endpoints.join(origins, "id")).distinct(), "gates"
    )

    distances = materialize(
        origins.selectExpr("id AS origin", "id", "0 AS distance"), "origins"
    )
    frontier = distances
    output_dir = scratch_path(edges.sparkSession, "searches")
    for step in count():
        active_searches = join_salted(frontier, entry_jobs, ["id"], "origin").select(
            "origin", "block"
        )
        seeds = join_salted(distances, entry_jobs, ["id"], "origin").join(
            active_searches, ["origin", "block"], "semi"
        )
        results = write_and_read_back(
            _search_partitions(flagged_edges, materialize(seeds, "seeds")),
            f"{output_dir}/step={step}",
        )
        candidate_distances = results.where("distance > 0").select(
            "origin", "id", "distance"
        )
        min_distances = (
            union_by_name(
                candidate_distances, distances.withColumn("known", col("distance"))
            )
            .groupBy("origin", "id")
            .agg(F.min("distance").alias("distance"), F.min("known").alias("known"))
        )
        min_distances = materialize(min_distances, "border-distances")
        distances = min_distances.drop("known")
        frontier = min_distances.where("distance IS DISTINCT FROM known")
        if frontier.isEmpty():
            break
    partition_totals = edges.sparkSession.read.parquet(output_dir).where("distance = 0")
    return (
        latest_per_key(partition_totals, ["origin", "block"], ["step"])
        .groupBy("id")
        .agg(
            F.sum("descendants").alias("descendants"),
            F.sum("failed_descendants").alias("failed_descendants"),
            F.max("farthest").alias("farthest"),
            F.sum("downstream_core_secs").alias("downstream_core_secs"),
        )
    )


def _assign_edge_partitions(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Add each edge's partition as ``block`` and its parent's partition as ``parent_block``."""
    partitioned_edges = with_quantile_blocks(
        edges, ["workflow", "child_end_time", "child"], num_partitions
    )
    parent_blocks = partitioned_edges.selectExpr(
        "child AS parent", "block AS parent_block"
    ).distinct()
    return materialize(
        join_salted(partitioned_edges, parent_blocks, ["parent"], "child", how="left"),
        "slices",
    )


def _search_partitions(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Search each partition, sharding its seeds by origin and replicating its edges per shard."""
    shard_counts = seeds.groupBy("block").agg(
        ceil(F.count("*") / SEEDS_PER_TASK).alias("shares")
    )
    sharded_seeds = join_lookup(seeds, shard_counts, ["block"], "origin")
    sharded_seeds = sharded_seeds.withColumn(
        "share", pmod(xxhash64("origin"), "shares")
    )
    replicated_edges = edges.join(materialize_lookup(shard_counts), "block")
    replicated_edges = replicated_edges.withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    grouped_edges, grouped_seeds = (
        on_all_tasks(df, "block", "share").groupBy("block", "share")
        for df in (replicated_edges, sharded_seeds)
    )
    schema = f"block int, origin bigint, id bigint, distance int, {REACH_SCHEMA}"
    return grouped_edges.cogroup(grouped_seeds).applyInPandas(
        pickle_by_value(search_slice), schema
    )
