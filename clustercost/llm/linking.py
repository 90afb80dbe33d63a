"""Find connected components within groups of any size using a pairwise predicate.

Pairs are never materialized as rows. Each task compares the members of a bounded tile, skips pairs
that are already connected, and returns a spanning forest. Groups too large for one tile take two
passes:

1. The group is hash-partitioned into chunks, with a few pivots replicated to every chunk. This
   connects a large cluster of near duplicates in linear time.
2. Members outside the group's largest component (its core) are then compared with all other
   members, one pair of chunks at a time, so that no edge is missed.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from clustercost.llm.batches import run_start_mask, make_task
from clustercost.operators.components import connected_components
from clustercost.operators.labels import merge_labels
from clustercost.operators.lookups import join_lookup
from clustercost.operators.staging import on_all_tasks
from clustercost.sources.scratch import materialize

NUM_PIVOTS = 16

_MEMBER_KEYS = ["id", "variant"]

# A factory takes a table of members and returns a predicate for which row pairs are linked.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
PairPredicateFactory = Callable[[pa.Table], PairPredicate]


def find_connected_components(
    members: DataFrame,
    features: DataFrame,
    test: PairPredicateFactory,
    chunk_weight: int,
) -> DataFrame:
    """Label each linked ``id`` with its ``component``, the minimum id reachable from it.

    Members are keyed by ``id`` and ``variant``, and an id inherits the edges of all its variants.
    ``members`` provides each member's ``group`` and ``weight``, and ``features`` provides the
    columns that ``test`` needs. Each chunk has a total weight of about ``chunk_weight``.
    """

    def find_edges(assignments: DataFrame) -> DataFrame:
        tiles = (
            features.join(assignments, _MEMBER_KEYS)
            .withColumn("tile", explode("tiles"))
            .drop("tiles")
        )
        sorted_tiles = on_all_tasks(tiles, "group", "tile").sortWithinPartitions(
            "group", "tile"
        )
        return sorted_tiles.mapInArrow(
            make_task(_iter_spanning_edges, test), "component bigint, id bigint"
        )

    members = members.withColumn("weight", least("weight", lit(chunk_weight)))
    num_chunks = ceil(F.sum("weight") / chunk_weight).alias("chunks")
    groups = (
        members.groupBy("group")
        .agg(F.count("*").alias("size"), num_chunks)
        .filter("size > 1")
    )
    members = materialize(join_lookup(members, groups, ["group"]), "group-members")
    components = connected_components(find_edges(_assign_pivot_tiles(members)))
    multi_chunk_members = members.filter("chunks > 1")
    if multi_chunk_members.isEmpty():
        return components
    remaining_edges = find_edges(
        _assign_non_core_tiles(multi_chunk_members, components, chunk_weight)
    )
    return connected_components(
        components.select("component", "id").union(remaining_edges)
    )


def _hash_bucket(num_buckets: Column | str, seed: int) -> Column:
    return pmod(xxhash64("group", *_MEMBER_KEYS, lit(seed)), num_buckets)


def _tile_key(left: Column, right: Column) -> Column:
    return struct(
        least(left, right).alias("first"), greatest(left, right).alias("second")
    )


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its own chunk's tile, and replicate pivots to every chunk's tile."""
    chunk = _hash_bucket("chunks", 0)
    all_chunks = sequence(lit(0), col("chunks") - 1)
    target_chunks = when(_hash_bucket("size", 1) < NUM_PIVOTS, all_chunks).otherwise(
        array(chunk)
    )
    tiles = transform(target_chunks, lambda chunk_id: _tile_key(chunk_id, chunk_id))
    initial_component = col("id").alias("component")
    return members.select(
        "group",
        *_MEMBER_KEYS,
        initial_component,
        chunk.alias("chunk"),
        tiles.alias("tiles")
    )


def _assign_non_core_tiles(
    members: DataFrame, components: DataFrame, chunk_weight: int
) -> DataFrame:
    """Pair each non-core chunk with every chunk. Non-core chunks are numbered before core ones."""
    labelled = members.join(components, "id", "left").select(
        "group", *_MEMBER_KEYS, "weight", coalesce("component", "id").alias("component")
    )
    component_weights = labelled.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups = component_weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("core"),
        ceil(F.max("weight") / chunk_weight).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / chunk_weight).alias("outer"),
    )
    num_core = col("inner")
    num_non_core = col("outer")
    in_core = col("component") == col("core")
    chunk = when(in_core, num_non_core + _hash_bucket(num_core, 0)).otherwise(
        _hash_bucket(num_non_core, 0)
    )
    paired_chunks = sequence(
        lit(0), when(in_core, num_non_core).otherwise(num_non_core + num_core) - 1
    )
    tiles = transform(
        paired_chunks, lambda other_chunk: _tile_key(col("chunk"), other_chunk)
    )
    assignments = join_lookup(
        labelled, groups.filter(num_non_core > 0), ["group"]
    ).withColumn("chunk", chunk)
    return assignments.select(
        "group", *_MEMBER_KEYS, "component", "chunk", tiles.alias("tiles")
    )


def _iter_spanning_edges(
    test: PairPredicateFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by tile, buffering a batch's last tile until it is complete."""
    pending = None
    for batch in batches:
        members = pa.table(batch).flatten()
        members = members if pending is None else pa.concat_tables([pending, members])
        last_tile_start = np.flatnonzero(_tile_start_mask(members))[-1]
        if last_tile_start:
            yield _link_tiles(test, members[:last_tile_start])
        pending = members[last_tile_start:]
    if pending is not None:
        yield _link_tiles(test, pending)


def _tile_start_mask(members: pa.Table) -> np.ndarray:
    return run_start_mask(
        *(members[key].to_numpy() for key in ("group", "tile.first", "tile.second"))
    )


def _link_tiles(test: PairPredicateFactory, members: pa.Table) -> pa.RecordBatch:
    """Compare rows at increasing offsets in all tiles at once, skipping fully connected tiles."""
    are_linked = test(members)
    is_tile_start = _tile_start_mask(members)
    tile_ids = np.cumsum(is_tile_start) - 1
    starts = np.flatnonzero(is_tile_start)
    tile_ends = np.append(starts[1:], len(members))[tile_ids]
    rows = np.arange(len(members))
    # In a two-chunk tile, compare only cross-chunk pairs.
    is_single_chunk = (
        members["tile.first"].to_numpy() == members["tile.second"].to_numpy()
    )
    side = np.where(is_single_chunk, rows, members["chunk"].to_numpy())
    component_ids, nodes = np.unique(
        members["component"].to_numpy(), return_inverse=True
    )
    labels = np.arange(len(component_ids))
    row_labels = nodes
    for offset in count(1):
        rows = rows[rows + offset < tile_ends[rows]]
        if not len(rows):
            break
        left = rows[
            (row_labels[rows] != row_labels[rows + offset])
            & (side[rows] != side[rows + offset])
        ]
        left = left[are_linked(left, left + offset)]
        if len(left):
            labels = merge_labels(labels, nodes[left], nodes[left + offset])
            row_labels = labels[nodes]
            is_disconnected = np.minimum.reduceat(
                row_labels, starts
            ) != np.maximum.reduceat(row_labels, starts)
            rows = rows[is_disconnected[tile_ids[rows]]]
    is_merged = component_ids[labels] != component_ids
    return pa.record_batch(
        {"component": component_ids[labels][is_merged], "id": component_ids[is_merged]}
    )
