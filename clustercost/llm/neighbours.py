"""Approximate maximum inner product search over a sharded vector index.

Each query is routed to the shards that contain its top-ranked inverted lists. Each task adaptively
scans the probed lists of one shard for a bounded block of queries, so neither large nor frequently
probed lists cause task skew. Per-shard results are reduced to the top k before the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from clustercost.llm.batches import lists_to_matrix, run_start_mask, slices, make_task
from clustercost.llm.dimension_scan import RotatedVectors, TopKScan, inner_products
from clustercost.llm.vector_index import (
    IndexLayout,
    VectorIndex,
    sample_vectors,
    get_valid_vectors,
)
from clustercost.operators.lookups import materialize_lookup
from clustercost.operators.staging import on_all_tasks
from clustercost.sources.scratch import materialize

_RESULTS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROUTES_SCHEMA = "query_id bigint, shard bigint, lists array<int>"
_VALUES_PER_SLICE = 2**16


@dataclass(frozen=True)
class SearchConfig:
    """Result count and recall settings for nearest neighbour search.

    Unless ``probes`` is set, up to ``trial_queries`` queries are run by brute force, and enough
    lists are probed to cover ``target_recall`` of their true neighbours. A candidate is pruned
    once its partial distance exceeds the threshold by ``sigmas`` standard deviations.
    """

    k: int = 20
    probes: int | None = None
    target_recall: float = 0.97
    trial_queries: int = 200
    sigmas: float = 2.6
    queries_per_task: int = 1024


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` results per ``query_id``.

    Queries need ``vec_id`` and ``embedding`` columns; other columns are ignored. Invalid queries
    and those whose dimension differs from the index return no rows. Results exclude the query's
    own id, and include all other vectors if there are at most ``k``. Scores are exact
    double-precision inner products of the original vectors, with ties broken by ascending id.
    """
    valid_queries = _filter_valid_queries(index, queries)
    probes = search.probes or _estimate_probe_count(index, valid_queries, search)
    routes = valid_queries.mapInArrow(
        make_task(_route_queries, index.layout, probes, search.k), _ROUTES_SCHEMA
    )
    routes = materialize(routes, "routes")
    num_blocks = ceil(count("*") / search.queries_per_task).alias("blocks")
    blocks_per_shard = materialize_lookup(routes.groupBy("shard").agg(num_blocks))
    routed_queries = (
        routes.join(valid_queries.toDF("query_id", "query"), "query_id")
        .join(blocks_per_shard, "shard")
        .withColumn("block", pmod(xxhash64("query_id"), "blocks"))
    )
    block_id = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    replicated_rows = index.rows.join(blocks_per_shard, "shard").select(
        *index.rows.columns, block_id
    )
    shards, query_blocks = (
        on_all_tasks(df, "shard", "block").groupBy("shard", "block")
        for df in (replicated_rows, routed_queries)
    )
    scan = make_task(_scan_shard, index.layout.rotation, search)
    return _select_top_k(
        shards.cogroup(query_blocks).applyInArrow(scan, _RESULTS_SCHEMA), search.k
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    search: SearchConfig = SearchConfig(),
) -> float:
    """Return the fraction of true neighbours present in ``results``, or 1 if there are none.

    Ground truth comes from a brute-force search over all indexed vectors, for up to
    ``trial_queries`` queries sampled independently of those used to tune the probe count.
    """
    sample = sample_vectors(
        _filter_valid_queries(index, queries), search.trial_queries, seed=2
    ).toArrow()
    if not len(sample):
        return 1.0
    hits = results.select("query_id", "vec_id", lit(1.0).alias("hit"))
    compared = _brute_force_search(index, sample, search.k).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return compared.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _filter_valid_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    return get_valid_vectors(queries).filter(
        size("embedding") == len(index.layout.rotation)
    )


def _select_top_k(results: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = results.withColumn("rank", row_number().over(nearest_first))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _brute_force_search(index: VectorIndex, sample: pa.Table, k: int) -> DataFrame:
    score_all = make_task(
        _score_all, sample["vec_id"].to_numpy(), lists_to_matrix(sample["embedding"]), k
    )
    return _select_top_k(
        index.rows.select("vec_id", "embedding").mapInArrow(score_all, _RESULTS_SCHEMA),
        k,
    )


def _estimate_probe_count(
    index: VectorIndex, valid_queries: DataFrame, search: SearchConfig
) -> int:
    """Estimate from a query sample how many lists to probe to reach the target recall."""
    sample = sample_vectors(valid_queries, search.trial_queries, seed=1).toArrow()
    if not len(sample):
        return 1
    # Safe to broadcast: the ground truth has at most k rows per sampled query.
    ground_truth = broadcast(_brute_force_search(index, sample, search.k))
    neighbour_lists = (
        index.rows.join(ground_truth, "vec_id").select("query_id", "list").toArrow()
    )
    probe_ranks = np.argsort(
        index.layout.probe_order(lists_to_matrix(sample["embedding"])), axis=1
    )
    query_indices = pc.index_in(
        neighbour_lists["query_id"], sample["vec_id"]
    ).to_numpy()
    depths = np.sort(probe_ranks[query_indices, neighbour_lists["list"].to_numpy()]) + 1
    return (
        int(depths[math.ceil(search.target_recall * len(depths)) - 1])
        if len(depths)
        else 1
    )


def _score_all(
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = lists_to_matrix(batch["embedding"])
        approx_scores = queries @ vectors.T
        # Keep candidates within rounding error of the top k, plus one to allow for a self-match.
        kth = max(len(ids) - k - 1, 0)
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - 1e-9 * np.abs(
            approx_scores
        ).max(axis=1)
        for query_id, query, is_candidate in zip(
            query_ids, queries, approx_scores >= cutoff[:, None]
        ):
            candidates = np.flatnonzero(is_candidate & (ids != query_id))
            scores = inner_products(query, vectors[candidates])
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            columns = [
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                scores[top_k],
            ]
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _route_queries(
    layout: IndexLayout, probes: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each query to its lists by shard, probing more lists if needed for ``k`` results."""
    list_sizes = np.diff(layout.offsets)
    fields = {
        "query_id": pa.int64(),
        "shard": pa.int64(),
        "lists": pa.list_(pa.int32()),
    }
    for batch in batches:
        for chunk in slices(batch["embedding"], _VALUES_PER_SLICE):
            probe_orders = layout.probe_order(
                lists_to_matrix(batch["embedding"][chunk])
            ).astype(np.int32)
            depths = np.maximum(
                (np.cumsum(list_sizes[probe_orders], axis=1) <= k).sum(axis=1) + 1,
                probes,
            )
            routes = [
                {"query_id": query_id, "shard": shard, "lists": list_ids}
                for query_id, order, depth in zip(
                    batch["vec_id"][chunk].to_pylist(), probe_orders, depths
                )
                for shard, list_ids in layout.shards_of(order[:depth])
            ]
            yield pa.RecordBatch.from_pylist(routes, pa.schema(fields))


def _scan_shard(
    rotation: np.ndarray, search: SearchConfig, shard: pa.Table, askers: pa.Table
) -> pa.Table:
    if not len(shard) or not len(askers):
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )
    # Pruning depends on scan order, so sort to keep results deterministic across task retries.
    shard = shard.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    queries = RotatedVectors(
        askers["query_id"].to_numpy(), lists_to_matrix(askers["query"]), rotation
    )
    candidates = RotatedVectors(
        shard["vec_id"].to_numpy(), lists_to_matrix(shard["embedding"]), rotation
    )
    scan = TopKScan(queries, candidates, search.k, search.sigmas)
    list_ids = shard["list"].to_numpy()
    for list_id, query_indices in _group_queries_by_list(
        askers["lists"].combine_chunks()
    ):
        scan.probe(
            query_indices, np.arange(*np.searchsorted(list_ids, [list_id, list_id + 1]))
        )
    is_filled = scan.scores > -np.inf
    query_ids = queries.ids.repeat(is_filled.sum(axis=1))
    columns = [query_ids, scan.ids[is_filled], scan.scores[is_filled]]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _group_queries_by_list(
    probed_lists: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Group queries by probed list, top-ranked lists first to tighten pruning thresholds early."""
    list_ids = probed_lists.flatten().to_numpy()
    query_indices = probed_lists.value_parent_indices().to_numpy()
    is_secondary_probe = ~run_start_mask(query_indices)
    order = np.lexsort((list_ids, is_secondary_probe))
    starts = np.flatnonzero(run_start_mask(list_ids[order], is_secondary_probe[order]))
    return zip(
        list_ids[order][starts].tolist(), np.split(query_indices[order], starts[1:])
    )
