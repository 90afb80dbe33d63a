"""Test nearest-neighbour search for high recall and exact scores against brute force."""

import math

import numpy as np
import pyarrow
import pyarrow.parquet
import pytest

from clustercost.llm import queries
from clustercost.llm.dimension_scan import RotatedVectors, TopKScan
from clustercost.llm.neighbours import (
    SearchConfig,
    measure_recall,
    find_nearest_neighbours,
)
from clustercost.llm.vector_index import build_index
from clustercost.sources.tables import table_path
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpora

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def validate_and_compute_recall(neighbours, vectors: np.ndarray) -> float:
    """Validate ranks and scores and return recall against brute force. IDs are row indices."""
    hits, rows = 0, sorted(collect_rows(neighbours))
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = sorted(
            set(range(len(vectors))) - {query_id}, key=lambda i: (-scores[i], i)
        )[:20]
        _, ranks, ids, actual_scores = zip(*(row for row in rows if row[0] == query_id))
        assert (
            ranks == tuple(range(1, 21)) and query_id not in ids and len(set(ids)) == 20
        )
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(ids) == sorted(ids, key=lambda i: (-scores[i], i))
        hits += len(set(ids) & set(expected_ids))
    return hits / len(rows)


def test_recall_on_sample_embeddings(spark, large_data):
    table = pyarrow.parquet.read_table(table_path(large_data, "embeddings")).sort_by(
        "vec_id"
    )
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, large_data), vectors
        )
        >= 0.93
    )


def test_recall_with_skewed_norms_and_duplicate_vectors_in_small_shards(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 40)) * rng.lognormal(size=(1500, 1))
    vectors[::3] = 3 * vectors[0]
    vectors = vectors.astype(np.float32)
    table = pyarrow.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    embeddings = spark.createDataFrame(table)
    index = build_index(embeddings, shard_values=4000)
    query_df = embeddings.filter("vec_id % 20 = 0")
    sizes = [size for _, size in collect_rows(index.rows.groupBy("shard").count())]
    assert sum(sizes) == len(vectors) and max(sizes) < 150
    neighbours = find_nearest_neighbours(
        index, query_df, SearchConfig(queries_per_task=30)
    )
    recall = validate_and_compute_recall(neighbours, vectors.astype(float))
    assert recall >= 0.93 and measure_recall(
        index, query_df, neighbours
    ) == pytest.approx(recall)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid = (
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [9.0] * 3,
    )
    rows = [
        *valid,
        (None, [9.0, 9.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid, 1)),
    ]
    embeddings = corpora.with_placeholder_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "list", "score"
    )
    query_df = embeddings.filter("vec_id % 20 = 0")
    neighbours = find_nearest_neighbours(build_index(embeddings), query_df)
    assert_same_rows(neighbours, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])
    for undersized_df in (embeddings.limit(0), embeddings.filter("vec_id = 0")):
        assert find_nearest_neighbours(build_index(undersized_df), query_df).isEmpty()


def test_prunes_most_candidates_before_scoring():
    rng = np.random.default_rng(1)
    rotation, _ = np.linalg.qr(rng.normal(size=(64, 64)))
    vectors = RotatedVectors(np.arange(3000), rng.normal(size=(3000, 64)), rotation)
    scan = TopKScan(vectors, vectors, k=5, sigmas=2.6)
    query_indices = np.arange(10)
    scan.probe(query_indices, np.arange(2000))
    unpruned, _ = scan.survivors(query_indices, np.arange(2000, 3000))
    assert 0 < len(unpruned) < 100
