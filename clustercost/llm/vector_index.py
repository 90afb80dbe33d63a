"""An inverted file (IVF) vector index, stored as a table of size-bounded shards."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from clustercost.llm.batches import (
    lists_to_matrix,
    sizes_to_offsets,
    with_computed_columns,
)
from clustercost.llm.dimension_scan import normalize_vectors
from clustercost.session import shuffle_partitions
from clustercost.sources.scratch import materialize

SAMPLE_VALUES = 2**22
SHARD_VALUES = 2**19
_MIN_SHARD_ROWS = 256
_SAMPLES_PER_LIST = 16
_KMEANS_ITERATIONS = 10
_MATMUL_BATCH_ROWS = 1024


@dataclass(frozen=True)
class IndexLayout:
    """Lightweight index metadata that is sent to every task.

    Inverted lists are concatenated and split into shards of ``shard_rows`` rows, so small lists
    share a shard and a hot list spans several. List i starts at position ``offsets[i]``.
    """

    centroids: np.ndarray
    rotation: np.ndarray
    offsets: np.ndarray
    shard_rows: int

    def probe_order(self, vectors: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, by descending cosine similarity to the centroid."""
        return np.argsort(
            -(normalize_vectors(vectors)[0] @ self.centroids.T), axis=1, kind="stable"
        )

    def shards_of(self, list_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group ``list_ids`` by the shards that hold their rows, preserving the input order."""
        list_ids = list_ids[self.offsets[list_ids] < self.offsets[list_ids + 1]]
        first_shards = self.offsets[list_ids] // self.shard_rows
        shard_counts = (
            (self.offsets[list_ids + 1] - 1) // self.shard_rows - first_shards + 1
        )
        shards = np.arange(shard_counts.sum()) + (
            first_shards - sizes_to_offsets(shard_counts)[:-1]
        ).repeat(shard_counts)
        order = np.argsort(shards, kind="stable")
        distinct_shards, starts = np.unique(shards[order], return_index=True)
        return zip(
            distinct_shards.tolist(),
            np.split(list_ids.repeat(shard_counts)[order], starts[1:]),
        )


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors as ``rows`` of (vec_id, embedding, list, shard), with their layout."""

    rows: DataFrame
    layout: IndexLayout


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid double-precision ``embedding`` per ``vec_id``.

    Drops rows with a null id, and vectors that are null, zero, or contain a null or non-finite
    component. Rows that share an id are deduplicated by keeping the minimum vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    by_id = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    return by_id.agg(F.min(vector).alias("embedding"))


def sample_vectors(vectors: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most ``limit`` vectors deterministically by hashing their ids."""
    id_hash = xxhash64("vec_id", lit(seed))
    candidates = vectors.filter(
        pmod(id_hash, lit(vectors.count() // (2 * limit) + 1)) == 0
    )
    return candidates.orderBy(id_hash, "vec_id").limit(limit)


def build_index(
    embeddings: DataFrame,
    sample_values: int = SAMPLE_VALUES,
    shard_values: int = SHARD_VALUES,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid vectors of the most common length, breaking ties by the shorter length.

    Centroids are fitted by spherical k-means on a sample of at most ``sample_values`` floats,
    which also bounds their size. There are about sqrt(n) lists, capped by the sample size. A shard
    holds about ``shard_values`` floats, or fewer if tasks would otherwise be idle.
    """
    vectors = materialize(get_valid_vectors(embeddings), "vectors")
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimensions, num_vectors = length_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    vectors = vectors.filter(F.size("embedding") == dimensions)
    centroids = np.ones((1, dimensions))
    if num_vectors:
        sample = sample_vectors(
            vectors, sample_values // dimensions + 1, seed
        ).toArrow()
        num_lists = min(math.isqrt(num_vectors), len(sample) // _SAMPLES_PER_LIST + 1)
        centroids = _fit_centroids(lists_to_matrix(sample["embedding"]), num_lists)

    assigned_df = with_computed_columns(
        vectors, "embedding", partial(_assign_to_lists, centroids), "list int"
    )
    assigned_df = materialize(assigned_df, "vector-index")
    list_sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in assigned_df.groupBy("list").count().collect():
        list_sizes[list_id] = size
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )
    rows_per_partition = max(
        num_vectors // shuffle_partitions(embeddings.sparkSession), _MIN_SHARD_ROWS
    )
    shard_rows = min(rows_per_partition, shard_values // dimensions) + 1
    layout = IndexLayout(centroids, rotation, sizes_to_offsets(list_sizes), shard_rows)
    start, end = (lit(layout.offsets)[col("list") + step] for step in (0, 1))
    position = start + pmod(xxhash64("vec_id"), end - start)
    return VectorIndex(
        assigned_df.withColumn("shard", floor(position / layout.shard_rows)), layout
    )


def _fit_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    unit_vectors, _ = normalize_vectors(sample)
    centroids = unit_vectors[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(centroids, unit_vectors), unit_vectors)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero], _ = normalize_vectors(sums[is_nonzero])
    return centroids


def _find_nearest_centroids(
    centroids: np.ndarray, unit_vectors: np.ndarray
) -> np.ndarray:
    batches = np.split(
        unit_vectors, range(_MATMUL_BATCH_ROWS, len(unit_vectors), _MATMUL_BATCH_ROWS)
    )
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _assign_to_lists(centroids: np.ndarray, vectors: pa.Array) -> list[np.ndarray]:
    return [
        _find_nearest_centroids(
            centroids, normalize_vectors(lists_to_matrix(vectors))[0]
        ).astype(np.int32)
    ]
