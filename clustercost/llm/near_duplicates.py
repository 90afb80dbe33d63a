"""Group near duplicates using MinHash LSH, odd sketch filtering and exact Jaccard verification.

1. One pass reduces each text to a digest of its shingle set, band keys and a 64-byte odd sketch.
   Texts with identical shingle sets are deduplicated to one representative.
2. Representatives that share a band are compared using only their sketches. Those that could reach
   the threshold form candidate clusters.
3. Only texts in candidate clusters are shuffled, and pairs are verified on their full shingle sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, lit, min_by

from clustercost.llm.batches import (
    matrix_to_lists,
    lists_to_matrix,
    with_computed_columns,
)
from clustercost.llm.columns import unwrap_row, wrap_row
from clustercost.llm.linking import PairPredicate, find_connected_components
from clustercost.llm.minhash import MinHashConfig
from clustercost.llm.texts import null_to_empty
from clustercost.operators.components import connected_components
from clustercost.operators.lookups import join_lookup, materialize_lookup
from clustercost.sources.scratch import materialize

DOCS_PER_CHUNK = 1024
# A document with more shingles than this counts as several documents when sizing chunks.
_SHINGLES_PER_WEIGHT_UNIT = 256

_SIGNATURE_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, sketch array<bigint>"
)


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    docs_per_chunk: int = DOCS_PER_CHUNK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Shingles are the distinct n-grams of ``minhash.shingle_words`` words, split on ASCII whitespace
    and compared ignoring ASCII case. A shorter text is a single shingle. ``component_id`` is the
    minimum id in the connected component, and that document is marked ``kept``. The similarity
    threshold is inclusive. ``docs_per_chunk`` bounds task memory and does not affect the result.

    Rows with a null id, null text or no words are never linked and are always kept. Rows that
    share an id are treated as one document, which can be linked through any of its texts.
    """
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), "text")
    hashed = with_computed_columns(
        texts,
        "text",
        partial(_compute_signatures, minhash),
        _SIGNATURE_SCHEMA,
        drop_source=True,
    )
    signatures = materialize(hashed, "signatures")
    valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    representatives, exact_duplicate_edges = _deduplicate_shingle_sets(valid_signatures)
    clusters = _find_candidate_clusters(representatives, minhash, docs_per_chunk)
    near_duplicates = _verify_candidate_clusters(
        texts, clusters, minhash, docs_per_chunk
    )
    components = connected_components(
        near_duplicates.select("component", "id").union(exact_duplicate_edges)
    )
    labelled = join_lookup(signatures, components, ["id"], "digest", how="left")
    component_id = coalesce("component", "id")
    return labelled.select(
        col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, breaking ties by minimum text.

    Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, minhash).filter("doc_id IS NOT NULL")
    duplicates = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicates = materialize_lookup(duplicates.select("doc_id", "kept"))
    rows = docs.select(wrap_row(), "doc_id", null_to_empty("text").alias("text"))
    deduplicated = rows.join(duplicates, "doc_id", "left_anti").select("row")
    repeated_ids = duplicates.filter("kept")
    if not repeated_ids.isEmpty():
        versions = rows.join(repeated_ids, "doc_id", "left_semi").groupBy("doc_id")
        deduplicated = deduplicated.union(
            versions.agg(min_by("row", "text").alias("row")).select("row")
        )
    return unwrap_row(deduplicated)


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the minimum-id signature for each shingle set, and edges to its exact duplicates."""
    if not signatures.groupBy("id").count().filter("count > 1").isEmpty():
        signatures = materialize(signatures.distinct(), "distinct-signatures")
    min_id = F.min("id").alias("first")
    duplicate_digests = signatures.groupBy("digest").agg(
        min_id, F.max("id").alias("last")
    )
    duplicate_digests = duplicate_digests.filter("first < last").select(
        "digest", "first"
    )
    labelled = join_lookup(signatures, duplicate_digests, ["digest"], how="left")
    duplicate_edges = labelled.filter("first < id").select("first", "id")
    return labelled.filter("first IS NULL OR first = id"), duplicate_edges


def _variant_key() -> Column:
    """Return a key that distinguishes different texts with the same id."""
    return F.hash("digest").alias("variant")


def _find_candidate_clusters(
    signatures: DataFrame, minhash: MinHashConfig, docs_per_chunk: int
) -> DataFrame:
    """Cluster documents that share an LSH band and have similar sketches."""
    bucket = explode("bands").alias("group")
    members = signatures.select(bucket, "id", _variant_key(), lit(1).alias("weight"))
    sketches = signatures.select("id", _variant_key(), "n_shingles", "sketch")
    return find_connected_components(
        members, sketches, partial(_make_sketch_predicate, minhash), docs_per_chunk
    )


def _verify_candidate_clusters(
    texts: DataFrame, clusters: DataFrame, minhash: MinHashConfig, docs_per_chunk: int
) -> DataFrame:
    """Link documents within each cluster whose exact Jaccard similarity meets the threshold."""
    clustered = texts.join(materialize_lookup(clusters), "id").distinct()
    hashed = with_computed_columns(
        clustered, "text", partial(_compute_signatures, minhash), _SIGNATURE_SCHEMA
    )
    candidates = (
        hashed.filter("n_shingles > 0")
        .select("*", _variant_key())
        .drop("digest", "bands")
    )
    candidates = materialize(candidates, "candidates")
    weight = ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT).alias("weight")
    members = candidates.select(
        col("component").alias("group"), "id", "variant", weight
    )
    predicate_factory = partial(_make_jaccard_predicate, minhash)
    return find_connected_components(
        members, candidates.drop("component"), predicate_factory, docs_per_chunk
    )


def _compute_signatures(minhash: MinHashConfig, texts: pa.Array) -> list[pa.Array]:
    sets = minhash.shingle_sets(texts)
    sizes = np.array([len(shingles) for shingles in sets])
    samples = minhash.sample(
        [shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets]
    )
    digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
    bands = minhash.band_keys(samples)
    sketches = minhash.odd_sketches(samples)
    return [pa.array(sizes), digests, matrix_to_lists(bands), matrix_to_lists(sketches)]


def _make_sketch_predicate(minhash: MinHashConfig, members: pa.Table) -> PairPredicate:
    """Build a predicate that prefilters pairs by set size ratio and sketch similarity."""
    sizes = members["n_shingles"].to_numpy()
    sketches = lists_to_matrix(members["sketch"])
    cutoff = minhash.least_plausible_estimate()

    def are_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_left, n_right = sizes[left], sizes[right]
        passes_size_filter = 100 * np.minimum(
            n_left, n_right
        ) >= minhash.percent * np.maximum(n_left, n_right)
        return passes_size_filter & (
            minhash.estimate(sketches[left], sketches[right]) >= cutoff
        )

    return are_candidates


def _make_jaccard_predicate(minhash: MinHashConfig, members: pa.Table) -> PairPredicate:
    """Build a predicate that checks exact Jaccard similarity after the sketch prefilter."""
    are_candidates = _make_sketch_predicate(minhash, members)
    sets = minhash.shingle_sets(members["text"].combine_chunks())

    def is_similar(left: int, right: int) -> bool:
        combined = np.concatenate([sets[left], sets[right]])
        combined.sort(kind="stable")
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return 100 * intersection_size >= minhash.percent * (
            len(combined) - intersection_size
        )

    def are_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        linked = are_candidates(left, right)
        linked[linked] = list(
            map(is_similar, left[linked].tolist(), right[linked].tolist())
        )
        return linked

    return are_linked
