"""Test near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow
import pytest

from clustercost.llm import queries
from clustercost.llm.minhash import MinHashConfig
from clustercost.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm import corpora, plain


def shingles(text: str | None) -> set[tuple]:
    words = plain.words(plain.ascii_lower(text))
    return set(plain.sliding_windows(words, min(5, len(words)))) if words else set()


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingle_sets
        if doc_id is not None and ngrams
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        if not left.isdisjoint(right) and 100 * len(left & right) >= 75 * len(
            left | right
        ):
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(ngrams), components[doc_id], components[doc_id] == doc_id)
        for doc_id, ngrams in shingle_sets
    ]


def replace_random_words(words: list[str], count: int, rng: random.Random) -> str:
    positions = set(rng.sample(range(len(words)), count))
    return " ".join(
        str(rng.random()) if i in positions else word for i, word in enumerate(words)
    )


def test_groups_match_pairwise_comparison(spark, small_data, tmp_path):
    exactly_at_threshold = [
        " ".join(corpora.generate_words(1, length)) for length in (104, 79)
    ]
    below_threshold = [
        " ".join(corpora.generate_words(2, length)) for length in (104, 78)
    ]
    chain = [
        " ".join(corpora.generate_words(3, 300)[start : start + 100])
        for start in range(200, 0, -10)
    ]
    short = ["Two words", "two\tWORDS", "two words more", "Été", "été", "", None]
    very_long = [
        " ".join(corpora.generate_words(4, length)) for length in (90_000, 100_000)
    ]
    rows = corpora.with_edge_case_rows(
        [*exactly_at_threshold, *below_threshold, *chain, *short, *very_long]
    )
    rows += [
        (doc_id + 100, text) for doc_id, text in corpora.read_sample_rows(small_data)
    ]
    report = queries.near_duplicates(spark, corpora.write_documents(tmp_path, rows))
    assert_same_rows(report, reference_duplicate_groups(rows))


def test_groups_spanning_multiple_chunks_stay_connected(spark):
    rng = random.Random(7)
    words = corpora.generate_words(0, 100)
    texts = [replace_random_words(words, rng.randint(0, 4), rng) for _ in range(150)]
    for _ in range(40):
        outlier = replace_random_words(words, 6, rng)
        texts += [outlier, replace_random_words(outlier.split(), 2, rng)]
    rows = [(rng.randrange(-2000, 2000), text) for text in texts]
    groups = near_duplicate_groups(corpora.documents(spark, rows), docs_per_chunk=12)
    assert_same_rows(groups, reference_duplicate_groups(rows))


def test_duplicate_rows_and_hot_ids_are_not_self_paired(spark):
    words = corpora.generate_words(0, 100)
    rows = [(5, " ".join(words))] * 5000 + [(9, f"text {i}") for i in range(5000)]
    rows += [(7, " ".join(words[:90])), (8, "TEXT 17")]
    groups = near_duplicate_groups(corpora.documents(spark, rows))
    counts = groups.groupBy("doc_id", "component_id").count()
    assert_same_rows(counts, [(5, 5, 5000), (7, 5, 1), (8, 8, 1), (9, 8, 5000)])


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "A B"),
        (1, "A B"),
        (3, "c"),
        (None, "c"),
        (4, None),
        (5, None),
    ]
    deduplicated = drop_near_duplicates(corpora.documents(spark, rows))
    assert_same_rows(
        deduplicated, [(1, "A B"), (3, "c"), (None, "c"), (4, None), (5, None)]
    )


@pytest.mark.parametrize("shared", [150, 180, 196])
def test_sketch_estimates_and_band_collision_rates_match_theory(shared):
    minhash = MinHashConfig()
    similarity = shared / 200
    texts = [
        " ".join(corpora.generate_words(seed, n + 4))
        for n in (200, shared)
        for seed in range(300)
    ]
    samples = minhash.sample(minhash.shingle_sets(pyarrow.array(texts)))
    estimates = minhash.estimate(*np.split(minhash.odd_sketches(samples), 2))
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() < 0.08 * (1 - similarity) ** 0.5
    assert estimates.min() > minhash.least_plausible_estimate()
    band_collisions = np.equal(*np.split(minhash.band_keys(samples), 2))
    assert band_collisions.mean() == pytest.approx(similarity**5, abs=0.02)
