"""Test that packing preserves all tokens, respects constraints and picks the best-fit bin."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, lit

from clustercost.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from tests.comparing import assert_same_rows, collect_dicts, collect_rows
from tests.llm import corpora

DOCS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


@pytest.mark.parametrize("per_source", [1, 2])
@pytest.mark.parametrize("seed", range(5))
def test_successor_search_matches_brute_force(seed, per_source):
    rng, bins, expected = random.Random(seed), [], []
    labels = ([None, *"aaabcde"], [None, *range(40)])
    pieces = [(rng.randint(1, 50), *map(rng.choice, labels)) for _ in range(300)]
    for size, source, cluster in pieces:
        candidates = [
            bin_
            for bin_ in bins
            if bin_["room"] >= size
            if bin_["held"][source] < per_source and not bin_["held"][cluster]
        ]
        if not candidates:
            bins.append({"number": len(bins), "room": 50, "held": Counter()})
        best_bin = min(candidates or bins[-1:], key=lambda bin_: bin_["room"])
        expected.append((best_bin["number"], 50 - best_bin["room"]))
        best_bin["room"] -= size
        best_bin["held"].update({source, cluster} - {None})
    assert list(pack_best_fit(50, *zip(*pieces), per_source)) == expected


def test_preserves_tokens_and_constraints_with_skewed_source_and_cluster(spark):
    rng = random.Random(0)
    rows = [
        (i, rng.choice([rng.randint(1, 90), 250]), f"s{i % 3 and i % 17}", i % 4 and i)
        for i in range(3000)
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    packed = pack_documents(docs, 100, pieces_per_pool=1000)
    sequences = defaultdict(list)
    token_counts = Counter()
    for piece in sorted(collect_dicts(packed), key=lambda piece: piece["position"]):
        preceding = sequences[piece["sequence_id"]]
        assert piece["position"] == sum(prev["n_tokens"] for prev in preceding)
        assert piece["position"] + piece["n_tokens"] <= 100
        assert not any(
            prev[key] == piece[key]
            for prev in preceding
            for key in ("source", "cluster")
        )
        preceding.append(piece)
        token_counts[piece["doc_id"]] += piece["n_tokens"]
    assert token_counts == {doc_id: length for doc_id, length, _, _ in rows}
    assert token_counts.total() > 0.97 * 100 * len(sequences)
    reordered = docs.repartition(5).sortWithinPartitions(desc("doc_id"))
    assert_same_rows(
        pack_documents(reordered, 100, pieces_per_pool=1000), collect_rows(packed)
    )


def test_duplicate_rows_across_pools_are_each_packed_once(spark):
    docs = spark.createDataFrame([(1, 25, "a", 1)] * 333, DOCS_SCHEMA)
    packed = pack_documents(docs, 10, pieces_per_pool=64)
    pieces = packed.groupBy("token_start", "n_tokens")
    counts = pieces.agg(count("*"), count_distinct("sequence_id"))
    assert_same_rows(counts, [(0, 10, 333, 333), (10, 10, 333, 333), (20, 5, 333, 333)])


def test_packs_all_edge_case_rows(spark):
    rows = [
        (1, 25, "a", 1),
        *[(2, 4, "b", 2)] * 2,
        (None, 1, None, None),
        (3, None, "c", 3),
    ]
    docs = corpora.with_placeholder_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "pool", "length", "position"
    )
    assert_same_rows(
        pack_documents(docs, 10).drop("source", "cluster"),
        [
            *((1, 0, 10, 0, 0), (1, 10, 10, 1, 0)),
            *((1, 20, 5, 2, 0), (2, 0, 4, 2, 5), (None, 0, 1, 2, 9)),
            *((2, 0, 4, 3, 0), (3, 0, 0, 3, 4)),
        ],
    )
    assert pack_documents(docs.limit(0)).isEmpty()


def test_assembles_sequences_from_packed_pieces(spark):
    rows = [(1, [10, 11, 12, 13, 14]), (2, [20, 21]), (3, [])]
    encoded = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    packed = pack_documents(encoded, 4, F.size("ids"), lit(None), lit(None))
    expected = [(0, [10, 11, 12, 13], [1], [0]), (1, [20, 21, 14], [2, 1], [0, 2])]
    assert_same_rows(assemble_sequences(packed, encoded), expected)
