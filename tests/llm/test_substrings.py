"""Substring deduplication matches a dict-based reference; the sketch has no false negatives."""

import random

import numpy as np

from clustercost.llm import count_min, queries
from clustercost.llm.substrings import remove_repeated_passages
from clustercost.llm.texts import sha256, normalize_whitespace
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpora, plain


def reference_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in plain.sliding_windows(plain.words(text), window_size):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed_indices = plain.words(text), set()
        for i, window in enumerate(plain.sliding_windows(words, window_size)):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                removed_indices.update(range(i, i + window_size))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append(
            (doc_id, len(words), len(removed_indices), plain.sha256(deduped_text))
        )
    return results


def test_dedup_with_fifty_word_windows_matches_reference(spark, medium_data, tmp_path):
    passage = corpora.generate_words(0, 60)
    texts = [
        " ".join([*corpora.generate_words(n, 5), *passage[:n], "end"])
        for n in (60, 49, 50, 51)
    ]
    rows = corpora.with_edge_case_rows(
        [*texts, "la " * 100_000, "la\n" * 50, texts[0].upper()]
    )
    rows += [
        (doc_id + 100, text) for doc_id, text in corpora.read_sample_rows(medium_data)
    ]
    report = queries.repeated_passages(spark, corpora.write_documents(tmp_path, rows))
    assert_same_rows(report, reference_substring_dedup(rows, 50))


def test_dedup_matches_reference_with_many_blocks_and_sketch_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(count_min, "COUNTERS_PER_KEY", 0.5)
    rng = random.Random(2)
    texts = corpora.generate_random_texts(
        ["a ", "b\n", "c ", "d  ", "é\t", "A "], 500, 25
    )
    rows = [(rng.choice([None, *range(-150, 150), 2**62]), text) for text in texts]
    docs = corpora.documents(spark, rows)
    deduped = remove_repeated_passages(
        docs, window=5, block_bytes=400, shard_bytes=1000
    )
    report = deduped.select(
        "doc_id", "n_words", "n_removed", sha256(normalize_whitespace("text"))
    )
    assert_same_rows(report, reference_substring_dedup(rows, 5))


def test_dedup_matches_reference_on_skewed_input(spark):
    rows = [(7, "a b c d")] * 100 + [
        (doc_id, f"{doc_id} b c d") for doc_id in range(200)
    ]
    deduped = remove_repeated_passages(
        corpora.documents(spark, rows), window=3, block_bytes=100
    )
    report = deduped.select(
        "doc_id", "n_words", "n_removed", sha256(normalize_whitespace("text"))
    )
    assert_same_rows(report, reference_substring_dedup(rows, 3))


def test_dedup_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", " x\n\na b\tc  y\r\n", "é a b c ", "a b c", None, "p q r p q r"]
    deduped = remove_repeated_passages(
        corpora.documents(spark, enumerate(texts)), window=3
    )
    remaining_texts = [
        text for _, text in sorted(collect_rows(deduped.select("doc_id", "text")))
    ]
    assert remaining_texts == ["a b c", " x\n\ny\r\n", "é ", "", None, "p q r p q r"]


def test_merged_sketches_never_underestimate_and_rarely_overestimate():
    partitions = np.random.default_rng(0).integers(0, 2**18, (5, 10_000)) * 1021
    merged = count_min.MergedShardSketch(
        0, [count_min.build_sparse_sketches(keys)[0] for keys in partitions]
    )
    keys, counts = np.unique(partitions, return_counts=True)
    overcounts = merged.estimate(keys) - np.minimum(counts, 2)
    assert overcounts.min() == 0 and overcounts.mean() < 0.02
