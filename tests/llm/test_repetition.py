"""Test suffix arrays against a naive sort and repetition metrics against n-gram counts."""

import random
from collections import Counter
from itertools import count
from os.path import commonprefix

import numpy as np
import pytest

from clustercost.llm import queries, suffix_arrays
from clustercost.llm.repetition import judge_repetition
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpora, plain


@pytest.mark.parametrize("alphabet", [1, 2, 3, 50])
def test_suffix_and_lcp_arrays_match_naive_sort(alphabet):
    rng = random.Random(alphabet)
    for length in range(80):
        text = [*rng.choices(range(alphabet), k=length), -1]
        order = sorted(range(len(text)), key=lambda i: text[i:])
        expected_lcp = [
            len(commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])
        ]
        assert suffix_arrays.build_suffix_array(np.array(text)).tolist() == order
        lcp = suffix_arrays.build_lcp_array(np.array(text), np.array(order))
        assert lcp.tolist() == [0, *expected_lcp]


def reference_repetition_metrics(text: str | None) -> tuple:
    words = plain.words(text)
    ngram_counts = Counter(plain.sliding_windows(words, 5))
    starts = (
        i
        for i, ngram in enumerate(plain.sliding_windows(words, 5))
        if ngram_counts[ngram] > 1
    )
    covered = {start + offset for start in starts for offset in range(5)}
    is_unique = (
        len(set(plain.sliding_windows(words, n))) > len(words) - n for n in count(5)
    )
    longest_repeat = (
        next(n for n, unique in enumerate(is_unique, 4) if unique) if covered else 0
    )
    lines = [line for line in (text or "").split("\n") if plain.words(line)]
    chars = sum(map(len, words))
    repeat_chars = sum(len(words[i]) for i in covered)
    fails_word_checks = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    passes_filter = (
        not fails_word_checks
        and 100 * repeat_chars <= 30 * chars
        and longest_repeat <= 200
    )
    symbols, repeated_lines = sum(map((text or "").count, "#*$%&|<>")), len(
        lines
    ) - len(set(lines))
    counts = len(words), chars, symbols, repeated_lines, len(covered)
    return *counts, fails_word_checks, passes_filter, repeat_chars, longest_repeat


def test_repetition_metrics_match_reference(spark, small_data, tmp_path):
    texts = corpora.generate_random_texts(
        ["a ", "é\n", "#|\t", " \n", "a\r\n"], 400, 70
    )
    rows = corpora.with_edge_case_rows(texts) + corpora.read_sample_rows(small_data)
    report = queries.repetition_verdicts(spark, corpora.write_documents(tmp_path, rows))
    assert_same_rows(
        report, [(doc_id, *reference_repetition_metrics(text)) for doc_id, text in rows]
    )


def test_filter_thresholds_at_boundary_values(spark):
    def make_repeated_text(passage: list[str], gap_length: int) -> str:
        return " ".join([*passage, *corpora.generate_words(2, gap_length), *passage])

    cases = {
        " ".join(corpora.generate_words(1, 9)): False,
        " ".join(corpora.generate_words(1, 10)): True,
        make_repeated_text(corpora.generate_words(1, 5), 40): True,
        make_repeated_text(corpora.generate_words(1, 5), 39): False,
        make_repeated_text(
            [word * 3 for word in corpora.generate_words(1, 5)], 70
        ): True,
        make_repeated_text(
            [word * 3 for word in corpora.generate_words(1, 5)], 69
        ): False,
        make_repeated_text(corpora.generate_words(1, 200), 5000): True,
        make_repeated_text(corpora.generate_words(1, 201), 5000): False,
    }
    result = judge_repetition(corpora.documents(spark, enumerate(cases)))
    assert_same_rows(result.select("text", "kept"), cases.items())


def test_long_run_of_one_word_counts_as_single_repeat(spark):
    result = judge_repetition(corpora.documents(spark, [(1, "la " * 800_000)]))
    metrics = result.select("n_words", "n_repeat_words", "longest_repeat", "kept")
    assert collect_rows(metrics) == [(800_000, 800_000, 799_999, False)]
