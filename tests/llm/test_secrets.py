"""Test secret scanning against reference regexes and a naive entropy calculation.

All credentials are synthetic test data.
"""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from clustercost.llm import queries, secrets
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import corpora, plain

RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
FRAGMENTS = (
    *(
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "ſecret",
        "to\u212aen",
        "=",
        " : ",
        '"',
        "'",
        " ",
    ),
    *(
        "AKIA",
        "QWERTY",
        "1234567",
        "0123456789abcdef",
        "deadbeefdeadbee",
        "f",
        "é",
        "🙂",
        "\n",
    ),
)
RANDOM_KEY = "q7Zp2LxV9mKc4RtY8bNw3HsD6gJf1AeU"


def test_known_secret_formats_match_reference_regexes(spark, medium_data, tmp_path):
    texts = corpora.generate_random_texts(FRAGMENTS, 1500, 40)
    long_texts = [
        "token=12345678 é " * 30_000,
        "a" * 1_000_000,
        "token=token:abcdefghij",
    ]
    rows = corpora.with_edge_case_rows(
        [*texts, *long_texts]
    ) + corpora.read_sample_rows(medium_data)
    report = queries.secret_spans(spark, corpora.write_documents(tmp_path, rows))
    expected = [(doc_id, *plain.span_summary(text, RULES)) for doc_id, text in rows]
    assert_same_rows(report.drop("spans"), expected)


@pytest.mark.parametrize(
    "characters", secrets.CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_per_window_calculation(spark, characters):
    rng, width = random.Random(1), characters.window

    def entropy(window) -> float:
        return -sum(n / width * math.log2(n / width) for n in Counter(window).values())

    alphabets = (characters.alphabet[: rng.randint(1, 70)] for _ in range(40))
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(width, 90)))
        for alphabet in alphabets
    ]
    docs = corpora.documents(spark, enumerate(texts))
    for text, peak in collect_rows(
        docs.select("text", secrets.peak_entropy(col("text"), characters))
    ):
        assert peak == pytest.approx(
            max(map(entropy, plain.sliding_windows(text, width))), abs=1e-5
        )


def test_redacts_high_entropy_strings_unless_allow_listed(spark):
    cases = {
        f"é🙂 {RANDOM_KEY} é": "é🙂 [SECRET] é",
        f"{'a' * 200}{RANDOM_KEY}{'a' * 200}.": "[SECRET].",
        "id 9F86D081884C7D659A2FEAA0C55A": "id [SECRET]",
        f'\ufeffsecret = "{RANDOM_KEY}"\ufeff': '\ufeff[SECRET]"\ufeff',
        "password=example-example": "[SECRET]",
    }
    clean_texts = [
        "AbstractSingletonProxyFactoryBean",
        "src/main/java17/quickly/brown-fox_jumps",
        "3f2b8c1e-9d4a-4b7e-a5c6-0e1d2f3a4b5c",
        f"sha512-{RANDOM_KEY} {RANDOM_KEY}EXAMPLE",
        "a1" * 10 + "z9" * 20,
        *corpora.EDGE_CASE_TEXTS,
    ]
    scanned = secrets.scan_secrets(
        corpora.documents(spark, enumerate([*cases, *clean_texts]))
    )
    assert_same_rows(
        scanned.select("text", "redacted"),
        [*cases.items(), *zip(clean_texts, clean_texts)],
    )


def test_empty_allow_list_suppresses_no_matches(spark):
    docs = corpora.documents(spark, [(1, f"é {RANDOM_KEY}EXAMPLE")])
    (span,) = secrets.scan_secrets(docs, allow_list=()).first()["secrets"]
    assert tuple(span) == (2, 41, "entropy_base64", f"{RANDOM_KEY}EXAMPLE")


def test_scan_plan_has_no_shuffle_or_python_udfs(spark, tmp_path):
    plan = get_physical_plan(
        queries.secret_spans(spark, corpora.write_documents(tmp_path, []))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
