"""Test PII detection against reference regexes and disclosure risk against brute-force counts.

All names, addresses and numbers are synthetic test data.
"""

import math
import random
import re

from pyspark.sql.functions import array_remove

from clustercost.llm import queries
from clustercost.llm.identifiers import make_keyword_detector
from clustercost.llm.privacy import PrivacyPolicy, sanitise
from clustercost.operators import lookups
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import corpora, plain


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    reversed_digits = extract_digits(match)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and checksum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = (
    *("a", "_", "@", "b.example", ".", "1.", "255.", "256.", "0.0", "007"),
    *("4111 1111", "1111-1111", "4111111111111111", "+1", " (555) "),
    *("-", " ", "é", "🙂", "٣", "\n"),
)


def test_identifiers_match_reference_regexes(spark, medium_data, tmp_path):
    texts = [
        "a@b.example_c@d.example",
        *corpora.generate_random_texts(FRAGMENTS, 3000, 30),
    ]
    rows = corpora.with_edge_case_rows(texts) + corpora.read_sample_rows(medium_data)
    report = queries.personal_data_spans(spark, corpora.write_documents(tmp_path, rows))
    expected = [(doc_id, *plain.span_summary(text, RULES)) for doc_id, text in rows]
    assert_same_rows(report.drop("spans"), expected)
    assert not any(node in get_physical_plan(report) for node in ("Python", "Arrow"))


def test_matcher_does_not_hang_or_overflow_on_long_inputs(spark):
    clean_texts = ["a" * 500_000 + " @", "7" * 500_000, "1 " * 250_000]
    cases = dict(zip(clean_texts, clean_texts))
    cases |= {
        "a@b" + ".c" * 200_000: "[EMAIL]",
        "é 10.0.0.1 " * 40_000: "é [IP] " * 40_000,
    }
    sanitised = sanitise(corpora.documents(spark, enumerate(cases)))
    assert dict(collect_rows(sanitised.select("text", "sanitised"))) == cases


def test_quasi_identifiers_are_generalised_or_removed(spark):
    cases = {
        "Zyxwell of Marlowe: z@a.example": "[REMOVED] of mar*: [EMAIL]",
        "Z@A.example is ZYXWELL, of marlowe hill": "[EMAIL] is [REMOVED], of mar* hill",
        "Quenby alone has q@a.example": "Quenby alone has [EMAIL]",
    }
    clean_texts = [f"the market of town {i}" for i in range(40)]
    cases |= dict(zip(clean_texts, clean_texts))
    rows = [*enumerate(cases), (None, "Quenby alone has q@a.example")]
    sanitised = sanitise(corpora.documents(spark, rows)).select("text", "sanitised")
    assert_same_rows(sanitised, [(text, cases[text]) for _, text in rows])


def test_redacts_keyword_entity_and_its_quasi_identifier(spark):
    cases = {
        "Marsh fever yields to quorazine": "[CONDITION] yields to [REMOVED]",
        "Quorazine for MARSH\nFEVER": "[REMOVED] for [CONDITION]",
    }
    clean_texts = [f"a marsh feverfew yields to frost for {i} days" for i in range(20)]
    cases |= dict(zip(clean_texts, clean_texts))
    policy = PrivacyPolicy(
        identifiers=[make_keyword_detector("condition", ["fever", "marsh fever"])]
    )
    sanitised = sanitise(corpora.documents(spark, enumerate(cases)), policy)
    assert dict(collect_rows(sanitised.select("text", "sanitised"))) == cases


def test_disclosure_risk_matches_reference_with_skewed_entities(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    names = [stem + suffix for stem in corpora.generate_words(1, 30) for suffix in "ab"]
    rng, texts = random.Random(5), []
    for _ in range(150):
        person_id = rng.choice([0, rng.randrange(25)])
        address = rng.choice([f"10.0.0.{person_id}"] * 3 + [""])
        noise_names = rng.sample(names, rng.randint(0, 1))
        texts.append(" ".join([names[2 * person_id], *noise_names, address]))

    def extract_terms(text: str) -> set[str]:
        terms = set(re.findall(r"\w+", text))
        return terms | {f"{term[:3]}*" for term in terms}

    def discloses_entity(term: str, address: str) -> bool:
        with_term = [text for text in texts if term in extract_terms(text)]
        with_entity = [text for text in texts if text.endswith(f" {address}")]
        with_both = [text for text in with_entity if text in with_term]
        pmi = math.log(len(with_both) * len(texts) / len(with_term) / len(with_entity))
        return len(set(with_both)) >= 2 and pmi > -0.7 * math.log(
            len(with_entity) / len(texts)
        )

    def get_expected_actions(text: str) -> list[str]:
        *words, address = text.split(" ")
        risky_words = [
            word for word in words if address and discloses_entity(word, address)
        ]
        return [
            "removed" if discloses_entity(f"{word[:3]}*", address) else "generalised"
            for word in risky_words
        ]

    sanitised = sanitise(
        corpora.documents(spark, enumerate(texts)), PrivacyPolicy(max_disclosure=0.7)
    )
    actual = sanitised.select("doc_id", array_remove("personal_data.kind", "ip"))
    assert {"removed", "generalised"} == {
        action for text in texts for action in get_expected_actions(text)
    }
    assert_same_rows(actual, enumerate(map(get_expected_actions, texts)))
