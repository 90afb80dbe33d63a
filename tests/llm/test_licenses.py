"""Test license detection with the rare-word inverted index against brute-force matching."""

import random
import re

from pyspark.sql.functions import col

from clustercost.llm import licenses, queries
from clustercost.llm.license_templates import NOTICES, TEMPLATES
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import corpora, plain

PHRASES = {
    ("gnu", "general", "public", "license"): "gpl",
    ("apache", "license"): "apache",
    ("cc", "by"): "cc-by",
    ("mit", "license"): "mit",
}
FRAGMENTS = (
    "GNU ",
    "general public ",
    "License",
    "MIT_",
    "apache\n",
    "CC-",
    "by ",
    "é",
    "İ",
    ". ",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain.ascii_lower(text))


def reference_license_names(text: str | None) -> tuple:
    words = split_words(text)
    matches = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i, window in enumerate(plain.sliding_windows(words, len(phrase)))
        if window == phrase
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_family_names_match_reference(spark, medium_data, tmp_path):
    texts = [
        *corpora.generate_random_texts(FRAGMENTS, 800, 60),
        "the MIT License " * 20_000,
    ]
    rows = corpora.with_edge_case_rows(texts) + corpora.read_sample_rows(medium_data)
    report = queries.license_labels(
        spark, corpora.write_documents(tmp_path, rows)
    ).toArrow()
    expected = [(doc_id, *reference_license_names(text)) for doc_id, text in rows]
    assert_same_rows(report.drop_columns(["labels", "score"]), expected)
    for base_labels, labels, score in collect_rows(
        report.select(["base_labels", "labels", "score"])
    ):
        assert (
            set(base_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
        )


def reference_scores(text: str, weights: dict[str, int]) -> dict[str, float]:
    words, best_scores = split_words(text), {}
    for template in TEMPLATES:
        template_words, slack = split_words(template.text), template.slack
        key_phrases = [" ".join(split_words(phrase)) for phrase in template.key_phrases]
        for start in range(-len(template_words), len(words)):
            passage = " ".join(
                words[
                    max(start - slack, 0) : max(start + len(template_words) + slack, 0)
                ]
            )
            if all(f" {phrase} " in f" {passage} " for phrase in key_phrases):
                matched_weight = sum(
                    weights[word]
                    for i, word in enumerate(template_words, start)
                    if word in words[max(i - slack, 0) : max(i + slack + 1, 0)]
                )
                score = matched_weight / sum(map(weights.get, template_words))
                if score >= template.min_score:
                    best_scores[template.name] = max(
                        score, best_scores.get(template.name, 0)
                    )
    return best_scores


def test_index_matches_brute_force_on_corrupted_notices(spark):
    # The notices are corrupted on purpose: words are dropped and added at random.
    rng, texts = random.Random(3), []
    for template in NOTICES * 25:
        noisy_words = (
            rng.choice([word] * 12 + ["", f"{word} um er"])
            for word in template.text.split()
        )
        texts.append(
            " ".join([*corpora.generate_words(0, rng.randint(0, 3)), *noisy_words])
        )
    docs = corpora.documents(spark, enumerate(texts))
    weights = licenses.compute_idf_weights(docs, TEMPLATES)
    for text, matches in collect_rows(
        licenses.scan_licenses(docs).select("text", "licenses")
    ):
        by_score = sorted(matches, key=lambda match: match["score"])
        assert {
            match["template"]: match["score"] for match in by_score
        } == reference_scores(text, weights)


def test_notice_requires_key_phrases_and_is_reported_once(spark):
    grant = next(template.text for template in NOTICES if template.name == "mit grant")
    cases = {
        f"Copyright nobody. {grant.upper()}": ["mit"],
        grant.replace("any person", "any natural person"): ["mit"],
        grant.replace("free of charge", "for a charge"): [],
        " ".join(sorted(grant.split())): [],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
    }
    scanned = licenses.scan_licenses(corpora.documents(spark, enumerate(cases)))
    assert dict(collect_rows(scanned.select("text", col("licenses.label")))) == cases


def test_inverted_index_uses_rarest_word_in_corpus(spark):
    templates = [template for template in TEMPLATES if template.name == "mit license"]
    for common, rare in (("mit", "license"), ("license", "mit")):
        weights = licenses.compute_idf_weights(
            corpora.documents(spark, [(1, common), (2, "other")]), templates
        )
        assert list(licenses.build_inverted_index(templates, weights)) == [rare]


def test_scan_plan_has_no_shuffle_or_python_udfs(spark, tmp_path):
    plan = get_physical_plan(
        queries.license_labels(spark, corpora.write_documents(tmp_path, []))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
