"""Detect licenses using a positional inverted index of their rarest words.

The first pass computes the inverse document frequency (IDF) weight of each template word. Each
template's highest-weighted words are then indexed with their positions, enough of them that every
match must contain one. The second pass looks up each document's words in the index. Each posting
implies a candidate start position for a template. Candidates are deduplicated and then verified
against the template's remaining words and key phrases.

The index scales only with the templates and is embedded in the query plan as a literal. Document
text is never shuffled, and only built-in functions run on the executors.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    coalesce,
    concat_ws,
    exists,
    explode,
    floor,
    forall,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from clustercost.llm.arrays import flat_map, let, total
from clustercost.llm.columns import with_fields
from clustercost.llm.license_templates import TEMPLATES, LicenseTemplate
from clustercost.llm.spans import sort_by_start
from clustercost.llm.texts import null_to_empty

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TO_LOWER = (string.ascii_uppercase, string.ascii_lowercase)
# Use integer weights so that a complete match scores exactly 1.
_UNITS_PER_NAT = 1000

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, place: int>>>"
_CATALOG_SCHEMA = """array<struct<
    name: string, label: string, words: array<string>, weights: array<bigint>, weight: bigint,
    key_phrases: array<string>, min_score: double, slack: int>>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and a ``licenses`` array with each match's template, label, start and score.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case.
    ``start`` is a zero-based word offset, and ``score`` is the fraction of the template's weight
    that matched. Matches are sorted by start, then by their order in ``templates``.

    Every row is fully scanned, including duplicates. Null or empty text has no words or matches.
    """
    weights = compute_idf_weights(docs, templates)
    catalog = _json_literal(
        [_build_catalog_entry(template, weights) for template in templates],
        _CATALOG_SCHEMA,
    )
    index = build_inverted_index(templates, weights)

    def scan_words(words: Column) -> Column:
        candidates = _find_candidate_starts(words, index, len(templates))
        verified = transform(
            candidates, lambda candidate: _verify_candidate(words, catalog, candidate)
        )
        spans = _matches_to_spans(
            let(array_compact(verified), _deduplicate_nearby_matches), catalog
        )
        return struct(
            size(words).cast("bigint").alias("n_words"), spans.alias("licenses")
        )

    return with_fields(docs, let(_tokenize_document(), scan_words))


def compute_idf_weights(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, int]:
    """Compute the IDF weight of each template word over the documents and templates combined."""
    word_sets = [set(tokenize_template(template.text)) for template in templates]
    vocabulary = sorted(set().union(*word_sets))
    # Append an empty-string sentinel to every document so that its count gives the corpus size.
    doc_terms = array_append(array_intersect(_tokenize_document(), lit(vocabulary)), "")
    counts = dict(
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect()
    )
    corpus_size = counts.get("", 0) + len(templates)

    def compute_idf(word: str) -> int:
        doc_frequency = counts.get(word, 0) + sum(word in words for words in word_sets)
        return round(_UNITS_PER_NAT * math.log(1 + corpus_size / doc_frequency))

    return {word: compute_idf(word) for word in vocabulary}


def build_inverted_index(
    templates: Sequence[LicenseTemplate], weights: Mapping[str, int]
) -> dict[str, list[dict]]:
    """Index each template's rarest words until the remaining words cannot reach ``min_score``.

    Each indexed word gets a posting for every position within the template's slack.
    """
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        words = tokenize_template(template.text)
        remaining_weight = total_weight = sum(weights[word] for word in words)
        for position, word in sorted(
            enumerate(words), key=lambda entry: -weights[entry[1]]
        ):
            if remaining_weight / total_weight < template.min_score:
                break
            positions = range(position - template.slack, position + template.slack + 1)
            index[word] += [
                {"template": template_id, "place": pos} for pos in positions
            ]
            remaining_weight -= weights[word]
    return dict(index)


def tokenize_template(text: str) -> list[str]:
    """Tokenize a template or key phrase using the same rules as for documents."""
    return re.findall(_WORD_PATTERN, text.translate(str.maketrans(*_TO_LOWER)))


def _tokenize_document() -> Column:
    return regexp_extract_all(
        translate(null_to_empty("text"), *_TO_LOWER), lit(_WORD_PATTERN), 0
    )


def _json_literal(value: object, sql_type: str) -> Column:
    return from_json(lit(json.dumps(value)), sql_type)


def _build_catalog_entry(template: LicenseTemplate, weights: Mapping[str, int]) -> dict:
    words = tokenize_template(template.text)
    return vars(template) | {
        "words": words,
        "weights": [weights[word] for word in words],
        "weight": sum(weights[word] for word in words),
        "key_phrases": [
            f" {' '.join(tokenize_template(phrase))} "
            for phrase in template.key_phrases
        ],
    }


def _find_candidate_starts(
    words: Column, index: Mapping[str, list[dict]], num_templates: int
) -> Column:
    """Return a document's distinct candidates from the index, sorted by template and start."""
    postings = _json_literal(index, _POSTINGS_SCHEMA)

    def look_up_candidates(word: Column, position: Column) -> Column:
        # Encode as integers: Spark deduplicates numbers by hashing, but compares structs pairwise.
        codes = transform(
            postings[word],
            lambda hit: (position - hit["place"]).cast("bigint") * num_templates
            + hit["template"],
        )
        return when(word.isin(*index), codes)

    def decode_candidate(code: Column) -> Column:
        template_id = pmod(code, lit(num_templates))
        start = floor(code / num_templates)
        return struct(
            template_id.cast("int").alias("template"), start.cast("int").alias("start")
        )

    return sort_array(
        transform(array_distinct(flat_map(words, look_up_candidates)), decode_candidate)
    )


def _verify_candidate(words: Column, catalog: Column, candidate: Column) -> Column:
    """Return the candidate with its ``score`` if the template matches there, otherwise null."""
    template = catalog[candidate["template"]]
    start = candidate["start"]
    slack = template["slack"]

    def slice_with_slack(offset: Column, length: Column | int) -> Column:
        begin = greatest(offset - slack, lit(0))
        return F.slice(
            words, begin + 1, greatest(offset + length + slack - begin, lit(0))
        )

    def get_matched_weight(word: Column, position: Column) -> Column:
        is_present = array_contains(slice_with_slack(start + position, 1), word)
        return when(is_present, template["weights"][position]).otherwise(0)

    def apply_threshold(score: Column) -> Column:
        aligned_words = F.filter(
            template["words"], lambda word, i: get(words, start + i) == word
        )
        ranking_key = struct(score, size(aligned_words), -start)
        scored = candidate.withField("score", score).withField("merit", ranking_key)
        return when(
            score >= template["min_score"], scored.withField("reach", 2 * slack)
        )

    passage = concat_ws(
        " ", lit(""), slice_with_slack(start, size(template["words"])), lit("")
    )
    has_key_phrases = forall(
        template["key_phrases"], lambda phrase: passage.contains(phrase)
    )
    score = total(transform(template["words"], get_matched_weight)) / template["weight"]
    return when(has_key_phrases, let(score, apply_threshold))


def _deduplicate_nearby_matches(found: Column) -> Column:
    """Keep the best match when a template's slack matches one notice at several nearby starts."""

    def is_best(match: Column, position: Column) -> Column:
        def is_better_neighbour(offset: Column) -> Column:
            other = coalesce(get(found, position + offset), match)
            is_near = F.abs(other["start"] - match["start"]) <= match["reach"]
            is_duplicate = (other["template"] == match["template"]) & is_near
            return is_duplicate & (other["merit"] > match["merit"])

        return ~exists(sequence(-match["reach"], match["reach"]), is_better_neighbour)

    return F.filter(found, is_best)


def _matches_to_spans(found: Column, catalog: Column) -> Column:
    def to_span(match: Column) -> Column:
        return struct(
            catalog[match["template"]]["name"].alias("template"),
            catalog[match["template"]]["label"].alias("label"),
            greatest(match["start"], lit(0)).alias("start"),
            match["score"].alias("score"),
        )

    return sort_by_start(transform(found, to_span))
