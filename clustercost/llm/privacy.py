"""Redact personal data (PII) and the co-occurring terms that could re-identify it.

Masking an e-mail address is ineffective if a nearby name only ever occurs with that address.
The corpus models the attacker's knowledge. An entity e carries IC(e) = -log p(e) bits, of which a
term t reveals PMI(e; t) = log p(e, t) / (p(e) p(t)), where p is relative document frequency.
A term's *disclosure* is PMI / IC: 0 if it is independent of the entity, and 1 if it identifies it.

Only built-in functions run on the executors. Counts are aggregated before the shuffle, identical
texts are deduplicated into one weighted row, and joins on entities and terms are salted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clustercost.llm import spans
from clustercost.llm.arrays import let
from clustercost.llm.columns import unwrap_row, wrap_row
from clustercost.llm.identifiers import IDENTIFIER_DETECTORS, TERM_CHARACTER
from clustercost.llm.texts import null_to_empty, normalize_whitespace
from clustercost.operators.lookups import join_lookup
from clustercost.operators.repeats import digest
from clustercost.operators.staging import with_pushdown_barrier
from clustercost.sources.scratch import materialize

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = f"{TERM_CHARACTER}+"


def truncated(term: Column) -> Column:
    """Generalise a term to its first three characters and a wildcard, such as ``021*``."""
    return concat(substring(term, 1, 3), lit("*"))


@dataclass(frozen=True)
class PrivacyPolicy:
    """The identifiers to protect and the maximum disclosure allowed for a term.

    A term is scored against an entity only if they co-occur in at least ``min_support`` distinct
    texts, since in a single text every rare word would appear identifying. ``generalise`` maps a
    lowercase term to a broader one, or to null if it has none.
    """

    max_disclosure: float = 0.9
    min_support: int = 2
    identifiers: Sequence[spans.Detector] = IDENTIFIER_DETECTORS
    generalise: Callable[[Column], Column] = truncated


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Add ``personal_data`` (the spans to redact) and ``sanitised`` (the redacted text).

    Each identifier is replaced with a placeholder such as ``[EMAIL]``. A term in the same document
    that exceeds the disclosure threshold for it is generalised, or removed if its generalisation
    also exceeds the threshold. Documents without identifiers are never changed.

    Each input row yields one output row, and identical texts get identical results regardless of
    id. A null or empty text has no spans, is unchanged, and counts towards the corpus size. Spans
    with the same start follow the order of the policy's identifiers.
    """
    df = docs.select(wrap_row(), "doc_id", "text")
    df = with_pushdown_barrier(
        df, found=spans.detect_spans(null_to_empty("text"), policy.identifiers)
    )
    pii_docs = df.filter(size("found") > 0).withColumn("digest", digest("text"))
    texts, profiles = _texts_with_recurring_entities(pii_docs, policy)
    revealing_terms = _find_revealing_terms(docs, texts, profiles, policy)
    term_spans = _find_term_spans(texts, revealing_terms, policy)
    joined = join_lookup(pii_docs, term_spans, ["digest"], "doc_id", how="left")

    def get_replacement(span: Column) -> Column:
        generalised = policy.generalise(lower(span["value"]))
        return when(span["kind"] == GENERALISED, generalised).otherwise(
            spans.placeholder(span)
        )

    all_spans = spans.sort_by_start(concat("found", coalesce("terms", array())))
    annotated = with_pushdown_barrier(
        joined, marks=spans.drop_covered_spans(all_spans, (GENERALISED, REMOVED))
    )
    redacted_text = spans.replace_spans(col("text"), col("marks"), get_replacement)
    redacted_docs = annotated.select("row", "marks", redacted_text)
    clean_docs = df.filter(size("found") == 0).select("row", "found", "text")
    return unwrap_row(
        redacted_docs.union(clean_docs).toDF("row", "personal_data", "sanitised")
    )


def _texts_with_recurring_entities(
    pii_docs: DataFrame, policy: PrivacyPolicy
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts that contain a recurring entity, and their entity profiles.

    Entities that occur in exactly the same texts have the same statistics. They share a profile,
    so a list of a thousand addresses is scored against its terms only once.
    """
    entities = transform(
        "found", lambda span: concat_ws(":", span["kind"], _normalize_identifier(span))
    )
    texts = pii_docs.groupBy("digest").agg(
        count("*").alias("copies"),
        first("text").alias("text"),
        first(array_distinct(entities)).alias("entities"),
    )
    texts = materialize(texts, "exposed-texts")
    mentions = texts.select("digest", "copies", explode("entities").alias("entity"))
    recurring_entities = (
        mentions.groupBy("entity")
        .agg(*_support_aggregates(), bit_xor(xxhash64("digest")).alias("profile"))
        .filter(col("support") >= policy.min_support)
        .select("entity", "profile", col("shared_docs").alias("entity_docs"))
    )
    profiles = join_lookup(mentions, recurring_entities, ["entity"], "digest")
    profiles = profiles.select("digest", "profile", "entity_docs").distinct()
    profiles = materialize(profiles, "entity-profiles")
    return texts.join(profiles, "digest", "left_semi"), profiles


def _normalize_identifier(span: Column) -> Column:
    """Normalize an identifier's case and formatting so that its mentions compare equal."""
    is_number = span["kind"].isin("card", "phone")
    digits = regexp_replace(span["value"], "[^0-9]", "")
    return when(is_number, digits).otherwise(lower(normalize_whitespace(span["value"])))


def _support_aggregates() -> list[Column]:
    return [count("*").alias("support"), F.sum("copies").alias("shared_docs")]


def _terms_and_classes(policy: PrivacyPolicy) -> Column:
    words = regexp_extract_all(null_to_empty("text"), lit(_TERM_PATTERN), 0)
    terms = array_distinct(transform(words, lambda word: lower(word)))

    def add_generalisations(doc_terms: Column) -> Column:
        return array_union(
            doc_terms, transform(doc_terms, lambda term: policy.generalise(term))
        )

    return let(terms, add_generalisations)


def _find_revealing_terms(
    docs: DataFrame, texts: DataFrame, profiles: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Find each text's terms and generalisations above ``max_disclosure`` for any entity in it."""
    corpus_size = docs.count()

    def exceeds_max_disclosure(entity_docs: Column) -> Column:
        residual_information = log(col("term_docs") / col("shared_docs"))
        disclosure = 1 - try_divide(
            residual_information, log(corpus_size / entity_docs)
        )
        return (col("support") >= policy.min_support) & (
            disclosure > policy.max_disclosure
        )

    exploded_term = explode(_terms_and_classes(policy)).alias("term")
    doc_frequencies = (
        docs.select(exploded_term).groupBy("term").agg(count("*").alias("term_docs"))
    )
    text_terms = texts.select("digest", "copies", exploded_term)
    # Prune terms that would be safe even if all these occurrences were with one very rare entity.
    candidate_terms = (
        text_terms.groupBy("term")
        .agg(*_support_aggregates())
        .join(doc_frequencies, "term")
        .filter(exceeds_max_disclosure(lit(policy.min_support)))
        .select("term", "term_docs")
    )
    cooccurrences = materialize(
        join_lookup(text_terms, candidate_terms, ["term"], "digest"), "suspect-terms"
    )
    cooccurrences = cooccurrences.join(profiles, "digest")
    risky_pairs = (
        cooccurrences.groupBy("profile", "entity_docs", "term", "term_docs")
        .agg(*_support_aggregates())
        .filter(exceeds_max_disclosure(col("entity_docs")))
        .select("profile", "term")
    )
    revealing_terms = join_lookup(
        cooccurrences, risky_pairs, ["profile", "term"], "digest"
    )
    return materialize(
        revealing_terms.select("digest", "term").distinct(), "revealing-terms"
    )


def _find_term_spans(
    texts: DataFrame, revealing_terms: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """For each text with revealing terms, collect the spans of all occurrences as ``terms``."""
    unsafe_terms = revealing_terms.select(
        "digest", col("term").alias("broader"), lit(True).alias("unsafe")
    )
    can_generalise = isnotnull("broader") & isnull("unsafe")
    kind = when(can_generalise, GENERALISED).otherwise(REMOVED)
    term_actions = (
        revealing_terms.withColumn("broader", policy.generalise(col("term")))
        .join(unsafe_terms, ["digest", "broader"], "left")
        .select("digest", "term", kind.alias("kind"))
    )
    return (
        texts.join(revealing_terms, "digest", "left_semi")
        .select(
            "digest",
            explode(spans.find_match_spans(col("text"), _TERM_PATTERN, REMOVED)).alias(
                "span"
            ),
        )
        .withColumn("term", lower("span.value"))
        .join(term_actions, ["digest", "term"])
        .groupBy("digest")
        .agg(collect_list(col("span").withField("kind", col("kind"))).alias("terms"))
    )
