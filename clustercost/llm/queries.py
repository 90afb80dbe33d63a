"""Queries that run each corpus operator on a full table in a data folder and summarise the result.

Texts and token lists are reported as hashes, so that two runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    sort_array,
)

from clustercost.llm import bpe, spans, stages
from clustercost.llm.identifiers import IDENTIFIER_DETECTORS
from clustercost.llm.license_templates import FAMILY_NAMES
from clustercost.llm.licenses import scan_licenses
from clustercost.llm.near_duplicates import near_duplicate_groups
from clustercost.llm.neighbours import find_nearest_neighbours
from clustercost.llm.privacy import sanitise
from clustercost.llm.repetition import RepetitionLimits, judge_repetition
from clustercost.llm.secrets import KNOWN_SECRET_DETECTORS, scan_secrets
from clustercost.llm.substrings import remove_repeated_passages
from clustercost.llm.tables import (
    load_default_tokenizer,
    read_corpus_table,
    read_documents,
)
from clustercost.llm.texts import sha256, normalize_whitespace
from clustercost.llm.vector_index import build_index


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in every document."""
    return _build_span_report(
        scan_secrets(_read_texts(spark, data_dir)), "secrets", KNOWN_SECRET_DETECTORS
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the filter."""
    limits = RepetitionLimits()
    return judge_repetition(_read_texts(spark, data_dir), limits).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        limits.fails_on_words().alias("base_failed"),
        *("kept", "repeat_chars", "longest_repeat"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with its licences, and locate mentions of the main licence families."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("licenses")
    family_names = [template.name for template in FAMILY_NAMES]
    family_matches = F.filter(
        matches, lambda match: match["template"].isin(family_names)
    )
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("bigint").alias("n_base"),
        array_min(family_matches["start"]).cast("bigint").alias("first_word"),
        array_max(family_matches["start"]).cast("bigint").alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the identifiers in every document, and the terms that could re-identify them."""
    return _build_span_report(
        sanitise(_read_texts(spark, data_dir)), "personal_data", IDENTIFIER_DETECTORS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that passage deduplication removes from each document, and hash the rest."""
    remaining_hash = sha256(normalize_whitespace("text")).alias("kept_sha256")
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", remaining_hash)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its group of exact and near duplicates."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of every document into training sequences."""
    return stages.pack_sequences(spark, read_documents(spark, data_dir), data_dir)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash the token ids and the decoded text."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), load_default_tokenizer(spark)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha256(concat_ws(" ", col("ids").cast("array<string>"))).alias("ids_sha256"),
        sha256("decoded").alias("decoded_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _build_span_report(
    scanned: DataFrame, spans_col: str, detectors: Sequence[spans.Detector]
) -> DataFrame:
    """Count and hash the spans from the given detectors, and list the spans of all kinds."""
    kinds = [detector.kind for detector in detectors]
    counts = {
        f"n_{kind}": size(spans.filter_by_kind(spans_col, [kind])) for kind in kinds
    }
    return scanned.select(
        "doc_id",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        sha256(spans.format_spans(spans.filter_by_kind(spans_col, kinds))).alias(
            "base_sha256"
        ),
        spans.format_spans(spans_col).alias("spans"),
    )
