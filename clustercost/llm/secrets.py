"""Detect credentials by matching known patterns and finding high-entropy strings.

The scan is a single projection of built-in functions. It has no shuffle, so skew cannot affect it.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from clustercost.llm.arrays import let
from clustercost.llm.columns import with_fields
from clustercost.llm.spans import (
    Detector,
    detect_spans,
    replace_spans,
    drop_covered_spans,
)
from clustercost.llm.texts import null_to_empty


@dataclass(frozen=True)
class CharacterClass:
    """An encoding and its entropy threshold: ``min_bits`` per character over a ``window``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_SECRET_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        accepts=lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        >= 8,
        clue="[:=]",
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
)

# About 97% of random windows reach these thresholds, and a longer key has several windows.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.9
    ),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
)

# High-entropy false positives: numbers, names and paths, UUIDs, package checksums, sequential
# digits or letters, and documentation placeholders.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",
    r"^[A-Za-z+/_-]+$",
    r"^[/_-]*+(?:(?:[A-Za-z]++[0-9]{0,2}+|[0-9]++)(?:[/_-]++|$))++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)0123456789|abcdefghij",
    r"(?i)example|sample|dummy|placeholder|x{8}",
)

# Sums use fixed-point integers, so that rounding error does not accumulate over a long string.
_UNITS_PER_BIT = 2**20


def scan_secrets(
    docs: DataFrame,
    forms: Sequence[Detector] = KNOWN_SECRET_DETECTORS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets`` (the spans detected in each text) and ``redacted`` (the masked text).

    Every run of a class's characters is a candidate. The whole run is reported if any window meets
    the entropy threshold, no ``allow_list`` pattern matches it, and no earlier span covers it.
    Matches of ``forms`` are always reported. Spans with the same start follow the order of
    ``forms`` and then ``classes``.

    Every row, including duplicates, is scanned independently and in full. A null or empty text has
    no spans and is unchanged.
    """
    text = null_to_empty("text")
    detectors = [
        *forms,
        *(_make_entropy_detector(char_class, allow_list) for char_class in classes),
    ]
    secret_spans = drop_covered_spans(
        detect_spans(text, detectors), [char_class.kind for char_class in classes]
    )

    def build_result(spans: Column) -> Column:
        redacted = replace_spans(col("text"), spans, lambda _: lit("[SECRET]"))
        return struct(spans.alias("secrets"), redacted.alias("redacted"))

    return with_fields(docs, let(secret_spans, build_result))


def _make_entropy_detector(
    char_class: CharacterClass, allow_list: Sequence[str]
) -> Detector:
    def is_secret(candidate: Column) -> Column:
        is_high_entropy = peak_entropy(candidate, char_class) >= char_class.min_bits
        if not allow_list:
            return is_high_entropy
        return (
            ~candidate.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
            & is_high_entropy
        )

    char_pattern = f"[{re.escape(char_class.alphabet)}]"
    return Detector(
        char_class.kind,
        f"(?<!{char_pattern}){char_pattern}{{{char_class.window},}}",
        is_secret,
    )


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return a candidate's maximum sliding-window Shannon entropy, in bits per character.

    With counts c in a window of w characters, the entropy is log2(w) - sum(c log2 c) / w. Sliding
    the window changes two counts, so only two terms of that sum need updating.
    """
    window = char_class.window
    terms = [
        round(count * math.log2(count or 1) * _UNITS_PER_BIT)
        for count in range(window + 1)
    ]
    deltas = lit([after - before for before, after in zip(terms, terms[1:])]).cast(
        "array<bigint>"
    )

    def make_state(counts: Column, current_sum: Column, min_sum: Column) -> Column:
        return struct(
            counts.alias("counts"), current_sum.alias("sum"), min_sum.alias("least")
        )

    def find_min_sum(symbols: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            entering = symbols[index]
            leaving = coalesce(get(symbols, index - window), lit(-1))

            def update_count(count: Column, symbol: Column) -> Column:
                return (
                    count
                    + (symbol == entering).cast("int")
                    - (symbol == leaving).cast("int")
                )

            counts = transform(acc["counts"], update_count)
            decrement = when(
                leaving >= 0, deltas[acc["counts"][leaving] - 1]
            ).otherwise(0)
            change = when(
                entering != leaving, deltas[acc["counts"][entering]] - decrement
            ).otherwise(0)
            current_sum = acc["sum"] + change
            return make_state(
                counts,
                current_sum,
                least(acc["least"], when(index >= window - 1, current_sum)),
            )

        zero_counts = array_repeat(lit(0), len(char_class.alphabet))
        initial_state = make_state(
            zero_counts, lit(0).cast("bigint"), lit(None).cast("bigint")
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, slide_window
        )["least"]

    alphabet = lit(char_class.alphabet)
    symbols = transform(split(candidate, ""), lambda char: instr(alphabet, char) - 1)
    return math.log2(window) - let(symbols, find_min_sum) / (window * _UNITS_PER_BIT)
