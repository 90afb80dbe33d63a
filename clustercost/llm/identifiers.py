"""Detectors for direct identifiers in personally identifiable information (PII).

The lookbehinds and possessive quantifiers do not affect what is matched. They prevent quadratic
backtracking and stack overflows in Java's regex engine on very long alphanumeric runs.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    forall,
    length,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from clustercost.llm.arrays import total
from clustercost.llm.spans import Detector

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def make_keyword_detector(kind: str, names: Iterable[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for entity names, such as diagnoses."""
    patterns = [r"\s+".join(map(re.escape, name.split())) for name in names]
    if not patterns or not all(patterns):
        raise ValueError("there must be at least one name, and none may be blank")
    longest_first = "|".join(sorted(patterns, key=len, reverse=True))
    return Detector(
        kind, f"(?iu)(?<!{TERM_CHARACTER})(?:{longest_first})(?!{TERM_CHARACTER})"
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.rlike(f"^{_OCTET_PATTERN}$"))


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(transform(split(reverse(_extract_digits(match)), ""), luhn_term))
    return length(_extract_digits(match)).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


IDENTIFIER_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
