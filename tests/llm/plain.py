"""Pure Python reference implementations of the operators, not designed to scale."""

import hashlib
import re
from collections.abc import Callable, Mapping

Rules = Mapping[str, tuple[str, Callable[[re.Match], bool]]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def span_summary(text: str | None, rules: Rules) -> tuple:
    """Return the count of valid matches per rule, followed by a digest of their spans."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    spans.sort(key=lambda span: span[1])
    counts = (sum(span[0] == kind for span in spans) for kind in rules)
    return *counts, sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    )
