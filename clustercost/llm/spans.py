"""Find, sort and replace text spans using only built-in functions.

A span is a struct of ``start``, ``end``, ``kind`` and ``value``. Positions are zero-based code
point offsets, and the end is exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    array_sort,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from clustercost.llm.arrays import let, running_maxima, running_totals

# Prepended to every slice, so that the decoder does not consume a leading U+FEFF as the BOM.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Detector:
    """Finds a pattern's leftmost non-overlapping matches, optionally filtered by ``accepts``.

    ``clue`` is a cheaper prefilter pattern that must be found in every text with a match.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    clue: str | None = None

    def spans(self, text: Column) -> Column:
        """Return the spans of the accepted matches in a non-null text, in order."""
        matches = find_match_spans(text, self.pattern, self.kind)
        if self.accepts:
            matches = F.filter(matches, lambda span: self.accepts(span["value"]))
        return (
            when(text.rlike(self.clue), matches).otherwise(array())
            if self.clue
            else matches
        )


def find_match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return the spans of a pattern's matches, deriving offsets from match and gap lengths."""

    def make_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(
            start.alias("start"),
            end.alias("end"),
            lit(kind).alias("kind"),
            value.alias("value"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        offset_deltas = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(values, running_totals(offset_deltas), make_span)
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all detectors, sorted by start and then by detector order."""
    return sort_by_start(concat(*(detector.spans(text) for detector in detectors)))


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    return array_sort(spans, lambda left, right: left["start"] - right["start"])


def filter_by_kind(spans: Column | str, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def drop_covered_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Drop spans of the given kinds that lie within an earlier span. The input must be sorted."""

    def null_if_covered(span: Column, prev_max_end: Column) -> Column:
        return when(~span["kind"].isin(*kinds) | (span["end"] > prev_max_end), span)

    return let(
        spans,
        lambda arr: array_compact(
            zip_with(arr, _running_max_ends(arr), null_if_covered)
        ),
    )


def placeholder(span: Column) -> Column:
    """Return the placeholder for a redacted span, such as ``[EMAIL]``."""
    return concat(lit("["), upper(span["kind"]), lit("]"))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column] = placeholder
) -> Column:
    """Replace sorted spans in a text. Overlapping spans share the first one's replacement."""

    def rewrite_text(utf32_text: Column) -> Column:
        def build_segment(span: Column, prev_max_end: Column) -> Column:
            segment = concat(
                _slice_utf32(utf32_text, prev_max_end, span["start"]), replacement(span)
            )
            tail = _slice_utf32(utf32_text, prev_max_end, length(text))
            return when(span.isNull(), tail).when(
                span["start"] >= prev_max_end, segment
            )

        return array_join(zip_with(spans, _running_max_ends(spans), build_segment), "")

    return when(size(spans) > 0, let(encode(text, "UTF-32"), rewrite_text)).otherwise(
        text
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span."""

    def slice_spans(utf32_text: Column) -> Column:
        return transform(
            spans, lambda span: _slice_utf32(utf32_text, span["start"], span["end"])
        )

    return let(encode(text, "UTF-32"), slice_spans)


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each one, then the overall maximum."""
    return running_maxima(array_prepend(spans["end"], 0))


def _slice_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    """Slice and decode UTF-32 text. Slicing UTF-8 would rescan from the start every time."""
    slice_bytes = substring(utf32_text, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")
