"""Filter out repetitive documents using word-level suffix arrays.

The documents in a small batch share one suffix array. Each uses a disjoint alphabet, so repeats
never cross document boundaries. No shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, regexp_count, size, split

from clustercost.llm.arrays import let
from clustercost.llm.batches import sum_by_run, with_computed_columns
from clustercost.llm.suffix_arrays import find_maximal_repeats
from clustercost.llm.texts import null_to_empty
from clustercost.llm.words import TokenizedTexts, span_coverage_mask

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_repeat_words bigint, repeat_chars bigint, "
    "longest_repeat bigint"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filter. A repeat has at least ``min_repeat`` words.

    ``max_char_percent`` catches repeats of long words, such as URLs. ``max_repeat`` catches a
    duplicated section in a document long enough to stay within the percentage limits.
    """

    min_words: int = 10
    min_repeat: int = 5
    max_word_percent: int = 20
    max_char_percent: int = 30
    max_repeat: int = 200

    def fails_on_words(self) -> Column:
        """Return whether a document's metrics show too few words, or too many in repeats."""
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_word_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def passes(self) -> Column:
        """Return whether a document's metrics are within all limits."""
        within_char_limit = 100 * col("repeat_chars") <= self.max_char_percent * col(
            "word_chars"
        )
        return (
            ~self.fails_on_words()
            & within_char_limit
            & (col("longest_repeat") <= self.max_repeat)
        )


def judge_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics for each text, and a ``kept`` flag for texts within the limits.

    Words are split on ASCII whitespace. ``n_words`` and ``word_chars`` count all words and their
    code points; ``n_repeat_words`` and ``repeat_chars`` count those in a maximal repeat, including
    its first occurrence. ``longest_repeat`` is in words, and 0 if there is none. ``n_symbols`` and
    ``n_dup_lines`` are provided for downstream rules and do not affect ``kept``.

    Every row, including duplicates, is evaluated independently and in full. Limits are inclusive.
    A null or empty text scores 0 on every metric, and so fails as too short.
    """
    with_metrics = with_computed_columns(
        docs,
        "text",
        partial(_compute_repetition_metrics, limits.min_repeat),
        _METRICS_SCHEMA,
    )
    text = null_to_empty("text")
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    n_dup_lines = let(
        nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )
    return with_metrics.withColumns(
        {
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")).cast("bigint"),
            "n_dup_lines": n_dup_lines.cast("bigint"),
            "kept": limits.passes(),
        }
    )


def _compute_repetition_metrics(min_repeat: int, texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts(texts)
    doc_indices, (word_ids, vocabulary) = words.owners(), words.numbered()
    symbols = np.append(doc_indices * len(vocabulary) + word_ids, -1)
    starts, lengths = find_maximal_repeats(symbols, min_repeat)
    in_repeat = span_coverage_mask(starts, lengths, len(words))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices[starts], lengths)
    word_lengths = pc.utf8_length(vocabulary.view(pa.large_string())).to_numpy()[
        word_ids
    ]
    word_metrics = (word_lengths, in_repeat, word_lengths * in_repeat)
    return [
        words.counts,
        *(sum_by_run(metric, words.offsets) for metric in word_metrics),
        longest_repeat,
    ]
