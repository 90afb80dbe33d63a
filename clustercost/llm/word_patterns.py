"""Pre-tokenization patterns that split text into words for BPE."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from clustercost.llm.batches import run_start_mask

_CONTRACTION = "'s|'t|'re|'ve|'m|'ll|'d"
# Pattern for byte-level vocabularies, where a word includes its leading space.
WORD_PATTERN_WITH_SPACES = (
    _CONTRACTION + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Pattern for vocabularies with an end-of-word suffix. No word contains or depends on whitespace.
WORD_PATTERN_WITHOUT_SPACES = _CONTRACTION + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_OTHER, _SPACE, _NUMBER, _LETTER = range(4)


def extract_words_without_spaces(lines: str) -> pa.ListArray:
    """Return the matches of ``WORD_PATTERN_WITHOUT_SPACES`` in each newline-terminated line.

    Matches are runs of one character class, which NumPy finds several times faster than a regex.
    """
    code_points = np.frombuffer(lines.encode("utf-32-le"), "<u4")
    indices, distinct_points = pd.factorize(code_points, size_hint=256)
    char_classes = _classify_characters(list(map(chr, distinct_points)))[indices]
    is_run_start = run_start_mask(char_classes) | (char_classes == _NUMBER)
    for contraction in regex.finditer(_CONTRACTION, lines):
        start, end = contraction.span()
        if is_run_start[start]:
            is_run_start[start + 1], is_run_start[end] = False, True
    utf8 = lines.encode()
    starts = np.flatnonzero(is_run_start)
    byte_offsets = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)
    run_offsets = np.append(byte_offsets[starts], len(utf8)).astype(np.int32)
    runs = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(run_offsets), pa.py_buffer(utf8)
    )
    is_word = char_classes[starts] != _SPACE
    line_ends = np.searchsorted(
        starts[is_word], np.flatnonzero(code_points == ord("\n"))
    )
    return pa.ListArray.from_arrays(
        np.append(0, line_ends).astype(np.int32), runs.filter(is_word)
    )


def _classify_characters(characters: list[str]) -> np.ndarray:
    char_array = pa.array(characters, pa.string())
    is_space = np.array([bool(regex.match(r"\s", char)) for char in characters], bool)
    masks = [
        is_space,
        *(
            np.array(predicate(char_array))
            for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
        ),
    ]
    return np.select(masks, [_SPACE, _LETTER, _NUMBER], _OTHER).astype(np.uint8)
