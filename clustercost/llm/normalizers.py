"""Text normalization steps from a tokenizer file, applied before pre-tokenization.

Unicode tables grow with each version, and vocabulary ids depend on the tables in the tokenizers
package, not Python's. Python's faster functions are used only where the two cannot differ.
"""

import unicodedata
from collections.abc import Callable, Iterable
from functools import partial

import regex
import tokenizers

COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

NormalizerStep = Callable[[str], str]


class Normalizer:
    """Applies a tokenizer file's steps in order. An unsupported step raises ``ValueError``."""

    def __init__(self, steps: Iterable[dict]):
        self.steps = list(map(_build_fast_and_exact_steps, steps))

    def __call__(self, text: str) -> str:
        needs_exact = (
            self.steps
            and not text.isascii()
            and any(map(_is_unicode_version_sensitive, set(text)))
        )
        for fast_step, exact_step in self.steps:
            text = exact_step(text) if needs_exact else fast_step(text)
        return text


def _is_unicode_version_sensitive(character: str) -> bool:
    """Return whether a character is newer than Unicode 3.2 and may be cased or combining."""
    is_new = unicodedata.ucd_3_2_0.category(character) == "Cn"
    return is_new and unicodedata.category(character).startswith(("L", "M", "Cn"))


def _build_fast_and_exact_steps(step: dict) -> tuple[NormalizerStep, NormalizerStep]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form), partial(
                _normalize_with_tokenizers, form
            )
        case {"type": "Lowercase"}:
            return _lowercase, partial(_normalize_with_tokenizers, "Lowercase")
        case _ if step == COLLAPSE_SPACES:
            collapse_spaces = partial(regex.compile(r"\s+").sub, " ")
            return collapse_spaces, collapse_spaces
    raise ValueError(f"unsupported normalizer: {step}")


def _normalize_with_tokenizers(name: str, text: str) -> str:
    return getattr(tokenizers.normalizers, name)().normalize_str(text)


def _lowercase(text: str) -> str:
    """Lowercase each character independently, bypassing Python's word-final sigma rule."""
    return text.replace("Σ", "σ").lower()
