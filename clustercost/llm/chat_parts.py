"""Typed content parts of a chat turn, and the visitor that renders them as prompt fragments."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    greatest,
    lit,
    regexp_replace,
    struct,
    when,
)

from clustercost.llm.texts import null_to_empty

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def make_content_part(part_type: str, **fields: Column) -> Column:
    """Build a text, image, audio or document content part. Omitted fields are null."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(sql_type).alias(name)
            for name, sql_type in PART_FIELDS.items()
        )
    )


def make_prompt_fragment(
    text: Column,
    fragment_type: str,
    uri: Column | None = None,
    num_tokens: Column | None = None,
) -> Column:
    """Build a prompt fragment. For an attachment, ``num_tokens`` is its expanded token count."""
    return struct(
        text.alias("text"),
        lit(fragment_type).alias("type"),
        lit(uri).cast("string").alias("uri"),
        lit(num_tokens).cast("bigint").alias("tokens"),
    )


@dataclass(frozen=True)
class Markup:
    """Turn markers and the escaping rules that prevent text from being parsed as a marker.

    Each marker must start with one of ``control_strings``. Escaping inserts ``escape`` after the
    first character of a control string and doubles any literal ``escape``, so it is reversible.
    """

    turn_start: str = "<|turn|>"
    content_start: str = "<|content|>"
    turn_end: str = "</s>"
    control_strings: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        markers = (
            self.turn_start,
            self.content_start,
            self.turn_end,
            self.placeholder("image"),
        )
        if not all(marker.startswith(self.control_strings) for marker in markers):
            raise ValueError("every marker must start with a control string")
        if any(
            len(control) < 2 or self.escape in control
            for control in self.control_strings
        ):
            raise ValueError(
                "a control string needs two characters, and none may be the escape"
            )

    def placeholder(self, part_type: str) -> str:
        """Return the prompt placeholder for an attachment type."""
        return f"<|{part_type}|>"

    def escaped(self, text: Column) -> Column:
        """Break up control strings, and also a beginning of one that the next part might finish."""
        patterns = [re.escape(self.escape)]
        for control in self.control_strings:
            partial_patterns = (
                re.escape(control[1:end]) + r"\z" for end in range(1, len(control))
            )
            lookahead = "|".join([re.escape(control[1:]), *partial_patterns])
            patterns.append(f"{re.escape(control[0])}(?={lookahead})")
        return regexp_replace(
            null_to_empty(text), "|".join(patterns), f"$0\\{self.escape}"
        )

    def unescaped(self, text: Column) -> Column:
        """Reverse ``escaped`` to recover the original text."""
        return regexp_replace(text, "{0}({0}?)".format(re.escape(self.escape)), "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts as prompt fragments. Override methods for model-specific token counts.

    An attachment whose size is unknown or not positive counts as one tile, second or page.
    """

    markup: Markup = Markup()
    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 768

    def visit(self, part: Column) -> Column:
        """Render a part according to its type. A null or untyped part is treated as text."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render a text part with its control strings escaped."""
        return make_prompt_fragment(self.markup.escaped(part["text"]), "text")

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting tokens per square tile covering the image."""
        tiles_x, tiles_y = (
            _to_unit_count(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return self._attachment("image", part, tiles_x * tiles_y * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting tokens by duration rounded up to whole seconds."""
        num_tokens = _to_unit_count(part["seconds"]) * self.tokens_per_second
        return self._attachment("audio", part, num_tokens)

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting tokens per page."""
        num_tokens = _to_unit_count(part["pages"]) * self.tokens_per_page
        return self._attachment("document", part, num_tokens)

    def visit_unknown(self, part: Column) -> Column:
        """Render an unrecognized part as a single-token placeholder, preserving its URI."""
        return self._attachment("unknown", part, lit(1))

    def _attachment(self, part_type: str, part: Column, num_tokens: Column) -> Column:
        return make_prompt_fragment(
            lit(self.markup.placeholder(part_type)), part_type, part["uri"], num_tokens
        )


def _to_unit_count(size: Column) -> Column:
    return greatest(ceil(size).try_cast("int"), lit(1)).cast("bigint")
