"""Format conversations for training, with a loss mask and attachment offsets.

Only built-in functions are used. Turns are rendered map-side and shuffled once. Very long
conversations are split into segments, so they are never collected in a single task.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    format_string,
    inline,
    isnull,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    zip_with,
)

from clustercost.llm.arrays import flat_map, let, running_totals, total
from clustercost.llm.chat_parts import (
    Markup,
    PartVisitor,
    make_content_part,
    make_prompt_fragment,
)
from clustercost.llm.spans import extract_span_texts
from clustercost.llm.texts import null_to_empty, sha256

TURNS_PER_SEGMENT = 1024


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's ``text`` in a single text part."""
    return turns.withColumn("parts", array(make_content_part("text", text=col("text"))))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as prompts.

    Returns one row per ``conv_id`` and ``segment`` of ``turns_per_segment`` turn numbers.
    Concatenating ``formatted`` in segment order gives the full conversation. ``loss_spans`` marks
    the text of ``trained_role``. ``attachments`` lists each placeholder's span, type, URI and token
    count, and ``attachment_tokens`` sums those counts. Spans are end-exclusive code point offsets.

    A null role, text or parts list is treated as empty. Turns with a null number come last, in a
    null segment, and turns with a null ``conv_id`` form one conversation. Turns with duplicate
    numbers are all kept, ordered by role and content. Other columns are ignored.
    """
    markup = visitor.markup
    role = markup.escaped(col("role"))
    header = concat(lit(markup.turn_start), role, lit(markup.content_start))
    content_fragments = coalesce(
        transform("parts", lambda part: visitor.visit(part)), array()
    )
    rendered_turn = struct(
        "turn",
        null_to_empty("role").alias("role"),
        concat(
            array(make_prompt_fragment(header, "marker")),
            content_fragments,
            array(make_prompt_fragment(lit(markup.turn_end), "marker")),
        ).alias("pieces"),
    )

    def apply_loss_mask(turn: Column) -> Column:
        def with_trained_flag(fragment: Column) -> Column:
            is_trained = (turn["role"] == trained_role) & (fragment["type"] == "text")
            return fragment.withField("trained", is_trained)

        return transform(turn["pieces"], with_trained_flag)

    segment = floor(col("turn") / turns_per_segment).alias("segment")
    segments = turns.groupBy("conv_id", segment).agg(
        collect_list(rendered_turn).alias("turns")
    )
    prompt = let(flat_map(sort_array("turns"), apply_loss_mask), _assemble_prompt)
    return segments.select("conv_id", "segment", inline(array(prompt)))


def _assemble_prompt(pieces: Column) -> Column:
    def with_offsets(fragment: Column, end: Column) -> Column:
        return fragment.withField("start", end - length(fragment["text"])).withField(
            "end", end
        )

    def build_prompt(fragments: Column) -> Column:
        loss_fragments = F.filter(fragments, lambda x: x["trained"] & (x["text"] != ""))
        attachments = F.filter(fragments, lambda x: x["tokens"].isNotNull())
        return struct(
            array_join(fragments["text"], "").alias("formatted"),
            _select_struct_fields(loss_fragments, "start", "end").alias("loss_spans"),
            _select_struct_fields(
                attachments, "start", "end", "type", "uri", "tokens"
            ).alias("attachments"),
            total(attachments["tokens"]).alias("attachment_tokens"),
        )

    end_offsets = running_totals(transform(pieces, lambda x: length(x["text"])))
    return let(zip_with(pieces, end_offsets, with_offsets), build_prompt)


def _select_struct_fields(structs: Column, *names: str) -> Column:
    return transform(
        structs, lambda x: struct(*(x[name].alias(name) for name in names))
    )


def parse_turns(formatted: Column | str, markup: Markup = Markup()) -> Column:
    """Parse a prompt into each turn's ``role`` and ``text``, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        role_and_content = split(turn, re.escape(markup.content_start), 2)
        body = substring_index(role_and_content[1], markup.turn_end, 1)
        role = markup.unescaped(role_and_content[0])
        text = markup.unescaped(body)
        return struct(role.alias("role"), text.alias("text"))

    turns = F.filter(split(formatted, re.escape(markup.turn_start)), lambda _, i: i > 0)
    return transform(turns, parse_turn)


def audit_prompts(prompts: DataFrame, markup: Markup = Markup()) -> DataFrame:
    """Compute per-conversation checksums and counts to reconcile prompts with their source.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline.
    ``loss_sha256`` covers the text under the loss mask. The hashes cannot be computed per segment,
    so unlike formatting, this step collects a whole conversation into one row.
    """
    turns = col("turns")
    lines = transform(
        turns, lambda turn: format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    loss_texts = extract_span_texts(col("formatted"), col("loss_spans"))
    parsed_segment = struct(
        isnull("segment"),
        "segment",
        array_join(lines, "").alias("said"),
        array_join(
            transform(loss_texts, lambda text: markup.unescaped(text)), ""
        ).alias("trained"),
    )
    conversations = (
        prompts.withColumn("turns", parse_turns("formatted", markup))
        .groupBy("conv_id")
        .agg(
            F.sum(size(turns)).alias("n_turns"),
            sort_array(collect_list(parsed_segment)).alias("segments"),
            F.sum(length("formatted")).alias("formatted_chars"),
            F.sum(size("attachments")).alias("n_attachments"),
            F.sum("attachment_tokens").alias("attachment_tokens"),
        )
    )
    full_loss_text = array_join("segments.trained", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha256(array_join("segments.said", "")).alias("turns_sha256"),
        length(full_loss_text).cast("bigint").alias("loss_chars"),
        sha256(full_loss_text).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "attachment_tokens",
    )
