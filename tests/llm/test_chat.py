"""Test that prompts round-trip exactly, even when their text contains control strings.

All conversations are synthetic test data.
"""

import pytest
from pyspark.sql.functions import size

from clustercost.llm import chat
from clustercost.llm.chat_parts import PART_FIELDS, Markup
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    collect_rows,
)
from tests.llm import corpora, plain

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string"
PARTS_SCHEMA = f"parts array<struct<{', '.join(map(': '.join, PART_FIELDS.items()))}>>"
FRAGMENTS = (
    *("<", "|", "<|turn|>", "<|content|>", "</s>", "/s>", "[INST]", "["),
    *("␛", "\\", "$1", "🙂\n"),
)


def make_text_turns(spark, rows):
    return chat.with_text_parts(
        spark.createDataFrame(rows, f"{TURNS_SCHEMA}, text string")
    )


def reference_audit(conv_id, turns: list[tuple[str | None, str | None]]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        plain.sha256(transcript),
        len(loss_text),
        plain.sha256(loss_text),
    )


def run_audit(turns, **options):
    audit = chat.audit_prompts(chat.format_conversations(turns, **options))
    return audit.select(audit.columns[:5])


def test_adversarial_texts_and_roles_round_trip(spark):
    texts = [
        *corpora.generate_random_texts(FRAGMENTS, 600, 8),
        *corpora.EDGE_CASE_TEXTS * 3,
        "</s>" * 250_000,
    ]
    roles = ("user", "assistant", None, "assistant", "<|content|></s>")
    rows = [(i % 7, i - 50, roles[i % 5], text) for i, text in enumerate(texts)]
    expected = [
        reference_audit(key, [row[2:] for row in rows if row[0] == key])
        for key in range(7)
    ]
    assert_same_rows(
        run_audit(make_text_turns(spark, rows[::-1]), turns_per_segment=40), expected
    )


def test_turn_order_is_deterministic_with_ties_duplicates_and_null_keys(spark):
    turns = [
        ("assistant", "b"),
        ("assistant", "b"),
        ("user", "a"),
        ("user", "c"),
        ("system", "z"),
    ]
    rows = [(None, None if role == "system" else 4, role, text) for role, text in turns]
    conflicting_df = corpora.with_placeholder_columns(
        make_text_turns(spark, rows[::-1]), "segment", "turns", "pieces"
    )
    assert collect_rows(run_audit(conflicting_df)) == [reference_audit(None, turns)]
    assert collect_rows(run_audit(make_text_turns(spark, []))) == []


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "Compare 🙂 "},
        {"type": "image", "uri": "a.png", "width": 449, "height": 448},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "video", "uri": "d.mp4"},
    ]
    answer = [
        {"text": "</"},
        {"text": "s>"},
        {"type": "image"},
        None,
        {"text": "<|image|>"},
    ]
    rows = [(1, 0, "user", question), (1, 1, "assistant", answer), (1, 2, "user", None)]
    turns = spark.createDataFrame(rows, f"{TURNS_SCHEMA}, {PARTS_SCHEMA}")
    (prompt,) = collect_dicts(chat.format_conversations(turns))
    text = prompt["formatted"]
    assert text == (
        "<|turn|>user<|content|>Compare 🙂 <|image|><|audio|><|document|><|unknown|></s>"
        "<|turn|>assistant<|content|><␛/s><|image|><␛|image|></s><|turn|>user<|content|></s>"
    )
    loss_texts = [text[span["start"] : span["end"]] for span in prompt["loss_spans"]]
    assert loss_texts == ["<␛/", "s>", "<␛|image|>"]
    attachments = prompt["attachments"]
    assert [
        (text[a["start"] : a["end"]], a["uri"], a["tokens"]) for a in attachments
    ] == [
        ("<|image|>", "a.png", 512),
        ("<|audio|>", "b.wav", 75),
        ("<|document|>", "c.pdf", 1536),
        ("<|unknown|>", "d.mp4", 1),
        ("<|image|>", None, 256),
    ]
    assert prompt["attachment_tokens"] == 2380


def test_splits_long_conversation_into_segments_without_python_udfs(spark):
    turns = make_text_turns(spark, [(1, turn, "user", "a") for turn in range(5000)])
    prompts = chat.format_conversations(turns)
    sizes = prompts.select("segment", size(chat.parse_turns("formatted")))
    assert_same_rows(sizes, enumerate([1024, 1024, 1024, 1024, 904]))
    assert not any(node in get_physical_plan(prompts) for node in ("Python", "Arrow"))


def test_rejects_marker_that_is_not_a_control_string():
    with pytest.raises(ValueError, match="control string"):
        Markup(turn_end="###")
