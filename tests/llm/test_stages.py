"""Test that each stage handles its target cases and preserves clean documents and extra columns."""

import pytest
from pyspark.sql.functions import concat, lit, nullif, raise_error, size

from clustercost.llm import bpe, stages
from clustercost.llm.licenses import scan_licenses
from clustercost.llm.near_duplicates import drop_near_duplicates
from clustercost.llm.privacy import sanitise
from clustercost.llm.repetition import judge_repetition
from clustercost.llm.secrets import scan_secrets
from clustercost.llm.substrings import remove_repeated_passages
from clustercost.llm.tables import load_default_tokenizer, read_documents
from clustercost.sources.scratch import materialize
from corpus_pipeline import STAGES, run
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpora

INTERMEDIATE_COLUMNS = (
    "row",
    "rest",
    "id",
    "block",
    "digest",
    "found",
    "terms",
    "count",
    "a.b c",
)
OUTPUT_COLUMNS = (
    "kept",
    "n_words",
    "n_removed",
    "sanitised",
    "secrets",
    "licenses",
    "ids",
)


def encode(docs):
    return bpe.encode(docs, load_default_tokenizer(docs.sparkSession))


def text(*parts: tuple[int, int]) -> str:
    return " ".join(
        word for seed, length in parts for word in corpora.generate_words(seed, length)
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The email address is synthetic test data.
    texts = {
        1: text((1, 100)),
        2: "over and over " * 20,
        3: text((1, 95)),
        4: text((4, 80), (1, 60), (5, 20)),
        5: f"{text((6, 30))}\nnobody@mail.example",
        6: text((1, 55)),
        7: None,
    }
    after_quality = {doc_id: texts[doc_id] for doc_id in (1, 3, 4, 5, 6)}
    after_near_dedup = {doc_id: texts[doc_id] for doc_id in (1, 4, 5, 6)}
    after_passage_dedup = {1: texts[1], 4: text((4, 80), (5, 20)), 5: texts[5]}
    after_masking = after_passage_dedup | {5: f"{text((6, 30))}\n[EMAIL]"}
    data_dir = corpora.write_documents(tmp_path, texts.items())
    docs = original = read_documents(spark, data_dir)
    expected_outputs = (
        after_quality,
        after_near_dedup,
        after_passage_dedup,
        after_masking,
    )
    for (name, stage), expected in zip(STAGES, expected_outputs):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == original.dtypes
        assert_same_rows(
            docs.drop("source"), [(*row, len(row[1])) for row in expected.items()]
        )
    packed = run(spark, data_dir).groupBy("doc_id").sum("n_tokens")
    assert_same_rows(packed, collect_rows(encode(docs).select("doc_id", size("ids"))))


def test_named_run_resumes_from_failed_stage(spark, tmp_path):
    data_dir = corpora.write_documents(tmp_path, [(1, "text")])
    started = []

    def make_append_stage(name: str, suffix):
        def stage(spark, docs, data_dir):
            started.append(name)
            return docs.withColumn("text", concat("text", lit(suffix)))

        return name, stage

    def run_pipeline(run_name: str, last_suffix):
        started.clear()
        steps = [
            make_append_stage("first", " 1"),
            make_append_stage("second", last_suffix),
        ]
        result = stages.run_stages(
            spark, data_dir, steps, str(tmp_path / "output"), run_name
        )
        return collect_rows(result.select("text"))

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("june", raise_error("stopped"))
    assert (run_pipeline("june", " 2"), started) == ([("text 1 2",)], ["second"])
    assert (run_pipeline("july", " 3"), started) == (
        [("text 1 3",)],
        ["first", "second"],
    )
    assert (run_pipeline("june", " 2"), started) == ([("text 1 2",)], [])
    for suffix in (" 4", " 5"):
        assert (run_pipeline("", suffix), started) == (
            [(f"text 1{suffix}",)],
            ["first", "second"],
        )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert run(spark, corpora.write_documents(tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [
        (stages.keep_unrepetitive, 4),
        (stages.keep_one_of_each_group, 7),
        (stages.cut_repeated_passages, 8),
        (stages.mask_personal_data, 8),
        (stages.pack_sequences, 8),
    ],
)
def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, stage, rows_left
):
    data_dir = corpora.write_documents(
        tmp_path, corpora.with_edge_case_rows([text((1, 60))])
    )
    docs = read_documents(spark, data_dir).withColumn(
        "source", nullif("source", lit("s0"))
    )
    docs = corpora.with_placeholder_columns(
        docs, *INTERMEDIATE_COLUMNS, *OUTPUT_COLUMNS
    )
    result = collect_rows(stage(spark, docs, data_dir))
    assert len(result) == rows_left
    assert stage is stages.pack_sequences or set(result) <= set(collect_rows(docs))


@pytest.mark.parametrize(
    ("operator", "replaced"),
    [
        (scan_secrets, {"secrets"}),
        (judge_repetition, {"kept", "n_words"}),
        (scan_licenses, {"licenses", "n_words"}),
        (sanitise, {"sanitised"}),
        (remove_repeated_passages, {"n_words", "n_removed"}),
        (drop_near_duplicates, set()),
        (encode, {"ids"}),
    ],
)
def test_operators_overwrite_only_their_output_columns(spark, operator, replaced):
    names = (*INTERMEDIATE_COLUMNS, *OUTPUT_COLUMNS)
    docs = corpora.with_placeholder_columns(
        corpora.documents(spark, [(1, "some words")]), *names
    )
    result = operator(docs)
    (row,) = result.toArrow().to_pylist()
    assert len(set(result.columns)) == len(result.columns)
    assert {name for name in names if row[name] != name} == replaced
    assert operator(docs.limit(0)).isEmpty()
