"""Pipeline stages from raw documents to packed training sequences, and a sequential runner.

A stage takes a Spark session, the previous stage's output and the data folder. Every stage except
packing preserves its input columns.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, size, when, xxhash64

from clustercost.llm.bpe import count_tokens
from clustercost.llm.columns import unwrap_row, wrap_row
from clustercost.llm.near_duplicates import drop_near_duplicates
from clustercost.llm.packing import pack_documents
from clustercost.llm.privacy import sanitise
from clustercost.llm.repetition import judge_repetition
from clustercost.llm.substrings import remove_repeated_passages
from clustercost.llm.tables import load_default_tokenizer, read_documents
from clustercost.sources.editions import new_edition, list_published_versions
from clustercost.sources.scratch import scratch_path, write_and_read_back

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output: str | None = None,
    run_name: str = "",
) -> DataFrame:
    """Run named stages on the documents, writing each result as Parquet for the next to read.

    Each result is a new version of the stage's folder under ``output``, or in scratch space by
    default. Rerunning with the same ``run_name`` resumes from the first incomplete stage, so use a
    new name if the documents or stages change. An unnamed run always starts from the beginning.
    """
    output_dir = output or scratch_path(spark, "stages")
    completed_paths = list(
        _iter_completed_editions(
            spark, (f"{output_dir}/{name}" for name, _ in stages), run_name
        )
    )
    docs = (
        spark.read.parquet(completed_paths[-1])
        if completed_paths
        else read_documents(spark, data_dir)
    )
    for name, stage in stages[len(completed_paths) :]:
        with new_edition(spark, f"{output_dir}/{name}", run_name) as path:
            docs = write_and_read_back(stage(spark, docs, data_dir), path)
    return docs


def _iter_completed_editions(
    spark: SparkSession, stage_dirs: Iterable[str], run_name: str
) -> Iterator[str]:
    """Yield a named run's latest published path for each stage, stopping at the first with none."""
    for stage_dir in stage_dirs if run_name else ():
        run_versions = [
            version
            for version in list_published_versions(spark, stage_dir)
            if version.label == run_name
        ]
        if not run_versions:
            return
        yield run_versions[-1].path


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty texts."""
    return _restore_columns(
        judge_repetition(_isolate_text_columns(docs)).filter("kept"), col("text")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each exact or near-duplicate group, and drop duplicate rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose every word."""
    deduplicated = remove_repeated_passages(_isolate_text_columns(docs))
    is_changed = col("n_removed") > 0
    remaining = deduplicated.filter(~is_changed | (col("n_removed") < col("n_words")))
    return _restore_columns(remaining, col("text"), is_changed)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask identifiers and the terms that could re-identify them. No documents are dropped."""
    return _restore_columns(
        sanitise(_isolate_text_columns(docs)),
        col("sanitised"),
        size("personal_data") > 0,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents by token count, separating identical texts and those from the same source."""
    clustered = docs.select(
        "doc_id", "source", "text", F.hex(xxhash64("text")).alias("cluster")
    )
    return pack_documents(count_tokens(clustered, load_default_tokenizer(spark)))


def _isolate_text_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting other columns to avoid collisions with operator output."""
    return docs.select(
        "doc_id", "text", wrap_row().withField("text", lit("")).alias("rest")
    )


def _restore_columns(
    docs: DataFrame, text: Column, is_changed: Column | None = None
) -> DataFrame:
    """Restore the original columns with the new text, updating ``n_chars`` for changed rows."""
    row = col("rest").withField("text", text)
    if is_changed is not None and "n_chars" in docs.schema["rest"].dataType.names:
        n_chars = when(is_changed, length(text)).otherwise(col("rest.n_chars"))
        row = row.withField("n_chars", n_chars)
    return unwrap_row(docs.select(row.alias("row")))
