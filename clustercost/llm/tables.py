"""Readers for the corpus tables in a data directory and the tokenizer used by the named queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from clustercost.llm.bpe import read_tokenizer
from clustercost.llm.tokenizer import Tokenizer
from clustercost.sources.scans import repartition_scan
from clustercost.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, partitioned across all cores even if the input is a single split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return repartition_scan(docs, table_path(data_dir, "documents"), unique_id="doc_id")


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the end-of-word BPE tokenizer from ``tokenizer_dir`` or the local $TOKENIZER_DIR."""
    tokenizer_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return read_tokenizer(spark, f"{tokenizer_dir}/{TOKENIZER_FILE}")
