"""Encode and decode documents with byte-pair encoding (BPE).

Each task processes a few megabytes of text at a time and applies BPE merges to all distinct words
in one flat array. There is no shuffle, and only the vocabulary is sent to the executors.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from clustercost.llm.batches import with_computed_columns
from clustercost.llm.tokenizer import Tokenizer
from clustercost.sources import files

# Larger slices have a lower fraction of distinct words, so deduplication saves more work.
_SLICE_BYTES = 4 * 2**20


def read_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a ``tokenizer.json`` file from any of the session's file systems."""
    return Tokenizer(files.read_text(spark, path))


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add an ``ids`` column with the token ids of each document's full text.

    Rows are encoded independently, including duplicates, with no truncation or padding. Null or
    empty text produces no tokens.
    """
    return with_computed_columns(
        docs, "text", partial(_encode_batch, tokenizer), "ids array<int>", _SLICE_BYTES
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens.

    A null or empty list decodes to an empty string, and null or unknown ids are skipped.
    """
    return with_computed_columns(
        df, "ids", partial(_decode_batch, tokenizer), "decoded string"
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``decoded``, to check what the tokenizer preserves."""
    compute = partial(_round_trip_batch, tokenizer)
    schema = "ids array<int>, decoded string"
    return with_computed_columns(
        docs, "text", compute, schema, _SLICE_BYTES, drop_source=True
    )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, the number of ids that ``encode`` would produce."""
    compute = partial(_count_batch_tokens, tokenizer)
    return with_computed_columns(
        docs, "text", compute, "n_tokens int", _SLICE_BYTES, drop_source=True
    )


def _encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> list[pa.Array]:
    return [tokenizer.encode(texts)]


def _decode_batch(tokenizer: Tokenizer, ids: pa.Array) -> list[pa.Array]:
    return [tokenizer.decode(ids)]


def _round_trip_batch(tokenizer: Tokenizer, texts: pa.Array) -> list[pa.Array]:
    ids = tokenizer.encode(texts)
    return [ids, tokenizer.decode(ids)]


def _count_batch_tokens(tokenizer: Tokenizer, texts: pa.Array) -> list[pa.Array]:
    return [pc.list_value_length(tokenizer.encode(texts))]
