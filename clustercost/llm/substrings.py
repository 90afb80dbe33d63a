"""Remove passages that also occur in an earlier document, without shuffling every word window.

Documents are partitioned once into blocks of a few megabytes, and every pass reuses that shuffle.

1. Each block counts its windows in a count-min sketch. The sketches are merged per shard, and
   each block receives the keys of its candidate duplicate windows.
2. Each block emits a claim per candidate: a 128-bit fingerprint and the minimum doc id containing
   it. Claims are grouped by exact fingerprint to flag the windows found in an earlier document.
3. Each block removes the words covered by its duplicate windows.

The sketch scales with the corpus, and neither it nor the windows are collected on one machine. A
block emits each window once, so even a passage shared by a third of the corpus causes no skew.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from clustercost.llm import count_min
from clustercost.llm.batches import (
    make_group_task,
    run_start_mask,
    make_task,
    sum_by_run,
)
from clustercost.llm.words import TokenizedTexts, span_coverage_mask, rolling_hashes
from clustercost.operators.lookups import find_hot_keys
from clustercost.sources.scratch import materialize

BLOCK_BYTES = 4 * 2**20
SHARD_BYTES = 16 * 2**20
BLOCKS_PER_TASK = 4

_SKETCHES_SCHEMA = "block int, shard int, keys binary"
_MESSAGES_SCHEMA = f"{_SKETCHES_SCHEMA}, payload binary"
# Each claim is a matrix column: the high and low halves of a window's fingerprint, and a doc id.
_CLAIM_ROWS = 3
_ADDED_COLUMNS = ("n_words", "n_removed")


@dataclass(frozen=True)
class _Layout:
    window: int
    shards: int


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove from each ``text`` the windows that occur in a document with a smaller ``doc_id``.

    A window is ``window`` consecutive words, split on ASCII whitespace. Duplicates are detected on
    the original input. The remaining text keeps its spacing, and ``n_words`` and ``n_removed`` are
    added. A block holds about ``block_bytes`` of text, and the sketch gets one shard per
    ``shard_bytes``. Larger values use more memory and send fewer messages, with the same result.

    Every row is returned once. Null, empty and short texts are unchanged. Passages repeated only
    within a document, or across rows with the same id, are kept. Rows with a null id keep their
    text and are ignored when detecting duplicates.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, text_bytes // block_bytes + 1)
    num_partitions = max(parallelism, num_blocks // BLOCKS_PER_TASK)
    layout = _Layout(window, shards=max(parallelism, text_bytes // shard_bytes + 1))

    input_df = docs.drop(*_ADDED_COLUMNS)
    internal_names = [
        _internal_column_name(name, i) for i, name in enumerate(input_df.columns)
    ]
    renamed_df = input_df.toDF(*internal_names)
    blocks = _assign_blocks(renamed_df, num_blocks, text_bytes > block_bytes)
    blocks = blocks.repartition(num_partitions, "block").groupBy("block")

    def apply_per_shard(messages: DataFrame, func: Callable, schema: str) -> DataFrame:
        shards = messages.repartition(layout.shards, "shard").groupBy("shard")
        return shards.applyInArrow(make_group_task(func), schema)

    def apply_per_block(
        replies: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        replies_by_block = replies.repartition(num_partitions, "block").groupBy("block")
        return blocks.cogroup(replies_by_block).applyInArrow(
            make_task(func, layout), schema
        )

    sketches = blocks.applyInArrow(
        make_group_task(_sketch_block, layout), _SKETCHES_SCHEMA
    )
    estimates = apply_per_shard(sketches, _estimate_duplicate_keys, _SKETCHES_SCHEMA)
    claims = apply_per_block(estimates, _claim_candidate_windows, _MESSAGES_SCHEMA)
    verdicts = apply_per_shard(claims, _resolve_claims, _MESSAGES_SCHEMA)
    output_schema = StructType(
        [*renamed_df.schema, *StructType.fromDDL("n_words bigint, n_removed bigint")]
    )
    return apply_per_block(verdicts, _remove_duplicate_windows, output_schema).toDF(
        *input_df.columns, *_ADDED_COLUMNS
    )


def _internal_column_name(name: str, position: int) -> str:
    return name.lower() if name.lower() in ("doc_id", "text") else f"carried_{position}"


def _assign_blocks(df: DataFrame, num_blocks: int, check_skew: bool) -> DataFrame:
    """Assign blocks by hashing id and text.

    Rows of a hot id may be identical, so skewed input is hashed by a materialized row id instead.
    """
    if check_skew and find_hot_keys(df, ["doc_id"]):
        df = materialize(
            df.withColumn("block", monotonically_increasing_id()), "numbered"
        )
        row_hash = xxhash64("block")
    else:
        row_hash = xxhash64("doc_id", "text")
    return df.withColumn("block", pmod(row_hash, lit(num_blocks)).cast("int"))


class _Windows:
    """The word windows of a block, excluding documents with a null id."""

    def __init__(self, layout: _Layout, docs: pa.Table):
        self.width = layout.window
        self.words = TokenizedTexts(docs["text"].combine_chunks())
        starts = self.words.window_starts(self.width)
        doc_indices = self.words.owners()
        self.starts = starts[docs["doc_id"].is_valid().to_numpy()[doc_indices[starts]]]
        self.doc_ids = docs["doc_id"].fill_null(0).to_numpy()[doc_indices[self.starts]]
        self.high = rolling_hashes(self.words.hashes(seed=0), self.width)[self.starts]
        self.keys = count_min.hashes_to_keys(self.high, layout.shards)

    def suspects(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and claims of windows with keys in ``replies``, sorted by fingerprint."""
        shard_keys = map(
            count_min.unpack, replies["keys"].to_pylist(), replies["shard"].to_pylist()
        )
        keys = pa.array(np.concatenate([np.empty(0, np.int64), *shard_keys]))
        candidates = np.flatnonzero(
            pc.is_in(self.keys, keys).to_numpy(zero_copy_only=False)
        )
        low = rolling_hashes(self.words.hashes(seed=1), self.width)[
            self.starts[candidates]
        ]
        halves = (half.view(np.int64) for half in (self.high[candidates], low))
        claims = np.stack([*halves, self.doc_ids[candidates]])
        order = _argsort_fingerprints(claims)
        return candidates[order], claims.take(order, axis=1)


def _argsort_fingerprints(claims: np.ndarray) -> np.ndarray:
    """Argsort by the high half alone, which is much faster, or by both halves on a collision."""
    high, low, _ = claims.view(np.uint64)
    order = np.argsort(high)
    if np.array_equal(run_start_mask(high[order]), run_start_mask(low[order])):
        return order
    return np.lexsort((low, high))


def _find_first_occurrences(claims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each sorted claim, return whether it is its window's first, and the window's min id."""
    high, low, doc_ids = claims
    is_first = run_start_mask(high, low)
    return (
        is_first,
        np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))[np.cumsum(is_first) - 1],
    )


def _build_block_messages(
    docs: pa.Table, shards: list[int], **columns: list[bytes]
) -> pa.Table:
    block = docs["block"].take(np.zeros(len(shards), np.int32))
    binary_columns = {
        name: pa.array(values, pa.binary()) for name, values in columns.items()
    }
    return pa.table(
        {"block": block, "shard": pa.array(shards, pa.int32()), **binary_columns}
    )


def _sketch_block(layout: _Layout, docs: pa.Table) -> pa.Table:
    sketches = count_min.build_sparse_sketches(_Windows(layout, docs).keys)
    return _build_block_messages(docs, list(sketches), keys=list(sketches.values()))


def _estimate_duplicate_keys(sketches: pa.Table) -> pa.Table:
    """Merge a shard's sketches and filter each to the keys with an estimated count above one."""
    shard = sketches["shard"][0].as_py()
    packed_sketches = sketches["keys"].to_pylist()
    merged = count_min.MergedShardSketch(shard, packed_sketches)
    block_keys = (count_min.unpack(packed, shard) for packed in packed_sketches)
    repeated = [
        count_min.delta_encode_keys(keys[merged.estimate(keys) > 1])
        for keys in block_keys
    ]
    return sketches.drop_columns("keys").append_column(
        "keys", pa.array(repeated, pa.binary())
    )


def _claim_candidate_windows(
    layout: _Layout, docs: pa.Table, estimates: pa.Table
) -> pa.Table:
    """Emit one claim per distinct candidate window, with its minimum doc id in this block."""
    windows = _Windows(layout, docs)
    candidates, claims = windows.suspects(estimates)
    is_first, claims[-1] = _find_first_occurrences(claims)
    keys, claims = windows.keys[candidates[is_first]], claims.compress(is_first, axis=1)
    shard_slices = dict(count_min.iter_shard_slices(keys))
    return _build_block_messages(
        docs,
        list(shard_slices),
        keys=[
            count_min.delta_encode_keys(keys[span]) for span in shard_slices.values()
        ],
        payload=[claims[:, span].tobytes() for span in shard_slices.values()],
    )


def _resolve_claims(messages: pa.Table) -> pa.Table:
    """Group a shard's claims by window and flag those whose doc id exceeds the window's minimum."""
    flat_claims = (
        np.frombuffer(payload, np.int64) for payload in messages["payload"].to_pylist()
    )
    block_claims = [part.reshape(_CLAIM_ROWS, -1) for part in flat_claims]
    claims = np.hstack(block_claims)
    order = _argsort_fingerprints(claims)
    min_doc_ids = np.empty_like(claims[-1])
    _, min_doc_ids[order] = _find_first_occurrences(claims.take(order, axis=1))
    duplicate_masks = np.split(
        min_doc_ids < claims[-1],
        np.cumsum([part.shape[1] for part in block_claims])[:-1],
    )
    payloads = pa.array([mask.tobytes() for mask in duplicate_masks], pa.binary())
    return messages.drop_columns("payload").append_column("payload", payloads)


def _remove_duplicate_windows(
    layout: _Layout, docs: pa.Table, verdicts: pa.Table
) -> pa.Table:
    """Remove the words of windows found in an earlier document, in this block or another."""
    windows = _Windows(layout, docs)
    candidates, claims = windows.suspects(verdicts)
    is_first, min_doc_ids = _find_first_occurrences(claims)
    is_cross_block_duplicate = np.frombuffer(
        b"".join(verdicts.sort_by("shard")["payload"].to_pylist()), bool
    )
    duplicates = candidates[
        (min_doc_ids < claims[-1]) | is_cross_block_duplicate[np.cumsum(is_first) - 1]
    ]
    words = windows.words
    remove_mask = span_coverage_mask(
        windows.starts[duplicates], layout.window, len(words)
    )
    texts = pc.if_else(
        docs["text"].is_valid(), words.texts_without(remove_mask), docs["text"]
    )
    return (
        docs.set_column(docs.column_names.index("text"), "text", texts)
        .drop_columns("block")
        .append_column("n_words", pa.array(words.counts))
        .append_column("n_removed", pa.array(sum_by_run(remove_mask, words.offsets)))
    )
