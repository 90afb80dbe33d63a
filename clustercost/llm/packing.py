"""Pack documents into training sequences with best-fit bin packing, separating related documents.

Documents in a sequence can attend to each other, so a sequence never holds two from the same
duplicate cluster or, by default, the same source. Document pieces are hash-partitioned into pools,
which are packed independently. Each pool is a random sample of the corpus, so a hot source is
spread across all pools and the padding ratio does not depend on corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from clustercost.llm.batches import make_group_task
from clustercost.operators.staging import on_all_tasks
from clustercost.sources.scratch import materialize

PIECES_PER_POOL = 4096

_PLACEMENTS_SCHEMA = (
    "doc_id bigint, token_start bigint, n_tokens int, source string, cluster string, "
    "sequence_id bigint, position int"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    length: Column | str = "n_tokens",
    source: Column | str = "source",
    cluster: Column | str = "cluster",
    per_source: int = 1,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign every token of every document to a sequence of at most ``capacity`` tokens.

    Each output row places ``n_tokens`` tokens of ``doc_id``, starting at ``token_start``, at
    ``position`` in sequence ``sequence_id``. Only documents longer than a sequence are split, into
    full sequences and a remainder. A sequence holds up to ``per_source`` pieces from each source.
    Increase this if one source has many short documents, or their sequences will be underfilled.

    A null source or cluster never conflicts, so ``lit(None)`` disables either constraint. A
    document with a null or non-positive length yields one empty piece. Duplicate rows and rows
    with a null id are all packed. Results are deterministic regardless of input order: pieces are
    sorted by descending length and then by id, and best-fit ties go to the older sequence.
    """
    if min(capacity, per_source) < 1:
        raise ValueError("a sequence must have room for a token of any source")
    doc_lengths = docs.select("doc_id", length, source, cluster).toDF(
        "id", "size", "of", "like"
    )
    doc_lengths = doc_lengths.groupBy(
        col("id").cast("bigint").alias("doc_id"),
        greatest(col("size").cast("bigint"), lit(0)).alias("length"),
        col("of").cast("string").alias("source"),
        col("like").cast("string").alias("cluster"),
    ).agg(F.count("*").alias("copies"))
    doc_lengths = materialize(doc_lengths, "lengths")

    pieces_per_copy = greatest(ceil(col("length") / capacity), lit(1))
    n_pieces = col("copies") * pieces_per_copy
    n_pools = (doc_lengths.agg(F.sum(n_pieces)).first()[0] or 0) // pieces_per_pool + 1
    token_start = col("number") % pieces_per_copy * capacity
    pieces = _replicate_rows(doc_lengths, n_pieces, pieces_per_pool).select(
        pmod(xxhash64(*doc_lengths.columns, "number"), lit(n_pools)).alias("pool"),
        "doc_id",
        token_start.alias("token_start"),
        least(col("length") - token_start, lit(capacity)).cast("int").alias("n_tokens"),
        "source",
        "cluster",
    )
    by_pool = on_all_tasks(pieces, "pool").groupBy("pool")
    return by_pool.applyInArrow(
        make_group_task(_pack_pool, capacity, per_source), _PLACEMENTS_SCHEMA
    )


def _replicate_rows(df: DataFrame, count: Column, batch_size: int) -> DataFrame:
    """Replicate each row ``count`` times, adding a zero-based index column ``number``.

    Index ranges are repartitioned before they are exploded, so that a row representing a large
    part of the corpus is not expanded by a single task.
    """
    batches = df.withColumn(
        "first", explode(sequence(lit(0), count - 1, lit(batch_size)))
    )
    indices = sequence("first", least(col("first") + batch_size, count) - 1)
    return on_all_tasks(batches, *batches.columns).withColumn(
        "number", explode(indices)
    )


def assemble_sequences(placements: DataFrame, encoded: DataFrame) -> DataFrame:
    """Build one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and their ``starts``.

    ``encoded`` must have one row of ``ids`` per ``doc_id``. Sequences are not padded.
    """
    piece_token_ids = F.slice(
        "ids", (col("token_start") + 1).cast("int"), col("n_tokens")
    )
    piece = struct("position", "doc_id", piece_token_ids.alias("ids"))
    return (
        placements.filter("n_tokens > 0")
        .join(encoded.select("doc_id", "ids"), "doc_id")
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.position").alias("starts"),
        )
    )


def pack_best_fit(
    capacity: int,
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    per_source: int = 1,
) -> Iterator[tuple[int, int]]:
    """Place each piece, in order, in the best-fitting compatible bin and yield (bin, position).

    Open bins are sorted by free space. Each has two bitmasks, for the sources and the clusters
    that it no longer accepts. The search starts at the first bin with enough space and scans
    forward.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    n_bins, source_counts = 0, Counter()
    for size, source_bit, cluster_bit in zip(sizes, _bits(sources), _bits(clusters)):
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            free_space, bin_id, blocked_sources, blocked_clusters = open_bins[index]
            if not (blocked_sources & source_bit or blocked_clusters & cluster_bit):
                del open_bins[index]
                break
        else:
            free_space = capacity
            bin_id = n_bins
            blocked_sources = 0
            blocked_clusters = 0
            n_bins += 1
        yield bin_id, capacity - free_space
        source_counts[bin_id, source_bit] += 1
        if source_counts[bin_id, source_bit] == per_source:
            blocked_sources |= source_bit
        if free_space > size:
            insort(
                open_bins,
                (
                    free_space - size,
                    bin_id,
                    blocked_sources,
                    blocked_clusters | cluster_bit,
                ),
            )


def _bits(values: Sequence[Hashable]) -> Iterator[int]:
    """Map each distinct value to a unique bit flag, and null to 0."""
    bit_indices: dict[Hashable, int] = {}
    return (
        0 if value is None else 1 << bit_indices.setdefault(value, len(bit_indices))
        for value in values
    )


def _pack_pool(capacity: int, per_source: int, pool: pa.Table) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "token_start", "source", "cluster")
    ]
    pieces = pool.drop_columns("pool").sort_by(
        [("n_tokens", "descending"), *tie_breakers]
    )
    columns = (pieces[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
    bin_ids, positions = zip(*pack_best_fit(capacity, *columns, per_source))
    id_offset = pool["pool"][0].as_py() << 32
    sequence_ids = pa.array([id_offset + bin_id for bin_id in bin_ids], pa.int64())
    placements = pieces.append_column("sequence_id", sequence_ids)
    return placements.append_column("position", pa.array(positions, pa.int32()))
