"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key.

Keys with more than ``HOT_KEY_PERCENT`` of the rows are salted. Milder skew is left to adaptive
query execution, which measures bytes and so can miss duplicate rows because they compress well.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from clustercost.session import shuffle_partitions
from clustercost.sources import files
from clustercost.sources.schemas import quoted
from clustercost.sources.scratch import materialize, scratch_path, write_and_read_back

HOT_KEY_PERCENT = 1
MAX_BROADCAST_BYTES = 4 * 2**20
MAX_BROADCAST_ROWS = 500_000
MAX_BLIND_SALTS = 64


def find_hot_keys(df: DataFrame, *key_lists: Sequence[str]) -> list[int]:
    """Return the hot key hashes for each key list, using a bounded sketch in a single pass."""
    hashes = array(*(xxhash64(*keys) for keys in key_lists))
    top_k_expr = (
        f"approx_top_k(key, {100 // HOT_KEY_PERCENT}, {1000 // HOT_KEY_PERCENT})"
    )
    hashed_keys = df.select(explode(hashes).alias("key"))
    top_keys, total = hashed_keys.selectExpr(top_k_expr, "count(*)").first()
    return [key for key, count in top_keys if count * 100 > total * HOT_KEY_PERCENT]


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    unique_id: Column | str = "id",
    hot_hashes: Sequence[int] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted across shuffle partitions, replicating their lookup rows per salt.

    ``unique_id`` distinguishes rows that share a key. ``how`` is inner, left, semi or anti.
    """
    hot_hashes = find_hot_keys(df, keys) if hot_hashes is None else hot_hashes
    if not hot_hashes:
        return df.join(lookup, list(keys), how)
    # Cast before hashing, because equal numbers of different types hash differently.
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    num_salts = when(
        key_hash.isin(hot_hashes), shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(unique_id), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    unique_id: str = "id",
    how: str = "inner",
) -> DataFrame:
    """Materialize a lookup to measure its size. Use a broadcast join if small, else a salted join."""
    path = scratch_path(df.sparkSession, "lookup")
    materialized = write_and_read_back(lookup, path)
    if is_broadcastable(df.sparkSession, path):
        return df.join(broadcast(materialized), list(keys), how)
    return join_salted(df, materialized, keys, unique_id, how=how)


def join_bounded(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    how: str = "inner",
    *conditions: Column,
) -> DataFrame:
    """Join a narrow lookup of at most ``max_rows`` rows in one pass over ``df`` (batch or stream).

    If that bound exceeds the broadcast limit, the lookup is materialized and counted. If it is
    still too large, every key is salted, since detecting hot keys would require another pass.
    """
    if max_rows > MAX_BROADCAST_ROWS:
        lookup = materialize(lookup, "lookup")
        max_rows = lookup.count()
    if max_rows > MAX_BROADCAST_ROWS:
        num_salts = min(shuffle_partitions(df.sparkSession), MAX_BLIND_SALTS)
        hashable_cols = (
            quoted(name) for name, sql_type in df.dtypes if "map<" not in sql_type
        )
        df = df.withColumn("_salt", pmod(F.hash(*hashable_cols), lit(num_salts)))
        lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        keys = [*keys, "_salt"]
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        *(col(key) == col(alias) for key, alias in aliases.items()),
        *conditions,
    ]
    aliased_lookup = broadcast_if_few_rows(lookup.withColumnsRenamed(aliases), max_rows)
    return df.join(aliased_lookup, join_conditions, how).drop(
        "_salt", *aliases.values()
    )


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup for reuse across joins, adding a broadcast hint if it is small."""
    path = scratch_path(lookup.sparkSession, "lookup")
    return broadcast_if_small(write_and_read_back(lookup, path), path)


def broadcast_if_small(df: DataFrame, path: str) -> DataFrame:
    """Add a broadcast hint to a DataFrame read from ``path`` if its files are small enough."""
    return broadcast(df) if is_broadcastable(df.sparkSession, path) else df


def broadcast_if_few_rows(names: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table with few rows, counting them if no bound is given."""
    row_count = names.count() if max_rows is None else max_rows
    return broadcast(names) if row_count <= MAX_BROADCAST_ROWS else names


def is_broadcastable(spark: SparkSession, path: str) -> bool:
    """Check whether the data files under ``path`` total at most ``MAX_BROADCAST_BYTES``."""
    sizes = (size for _, size in files.iter_data_files(spark, path))
    return all(total <= MAX_BROADCAST_BYTES for total in accumulate(sizes))
