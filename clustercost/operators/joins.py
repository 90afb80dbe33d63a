"""Join and union helpers that have no single-call equivalent in Spark."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, struct


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join without duplicating key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compare_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys``, with values in ``old`` and ``new`` structs (null if absent)."""
    values = struct(*(name for name in new.columns if name not in keys))
    left = old.select(struct(*keys).alias("_key"), values.alias("old"))
    right = new.select(struct(*keys).alias("_key"), values.alias("new"))
    return left.join(right, "_key", "full").select("_key.*", "old", "new")
