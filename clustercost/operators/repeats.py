"""Flag and remove duplicate rows.

Uses aggregations instead of window functions, so partial aggregation reduces a key with millions
of duplicates to one row per task before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, max_by, min_by, sha2, struct, unhex

from clustercost.sources.scratch import materialize


def digest(col_name: str) -> Column:
    """Return a column's 32-byte SHA-256 hash, to compare long strings without shuffling them."""
    return unhex(sha2(col_name, 256))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    Columns named in ``aggregates`` are instead aggregated over all rows for the key.
    """
    return _select_row_per_key(df, keys, order_by, max_by, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key. Nulls sort lowest."""
    return _select_row_per_key(df, keys, order_by, min_by, {})


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    selector: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *aggregates)]
    deduplicated = df.groupBy(*keys).agg(
        selector(struct(*value_columns), struct(*order_by)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated.select(*keys, "_row.*", *aggregates)


def flag_duplicates(
    df: DataFrame, dedup_keys: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Add ``is_repeat``, true if a row with a lower ID has the same ``dedup_keys`` (null-safe).

    ``id_col`` must be unique. Only the IDs of duplicate rows are joined back, so heavily duplicated
    keys cannot skew the join. The IDs are materialized so Spark can broadcast them if they are few.
    """
    first_ids = df.groupBy(*dedup_keys).agg(F.min(id_col).alias(id_col)).select(id_col)
    duplicate_ids = materialize(
        df.select(id_col).join(first_ids, id_col, "left_anti"), "repeats"
    )
    flagged = df.join(duplicate_ids.withColumn("is_repeat", lit(True)), id_col, "left")
    return flagged.withColumn("is_repeat", isnotnull("is_repeat"))
