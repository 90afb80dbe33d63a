"""Control predicate pushdown and parallelism for steps whose cost Spark underestimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct

from clustercost.session import shuffle_partitions


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive new columns like ``withColumns``, but block predicate pushdown on them.

    The optimizer pushes a filter below a projection by inlining the projected expressions, once
    per reference. It does not do this for generator output, and a single-row generator requires
    no shuffle.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline_outer(array(values)))


def on_all_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition for a compute-heavy step whose small input would otherwise get few tasks."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)
