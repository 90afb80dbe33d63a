"""Array expressions for operators that process each document within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    coalesce,
    flatten,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def flat_map(values: Column, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to each element and flatten the resulting arrays, skipping null results."""
    return flatten(array_compact(transform(values, func)))


def total(values: Column, sql_type: str = "bigint") -> Column:
    """Sum the elements of an array, which must not contain nulls."""
    return aggregate(values, lit(0).cast(sql_type), lambda acc, value: acc + value)


def running_totals(values: Column) -> Column:
    """Return the inclusive cumulative sum of an array."""
    return _prefix_scan(
        values, lambda value, previous: value + coalesce(previous, lit(0))
    )


def running_maxima(values: Column) -> Column:
    """Return the inclusive cumulative maximum of an array."""
    return _prefix_scan(values, greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Scan by doubling the stride each pass, since appending would copy the array per element."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda value, i: combine(value, get(acc, i - stride)))

    def scan(items: Column) -> Column:
        last_step = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), items, scan_step)

    return let(values, scan)
