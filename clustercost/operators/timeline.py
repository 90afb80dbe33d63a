"""Compute load over time and fill gaps in time series.

Load is computed with a sweep line, avoiding self-joins and per-second expansion of spans. Each
span emits a positive delta at its start and a negative one at its end. Deltas are summed per
second, and their running sum is the load. A group has at most 86,400 timeline rows per day,
regardless of its job count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lead,
    least,
    lit,
    log2,
    sequence,
    struct,
)

from clustercost.functions.numbers import floor_div
from clustercost.functions.times import DAY
from clustercost.operators.lookups import find_hot_keys, join_salted
from clustercost.operators.running import (
    RunningAggregate,
    running_after_current,
    running_through_current,
    with_running_aggregates,
)

_SPAN = ("start_time", "end_time")
_PERIOD = ("since", "until")


def with_running_over_time(
    seconds: DataFrame, keys: Sequence[str], **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates over time. Rows must be unique by ``keys`` and epoch ``second``."""
    return with_running_aggregates(
        seconds, keys, "second", floor_div(col("second"), DAY), **columns
    )


def event(second: Column | str, **deltas: Column | int) -> Column:
    """Build an event struct of an epoch second and named deltas for ``sum_net_changes``."""
    event_time = col(second) if isinstance(second, str) else second
    delta_columns = (
        lit(delta).cast("bigint").alias(name) for name, delta in deltas.items()
    )
    return struct(event_time.alias("second"), *delta_columns)


def sum_net_changes(df: DataFrame, keys: Sequence[str], *events: Column) -> DataFrame:
    """Sum event deltas per group and second. All events must have the same fields."""
    deltas = df.select(*keys, inline(array(*events)))
    delta_columns = deltas.columns[len(keys) + 1 :]
    return deltas.groupBy(*keys, "second").agg(
        *(F.sum(name).alias(name) for name in delta_columns)
    )


def build_load_intervals(
    jobs: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Return each group's ``[second, until)`` intervals with a positive ``load``.

    ``load`` is the sum of ``weight`` over the jobs running during the interval.
    """
    start_event = event("start_time", load=weight)
    end_event = event("end_time", load=-weight)
    deltas = sum_net_changes(jobs, keys, start_event, end_event)
    intervals = with_running_over_time(
        deltas,
        keys,
        load=running_through_current(F.sum, "load"),
        until=running_after_current(F.min, "second"),
    )
    return intervals.filter(col("load") > 0)


def lookup_span_endpoints(
    spans: DataFrame, timeline: DataFrame, keys: Sequence[str], span_id_col: str
) -> DataFrame:
    """Add ``at_start`` and ``at_end``, the timeline values at each span's start and end times."""
    values = struct(
        *(name for name in timeline.columns if name not in (*keys, "second"))
    )
    hot_keys = find_hot_keys(spans, [*keys, "start_time"], [*keys, "end_time"])
    for endpoint in ("start", "end"):
        time_col = f"{endpoint}_time"
        lookup = timeline.select(
            *keys, col("second").alias(time_col), values.alias(f"at_{endpoint}")
        )
        spans = join_salted(spans, lookup, [*keys, time_col], span_id_col, hot_keys)
    return spans


def join_overlapping(
    spans: DataFrame, periods: DataFrame, keys: Sequence[str], span_id_col: str
) -> DataFrame:
    """Range join spans ``[start_time, end_time)`` to overlapping periods ``[since, until)``.

    Intervals are assigned to buckets of 1, 4, 16, ... seconds. Each pair is joined on buckets about
    as wide as its longer interval, so it may appear twice in the output. Row expansion stays small
    for any interval length, and distant intervals are rarely compared.
    """

    def with_scale(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        bits = least(2 * ceil(log2(col(end_col) - col(start_col)) / 2), lit(62))
        return df.withColumn("_own", bits.cast("int"))

    def explode_buckets(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        buckets = expr(
            f"sequence(shiftright({start_col}, _bits), shiftright({end_col} - 1, _bits))"
        )
        per_scale = df.withColumn("_bits", explode(scales)).filter("_bits >= _own")
        return per_scale.withColumn("_bucket", explode(buckets))

    spans = with_scale(spans, *_SPAN)
    periods = with_scale(periods, *_PERIOD)
    distinct_scales = (
        spans.select("_own").union(periods.select("_own")).agg(collect_set("_own"))
    )
    scales = lit(sorted(distinct_scales.first()[0])).cast("array<int>")
    spans = explode_buckets(spans, *_SPAN).withColumn(
        "_span_is_shorter", expr("_bits > _own")
    )
    shorter_flags = expr("IF(_bits = _own, array(true, false), array(false))")
    periods = explode_buckets(periods, *_PERIOD).withColumn(
        "_span_is_shorter", explode(shorter_flags)
    )
    bucket_keys = ["_bits", "_bucket", "_span_is_shorter"]
    candidates = join_salted(
        spans.drop("_own"), periods.drop("_own"), [*keys, *bucket_keys], span_id_col
    )
    return candidates.filter("start_time < until AND since < end_time").drop(
        *bucket_keys
    )


def forward_fill_periods(
    periods: DataFrame,
    keys: Sequence[str],
    number: str,
    last_period: Column | None = None,
) -> DataFrame:
    """Forward-fill each group's missing days or hours, as indexed by the ``number`` column.

    Filled rows have ``is_filler`` set. A group ends at ``last_period`` if given, otherwise at its
    last row. The input has one row per group and period, so the time range bounds the group size.
    """
    next_period = lead(number).over(Window.partitionBy(*keys).orderBy(number))
    fill_end = coalesce(
        next_period - 1, col(number) if last_period is None else last_period
    )
    return (
        periods.withColumn("_through", fill_end)
        .withColumn("_period", explode(sequence(number, "_through")))
        .withColumns(
            {"is_filler": col("_period") != col(number), number: col("_period")}
        )
        .drop("_through", "_period")
    )
