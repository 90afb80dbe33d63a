"""Find the runs that shared a node with others, without a pairwise self-join.

The runs that overlap a run on one host are those that started before its end, minus those that
ended by its start: two lookups in the host's timeline. Summed over its hosts, this counts a
neighbour once for every common host. The overcount is subtracted in the same way, using timelines
keyed by host set, and only sets with two or more common hosts are involved.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    instr,
    least,
    lit,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
)

from clustercost.operators.joins import union_by_name
from clustercost.operators.lookups import join_lookup, join_salted
from clustercost.operators.running import running_through_current
from clustercost.operators.timeline import (
    with_running_over_time,
    event,
    join_overlapping,
    sum_net_changes,
    lookup_span_endpoints,
)
from clustercost.sources.scratch import materialize
from clustercost.workload.hosts import host_runs

_RUN_COLUMNS = ["line_id", "cluster_name", "start_time", "end_time"]
_HOST_KEYS = ["cluster_name", "host"]


def shared_host_runs(raw: DataFrame) -> DataFrame:
    """Count neighbours, shared hosts and shared seconds for each run that shared a node."""
    valid_entries = F.filter("entries", lambda entry: instr(entry, "/") > 1)
    hosts = array_distinct(
        transform(valid_entries, lambda entry: substring_index(entry, "/", 1))
    )
    runs = materialize(
        host_runs(raw).select(*_RUN_COLUMNS, hosts.alias("hosts")), "runs"
    )
    host_spans = runs.select(*_RUN_COLUMNS, explode("hosts").alias("host"))
    timeline = materialize(
        _with_shared_periods(_cumulative_span_counts(host_spans, _HOST_KEYS)),
        "host-timeline",
    )
    endpoint_counts = lookup_span_endpoints(host_spans, timeline, _HOST_KEYS, "line_id")
    shared_spans = endpoint_counts.filter(_overlap_count() > 1).select(
        *_RUN_COLUMNS,
        "host",
        (_overlap_count() - 1).alias("neighbours"),
        (col("at_start.closed") + 1).alias("first_spell"),
        (col("at_end.opened") - col("at_end.opens")).alias("last_spell"),
    )
    shared_spans = materialize(shared_spans, "shared-stays")
    contributions = union_by_name(
        shared_spans,
        _overcount_corrections(shared_spans),
        _shared_seconds(shared_spans, timeline),
    )
    totals = contributions.groupBy("line_id", "cluster_name").agg(
        F.sum("neighbours").alias("neighbours"),
        count("host").alias("shared_hosts"),
        F.sum("shared_secs").alias("shared_secs"),
    )
    return totals.filter(col("shared_hosts") > 0)


def _cumulative_span_counts(
    spans: DataFrame, keys: list[str], weight: Column | int = 1
) -> DataFrame:
    """Count the spans that start and end at each second, with running totals of both."""
    changes = sum_net_changes(
        spans,
        keys,
        event("start_time", starting=weight, ending=0),
        event("end_time", starting=0, ending=weight),
    )
    return with_running_over_time(
        changes,
        keys,
        started=running_through_current(F.sum, "starting"),
        ended=running_through_current(F.sum, "ending"),
    )


def _overlap_count() -> Column:
    return col("at_end.started") - col("at_end.starting") - col("at_start.ended")


def _with_shared_periods(counts: DataFrame) -> DataFrame:
    """Flag and number the start and end of each period in which a host has two or more runs."""
    active_runs = col("started") - col("ended")
    is_shared = active_runs > 1
    was_shared = active_runs - col("starting") + col("ending") > 1
    transitions = {
        "opens": (is_shared & ~was_shared).cast("int"),
        "closes": (was_shared & ~is_shared).cast("int"),
    }
    flagged = materialize(counts.withColumns(transitions), "host-counts")
    return with_running_over_time(
        flagged,
        _HOST_KEYS,
        opened=running_through_current(F.sum, "opens"),
        closed=running_through_current(F.sum, "closes"),
    )


def _shared_seconds(shared_spans: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the seconds of each shared period on a run's hosts not covered by earlier periods.

    At most one run can continue past the end of a period, so the row count is bounded by the
    number of host spans plus the number of periods.
    """
    is_period_start = col("opens") == 1
    periods = (
        timeline.filter("opens + closes > 0")
        .groupBy(
            *_HOST_KEYS,
            when(is_period_start, col("opened"))
            .otherwise(col("closed"))
            .alias("spell"),
        )
        .agg(F.min("second").alias("since"), F.max("second").alias("until"))
    )
    run_window = Window.partitionBy("line_id").orderBy("since", "until")
    covered_until = F.max("until").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    added_secs = least("until", "end_time") - greatest(
        "since", "start_time", covered_until
    )
    run_periods = shared_spans.withColumn(
        "spell", explode(sequence("first_spell", "last_spell"))
    )
    return join_salted(run_periods, periods, [*_HOST_KEYS, "spell"], "line_id").select(
        "line_id", "cluster_name", greatest(added_secs, lit(0)).alias("shared_secs")
    )


def _overcount_corrections(shared_spans: DataFrame) -> DataFrame:
    """Return negative ``neighbours`` values that correct for runs counted on multiple hosts."""
    runs = shared_spans.groupBy(*_RUN_COLUMNS).agg(
        sort_array(collect_list("host")).alias("hosts")
    )
    set_id = unhex(sha2(to_json(struct("cluster_name", "hosts")), 256))
    multi_host_runs = materialize(
        runs.filter(size("hosts") > 1).withColumn("host_set", set_id), "wide-runs"
    )
    set_overlaps = materialize(_overlapping_host_sets(multi_host_runs), "set-questions")
    spans = union_by_name(
        multi_host_runs.withColumn("weight", lit(1)),
        set_overlaps.withColumn("weight", lit(0)),
    )
    counts = materialize(
        _cumulative_span_counts(spans, ["host_set"], col("weight")), "set-counts"
    )
    overcount = (_overlap_count() - col("itself")) * (col("common_hosts") - 1)
    endpoint_counts = lookup_span_endpoints(
        set_overlaps, counts, ["host_set"], "line_id"
    )
    return endpoint_counts.select(
        "line_id", "cluster_name", (-overcount).alias("neighbours")
    )


def _overlapping_host_sets(multi_host_runs: DataFrame) -> DataFrame:
    """Pair each run with the host sets in use during it that contain two or more of its hosts.

    Runs of a host set with similar durations and start times are merged into one interval. Runs
    and intervals still match when each drops its most frequent host. This prevents a hot key, a
    node that nearly every run uses, from joining all sets to each other.
    """
    host_spans = multi_host_runs.select(
        *_RUN_COLUMNS, "host_set", explode("hosts").alias("host")
    )
    host_frequencies = host_spans.groupBy(*_HOST_KEYS).count()
    frequency_window = Window.partitionBy("line_id").orderBy(desc("count"), "host")
    pruned_spans = (
        join_lookup(host_spans, host_frequencies, _HOST_KEYS, "line_id")
        .withColumn("place", row_number().over(frequency_window))
        .filter("place > 1")
        .select(*_RUN_COLUMNS, "host", col("host_set").alias("own_set"))
    )
    bucket_bits = "least(CAST(log2(end_time - start_time) AS int), 62)"
    set_intervals = (
        pruned_spans.groupBy(
            *_HOST_KEYS,
            "own_set",
            expr(bucket_bits),
            expr(f"shiftright(start_time, {bucket_bits})"),
        )
        .agg(F.min("start_time").alias("since"), F.max("end_time").alias("until"))
        .select(*_HOST_KEYS, col("own_set").alias("host_set"), "since", "until")
    )
    candidates = join_overlapping(
        pruned_spans, set_intervals, _HOST_KEYS, "line_id"
    ).select("line_id", "host_set")
    run_hosts = multi_host_runs.withColumnsRenamed(
        {"host_set": "own_set", "hosts": "own_hosts"}
    )
    host_sets = multi_host_runs.select("host_set", "hosts").distinct()
    return (
        join_lookup(
            candidates.distinct().join(run_hosts, "line_id"),
            host_sets,
            ["host_set"],
            "line_id",
        )
        .select(
            *_RUN_COLUMNS,
            "host_set",
            (col("host_set") == col("own_set")).cast("int").alias("itself"),
            size(array_intersect("hosts", "own_hosts")).alias("common_hosts"),
        )
        .filter("common_hosts > 1")
    )
