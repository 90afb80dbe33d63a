"""Tests for shared-host runs and the underlying interval join. All log lines are synthetic."""

import random

from clustercost.operators import timeline
from clustercost.workload.sharing import shared_host_runs
from tests import building
from tests.comparing import assert_same_rows

FAR_FUTURE = 9_000_000_000_000_000_000


def make_spans_and_periods(spark, intervals: list[tuple[int, int]]):
    rows = [("n1", span_id, *interval) for span_id, interval in enumerate(intervals)]
    spans = spark.createDataFrame(
        rows, "host string, id int, start_time bigint, end_time bigint"
    )
    return spans, spans.toDF("host", "other", "since", "until")


def test_run_with_far_future_end_counts_each_overlapping_run_once(spark):
    raw_log = building.log(
        spark,
        f"start=100 end={FAR_FUTURE} exec_host=a/0+b/0+c/0",
        "start=50 end=150 exec_host=a/1+b/1",
        "start=150 end=160 exec_host=b/1+a/1",
        "start=10 end=100 exec_host=c/1",
    )
    shared_runs = shared_host_runs(raw_log).drop("cluster_name")
    assert_same_rows(shared_runs, [(1, 2, 2, 60), (2, 1, 2, 50), (3, 1, 2, 10)])


def test_interval_join_matches_brute_force_for_mixed_lengths(spark):
    rng = random.Random(0)
    starts = (rng.randrange(1, 3000) for _ in range(150))
    intervals = [
        (start_time, start_time + rng.randint(1, 4 ** rng.randrange(6)))
        for start_time in starts
    ]
    intervals.append((1, FAR_FUTURE))
    overlaps = timeline.join_overlapping(
        *make_spans_and_periods(spark, intervals), ["host"], "id"
    )
    expected = [
        (left_id, right_id)
        for left_id, (left_start, left_end) in enumerate(intervals)
        for right_id, (right_start, right_end) in enumerate(intervals)
        if left_start < right_end and right_start < left_end
    ]
    assert_same_rows(overlaps.select("id", "other").distinct(), expected)


def test_candidate_pairs_grow_linearly_for_consecutive_runs(spark, monkeypatch):
    pair_counts = []

    def counting_join(df, lookup_df, join_keys, _):
        pair_counts.append(df.join(lookup_df, join_keys).count())
        return df.join(lookup_df, join_keys)

    monkeypatch.setattr(timeline, "join_salted", counting_join)
    for num_runs in (1000, 2000):
        intervals = [(10 * i, 10 * i + 10) for i in range(num_runs)]
        timeline.join_overlapping(
            *make_spans_and_periods(spark, intervals), ["host"], "id"
        )
    assert pair_counts[0] < 5000 and pair_counts[1] < 2.1 * pair_counts[0]
