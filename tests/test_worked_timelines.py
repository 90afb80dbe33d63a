"""Time-series report tests on synthetic jobs and quotes, with hand-computed boundary cases."""

from datetime import date

from clustercost.capacity import demand
from clustercost.functions.times import DAY, HOUR, WEEK
from clustercost.market import prices
from clustercost.operators.quotes import get_valid_quotes
from clustercost.quality.logs import missing_log_days
from clustercost.sources import schemas
from clustercost.workload import queues, sequences
from tests import building
from tests.building import BASE_EPOCH_SECS
from tests.comparing import assert_same_rows


def run(start: int, end: int, cores: int, **overrides) -> dict:
    return {
        "start_time": BASE_EPOCH_SECS + start,
        "end_time": BASE_EPOCH_SECS + end,
        "num_cores": cores,
    } | overrides


def test_hourly_usage_counts_only_jobs_overlapping_each_hour(spark):
    jobs = building.jobs(
        spark, run(1800, HOUR, 2), run(2 * HOUR, 2 * HOUR + 9, 4, num_gpus=1)
    )
    report = demand.hourly_core_usage(jobs).drop("cluster_name", "hour_start")
    assert_same_rows(report, [(1, 3600, 0, 1.0), (0, 0, 0, 0.0), (1, 36, 36, 0.01)])


def test_daily_peak_carries_over_midnight_and_back_to_back_jobs_do_not_overlap(spark):
    jobs = building.jobs(spark, run(-10, 10, 4), run(10, 30, 4), run(50, 60, 1))
    assert_same_rows(
        demand.daily_peak_cores(jobs).drop("cluster_name"),
        [
            (date(2023, 12, 31), 4, BASE_EPOCH_SECS - 10, 10, 10),
            (date(2024, 1, 1), 4, BASE_EPOCH_SECS, 30, 40),
        ],
    )


def test_percentiles_use_nearest_rank_without_interpolation(spark):
    rows = ({"queued_time": 5, "start_time": 5 + wait} for wait in (*range(9), 64, -1))
    report = queues.queue_wait_percentiles(building.jobs(spark, *rows))
    assert_same_rows(report, [("tarn", None, 10, 4, 8, 64, 64, 10.0)])


def test_backlog_includes_other_jobs_queued_in_same_second(spark):
    queue_fields = {"queue": "batch", "queued_time": BASE_EPOCH_SECS}
    runs = (run(0, 9, 1), run(5, 9, 2), run(0, 0, 4))
    jobs = building.jobs(spark, *(row | queue_fields for row in runs))
    assert_same_rows(
        queues.queue_backlog(jobs).drop("cluster_name", "queue"),
        [(1, 0, 1, 2, 0, 0), (2, 5, 0, 0, 1, 1), (3, 0, 1, 2, 1, 1)],
    )


def test_gap_of_exactly_30_minutes_continues_session(spark):
    submissions = (
        {"user_name": "ann", "queued_time": time} for time in (1, 1801, 3602)
    )
    report = sequences.submission_sessions(building.jobs(spark, *submissions))
    expected = [(1, 1, 1801, 2, 0, 0), (2, 3602, 3602, 1, 0, 0)]
    assert_same_rows(report.drop("cluster_name", "user_name"), expected)


def test_duplicate_record_does_not_create_failure_streak(spark):
    end_events = ((1, 1), (2, -1), (3, 0), (4, 1), (4, 1))
    common_fields = {"user_name": "ann", "job_name": "x"}
    runs = (
        common_fields | {"end_time": time, "exit_status": status}
        for time, status in end_events
    )
    report = sequences.failure_streaks(building.jobs(spark, *runs))
    assert_same_rows(report, [(1, "tarn", "ann", "x", 2, 1, 2, 0, 3)])


def test_missing_log_days_includes_leading_and_trailing_gaps(spark):
    cluster_days = (("a", 1), ("a", 1), ("a", 4), ("b", 3))
    rows = (
        {"cluster_name": name, "log_date": date(2024, 1, day)}
        for name, day in cluster_days
    )
    assert_same_rows(
        missing_log_days(building.log(spark, *rows)),
        [
            ("a", date(2024, 1, 2), date(2024, 1, 3), 2, 2, 1),
            ("b", date(2024, 1, 1), date(2024, 1, 2), 2, None, 1),
            ("b", date(2024, 1, 4), date(2024, 1, 4), 1, 1, None),
        ],
    )


def test_time_weighted_average_uses_previous_close_until_first_quote_of_day(spark):
    quotes = building.quotes(spark, (HOUR, "4"), (HOUR, "5"), (DAY + DAY // 4, "8"))
    bars = prices.spot_daily_bars(get_valid_quotes(quotes)).drop(
        "instancetype", "availabilityzone"
    )
    expected = [
        (date(2024, 1, 1), 1, *[4.0] * 5),
        (date(2024, 1, 2), 1, *[8.0] * 4, 7.0),
    ]
    assert_same_rows(bars, expected)


def test_spike_detection_uses_strict_threshold_and_inclusive_one_week_lookback(spark):
    ticks = ((0, "2"), (1, "2"), (2, "2"), (WEEK, "3"), (WEEK + 1, "3.500001"))
    report = prices.spot_price_spikes(get_valid_quotes(building.quotes(spark, *ticks)))
    spike_candidates = report.filter("spotprice > 2").select(
        "baseline_quotes", "baseline_price", "is_spike"
    )
    assert_same_rows(spike_candidates, [(3, 2.0, False), (3, 7 / 3, True)])


def test_cheapest_zone_forward_fills_prices_and_breaks_ties_by_name(spark):
    zones = building.table(
        spark, schemas.CLOUD_ZONES, ({"zone_name": name} for name in "ab")
    )
    older_quotes = building.quotes(spark, (0, "2"), availabilityzone="b")
    newer_quotes = building.quotes(spark, (DAY, "2"), availabilityzone="a")
    report = prices.cheapest_zone_daily(
        get_valid_quotes(older_quotes.union(newer_quotes)), zones
    )
    expected = [
        (date(2024, 1, 1), 1, "b", 2.0, 2.0),
        (date(2024, 1, 2), 2, "a", 2.0, 2.0),
    ]
    assert_same_rows(report.drop("region_code", "instancetype"), expected)
