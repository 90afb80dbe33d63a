"""Price-history cost and workload report tests on synthetic rows, with hand-computed results."""

from datetime import date

from clustercost.costs import spot_history
from clustercost.defaults import HOME_ZONE
from clustercost.operators.quotes import get_zone_ticks
from clustercost.sources import schemas
from clustercost.workload import sizes, structure
from tests import building
from tests.building import BASE_EPOCH_SECS
from tests.comparing import assert_same_rows


def make_rising_price_inputs(spark, *run_intervals: tuple[int, int]):
    """Build jobs, a single offer and its spot price ticks.

    The spot price is 40% of on-demand from second 0 and 80% from second 100.
    """
    rows = (
        {"start_time": BASE_EPOCH_SECS + start, "end_time": BASE_EPOCH_SECS + end}
        for start, end in run_intervals
    )
    offers = building.offers(spark, {"instancetype": "c1.large", "spotprice": 0.1})
    quotes = building.quotes(spark, (0, "0.4"), (100, "0.8"), (100, "0.9"))
    return building.jobs(spark, *rows), offers, get_zone_ticks(quotes, HOME_ZONE)


def test_quote_takes_effect_at_its_timestamp(spark):
    inputs = make_rising_price_inputs(spark, (-1, 200), (99, 200), (100, 200))
    report = spot_history.best_offer_at_start(*inputs)
    assert_same_rows(
        report.select("id", "spotprice", "job_cost"), [(2, 0.4, 0.4), (3, 0.8, 0.8)]
    )


def test_seconds_before_first_quote_are_unpriced(spark):
    inputs = make_rising_price_inputs(spark, (-50, 400), (-50, 0))
    report = spot_history.estimate_over_price_history(*inputs).drop("instancetype")
    assert_same_rows(report, [(1, 400, 50, 0.7, 280 / 3600), (2, 0, 50, None, None)])


def test_no_interruption_when_price_equals_cap_or_rises_at_job_end(spark):
    inputs = make_rising_price_inputs(spark, (0, 100), (70, 101))
    report = spot_history.interruption_exposure(*inputs).drop("instancetype")
    assert_same_rows(report, [(40, 2, 1, 30), (60, 2, 1, 30), (100, 2, 0, 0)])


def test_25_percent_efficiency_is_not_poor_and_overuse_does_not_offset_idle_time(spark):
    usage = (
        {"num_cores": 4, "walltime_secs": 25, "cpu_time": cpu_secs}
        for cpu_secs in (25, 24, 101)
    )
    report = sizes.cpu_efficiency(building.jobs(spark, *usage))
    assert_same_rows(report, [("tarn", None, 3, 300, 150, 0.5, 151, 1, 1)])


def test_last_bucket_contains_only_jobs_reaching_walltime_limit(spark):
    walltimes = ("0:01:39", "0:01:40", "1:00:00")
    lines = (
        f"Resource_List.walltime=0:01:40 resources_used.walltime={walltime}"
        for walltime in walltimes
    )
    report = sizes.walltime_request_accuracy(building.log(spark, *lines))
    assert_same_rows(
        report.drop("cluster_name", "queue"), [(9, 1, 100, 99), (10, 2, 200, 3700)]
    )


def test_array_summary_deduplicates_reruns_and_counts_index_gaps_as_missing_tasks(
    spark,
):
    runs = (("7[1].head", 1, 1), ("7[01].head", 2, 0), ("7[4].head", 3, 9))
    tasks = (
        {
            "source_job_id": task_id,
            "end_time": end,
            "exit_status": status,
            "walltime_secs": 5,
        }
        for task_id, end, status in runs
    )
    report = structure.array_job_summary(building.jobs(spark, *tasks))
    assert_same_rows(report, [("tarn", "7.head", 2, 1, 2, None, 3, 0, 1)])


def test_lifecycle_deduplicates_starts_and_prefers_end_event_on_timestamp_tie(spark):
    events = (("Q", 1), ("S", 4), ("S", 4), ("E", 9), ("S", 9))
    rows = (
        {"col1": event_type, "col0": f"1/2/2024 0:0:{second}"}
        for event_type, second in events
    )
    raw_log = building.log(spark, *rows)
    report = structure.job_lifecycles(raw_log).select(
        "starts", "wait_secs", "last_event"
    )
    assert_same_rows(report, [(2, 3, "E")])


def test_only_numbered_steps_count_toward_allocation_usage(spark):
    states = (
        ("7", "FAILED"),
        ("7.batch", "FAILED"),
        ("7.0", "COMPLETED"),
        ("8.0", "FAILED"),
    )
    rows = ({"jobid": job_id, "job_state": state} for job_id, state in states)
    common_fields = {
        "cluster_name": "tarn",
        "export_date": date(2024, 1, 7),
        "ncpus": 2,
        "elapsedraw": 5,
    }
    sacct = building.table(spark, schemas.SLURM_SACCT, rows, **common_fields)
    assert_same_rows(
        structure.slurm_step_summary(sacct), [("tarn", "7", 2, 1, 1, 10, 10)]
    )
