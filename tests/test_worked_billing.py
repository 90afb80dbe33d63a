"""Tests for billing reports against hand-computed results, using synthetic jobs at $1 per hour."""

from datetime import date

from clustercost.costs import billing
from clustercost.costs.scenarios import estimate_by_gpu_count
from clustercost.functions.times import DAY
from clustercost.operators.matching import get_costed_jobs
from tests import building
from tests.building import BASE_EPOCH_SECS
from tests.comparing import assert_same_rows

OFFER = {"instancetype": "c1.large", "spotprice": 1.0, "ondemandprice": 0.995}


def job(hours: float, **more) -> dict:
    return {"walltime_hrs": hours} | more


def make_costed_jobs(spark, *jobs: dict):
    return get_costed_jobs(building.jobs(spark, *jobs), building.offers(spark, OFFER))


def test_depth_distinguishes_null_user_from_subtotal(spark):
    report = billing.monthly_chargeback(
        make_costed_jobs(spark, job(1, user_name="ann"), job(0.005))
    )
    subtotals = [(depth, None, 2, 1.005, 1.01) for depth in range(4)]
    assert_same_rows(
        report.select("depth", "user_name", "jobs", "instance_hours", "total_cost"),
        [*subtotals, (4, "ann", 1, 1.0, 1.0), (4, None, 1, 0.005, 0.01)],
    )


def test_daily_trend_fills_missing_days_and_resets_running_total_monthly(spark):
    jobs = make_costed_jobs(
        spark,
        job(6, end_time=BASE_EPOCH_SECS - 1),
        job(3, end_time=BASE_EPOCH_SECS + DAY),
    )
    assert_same_rows(
        billing.daily_cost_trend(jobs).drop("cluster_name"),
        [
            (date(2023, 12, 31), 1, 6.0, 6.0, 6.0),
            (date(2024, 1, 1), 0, 0.0, 3.0, 0.0),
            (date(2024, 1, 2), 1, 3.0, 3.0, 3.0),
        ],
    )


def test_top_spenders_breaks_ties_by_name_and_includes_null_users_in_total(spark):
    jobs = make_costed_jobs(
        spark, job(2, user_name="ann"), *[job(1, user_name="Bo")] * 2, job(4)
    )
    expected = [("tarn", 1, "Bo", 2, 2.0, 0.25, 2), ("tarn", 2, "ann", 1, 2.0, 0.25, 1)]
    assert_same_rows(billing.top_spenders(jobs), expected)


def test_savings_are_negative_when_spot_exceeds_on_demand(spark):
    report = billing.instance_mix(
        make_costed_jobs(spark, job(1), job(2, node_ct=2, num_cpus=2))
    )
    assert_same_rows(report, [("c1.large", 2, 5.0, 5.0, 4.98, -0.02, 1.0, 15.0)])


def test_exit_statuses_are_split_at_zero_and_128(spark):
    statuses = (0, 127, 128, -1, None)
    jobs = make_costed_jobs(
        spark,
        *(job(hours, exit_status=status) for hours, status in enumerate(statuses, 1)),
    )
    expected = [("tarn", None, 5, 1.0, 2.0, 3.0, 4.0, 5.0, 0.6)]
    assert_same_rows(billing.failed_job_cost(jobs), expected)


def test_equal_cost_jobs_are_split_across_buckets(spark):
    report = billing.cost_concentration(
        make_costed_jobs(spark, *map(job, (3, 2, 2, 2, 1))), buckets=2
    )
    assert_same_rows(report, [(1, 3, 3.0, 2.0, 7.0, 0.7), (2, 2, 2.0, 1.0, 3.0, 1.0)])


def test_cost_change_factors_span_year_boundary_but_not_missing_months(spark):
    usage = ((2, 2023, 12), (3, 2024, 1), (9, 2024, 3))
    jobs = make_costed_jobs(
        spark,
        *(job(hours, log_year=year, log_month=month) for hours, year, month in usage),
    )
    expected = [("tarn", None, 2024, 1, 3.0, 3.0, 2.0, 2.0, 1.5, 1.0)]
    assert_same_rows(billing.cost_change_factors(jobs), expected)


def test_run_ending_at_midnight_accrues_no_cost_next_day(spark):
    jobs = make_costed_jobs(
        spark,
        job(5, start_time=BASE_EPOCH_SECS - DAY // 4, end_time=BASE_EPOCH_SECS + DAY),
    )
    expected = [(date(2023, 12, 31), 1, DAY // 4, 1.0), (date(2024, 1, 1), 1, DAY, 4.0)]
    assert_same_rows(billing.prorate_cost_by_day(jobs).drop("cluster_name"), expected)


def test_default_match_is_undersized_when_request_exceeds_its_gpu_count(spark):
    offers = (
        {"instancetype": f"p{gpus}", "gpu": gpus, "spotprice": gpus / 2}
        for gpus in (1, 4)
    )
    jobs = building.jobs(
        spark, *({"gpu_type": f"gpus={gpus}"} for gpus in (1, 2, 5, 0))
    )
    assert_same_rows(
        estimate_by_gpu_count(jobs, building.offers(spark, *offers)),
        [
            (1, 1, "p1", "p1", 1, 0.5, 0.5, False),
            (2, 2, "p1", "p4", 4, 2.0, 2.0, True),
            (3, 5, "p1", None, None, None, None, True),
        ],
    )
