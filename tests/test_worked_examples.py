"""Report tests on small synthetic datasets, with hand-computed results for boundaries and ties."""

from clustercost.capacity.autoscaling import autoscaling_overhead
from clustercost.capacity.fleet import instance_quota_needs
from clustercost.costs import scenarios
from clustercost.dependencies import workflows
from clustercost.operators.matching import (
    join_cheapest_fit,
    get_costed_jobs,
    estimate_costs,
)
from clustercost.quality import reconciliation
from clustercost.workload.hosts import host_usage
from tests import building
from tests.comparing import assert_same_rows

SMALL_OFFER = {"instancetype": "c1.large", "spotprice": 0.36}
LARGE_OFFER = {"instancetype": "c1.xlarge", "vcpu": 4, "memory": 8, "spotprice": 0.72}


def run(start: int, end: int, **overrides) -> dict:
    return {"start_time": start, "end_time": end} | overrides


def test_idle_instance_is_reused_up_to_timeout(spark):
    jobs = building.jobs(
        spark, run(100, 200, node_ct=2), run(800, 900), run(1501, 1601)
    )
    report = autoscaling_overhead(
        join_cheapest_fit(jobs, building.offers(spark, SMALL_OFFER))
    )
    assert_same_rows(report, [("tarn", "c1.large", 0.36, 4, 3, 400, 2400, 0.24)])


def test_billed_time_rounds_up_to_next_increment(spark):
    jobs = building.jobs(
        spark, {"walltime_secs": 3480}, {"walltime_secs": 3481, "node_ct": 2}
    )
    report = scenarios.billing_increment_cost(
        get_costed_jobs(jobs, building.offers(spark, SMALL_OFFER))
    )
    assert_same_rows(
        report.select("increment_secs", "run_secs", "billed_secs", "billed_cost"),
        [
            (1, 10442, 10802, 1.0802),
            (60, 10442, 10920, 1.092),
            (3600, 10442, 18000, 1.8),
        ],
    )


def test_each_end_record_has_one_outcome_and_duplicates_count_as_resent(spark):
    line_prefix = "Resource_List.nodect=1 resources_used.walltime=1:00:00 Resource_List.nodes=1:ppn="
    lines = [f"{line_prefix}2"] * 3 + [
        f"{line_prefix}3",
        "Resource_List.nodes=1:ppn=2",
        "user=ann",
    ]
    offers = building.offers(spark, SMALL_OFFER)
    report = reconciliation.reconcile_log_estimate(building.log(spark, *lines), offers)
    unpriced = [
        (outcome, 1, 0.0) for outcome in ("no_offer", "unknown_usage", "unknown_needs")
    ]
    expected = [("priced", 1, 0.36), ("resent", 2, 0.72), *unpriced]
    assert_same_rows(report.drop("cluster_name"), expected)


def test_request_forms_reports_mismatches_between_positional_and_named_parsing(spark):
    requests = ("2:ppn=8:ib", "10:ppn=8:ib", "1:gpus=2", "n017")
    raw_log = building.log(
        spark, *(f"Resource_List.nodes={request}" for request in requests)
    )
    assert_same_rows(
        reconciliation.request_forms(raw_log),
        [
            ("N:ppn=N:ib", 2, 1, "10:ppn=8:ib", 0, 2, 0),
            ("N:gpus=N", 1, 1, "1:gpus=2", 0, 0, 1),
            ("nN", 1, 1, "n017", 1, 0, 0),
        ],
    )


def diamond_dag(spark):
    """Build a diamond DAG of four jobs, plus an isolated job that depends on itself.

    Both branches have the same duration, and the leaf job is too large for any offer.
    """
    dependencies = {
        "a": None,
        "b": "afterok:a",
        "c": "afterok:a",
        "d": "afterok:c:b",
        "e": "afterok:e",
    }
    rows = [
        {
            "source_job_id": job_id,
            "depend": depend,
            "end_time": end_time,
            "walltime_secs": 10,
        }
        for end_time, (job_id, depend) in enumerate(dependencies.items())
    ]
    rows[1] |= {"exit_status": 1, "num_cpus": 4}
    rows[3] |= {"num_cpus": 5}
    return building.jobs(spark, *rows)


def test_workflow_cost_excludes_job_without_matching_offer(spark):
    jobs = diamond_dag(spark)
    estimate = estimate_costs(jobs, building.offers(spark, SMALL_OFFER, LARGE_OFFER))
    report = workflows.workflow_costs(workflows.dependency_workflows(jobs), estimate)
    assert_same_rows(report, [("tarn", 1, 4, 1, 2, 1.44, 0.72)])


def test_critical_path_breaks_ties_by_lowest_parent_id(spark):
    paths = workflows.critical_paths(diamond_dag(spark)).drop(
        "cluster_name", "source_job_id"
    )
    assert_same_rows(
        paths, [(1, 10, 0, None), (2, 20, 1, 1), (3, 20, 1, 1), (4, 30, 2, 2)]
    )


def test_regions_rank_by_job_coverage_before_cost(spark):
    offers = building.offers(
        spark, SMALL_OFFER | {"region_code": "a"}, LARGE_OFFER | {"region_code": "b"}
    )
    report = scenarios.compare_regions(
        building.jobs(spark, {}, {"num_cpus": 4}), offers, "abc"
    )
    expected = [("b", 2, 0, 1.44, 1), ("a", 1, 1, 0.36, 2), ("c", 0, 2, 0.0, 3)]
    assert_same_rows(report.drop("cluster_name"), expected)


def test_job_bursts_to_cloud_only_if_wait_exceeds_threshold(spark):
    jobs = building.jobs(
        spark, *(run(start, 9000, queued_time=100) for start in (700, 701))
    )
    report = scenarios.burst_overflow_cost(
        get_costed_jobs(jobs, building.offers(spark, SMALL_OFFER)), [600]
    )
    assert_same_rows(report, [("tarn", 600, 1, 0.36, 1, 0.5)])


def test_fallback_uses_lowest_valid_price_and_prefers_spot_on_tie(spark):
    on_demand_only_offer = SMALL_OFFER | {"spotprice": 0.0, "ondemandprice": 0.5}
    offers = building.offers(
        spark, on_demand_only_offer, LARGE_OFFER | {"ondemandprice": 0.72}
    )
    report = scenarios.estimate_with_fallback(
        building.jobs(spark, {}, {"num_cpus": 4}), offers
    )
    expected = [
        (1, "c1.large", "on_demand", 0.5, 0.5),
        (2, "c1.xlarge", "spot", 0.72, 0.72),
    ]
    assert_same_rows(report, expected)


def test_job_is_rightsized_only_if_cpu_usage_fits_smaller_instance_type(spark):
    usage = (
        {"num_cpus": 4, "walltime_secs": 100, "cpu_time": cpu_secs}
        for cpu_secs in (200, 201)
    )
    jobs = building.jobs(spark, *usage)
    offers = building.offers(spark, SMALL_OFFER, LARGE_OFFER)
    expected = [(1, 2, 1, "c1.xlarge", 0.72, "c1.large", 0.36, 0.36)]
    assert_same_rows(scenarios.rightsizing_savings(jobs, offers), expected)


def test_reshape_jobs_breaks_cost_ties_by_fewest_instances(spark):
    jobs = building.jobs(spark, {"num_cores": 8}, {"num_cores": 9})
    offers = building.offers(
        spark,
        SMALL_OFFER,
        LARGE_OFFER,
        SMALL_OFFER | {"instancetype": "a", "spotprice": 0.37},
    )
    expected = [(1, "c1.xlarge", 2, 1.44, 1.44), (2, "c1.large", 5, 1.8, 1.8)]
    assert_same_rows(scenarios.reshape_jobs(jobs, offers), expected)


def test_quota_peak_does_not_count_back_to_back_jobs_as_concurrent(spark):
    jobs = building.jobs(spark, run(10, 20, node_ct=2), run(20, 30, num_cpus=4))
    report = instance_quota_needs(
        join_cheapest_fit(jobs, building.offers(spark, SMALL_OFFER, LARGE_OFFER))
    )
    assert_same_rows(report, [("c1", 2, 4, 10, 2)])


def test_host_usage_counts_valid_core_ranges_once_per_run(spark):
    raw_log = building.log(
        spark, *["start=10 end=20 exec_host=a/0-3+a/4+b/2-1+c/7-7"] * 2
    )
    assert_same_rows(
        host_usage(raw_log), [("tarn", "a", 1, 50, 5, 20), ("tarn", "c", 1, 10, 1, 20)]
    )
