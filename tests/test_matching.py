"""Tests for job-to-offer matching and its physical plans."""

import random

import pytest

from clustercost.definitions import load_definition
from clustercost.operators import cells, coverage, lookups, matching
from clustercost.operators.joins import union_by_name
from clustercost.registry import get_all_queries
from clustercost.session import default_settings
from clustercost.sources.tables import read_jobs_and_offers
from clustercost.streaming.jobs import estimate_new_jobs
from clustercost.streaming.replay import replay
from tests import building
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)

CATALOG = (
    {"instancetype": "m25.large", "memory": 8, "spotprice": 0.03},
    {"instancetype": "c25.large", "spotprice": 0.03},
    {"instancetype": "c25.large", "spotprice": 0.03},
    {"instancetype": "m25.8xlarge", "vcpu": 32, "memory": 32, "spotprice": 0.55},
    {"instancetype": "p22.xlarge", "vcpu": 4, "memory": 61, "spotprice": 0.28},
    {"instancetype": "r9.unpriced", "vcpu": 96, "memory": 768, "spotprice": None},
)


def estimate(spark, jobs, offers=CATALOG, **options):
    tables = building.jobs(spark, *jobs), building.offers(spark, *offers)
    estimates = matching.estimate_costs(*tables, **options)
    return collect_rows(estimates.orderBy("id").select("instancetype", "job_cost"))


def test_selects_cheapest_feasible_offer_per_job(spark):
    cases = [
        ({"num_cpus": 2, "mem_gb": 4}, ("c25.large", 0.03)),
        ({"mem_gb": 5, "walltime_hrs": 100.0}, ("m25.large", 3)),
        ({"num_gpus": 1}, ("p22.xlarge", 0.28)),
        ({"mem_gb": 33}, ("p22.xlarge", 0.28)),
        ({"num_cpus": 12, "node_ct": 3, "walltime_hrs": 0.5}, ("m25.8xlarge", 0.83)),
        ({"walltime_hrs": 0.003}, ("c25.large", 0)),
        ({"node_ct": None}, ("c25.large", None)),
    ]
    jobs, expected = zip(*cases)
    assert estimate(spark, jobs) == list(expected)


def test_unmatched_jobs_are_dropped_retained_or_reported(spark):
    jobs_by_reason = {
        "unknown_needs": {"num_gpus": None},
        "too_many_cpus": {"num_cpus": 8, "num_gpus": 1},
        "too_much_memory": {"mem_gb": 62},
        "no_single_offer": {"num_cpus": 32, "mem_gb": 61},
    }
    jobs = list(jobs_by_reason.values())
    assert estimate(spark, jobs) == []
    assert estimate(spark, jobs, keep_unmatched=True) == [(None, None)] * len(jobs)
    unmatched = coverage.unmatched_jobs(
        building.jobs(spark, *jobs), building.offers(spark, *CATALOG)
    )
    assert_same_rows(unmatched.select("id", "reason"), enumerate(jobs_by_reason, 1))


def test_unquoted_offer_has_zero_cost_unless_spot_price_is_required(spark):
    offers = (*CATALOG, {"instancetype": "m9.unquoted", "spotprice": 0.0})
    assert estimate(spark, [{}], offers) == [("m9.unquoted", 0)]
    assert estimate(spark, [{}], offers, require_spot=True) == [("c25.large", 0.03)]


def test_empty_catalog_produces_no_matches(spark):
    assert estimate(spark, [{"num_cpus": 0, "mem_gb": 0}], (), keep_unmatched=True) == [
        (None,) * 2
    ]


def test_single_pass_join_matches_full_ranking_for_cpu_and_gpu_jobs(
    spark, awkward_data
):
    jobs, offers = read_jobs_and_offers(spark, awkward_data)
    cpu_jobs, gpu_jobs = matching.split_by_gpu(jobs)
    candidates = union_by_name(
        matching.feasible_offers(cpu_jobs, offers),
        matching.feasible_offers(gpu_jobs, matching.gpu_offers(offers)),
    )
    ranked = matching.select_cheapest_offers(candidates, ["id"]).select(
        "id", "offer_id"
    )
    assert_same_rows(
        matching.join_cheapest_fit(jobs, offers).select("id", "offer_id"),
        collect_rows(ranked),
    )


@pytest.mark.parametrize(
    "name", ["top_offers", "offer_coverage", "unmatched_jobs", "stream_log_estimates"]
)
def test_query_matches_reference_sql_above_broadcast_limit(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(cells, "CELLS_WORTH_A_SCAN", 2)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 2)
    assert_matches_sql(
        get_all_queries()[name](spark, awkward_data),
        load_definition(name),
        awkward_data,
    )


def test_shuffle_join_is_salted_and_scans_jobs_once(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 2)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            matching.estimate_costs(*read_jobs_and_offers(spark, awkward_data))
        )
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(shuffles) == plan.count("FileScan") == 2
    assert all("_salt" in shuffle for shuffle in shuffles)


def test_large_catalog_matches_brute_force_in_batch_and_streaming(spark):
    rng = random.Random(0)
    sizes = zip([*range(10, 2001, 10)] * 10, rng.sample(range(1, 9000), 2000))
    catalog = [
        {
            "instancetype": f"{rng.choice('cp')}{memory}",
            "vcpu": cpus,
            "memory": memory,
            "spotprice": (cpus * 4 + memory + rng.randrange(900)) // 50 / 100,
        }
        for cpus, memory in sizes
    ]
    limits = {"num_cpus": 2100, "mem_gb": 9500, "num_gpus": 2}
    requests = [
        {name: rng.randrange(limit) for name, limit in limits.items()}
        for _ in range(300)
    ]
    requests += [
        {"num_cpus": offer["vcpu"], "mem_gb": offer["memory"], "num_gpus": 0}
        for offer in catalog
    ]

    def find_cheapest_type(job: dict) -> str | None:
        candidates = (
            (offer["spotprice"], offer["instancetype"])
            for offer in catalog
            if offer["vcpu"] >= job["num_cpus"] and offer["memory"] >= job["mem_gb"]
            if offer["instancetype"][0] == "p" or not job["num_gpus"]
        )
        return min(candidates, default=(None, None))[1]

    expected = [
        match for match in enumerate(map(find_cheapest_type, requests), 1) if match[1]
    ]
    jobs = building.jobs(spark, *requests)
    offers = building.offers(spark, *catalog)
    streamed = replay({"all": jobs}, lambda folders: estimate_new_jobs(offers, folders))
    for estimates in (matching.estimate_costs(jobs, offers), streamed):
        assert_same_rows(estimates.select("id", "instancetype"), expected)


def test_stage_profile_reports_row_counts_and_schemas(spark, awkward_data):
    profile = coverage.stage_profile(*read_jobs_and_offers(spark, awkward_data))
    assert_matches_sql(
        profile.drop("schema_text"), load_definition("stage_counts"), awkward_data
    )
    schemas = dict(collect_rows(profile.select("stage", "schema_text")))
    assert "job_cost float" in schemas["estimate"] and "job_cost" not in schemas["jobs"]
