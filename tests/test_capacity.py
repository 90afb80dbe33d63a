"""Tests for bin-packing capacity limits, cost allocation and the greedy instance shortlist."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from clustercost.capacity import packing
from clustercost.capacity.shortlist import instance_shortlist
from clustercost.operators.matching import join_cheapest_fit
from clustercost.sources.tables import read_jobs_and_offers
from tests import building
from tests.comparing import assert_same_rows, collect_dicts, collect_rows

SMALL_OFFER = {"instancetype": "c1.large", "spotprice": 0.1}
LARGE_OFFER = {"instancetype": "c1.xlarge", "vcpu": 4, "memory": 8, "spotprice": 0.15}


def fits(offer: dict, job: dict) -> bool:
    if None in (
        offer["vcpu"],
        offer["memory"],
        job["num_cpus"],
        job["mem_gb"],
        job["num_gpus"],
    ):
        return False
    gpu_compatible = job["num_gpus"] == 0 or (
        job["num_gpus"] > 0 and offer["instancetype"][0] == "p"
    )
    return (
        gpu_compatible
        and offer["vcpu"] >= job["num_cpus"]
        and offer["memory"] >= job["mem_gb"]
    )


def run(start_hour: int, hours: int, **overrides) -> dict:
    return {
        "start_time": start_hour * 3600,
        "end_time": (start_hour + hours) * 3600,
    } | overrides


def test_jobs_share_instance_only_when_cheaper(spark):
    jobs = building.jobs(
        spark,
        run(1, 3),
        run(2, 3),
        run(4, 1),
        run(10, 1, num_cpus=2),
        run(10, 1, num_cpus=2),
        run(1, 3, node_ct=2),
        run(2, 3, cluster_name="other"),
        {},
        run(1, 3, num_cpus=2),
        run(3, 3, num_cpus=2),
    )
    packed = packing.pack_jobs_on_instances(
        jobs, building.offers(spark, SMALL_OFFER, LARGE_OFFER)
    )
    assert_same_rows(
        packed.select("id", "instance_id", "instancetype", "solo_cost", "packed_cost"),
        [
            (1, 1, "c1.large", 0.3, 0.2),
            (2, 1, "c1.large", 0.3, 0.2),
            (3, 3, "c1.large", 0.1, 0.1),
            (4, 4, "c1.xlarge", 0.1, 0.075),
            (5, 4, "c1.xlarge", 0.1, 0.075),
            (6, 6, "c1.large", 0.6, 0.6),
            (7, 7, "c1.large", 0.3, 0.3),
            (8, 8, "c1.large", 0.1, 0.1),
            (9, 9, "c1.large", 0.3, 0.3),
            (10, 10, "c1.large", 0.3, 0.3),
        ],
    )
    totals = packing.packing_savings(packed).filter("cluster_name = 'tarn'")
    assert_same_rows(totals, [("tarn", 9, 2, 10, 8, 2.2, 1.95, 0.25, 0.25 / 2.2)])


def test_savings_ratio_does_not_decrease_at_100x_job_volume(spark, small_data):
    jobs, offers = read_jobs_and_offers(spark, small_data)
    copies = jobs.withColumn("copy", explode(sequence(lit(0), lit(99))))
    scaled_jobs = copies.withColumn("id", col("id") * 100 + col("copy"))
    baseline_ratio, scaled_ratio = (
        packing.pack_jobs_on_instances(df, offers).selectExpr(
            "sum(saving) / sum(solo_cost)"
        )
        for df in (jobs, scaled_jobs)
    )
    assert 0 < baseline_ratio.first()[0] <= scaled_ratio.first()[0]


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_packing_respects_capacity_and_allocates_full_instance_cost(
    spark, request, data
):
    jobs, offers = read_jobs_and_offers(spark, request.getfixturevalue(data))
    offers = offers.filter("spotprice > 0")
    catalog = collect_dicts(offers)
    matched = {job["id"]: job for job in collect_dicts(join_cheapest_fit(jobs, offers))}
    packed = packing.pack_jobs_on_instances(jobs, offers).toArrow()
    assert sorted(packed["id"].to_pylist()) == sorted(matched)

    jobs_by_instance = defaultdict(list)
    for placement in packed.to_pylist():
        jobs_by_instance[placement["instance_id"]].append(
            matched[placement["id"]] | placement
        )
    colocated_groups = [group for group in jobs_by_instance.values() if len(group) > 1]
    assert colocated_groups
    for group in colocated_groups:
        (instance_type,) = {job["instancetype"] for job in group}
        candidates = [
            offer for offer in catalog if offer["instancetype"] == instance_type
        ]
        for start in (job["start_time"] for job in group):
            active_jobs = [
                job for job in group if job["start_time"] <= start < job["end_time"]
            ]
            resources = ("num_cpus", "mem_gb", "num_gpus")
            load = {
                resource: sum(job[resource] for job in active_jobs)
                for resource in resources
            }
            candidates = [offer for offer in candidates if fits(offer, load)]
        secs = max(job["end_time"] for job in group) - min(
            job["start_time"] for job in group
        )
        cost = sum(job["packed_cost"] for job in group)
        assert cost == pytest.approx(
            min(offer["spotprice"] for offer in candidates) * secs / 3600
        )
        assert all(job["saving"] > -1e-9 and job["node_ct"] == 1 for job in group)

    repartitioned_result = packing.pack_jobs_on_instances(jobs.repartition(5), offers)
    assert_same_rows(repartitioned_result, collect_rows(packed))


def test_shortlist_matches_reference_greedy_search(spark, awkward_data):
    jobs, offers = read_jobs_and_offers(spark, awkward_data)
    billable_jobs = collect_dicts(jobs.filter("node_ct > 0 AND walltime_hrs > 0"))
    candidates = collect_dicts(offers.filter("spotprice > 0"))
    selected = []
    expected = []

    def score_offer(candidate: dict) -> tuple:
        costs = []
        for job in billable_jobs:
            prices = [
                offer["spotprice"]
                for offer in (*selected, candidate)
                if fits(offer, job)
            ]
            if prices:
                node_hours = Decimal(f"{job['walltime_hrs']:.3f}") * job["node_ct"]
                costs.append(Decimal(f"{min(prices):.5f}") * node_hours)
        return -len(costs), sum(costs), candidate["instancetype"], candidate["offer_id"]

    for pick_no in range(1, min(8, len(candidates)) + 1):
        best_offer = min(
            (offer for offer in candidates if offer not in selected), key=score_offer
        )
        negated_coverage, cost, instance_type, offer_id = score_offer(best_offer)
        expected.append(
            (pick_no, offer_id, instance_type, -negated_coverage, float(cost))
        )
        selected.append(best_offer)
    assert_same_rows(instance_shortlist(jobs, offers), expected)


def test_shortlist_stops_when_candidates_are_exhausted(spark):
    shortlist = instance_shortlist(
        building.jobs(spark), building.offers(spark, SMALL_OFFER)
    )
    assert collect_rows(shortlist) == [(1, 1, "c1.large", 0, 0.0)]
