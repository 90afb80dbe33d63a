"""Tests for the physical plan properties that the Spark jobs rely on to scale."""

import re

import pytest

from clustercost.operators.matching import estimate_costs
from clustercost.operators.normalize import normalize_torque
from clustercost.operators.queries import lowest_spot_prices
from clustercost.session import default_settings
from clustercost.sources.tables import (
    read_region_offers,
    read_jobs_and_offers,
    read_table,
)
from tests.comparing import get_physical_plan


@pytest.fixture
def nothing_looks_small(spark):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_logs_are_parsed_once_and_priced_without_shuffle(
    spark, small_data, nothing_looks_small
):
    jobs = normalize_torque(
        read_table(spark, small_data, "torque_log"), extra_keys=["account"]
    )
    plan = get_physical_plan(
        estimate_costs(jobs, read_region_offers(spark, small_data))
    )
    jobs_side, _ = plan.split("BroadcastExchange")
    assert "BroadcastHashJoin" in jobs_side and "Exchange" not in jobs_side
    assert "EqualTo(col1,E)" in jobs_side
    assert jobs_side.count("regexp_replace(col3") == 1
    assert "Python" not in plan


def test_codegen_methods_stay_within_jit_size_limit(spark, small_data, capsys):
    jobs = normalize_torque(
        read_table(spark, small_data, "torque_log"), extra_keys=["account"]
    )
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        estimate_costs(jobs, read_region_offers(spark, small_data)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_estimate_prunes_unused_columns(spark, small_data):
    plan = get_physical_plan(
        estimate_costs(*read_jobs_and_offers(spark, small_data)).select("job_cost")
    )
    scanned_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*?)>", plan)[1])
    )
    assert scanned_columns == {
        "node_ct",
        "num_cpus",
        "num_gpus",
        "mem_gb",
        "walltime_hrs",
    }


def test_latest_quotes_limit_is_applied_before_shuffle(spark, small_data):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(lowest_spot_prices(spark, small_data)),
    )
