"""Tests that sketches, quantiles and samples match exact results within their error bounds."""

import math
from collections import defaultdict

import pytest

from clustercost.definitions import load_definition
from clustercost.market.correlation import spot_price_correlation
from clustercost.operators.quotes import get_valid_quotes
from clustercost.sources.tables import read_table
from clustercost.workload import queries, summaries
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["awkward_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data):
    exact = {
        row[:2]: row[2:]
        for row in collect_rows(run_sql(load_definition("active_users"), data))
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_active_users(spark, data))
    }
    assert estimated.keys() == exact.keys()
    for group_key, (job_count, *distinct_counts) in estimated.items():
        assert job_count == exact[group_key][0]
        assert distinct_counts == pytest.approx(exact[group_key][1:], rel=0.05, abs=2)


def test_sketches_stay_small_and_merge_across_batches(spark, tmp_path):
    columns = (
        "'tarn' cluster_name",
        "string(id) user_name",
        "'' job_name",
        "1L end_time",
    )
    for start_id in (0, 100_000):
        batch_df = spark.range(start_id, start_id + 200_000).selectExpr(*columns)
        sketches = summaries.append_activity_sketches(batch_df, str(tmp_path))
    assert all(
        len(sketch) < 20_000 for (sketch,) in collect_rows(sketches.select("users"))
    )
    assert summaries.approx_active_users(sketches).first().users == pytest.approx(
        300_000, rel=0.05
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data):
    groups = defaultdict(list)
    for job in collect_dicts(read_table(spark, data, "job_history")):
        for metric in summaries.USAGE_METRICS:
            if job[metric] is not None:
                groups[job["cluster_name"], metric].append(job[metric])
                groups[None, metric].append(job[metric])
    quantiles = collect_rows(queries.approx_usage_quantiles(spark, data))
    assert len(quantiles) == 5 * len(groups)
    for cluster, metric, percentile, count, quantile in quantiles:
        values = groups[cluster, metric]
        assert count == len(values) and quantile in values
        min_rank = sum(value < quantile for value in values) + 1
        max_rank = min_rank + values.count(quantile) - 1
        tolerance = 0.002 * count + 1
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_sample_is_unbiased_and_deterministic(spark, data):
    population = {
        job_id: rest
        for job_id, *rest in collect_rows(
            run_sql(load_definition("sampling_chances"), data)
        )
    }
    jobs = read_table(spark, data, "job_history")
    sample = collect_rows(summaries.sample_jobs_by_size(jobs))
    weights = {job_id: weight for job_id, _, _, weight in sample}
    assert weights == pytest.approx(
        {job_id: 1 / population[job_id][1] for job_id in weights}
    )
    assert all(
        job_id in weights for job_id, (_, prob) in population.items() if prob == 1
    )

    secs_and_probs = population.values()
    size_stddev = math.sqrt(sum(prob * (1 - prob) for _, prob in secs_and_probs))
    assert abs(len(sample) - sum(prob for _, prob in secs_and_probs)) <= 4 * size_stddev
    total_stddev = math.sqrt(
        sum(secs**2 * (1 / prob - 1) for secs, prob in secs_and_probs)
    )
    estimated_total = sum(secs * weight for _, _, secs, weight in sample)
    assert (
        abs(estimated_total - sum(secs for secs, _ in secs_and_probs))
        <= 4 * total_stddev
    )
    assert_same_rows(summaries.sample_jobs_by_size(jobs.repartition(7)), sample)


def test_tiled_correlations_match_sql_definition(spark, medium_data):
    valid_quotes = get_valid_quotes(read_table(spark, medium_data, "spot_quotes"))
    correlations = spot_price_correlation(valid_quotes, types_per_band=40)
    assert_matches_sql(
        correlations, load_definition("spot_price_correlation"), medium_data
    )
